"""Test that models beat their baselines on held-out days, avoid look-ahead bias and recover synthetic patterns."""

import datetime as dt
import itertools
import json
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests import by_hand
from tests.building import (
    SYMBOL,
    at,
    day,
    create_df,
    make_full_day_ticks,
    collect_rows,
    make_tick,
    ticks,
)
from tests.comparing import assert_tables_equal, run_sql
from tickledger.errors import ConvergenceError
from tickledger.models import (
    day_profiles,
    event_outcomes,
    hourly_range,
    next_move,
    regimes,
    unusual_hours,
)
from tickledger.models.supervised import fit_best_classifier, load_model
from tickledger.operators.bars import second_bars
from tickledger.plans import inputs, models
from tickledger.plans.inputs_sql import SECOND_BARS_CTE, VALID_TICKS_CTE
from tickledger.plans.signals_sql import SECONDS_TO_EVENTS
from tickledger.sources.releases import VersionedOutput

CUTOFF = at("2025-11-12 12:00:00")


def test_next_move_classifier(spark, sample_dir, folder, tmp_path):
    valid_df = inputs.read_valid_ticks(spark, sample_dir)
    result = next_move.train_direction(
        valid_df, inputs.TEST_FROM, VersionedOutput(folder)
    )
    examples_sql = f"""
    WITH {SECOND_BARS_CTE}, levels AS (SELECT *, round(last_bid * 1e5) + round(last_ask * 1e5) AS level FROM bars)
    SELECT symbol, ts_second, lead(level) OVER w > level AS went_up FROM levels WHERE date >= '{inputs.TEST_FROM}'
    WINDOW w AS (PARTITION BY symbol, date ORDER BY ts_second)
    QUALIFY lead(level) OVER w <> level AND lead(ts_second) OVER w <= ts_second + INTERVAL 60 SECOND
    """
    assert_tables_equal(result.scored.drop("p_up"), run_sql(sample_dir, examples_sql))
    log_losses = [
        -math.log(p_up if went_up else 1 - p_up)
        for went_up, p_up in collect_rows(result.scored, "went_up", "p_up")
    ]
    assert np.mean(log_losses) == pytest.approx(result.model_error)
    assert result.model_error < 0.97 * result.baseline_error
    saved_metrics = json.loads((tmp_path / "v000001/evaluation.json").read_text())
    assert (saved_metrics["model_error"], saved_metrics["baseline_error"]) == (
        result.model_error,
        result.baseline_error,
    )

    pre_cutoff_features_df = next_move.build_direction_features(
        next_move.compute_second_moves(valid_df.where(col("timestamp_utc") < CUTOFF))
    )
    rescored_df = next_move.score_direction(
        load_model(VersionedOutput(folder)), pre_cutoff_features_df
    )
    assert (
        result.scored.where(col("ts_second") < CUTOFF)
        .drop("went_up")
        .exceptAll(rescored_df.drop("went_up"))
        .isEmpty()
    )


def test_feature_selection_rejects_feature_that_degrades_within_training_period(spark):
    train_df = spark.range(1_000).selectExpr(
        "date_add('2024-01-01', int(id div 100)) AS date",
        "id % 2 = 0 AS outcome",
        "double((id % 2 = 0) = (id < 800)) AS fleeting",
        "double((id % 2 = 0) = (id % 10 > 2)) AS lasting",
    )
    model = fit_best_classifier(
        train_df, [["fleeting", "lasting"], ["fleeting"], ["lasting"]], "outcome"
    )
    assert model.stages[0].getInputCols() == ["lasting"]


def test_classifier_predicts_equal_probabilities_without_training_data(spark, folder):
    rising_ticks_df = ticks(
        spark,
        [make_tick(f"2024-01-02 10:00:0{n}", 1.1 + n / 1e4, 1.2) for n in range(4)],
    )
    result = next_move.train_direction(
        rising_ticks_df, day("2024-01-02"), VersionedOutput(folder)
    )
    assert collect_rows(result.scored, "went_up", "p_up") == [(True, 0.5)] * 3


def test_hourly_range_forecast(spark, sample_dir, folder):
    valid_df = inputs.read_valid_ticks(spark, sample_dir)
    result = hourly_range.train_range(
        valid_df, inputs.TEST_FROM, VersionedOutput(folder)
    )
    hourly_ranges_sql = f"""
    WITH {VALID_TICKS_CTE}, hours AS (
        SELECT symbol, date_trunc('hour', timestamp_utc) AS hour_start, (max(mid) - min(mid)) * 1e4 AS range_pips
        FROM valid GROUP BY ALL
    )
    SELECT h.*, p.range_pips AS previous_pips FROM hours h JOIN hours p
    ON h.symbol = p.symbol AND h.hour_start = p.hour_start + INTERVAL 1 HOUR AND h.hour_start >= '{inputs.TEST_FROM}'
    """
    assert_tables_equal(
        result.scored.drop("forecast_pips"), run_sql(sample_dir, hourly_ranges_sql)
    )
    assert all(
        0 <= forecast < math.inf
        for (forecast,) in collect_rows(result.scored, "forecast_pips")
    )
    assert result.model_error < 0.85 * result.baseline_error

    perturbed_future_df = valid_df.withColumn(
        "bid",
        when(valid_df.timestamp_utc < CUTOFF, valid_df.bid).otherwise(
            valid_df.ask_volume
        ),
    )
    rescored_df = hourly_range.score_range(
        load_model(VersionedOutput(folder)),
        hourly_range.build_range_features(perturbed_future_df),
    )
    assert_tables_equal(
        *(
            scored_df.where(col("hour_start") == CUTOFF).drop("range_pips")
            for scored_df in (rescored_df, result.scored)
        )
    )


def test_event_outcome_model(spark, sample_dir, folder):
    result = event_outcomes.train_event_outcomes(
        inputs.seconds(spark, sample_dir), inputs.TEST_FROM, VersionedOutput(folder)
    )
    assert result.model_error < 0.95 * result.baseline_error
    events = {
        (row.symbol, row.ts_second, row.event_type)
        for row in by_hand.select(sample_dir, SECONDS_TO_EVENTS)
    }
    assert (
        set(collect_rows(result.scored, "symbol", "ts_second", "event_type")) < events
    )


def test_lasted_label_requires_price_to_stay_on_same_side_of_pre_event_level(spark):
    price_paths = {
        "HOLDSS": (1.1002, 1.1001),
        "RETURN": (1.1002, 1.1),
        "CROSSS": (1.1002, 1.0998),
        "ENDSSS": (1.1002,),
    }
    times = (
        "2024-01-02 09:00:00",
        "2024-01-02 10:00:00",
        "2024-01-02 10:01:00",
        "2024-01-02 10:05:00",
    )
    rows = [
        make_tick(time, bid, bid, symbol=symbol)
        for symbol in price_paths
        for time, bid in zip(times, (1.1, 1.1, *price_paths[symbol]))
    ]
    outcomes = collect_rows(
        event_outcomes.build_event_features(second_bars(ticks(spark, rows))),
        "symbol",
        "lasted",
    )
    assert dict(outcomes) == {
        "HOLDSS": True,
        "RETURN": False,
        "CROSSS": False,
        "ENDSSS": None,
    }


def test_days_are_assigned_to_nearest_centroid(spark, data_dir):
    tick_hours_sql = """
    SELECT symbol, date, list(hour(timestamp_utc)) AS hours FROM (
        SELECT DISTINCT symbol, date, timestamp_utc, nullif(COLUMNS('bid|ask'), 'nan') FROM daily_ticks
    ) WHERE timestamp_utc::DATE = date GROUP BY ALL ORDER BY symbol, date
    """
    days = by_hand.select(data_dir, tick_hours_sql)
    profiles = np.array(
        [np.bincount(row.hours, minlength=24) / len(row.hours) for row in days]
    )
    result = sorted(collect_rows(models.day_profile_clusters(spark, data_dir)))
    assert [row[:3] for row in result] == [
        (row.symbol, row.date, len(row.hours)) for row in days
    ]

    clusters = np.array([row[3] for row in result])
    distances = [row[4] for row in result]
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert np.allclose(
        distances, np.linalg.norm(profiles - centroids[clusters], axis=1)
    )
    assert np.allclose(
        distances, np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )


def test_identical_profiles_share_cluster_even_with_fewer_than_k_clusters(
    spark, folder
):
    rows = [
        row
        for n in range(2, 9)
        for row in make_full_day_ticks(f"2024-01-0{n}", range(12) if n < 4 else ())
    ]
    clustered_df = day_profiles.cluster_days(
        day_profiles.build_hourly_profiles(ticks(spark, rows)), VersionedOutput(folder)
    )
    cluster_sizes = Counter(
        cluster for (cluster,) in collect_rows(clustered_df, "cluster")
    )
    assert set(cluster_sizes) == {0, 1} and sorted(cluster_sizes.values()) == [2, 5]
    assert (
        dict(
            collect_rows(
                spark.read.parquet(VersionedOutput(folder).current().path),
                "cluster",
                "days",
            )
        )
        == cluster_sizes
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(2)
    probabilities = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3)
    model = regimes.RegimeModel(
        *probabilities, rng.normal(size=(3, 3)), rng.uniform(0.5, 2, (3, 3))
    )
    sequences = [rng.normal(size=(length, 3)) for length in (4, 1, 2)]
    posteriors, counts, log_likelihood = model.expectations(
        pa.array([observations.tolist() for observations in sequences])
    )

    expected_posteriors = []
    expected_transitions = np.zeros((3, 3))
    expected_log_likelihood = 0
    for observations in sequences:
        squared_deviations = (observations[:, None] - model.mean) ** 2
        emission_densities = np.exp(
            -squared_deviations / (2 * model.variance)
        ) / np.sqrt(math.tau * model.variance)
        minutes = np.arange(len(observations))
        state_weights = np.zeros((len(observations), 3))
        transition_weights = np.zeros((3, 3))
        for path in map(
            np.array, itertools.product(range(3), repeat=len(observations))
        ):
            weight = (
                model.start[path[0]]
                * model.transition[path[:-1], path[1:]].prod()
                * emission_densities[minutes, path].prod()
            )
            state_weights[minutes, path] += weight
            np.add.at(transition_weights, (path[:-1], path[1:]), weight)
        sequence_likelihood = state_weights[0].sum()
        expected_posteriors.extend(state_weights / sequence_likelihood)
        expected_transitions += transition_weights / sequence_likelihood
        expected_log_likelihood += math.log(sequence_likelihood)
    assert np.allclose(
        posteriors, expected_posteriors
    ) and log_likelihood == pytest.approx(expected_log_likelihood)
    assert np.allclose(counts.reshape(3, -1)[:, 2:5], expected_transitions)


def test_recovers_synthetic_regimes(spark, folder):
    rng = np.random.default_rng(4)
    price = 1.2
    rows = []
    true_regimes = {}
    regime_params = {"calm": (1, 0.1, 1), "active": (12, 0.3, 1), "stressed": (8, 3, 8)}
    for minute in range(1_800):
        regime = ("calm", "active", "calm", "active", "stressed")[minute // 40 % 5]
        rate, step_pips, spread_pips = regime_params[regime]
        minute_start = at("2024-01-02 10:00:00") + dt.timedelta(minutes=minute)
        true_regimes[minute_start] = regime
        for second in range(1 + rng.poisson(rate)):
            price += rng.normal() * step_pips / 1e4
            time = minute_start + dt.timedelta(seconds=second)
            ask = price + spread_pips * rng.uniform(0.8, 1.2) / 1e4
            rows.append((SYMBOL, time.date(), time, price, ask, 1.0, 1.0))
    predicted_regimes = dict(
        collect_rows(
            regimes.train_regimes(ticks(spark, rows), VersionedOutput(folder)),
            "minute_start",
            "regime",
        )
    )
    assert predicted_regimes.keys() == true_regimes.keys()
    assert (
        np.mean(
            [
                predicted_regimes[minute] == regime
                for minute, regime in true_regimes.items()
            ]
        )
        > 0.95
    )


def test_regimes_match_definitions_on_sample_data(spark, sample_dir):
    minutes_pdf = (
        models.market_regimes(spark, sample_dir)
        .selectExpr("*", "abs(return_pips) AS move")
        .toArrow()
        .to_pandas()
    )
    medians_pdf = minutes_pdf.groupby("regime")[["move", "ticks"]].median()
    assert (
        medians_pdf.move["calm"]
        < medians_pdf.move["active"]
        < medians_pdf.move["stressed"] / 2
    )
    assert medians_pdf.ticks["calm"] < medians_pdf.ticks["active"] / 2
    is_stressed = minutes_pdf.regime == "stressed"
    assert is_stressed.mean() < 0.2
    assert (
        is_stressed[minutes_pdf.move > 5].mean() > 0.95
        and is_stressed[minutes_pdf.spread_pips > 8].mean() > 0.95
    )


def test_extreme_observation_is_classified_as_stressed_with_finite_statistics():
    posteriors, counts, log_likelihood = regimes.RegimeModel.initial().expectations(
        pa.array([[[0, 0], [500.0, 0], [0, 0]]])
    )
    assert (
        posteriors[1].tolist() == pytest.approx([0, 0, 1])
        and np.isfinite([*counts, log_likelihood]).all()
    )


def test_models_raise_on_non_convergence(spark, odd_dir, monkeypatch):
    with pytest.raises(ConvergenceError):
        regimes.fit_regimes(
            regimes.build_day_sequences(
                regimes.build_minute_observations(
                    inputs.read_valid_ticks(spark, odd_dir)
                )
            ),
            1,
        )
    monkeypatch.setattr(day_profiles, "_MAX_ITERATIONS", 0)
    with pytest.raises(ConvergenceError):
        models.day_profile_clusters(spark, odd_dir)


def test_every_minute_is_assigned_a_regime(spark, odd_dir):
    labelled_df = models.market_regimes(spark, odd_dir).where(
        "probability BETWEEN 0.33 AND 1.000001"
    )
    minutes_sql = f"""
    WITH {VALID_TICKS_CTE}
    SELECT symbol, date_trunc('minute', timestamp_utc) AS minute_start, count(*) AS ticks FROM valid GROUP BY ALL
    """
    assert_tables_equal(
        labelled_df.dropna().select("symbol", "minute_start", "ticks"),
        run_sql(odd_dir, minutes_sql),
    )


def test_injected_anomalies_rank_above_intraday_seasonality(spark):
    rng, rows = np.random.default_rng(6), []
    injected_anomalies = {
        (3, 9): {"count": 1},
        (4, 2): {"spread": 0.004},
        (8, 2): {"size": 60},
    }
    excluded_anomalies = {
        (9, 9): {"spread": 0.006},
        (6, 9): {"count": 1},
        (15, 9): {"count": 1},
    }
    for date, hour in itertools.product(range(2, 17), (2, 9, 21)):
        baseline_params = {
            "count": 40 if hour == 9 else 4,
            "spread": 0.004 if hour == 21 else 0.0001,
            "size": 1,
        }
        params = baseline_params | (injected_anomalies | excluded_anomalies).get(
            (date, hour), {}
        )
        for minute in range(params["count"]):
            bid = 1.1 + rng.uniform() / 1e4
            volume = params["size"] * rng.uniform(0.9, 1.1)
            time = f"2024-01-{date:02d} {hour:02d}:{minute:02d}:00"
            rows.append(make_tick(time, bid, bid + params["spread"], (volume, volume)))
    holidays_df = create_df(spark, [(day("2024-01-15"), "Closed")], "holiday_dates")
    scored_df = unusual_hours.score_hours(
        unusual_hours.aggregate_clean_trading_hours(ticks(spark, rows), holidays_df)
    )
    ranked = sorted(collect_rows(scored_df, "rank", "hour_start", "reason", "score"))

    top_anomalies = {(time.day, time.hour): reason for _, time, reason, _ in ranked[:3]}
    assert top_anomalies == {
        (3, 9): "low_ticks",
        (4, 2): "high_spread_pips",
        (8, 2): "high_mean_volume",
    }
    assert ranked[3][3] < ranked[2][3] / 5 and len(ranked) == 10 * 3 - 1


def test_anomaly_scores_are_finite_on_edge_case_ticks(spark, odd_dir):
    scores = collect_rows(models.feed_anomaly_scores(spark, odd_dir), "score")
    assert scores and all(0 <= score < math.inf for (score,) in scores)
