"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998), in pure Spark SQL.

A source's target determines the sampling rate of its documents, for example 1.4. Each document gets the integer part
as copies, and the fractional part times its word count as its mass. Each pivotal step randomly redistributes mass
between two documents, preserving the total and each document's expected mass, so that one is rounded up or down and
the other carries the residual to the next step. Blocks of documents are processed in parallel and their residuals are
merged by tree aggregation, so no task has to hold an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickledger.errors import ConfigurationError
from tickledger.llm.documents import (
    document_key,
    uniform,
    unique_column_name,
    join_document_results,
)
from tickledger.llm.staging import staging, materialize_table
from tickledger.operators.keyed import lookup, union_all
from tickledger.operators.slices import slice_rows

_FAN_IN = 64


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add the word counts `size`, `source_size` and `target`, and `copies`, the number of times the row is sampled.

    The total of `budget` times the corpus word count is allocated to sources by `weights` (`source`, `weight`). Each
    target is capped at `max_copies` times the source size, and the excess is redistributed by weight. Each source's
    sampled word count differs from its target by at most half its longest document. The result depends only on the
    input rows and the seed.

    Null is treated as a separate source. Sources without a positive weight and texts without words get zero copies.
    Duplicate rows (same id, text and source) are all counted, and are rounded together as one long document.
    """
    return join_document_results(
        docs,
        _build_sampling_plan(docs, weights, budget, max_copies, seed),
        _sampling_unit_key(),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated the number of times assigned by `plan_mixture`."""
    copies_col = unique_column_name(docs, "copies")
    plan = _build_sampling_plan(docs, weights, budget, max_copies, seed).select(
        "document", col("copies").alias(copies_col)
    )
    planned = join_document_results(docs, plan, _sampling_unit_key())
    return planned.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(copies_col)


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to the sources in code point order, nulls last."""
    distinct_sources = materialize_table(docs.select("source").distinct())
    sources = distinct_sources.select(
        "source", isnull("source").alias("unnamed"), lit(0).alias("corpus")
    )
    ranked = slice_rows(sources, ["corpus"], ["unnamed", "source"]).with_position()
    return ranked.select(
        "source",
        lit(list(map(float, cycle)))[(col("position") - 1) % len(cycle)].alias(
            "weight"
        ),
    )


def _sampling_unit_key() -> Column:
    return document_key().withField("source", col("source")).alias("document")


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("pool")


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int
) -> DataFrame:
    if not budget >= 0 or max_copies < 1 or max_copies % 1:
        raise ConfigurationError(
            "The budget cannot be negative, and max_copies must be a positive whole number"
        )
    word_count = regexp_count(
        coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    with staging(docs.sparkSession) as stage:
        by_document = docs.select(
            _sampling_unit_key(), word_count.alias("size")
        ).groupBy("document")
        units = stage(
            by_document.agg(F.max("size").alias("size"), F.sum("size").alias("words"))
        )
        units = units.select("*", _null_safe_source_key("document.source"))
        source_totals = units.groupBy("pool").agg(
            F.sum("words").alias("source_size"), count("*").alias("units")
        )
        valid_weights = weights.filter(col("weight").between(0, 1e300))
        source_weights = valid_weights.groupBy(_null_safe_source_key("source")).agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        sources = stage(
            source_totals.join(source_weights, "pool", "left").fillna({"weight": 0.0})
        )

        word_count, max_units = sources.agg(
            F.sum("source_size"), F.max("units")
        ).first()
        targets = sources.withColumn(
            "target", _capped_target(sources, budget * (word_count or 0), max_copies)
        )
        with_targets = lookup(units, targets, ["pool"], spread_by="document")
        rate = when(col("words") > 0, col("target") / col("source_size")).otherwise(0.0)
        rounded_up = _pivotal_sample(
            with_targets.withColumn("mass", rate % 1 * col("words")),
            max_units or 0,
            seed,
        )

        copies = (floor(rate) + zeroifnull("extra")).cast("int").alias("copies")
        plan = with_targets.join(
            rounded_up.withColumn("extra", lit(1)), "document", "left"
        )
        return materialize_table(
            plan.select("document", "size", "source_size", "target", copies)
        )


def _capped_target(sources: DataFrame, word_budget: float, max_copies: int) -> Column:
    """Compute each source's share of `word_budget` by repeatedly capping sources and redistributing the excess."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    share, prev_capped_count = lit(0.0), -1
    while True:
        is_capped = cap <= share
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        capped_count, capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return least(cap, share)
        share = (word_budget - (capped_words or 0.0)) * weight / uncapped_weight
        prev_capped_count = capped_count


def _pivotal_sample(units: DataFrame, max_units: int, seed: int) -> DataFrame:
    """Return the documents whose `mass` is rounded up to `words`. Each source's final residual rounds to nearest."""
    node = pmod(xxhash64(lit(seed), "document"), ceil(col("units") / _FAN_IN))
    candidate = struct("document", col("words").cast("double").alias("words"), "mass")
    residuals = units.filter("mass > 0").select(
        "pool", node.alias("node"), candidate.alias("holder")
    )

    selected_dfs = []
    while not selected_dfs or _FAN_IN ** len(selected_dfs) < max_units:
        blocks = residuals.groupBy("pool", "node").agg(
            sort_array(collect_list("holder")).alias("contenders")
        )
        result = _run_pivotal_steps(
            col("contenders"), lit(seed), lit(len(selected_dfs))
        )
        selected_dfs.append(blocks.select(explode(result["full"]).alias("document")))
        residuals = blocks.select(
            "pool",
            expr(f"node div {_FAN_IN} AS node"),
            result["holder"].alias("holder"),
        )
    return union_all(
        [
            *selected_dfs,
            residuals.filter("2 * holder.mass >= holder.words").select(
                "holder.document"
            ),
        ]
    )


def _run_pivotal_steps(candidates: Column, *seeds: Column) -> Column:
    """Apply pivotal steps over `candidates`, returning the residual (`holder`) and rounded-up documents (`full`)."""

    def apply_step(state: Column, candidate: Column) -> Column:
        residual = state["holder"]
        total_mass = residual["mass"] + candidate["mass"]
        lower = greatest(total_mass - candidate["words"], lit(0.0))
        upper = least(total_mass, residual["words"])

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            remainder = donor.withField("mass", total_mass - recipient["words"])
            rounded_up = struct(
                remainder.alias("holder"),
                array_append(state["full"], recipient["document"]).alias("full"),
            )
            return when(total_mass >= recipient["words"], rounded_up).otherwise(
                state.withField("holder", recipient.withField("mass", total_mass))
            )

        residual_gains_mass = (
            uniform(*seeds, candidate["document"]) * (upper - lower)
            < residual["mass"] - lower
        )
        return when(residual_gains_mass, transfer_mass(residual, candidate)).otherwise(
            transfer_mass(candidate, residual)
        )

    initial_state = struct(
        candidates[0].alias("holder"),
        F.slice(candidates["document"], 1, 0).alias("full"),
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, apply_step
    )
