"""Tests for source mixing with pivotal sampling: target totals, unbiased inclusion and reproducibility."""

from collections import Counter
from statistics import mean

import pytest

from tests.llm.corpora import create_documents_df
from tickledger.errors import ConfigurationError
from tickledger.llm.mixing import mix_sources, plan_mixture

SIZES = (1, 4, 25)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and source weights, with one source large enough to need a three-level tree."""
    sources = ["hot"] * 9000 + ["small"] * 300 + [None] * 300 + ["unweighted"] * 30
    docs = create_documents_df(
        spark,
        [(n, "w " * SIZES[n % 3], "en", source) for n, source in enumerate(sources)],
    )
    return docs, spark.createDataFrame(
        [("hot", 10.0), ("small", 10.0), (None, 1.0)], "source string, weight double"
    )


@pytest.fixture(scope="module")
def plan(corpus):
    return plan_mixture(*corpus, budget=0.5, max_copies=3).collect()


def test_redistributes_budget_from_capped_sources_and_meets_targets(plan):
    remaining_budget = 0.5 * 96_300 - 9000
    targets = {
        "small": 9000,
        "hot": remaining_budget * 10 / 11,
        None: remaining_budget / 11,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(
                sum(row.size * row.copies for row in plan if row.source == source)
                - target
            )
            <= max(SIZES) / 2
        )


@pytest.mark.parametrize("size", SIZES)
def test_inclusion_probability_is_independent_of_document_size(plan, size):
    rows = [row for row in plan if (row.source, row.size) == ("hot", size)]
    assert {row.copies for row in rows} == {0, 1}
    assert mean(row.copies for row in rows) == pytest.approx(
        rows[0].target / rows[0].source_size, abs=0.03
    )


def test_mixture_depends_on_seed_but_not_partitioning(corpus, plan):
    docs, weights_df = corpus

    def count_copies(seed: int) -> Counter:
        mixed_df = mix_sources(
            docs.repartition(5), weights_df, budget=0.5, max_copies=3, seed=seed
        )
        return Counter(row.doc_id for row in mixed_df.collect())

    assert (
        count_copies(0)
        == Counter({row.doc_id: row.copies for row in plan})
        != count_copies(1)
    )


def test_rejects_fractional_max_copies(corpus):
    with pytest.raises(ConfigurationError):
        plan_mixture(*corpus, max_copies=1.5)
