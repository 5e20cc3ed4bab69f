"""Tests for every text operator and pipeline stage on empty input, nulls, duplicates and column name collisions."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparing import assert_tables_equal
from tests.llm.corpora import create_documents_df, replace_random_words, random_text
from tickledger.llm.byte_pairs import decode, encode
from tickledger.llm.exact_copies import mark_exact_copies
from tickledger.llm.language import identify_language, train_language_model
from tickledger.llm.licenses import scan_licenses
from tickledger.llm.mixing import assign_round_robin_weights, plan_mixture
from tickledger.llm.near_copies import mark_near_copies
from tickledger.llm.pseudonyms import pseudonymize
from tickledger.llm.quality import score_quality, train_quality_model
from tickledger.llm.queries import load_standard_vocabulary
from tickledger.llm.repeated_passages import remove_repeated_passages
from tickledger.operators.keyed import lookup

STORY = random_text(200, "story")
OTHER = random_text(200, "other")
LONG = random_text(200_000, "long")
ROWS = [
    *[(5, STORY, "en", "web")] * 2,
    (None, STORY, None, None),
    (9, replace_random_words(STORY, 1, 0), "en", "web"),
    (5, OTHER, "xx", None),
    *[(None, "only this", "en", "web")] * 2,
    (None, None, None, None),
    (2, None, "en", "web"),
    (3, "", "en", "empty"),
    (4, LONG, "en", "books"),
]
# Operator output and intermediate column names, with case variants where relevant, plus one name that needs quoting.
COLLIDING_COLUMNS = """
    document _document bytes fresh copy Copies size kept keep_id node start label weight quality_score restriction
    token_ids decoded replaced ambiguous n_shingles removed_spans count _salt a.b
""".split()
OPERATORS = {
    "near_copies": mark_near_copies,
    "exact_copies": mark_exact_copies,
    "passages": remove_repeated_passages,
    "mixture": lambda docs: plan_mixture(
        docs, assign_round_robin_weights(docs, [1]), budget=2
    ),
    "tokens": lambda docs: decode(
        encode(docs, load_standard_vocabulary()), load_standard_vocabulary()
    ),
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, docs.withColumn("quality", lit(1)))
    ),
    "licenses": scan_licenses,
    "pseudonyms": lambda docs: pseudonymize(docs, "key"),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outcome(spark, odd_dir):
    """Yield a result lookup for each operator or stage on edge-case or empty input. The small jobs run concurrently."""

    def run_step(kind: str, name: str, rows: list):
        session = spark.newSession()
        docs = create_documents_df(session, rows).withColumns(
            dict.fromkeys(COLLIDING_COLUMNS, lit("mine"))
        )
        return (
            STAGES[name](session, docs, odd_dir)
            if kind == "stage"
            else OPERATORS[name](docs)
        ).toArrow()

    steps = [
        *(("operator", name) for name in OPERATORS),
        *(("stage", name) for name in STAGES),
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (*step, bool(rows)): pool.submit(run_step, *step, rows)
            for rows in (ROWS, [])
            for step in steps
        }
        yield lambda name, kind="operator", has_rows=True: futures[
            kind, name, has_rows
        ].result()


def group_by_document(table, *columns: str) -> dict:
    by_document = {}
    for row in table.to_pylist():
        values = tuple(row[name] for name in columns)
        assert by_document.setdefault((row["doc_id"], row["text"]), values) == values
    return by_document


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(outcome, name):
    table = outcome(name)
    assert Counter(
        tuple(row.values())
        for row in table.select(["doc_id", "text", "lang", "source"]).to_pylist()
    ) == (Counter(ROWS))
    names = [column.lower() for column in table.column_names]
    assert len(names) == len(set(names)) and {
        column.lower() for column in COLLIDING_COLUMNS
    } <= set(names)
    assert all(
        set(table[column].to_pylist()) == {"mine"}
        for column in ("document", "_document", "fresh", "a.b")
    )


@pytest.mark.parametrize(
    "kind, name",
    [*(("operator", name) for name in OPERATORS), *(("stage", n) for n in STAGES)],
)
def test_empty_input_returns_no_rows_with_same_schema(outcome, kind, name):
    empty = outcome(name, kind, has_rows=False)
    full = outcome(name, kind)
    assert (empty.num_rows, empty.schema.names, empty.schema.types) == (
        0,
        full.schema.names,
        full.schema.types,
    )


def test_exact_dedup_counts_duplicates_and_prefers_non_null_ids(outcome):
    actual = group_by_document(outcome("exact_copies"), "keep_id", "group_size", "kept")
    assert (actual[5, STORY], actual[None, STORY], actual[5, OTHER]) == (
        (5, 3, True),
        (5, 3, False),
        (5, 1, True),
    )
    assert (actual[None, "only this"], actual[None, None], actual[3, ""]) == (
        (None, 2, True),
        *[(2, 3, False)] * 2,
    )


def test_near_dedup_keeps_null_and_empty_texts(outcome):
    actual = group_by_document(outcome("near_copies"), "component_id", "kept")
    assert (actual[5, STORY], actual[None, STORY], actual[ROWS[3][:2]]) == (
        (5, True),
        (5, False),
        (5, False),
    )
    assert (actual[None, "only this"], actual[2, None], actual[3, ""]) == (
        (None, True),
        (2, True),
        (3, True),
    )


def test_repeated_passages_are_kept_in_document_with_lowest_id(outcome):
    actual = group_by_document(outcome("passages"), "kept_bytes")
    assert (actual[5, STORY], actual[None, STORY], actual[2, None]) == (
        (STORY.encode(),),
        (b"",),
        (b"",),
    )
    assert actual[4, LONG] == (LONG.encode(),)


def test_mixture_counts_duplicates_and_never_samples_blank_texts(outcome):
    actual = group_by_document(outcome("mixture"), "size", "source_size", "copies")
    assert (actual[5, STORY], actual[5, OTHER], actual[2, None]) == (
        (200, 604, 2),
        (200, 400, 2),
        (0, 604, 0),
    )
    assert actual[3, ""] == (0, 0, 0)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("tokens", {"token_ids": [], "decoded": b""}),
        ("language", {"lang_pred": "und", "lang_score": 0.0, "ambiguous": True}),
        (
            "licenses",
            {
                "n_words": 0,
                "notices": [],
                "tags": [],
                "licenses": [],
                "restriction": 0.0,
            },
        ),
        ("pseudonyms", {"replaced": []}),
    ],
)
def test_null_and_empty_texts(outcome, name, expected):
    actual = group_by_document(outcome(name), *expected)
    assert (
        actual[None, None]
        == actual[2, None]
        == actual[3, ""]
        == tuple(expected.values())
    )


def test_null_and_empty_texts_have_same_quality_score(outcome):
    scores = group_by_document(outcome("quality"), "quality_score")
    assert scores[None, None] == scores[3, ""] and all(
        0.5 <= score <= 1 for (score,) in scores.values()
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality", [row[0] for row in ROWS]),
        ("exact_dedup", [5, 9, 5, None, 2, 4]),
        ("near_dedup", [5, 5, None, None, 2, 3, 4]),
        ("mix", [5, 5, None, 9, 5, None, None] * 2 + [4]),
        ("tokenize", [row[0] for row in ROWS]),
    ],
)
def test_stages_return_expected_rows_unchanged(outcome, name, ids):
    table = outcome(name, "stage")
    assert Counter(table["doc_id"].to_pylist()) == Counter(ids)
    if name != "tokenize":
        assert table.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *COLLIDING_COLUMNS,
        ]
        assert all(
            set(table[column].to_pylist()) == {"mine"} for column in COLLIDING_COLUMNS
        )


def test_texts_with_null_ids_stay_distinct_despite_hash_collision(spark):
    rows = [(None, "page 103940"), (None, "page 171509")]
    assert (
        create_documents_df(spark, rows).select(F.hash("text")).distinct().count() == 1
    )

    def collect_texts(name: str) -> list[str]:
        return sorted(
            row.text
            for row in OPERATORS[name](
                create_documents_df(spark.newSession(), rows)
            ).collect()
        )

    with ThreadPoolExecutor(2) as pool:
        assert (
            list(pool.map(collect_texts, ["exact_copies", "near_copies"]))
            == [[text for _, text in rows]] * 2
        )


def test_results_match_with_broadcast_joins_disabled(spark, outcome, monkeypatch):
    output_cols = {
        "near_copies": "component_id",
        "exact_copies": "group_size",
        "mixture": "copies",
    }
    expected_tables = [
        outcome(name).select(["doc_id", "text", column])
        for name, column in output_cols.items()
    ]

    def run_without_broadcast(name: str):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return (
            OPERATORS[name](create_documents_df(session, ROWS))
            .select("doc_id", "text", output_cols[name])
            .toArrow()
        )

    monkeypatch.setitem(lookup.__kwdefaults__, "max_broadcast_rows", -1)
    with ThreadPoolExecutor(len(output_cols)) as pool:
        for actual, expected in zip(
            pool.map(run_without_broadcast, output_cols), expected_tables
        ):
            assert_tables_equal(actual, expected)
