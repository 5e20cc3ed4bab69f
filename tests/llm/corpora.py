"""Helpers for building small test corpora. All words, ids and sources are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "Dä", "œ")


def random_words(
    count: int, seed: object, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    rng, syllables = random.Random(str(seed)), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count: int, seed: object, syllables: Iterable[str] = SYLLABLES) -> str:
    return " ".join(random_words(count, seed, syllables))


def replace_random_words(text: str, count: int, seed: object) -> str:
    """Replace `count` randomly chosen words in `text` with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, blank, repetitive and very long texts, unusual characters, and exact, near and partial duplicates."""
    base_text = random_text(150, "story")
    long_text = random_text(40_000, "long")
    return [
        *(
            None,
            "",
            " ",
            " \t\r\n\x0b\x0c",
            "",
            None,
            "a",
            "A",
            "a b",
            "a  B",
            "a b c",
            "123 456",
            "?!",
        ),
        *(
            "\x00" * 450,
            "a b c\x1fd\x85e",
            "É é İ ß 語 😀" * 40,
            "a" * 5000,
            "ab " * 700,
            "it's  we'll\n\n x",
        ),
        *(
            base_text,
            base_text,
            base_text.replace(" ", " \n"),
            f" {base_text}",
            base_text.upper(),
        ),
        *(
            replace_random_words(base_text, 2, 1),
            replace_random_words(base_text, 30, 2),
        ),
        *(
            long_text,
            replace_random_words(long_text, 25, 3),
            f"{random_text(50, 4)} {base_text[:400]} {random_text(50, 5)}",
            "Under the MIT\n-- License.",
        ),
    ]


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from (doc_id, text) tuples, optionally extended with lang and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(documents_table(rows)).coalesce(3)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_texts(data_dir: str) -> dict[int, str]:
    """Return texts keyed by document id, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }


def write_edge_case_corpus(output_dir: Path) -> None:
    """Write edge-case texts, clean and low-quality documents in two languages, and edge-case labels and embeddings."""
    rows = [
        (7 * n - 20, text, None, (None, "web", "Web", "é")[n % 4])
        for n, text in enumerate(edge_case_texts())
    ]
    labels = [(-20, None), (-13, 7), (10**15, 1)]
    for doc_id in range(1000, 1240):
        lang, syllables = (("en", SYLLABLES), ("xx", ("qo", "wy", "ph", "gj", "cc")))[
            doc_id % 2
        ]
        is_low_quality = doc_id % 5 == 0
        text = ("!! " if is_low_quality else " ").join(
            random_words(60, doc_id, syllables)
        )
        rows.append(
            (
                doc_id,
                text.upper() if is_low_quality else text,
                lang,
                "web" if doc_id % 3 else "books",
            )
        )
        labels.append((doc_id, int(not is_low_quality)))
    pq.write_table(documents_table(rows), output_dir / "documents.parquet")
    ids, quality = zip(*labels)
    pq.write_table(
        pa.table({"doc_id": ids, "quality": pa.array(quality, pa.int32())}),
        output_dir / "labels.parquet",
    )

    rng = random.Random(0)
    vectors = [[rng.gauss(0, 1 + n % 3) for _ in range(8)] for n in range(300)]
    vectors[100:200] = [vectors[100]] * 100
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0] * 7 + [None],
        [float("nan")] * 8,
        [1.0] * 7 + [float("-inf")],
    ]
    vectors[18:24] = vectors[35:41] = invalid_vectors
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, output_dir / "embeddings.parquet")
