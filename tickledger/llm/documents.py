"""Document keys for joining results computed on narrow tables back to their source rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

DOCUMENT_TYPE = "struct<doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Build the `document` join key from the id and a text hash. As a struct, it matches even if the id is null.

    The hash has 64 bits because it alone distinguishes texts with a duplicate or null id.
    """
    # Match the stored key's exact type so joins need no cast, which would prevent reuse of existing partitioning.
    return (
        struct("doc_id", xxhash64(coalesce("text", lit(""))))
        .cast(DOCUMENT_TYPE)
        .alias("document")
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join `results`, which must have at most one row per `document`, onto `docs`."""
    result_columns = results.drop("document").columns
    key_col = unique_column_name(docs, "document")
    keyed_docs = docs.withColumn(key_col, document_key() if key is None else key).drop(
        *result_columns
    )
    return keyed_docs.join(
        results.withColumnRenamed("document", key_col), key_col, "left"
    ).drop(key_col)


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one arbitrary matching row of `docs` per `document` in `selected_keys`, whose keys must be unique."""
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "copy")
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(lit(0)))
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
    )
    return deduplicated.join(
        selected_keys.select(col("document").alias(key_col)), key_col
    ).drop(key_col, rank_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in [0, 1), so that task retries and reruns are deterministic."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)
