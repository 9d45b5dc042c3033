"""Helpers for building document keys and joining selected keys back to their source rows."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

# Word separators, matching `bytes.split`: space, and tab through carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY = pa.struct({"id": pa.int64(), "content": pa.int64()})
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def document_key(*extra_columns: str) -> Column:
    """Build a non-null document key that sorts by `doc_id`, nulls last.

    The key includes a hash of the text and `extra_columns` to distinguish documents with duplicate
    or null ids.
    """
    key = struct(
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
        xxhash64(text_or_empty(), *extra_columns).alias("content"),
    )
    # Match the nullable fields of stored keys; a cast at join time would cause an extra shuffle.
    return key.cast(from_arrow_type(KEY))


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a helper column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def select_documents(
    docs: DataFrame, selection: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the rows of `docs` whose key is in `selection`, each repeated `copies` times.

    The join key `doc` is `document_key(*extra_columns)` and must be unique in `selection`. Rows of
    `docs` that share a key are deduplicated deterministically.
    """
    key, rank, copies = (
        unique_column_name(docs, name) for name in ("key", "rank", "copies")
    )
    tiebreakers = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key).orderBy(struct(*tiebreakers).cast("string"))
    deduplicated = (
        docs.withColumn(key, document_key(*extra_columns))
        .withColumn(rank, row_number().over(dedup_window))
        .where(col(rank) == 1)
    )
    counts = selection.select(
        col("doc").alias(key), col("copies").cast("int").alias(copies)
    )
    explode_copies = explode(array_repeat(lit(0), col(copies)))
    return (
        deduplicated.join(counts, key)
        .withColumn(rank, explode_copies)
        .drop(key, rank, copies)
    )


def collect_sample(rows: DataFrame, max_rows: int) -> pa.Table:
    """Collect a deterministic, hash-based sample of at most `max_rows` rows for model fitting."""
    uniform_hash = pmod(xxhash64(*rows.columns), lit(1 << 53)) / float(1 << 53)
    return (
        rows.where(uniform_hash * rows.count() < 2 * max_rows)
        .orderBy(uniform_hash)
        .limit(max_rows)
        .toArrow()
    )
