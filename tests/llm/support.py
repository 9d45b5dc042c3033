"""Small test corpora and assertion helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import bag, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key doc rank copies size data spans members score kept _salt a.b".split()
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def generate_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, ties, and duplicate ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_text(4, 120)),
        (4, generate_text(4, 120)),
        (5, generate_text(5, 120)),
        (5, generate_text(6, 120)),
        (None, generate_text(5, 120)),
        (None, generate_text(7, 120)),
        (None, None),
        (-8, generate_text(8, 30_000) + " " + generate_text(6, 120)),
        (2**40, "é\u00a0ü \x00 漢字 🙂 " * 90),
        (10, "a" * 70_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame null-padded to DOCUMENT_SCHEMA, with extra columns operators must ignore."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        make_df(spark, DOCUMENT_SCHEMA, padded_rows)
        .repartition(num_partitions)
        .select("*", *extra_cols)
    )


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(folder, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the columns and rows match DuckDB's result for `sql` on the corpus in `folder`."""
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert bag(result_df) == bag(expected.fetchall())


def assert_contiguous_packing(segments: list, capacity: int) -> None:
    """Assert that each sequence is packed from offset 0, with no gaps, overlaps or overflow."""
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values(), default=0) <= capacity
