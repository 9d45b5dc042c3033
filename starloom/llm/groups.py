"""Salted joins between rows and per-group data, for heavily skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starloom.operators.skew import get_shuffle_partitions

ROWS_PER_SALT = 256
# Any group outside the thousand largest holds under 0.1% of the rows.
MAX_SALTED_GROUPS = 1_000


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    salt_columns: list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join on `key`, salting hot keys to spread them across tasks.

    `sizes` has one row per key, with its row count in `members`, and defaults to `groups`. It is
    read twice, so it should be materialized. Rows with a hot key are salted by a hash of
    `salt_columns`. Only the salt counts of the largest groups are broadcast.
    """
    max_salts = lit(get_shuffle_partitions(rows.sparkSession))
    hot_keys = broadcast(
        (groups if sizes is None else sizes)
        .filter(col("members") > ROWS_PER_SALT)
        .orderBy(desc("members"), key)
        .limit(MAX_SALTED_GROUPS)
        .select(
            key, least(ceil(col("members") / ROWS_PER_SALT), max_salts).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*salt_columns), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    salted = rows.join(hot_keys, key, "left").withColumn("_salt", row_salt)
    replicated = groups.join(hot_keys, key, "left").withColumn(
        "_salt", explode(all_salts)
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def count_group_sizes(rows: DataFrame, key: str) -> DataFrame:
    """Return the row count for each key as `members`."""
    return rows.groupBy(key).agg(count("*").alias("members"))
