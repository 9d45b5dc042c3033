"""Hot key detection and salted joins for handling data skew.

Sampling only affects how rows are partitioned. Results do not depend on which keys it detects.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import all_not_null, to_columns, join_with_commas
from starloom.session import tuned

HOT_KEY_ROWS = "spark.starloom.hotKeyRows"
BYTES_PER_TASK = "spark.starloom.bytesPerTask"
DEFAULTS = {HOT_KEY_ROWS: 100_000, BYTES_PER_TASK: 8 << 20}

SAMPLED_ROWS_PER_HOT_KEY = 100
# A key outside the top 1,000 accounts for under 0.1% of the rows and is not salted.
MAX_HOT_KEYS = 1_000
MIN_SALTS = 64

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STORED_BYTES_PER_PARTITION = 8 << 20
MAX_PARTITIONS = 20_000
# These limits are in compressed bytes. Rows take 10-20x as much space in a sort or hash table.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 << 20,
}
# The sizeInBytes that Spark reports for a source of unknown size.
UNKNOWN_SIZE = 2**63 - 1

HotKeys = Mapping[tuple[str, ...], str | None]
"""Maps each set of key columns to a SQL predicate matching its hot keys, or None if it has none."""


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a DataFrame's task count from the size of its sources, without running a job."""
    total_bytes = sum(_source_sizes(rows))
    return max(
        1, math.ceil(total_bytes / _get_int_conf(rows.sparkSession, BYTES_PER_TASK))
    )


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with the size of `tables` so that tasks do not spill.

    Session settings that already specify more or smaller partitions take precedence.
    """
    spark = tables[0].sparkSession
    total_bytes = sum(
        size for df in tables for size in _source_sizes(df) if size < UNKNOWN_SIZE
    )
    num_partitions = min(
        math.ceil(total_bytes / STORED_BYTES_PER_PARTITION), MAX_PARTITIONS
    )
    settings = {}
    if num_partitions > 1:
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        settings[SHUFFLE_PARTITIONS] = max(
            num_partitions, get_shuffle_partitions(spark)
        )
        for name, max_bytes in TASK_BYTES.items():
            settings[name] = min(max_bytes, parse_bytes(spark.conf.get(name)))
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(tuned(spark, name, value))
        yield


def find_hot_keys(
    rows: DataFrame, *key_sets: Sequence[str], filled: Sequence[str] = ()
) -> HotKeys:
    """Detect the hot keys of any number of key sets in a single sampling pass.

    Null is treated as a key value, except in the additional key set `filled`. Inputs small enough
    for one task are not sampled.
    """
    key_sets = (*key_sets, filled) if filled else key_sets
    if estimate_task_count(rows) == 1:
        return dict.fromkeys(map(tuple, key_sets))
    dtypes = dict(rows.dtypes)
    hash_exprs = [
        f"xxhash64({join_with_commas(f'CAST({k} AS {dtypes[k]})' for k in keys)})"
        for keys in key_sets
    ]
    threshold = _get_int_conf(rows.sparkSession, HOT_KEY_ROWS)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = rows.select(*sorted(set(chain(*key_sets)))).sample(fraction, seed=1)
    hashes_sql = join_with_commas(
        [*hash_exprs[:-1], f"IF({all_not_null(filled)}, {hash_exprs[-1]}, NULL)"]
    )
    sampled_keys = sample.selectExpr(f"posexplode(array({hashes_sql}))").dropna()
    key_counts = sampled_keys.groupBy("pos", "col").count()
    frequent_keys = key_counts.filter(f"count >= {threshold * fraction}").orderBy(
        "count", ascending=False
    )
    top_keys = frequent_keys.take(MAX_HOT_KEYS * len(key_sets))
    conditions = {}
    for index, keys in enumerate(key_sets):
        hot_hashes = join_with_commas(
            str(row.col) for row in top_keys if row.pos == index
        )
        conditions[tuple(keys)] = (
            f"{hash_exprs[index]} IN ({hot_hashes})" if hot_hashes else None
        )
    return conditions


def hot_key_condition(rows: DataFrame | HotKeys, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching rows with a hot key, or None if there are no hot keys."""
    return (find_hot_keys(rows, keys) if isinstance(rows, DataFrame) else rows)[
        tuple(keys)
    ]


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of `rows` to spread them across tasks.

    Rows with a hot key are salted by partition ID, and only their matches in `other` are
    replicated, once per salt. `probe` is either a cheaper DataFrame with the same hot keys as
    `rows`, such as its source scan, or the result of `find_hot_keys` on that DataFrame.

    Inner and left joins return exactly the same rows as an unsalted join. A full join may also
    return replicated rows of `other` as unmatched, so the caller must be able to ignore them.
    """
    is_hot = hot_key_condition(rows if probe is None else probe, keys)
    if is_hot is None:
        return rows.join(other, list(keys), how)
    num_salts = max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession))
    salted = rows.selectExpr(
        "*", f"IF({is_hot}, pmod(spark_partition_id(), {num_salts}), 0) AS _salt"
    )
    replicated = other.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner equi-join two DataFrames, salting high fan-out keys to spread them across tasks.

    A few hundred rows on each side can make a key hot, so pairs are counted rather than sampled.
    For each hot key, the larger side is salted by row hash and the smaller side is replicated
    once per salt.
    """
    spark = left.sparkSession
    key_hash = f"xxhash64({join_with_commas(keys)})"
    tagged_keys = left.selectExpr(f"{key_hash} AS key", "true AS is_left").union(
        right.selectExpr(key_hash, "false")
    )
    key_counts = tagged_keys.groupBy("key").agg(
        *to_columns("count_if(is_left) AS n", "count_if(NOT is_left) AS m")
    )
    pair_counts = key_counts.selectExpr(
        "key", "n >= m AS left_is_larger", "double(n) * m AS pairs"
    )
    frequent_keys = pair_counts.filter(f"pairs >= {_get_int_conf(spark, HOT_KEY_ROWS)}")
    top_keys = frequent_keys.orderBy("pairs", ascending=False).take(MAX_HOT_KEYS)
    if not top_keys:
        return left.join(right, list(keys))
    num_salts = max(MIN_SALTS, get_shuffle_partitions(spark))

    def add_salt(rows: DataFrame, is_left: bool) -> DataFrame:
        salted_keys, replicated_keys = (
            join_with_commas(
                [
                    "NULL",
                    *(str(row.key) for row in top_keys if row.left_is_larger == side),
                ]
            )
            for side in (is_left, not is_left)
        )
        row_salt = f"IF({key_hash} IN ({salted_keys}), pmod(hash({join_with_commas(rows.columns)}), {num_salts}), 0)"
        salt_expr = f"explode(IF({key_hash} IN ({replicated_keys}), sequence(0, {num_salts - 1}), array({row_salt})))"
        # Repartition explicitly: AQE would coalesce by input size, but the output is far larger.
        return rows.selectExpr("*", f"{salt_expr} AS _salt").repartition(
            num_salts, *keys, "_salt"
        )

    return (
        add_salt(left, True)
        .join(add_salt(right, False), [*keys, "_salt"])
        .drop("_salt")
    )


def _source_sizes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(DEFAULTS[name])))
