"""Test how operators handle task failures, corrupt input and temporary file cleanup."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, spark_partition_id

from starloom.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from starloom.llm.groups import count_group_sizes, join_skewed_groups
from starloom.llm.language_id import identify_languages, train_identifier
from starloom.llm.mixing import plan_mix
from starloom.llm.near_dedup import find_near_copies
from starloom.llm.pii import detect_pii, train_tagger
from starloom.llm.queries import packing_report
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.suffix_dedup import remove_repeated_bytes
from starloom.llm.workspace import Workspace
from starloom.sources.scratch import scratch_root
from tests.llm.support import documents, generate_text
from tests.support import bag, settings

OPERATORS = {
    "exact": find_exact_copies,
    "mixing": lambda docs: plan_mix(docs, (5, 2, 1)),
    "near": find_near_copies,
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "packing": packing_report,
    "language": lambda docs: identify_languages(docs, train_identifier(docs)),
    "pii": lambda docs: detect_pii(docs, train_tagger(docs, steps=2)),
}


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory):
    """Return exact and near-duplicate documents, each with an invalid UTF-8 byte appended."""
    rows = [
        (i, generate_text(i % 20, 100) + " x" * (i % 3), "xx", f"s{i % 4}")
        for i in range(90)
    ]
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source")
    corrupt_df = docs.withColumn("text", expr("string(binary(text) || X'FF')"))
    return Workspace(str(tmp_path_factory.mktemp("damaged"))).store(corrupt_df)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_preserve_results_and_leave_no_temp_files(spark, damaged, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    expected = bag(OPERATORS[name](damaged))
    assert expected.total() == 90
    assert (
        bag(OPERATORS[name](damaged.mapInArrow(fail_first_attempt, damaged.schema)))
        == expected
    )
    assert not list(Path(scratch_root(spark)).glob("temporary-*"))


def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = join_skewed_groups(
            skewed_df, count_group_sizes(skewed_df, "key"), "key", ["id"]
        )
        partition_sizes = bag(joined_df.select(spark_partition_id()))
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 3_000


def test_dedup_join_shuffles_each_side_once(spark, damaged, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        drop_exact_duplicates(damaged).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
