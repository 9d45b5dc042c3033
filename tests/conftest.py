"""Shared fixtures. TEST_DATA_DIR points to the folder containing sf0.001, sf0.01 and sf0.1."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.model.tables import LANDING_FILES
from starloom.operators.skew import BYTES_PER_TASK, HOT_KEY_ROWS
from starloom.session import build_session
from tests.support import ALL_TABLES, settings

# The tests run thousands of tiny jobs, for which the optimizing JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
NON_NULL_COLUMNS = {"row_id", "data_date", "lookup_name"}
NON_NULL_HISTORY_COLUMNS = {"order_key", "order_detail_code", "order_number"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starloom tests",
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={scratch}",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def dirty_tables(small_tables, tmp_path_factory) -> str:
    """Copy the small tables, injecting nulls and both matching and conflicting duplicates."""
    folder = tmp_path_factory.mktemp("dirty")
    rng = random.Random(7)
    for table in ALL_TABLES:
        original = pq.read_table(Path(small_tables, table.file_name))
        rows = original.to_pylist()
        if table is not LANDING_FILES:
            non_null_cols = (
                NON_NULL_HISTORY_COLUMNS
                if "order_key" in table.schema
                else NON_NULL_COLUMNS
            )
            id_cols = table.schema.keys() & {"row_id", "order_key"}
            rows_to_duplicate = rng.sample(rows, len(rows) // 10)
            rows += [
                row | {name: row[name] + 10**6 for name in id_cols}
                for row in rows_to_duplicate
            ]
            for row in rng.sample(rows, len(rows) // 6):
                row[rng.choice([name for name in row if name not in non_null_cols])] = (
                    None
                )
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), folder / table.file_name
        )
    return str(folder)


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths for large, skewed inputs."""
    low_thresholds = {
        BYTES_PER_TASK: 100,
        HOT_KEY_ROWS: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(
        spark, low_thresholds | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
