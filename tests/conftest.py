from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from highground.plans.sales import parse_lines
from highground.runtime import CHECKPOINT_DIR_KEY, create_local_table, session_builder
from highground.sources.inputs import SCHEMAS

pytest.register_assert_rewrite("tests.compare")

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_OPTIONAL_COLUMNS = {
    "area_boundaries": ", lad23cd string, lad23nm string",
    "erosion_zones": ", frontage string, nfi2105_95 string",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("highground-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config(CHECKPOINT_DIR_KEY, str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    return lambda rows, schema: create_local_table(spark, rows, schema)


@pytest.fixture(scope="session")
def folder(frame, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes input tables to a new folder and returns its path. Pass sales as CSV lines."""

    def write_tables(**rows_by_table) -> str:
        path = tmp_path_factory.mktemp("tables")
        for name, rows in rows_by_table.items():
            if name == "price_paid":
                lines_df = frame(
                    [("f", line) for line in rows],
                    "source_file string, line_text string",
                )
                df = parse_lines(lines_df).drop("well_formed")
            else:
                df = frame(rows, SCHEMAS[name] + _OPTIONAL_COLUMNS.get(name, ""))
            df.coalesce(1).write.parquet(str(path / f"{name}.parquet"))
        return str(path)

    return write_tables


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, -1)
    yield
    spark.conf.unset(_BROADCAST_THRESHOLD_KEY)
