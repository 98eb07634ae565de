import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    INPUT_TABLES,
    append_parquet_file,
    read_input_table,
    get_sample_dir,
    settings,
)
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("scratch")
    # Limit JIT compilation: thousands of tiny Spark jobs run faster without full optimization.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jit_options)
    session = build_session(
        **{
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch_dir))
    return session


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a fresh directory path for a test's input feeds and tables."""
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(input_dir, seed=1)
    return input_dir


@pytest.fixture(scope="session")
def empty_dir(odd_dir, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLES:
        append_parquet_file(
            input_dir, table, read_input_table(odd_dir, table).slice(0, 0)
        )
    return input_dir


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    """Run a test on both the small-input and the large-input code paths."""
    with settings(spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(params=["sample", "odd_as_if_large"])
def tables_dir(request, spark, odd_dir):
    """Yield the sample directory with default config, or the edge-case one with large-data config."""
    if request.param == "sample":
        yield get_sample_dir("sf0.01")
    else:
        with settings(spark, LARGE_DATA_CONF):
            yield odd_dir
