import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from hourlake.session import create_session
from hourlake.sources.day_table import DayTable
from hourlake.sources.lake import Lake
from hourlake.sources.workspace import ScratchDir
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST, to expose any dependence on the session zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "hourlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(request, spark):
    """Run the test with ANSI mode on and off."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.fixture
def crash_while_rewriting(monkeypatch):
    """Provide a context manager that fails a rewrite between clearing and writing partitions."""
    original_write = DayTable._write

    def truncate_and_fail(table, df, overwrite_mode):
        if overwrite_mode == "static":
            return original_write(table, df, overwrite_mode)
        for partition in table.unfinished:
            df.limit(0).write.parquet(table._folder(partition), "overwrite")
        raise OSError("storage went away")

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="storage went away"
        ):
            patch.setattr(DayTable, "_write", truncate_and_fail)
            yield

    return simulate_crash


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), site_buckets=2)


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir
