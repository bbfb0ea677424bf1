"""Shared fixtures: the Spark session, input directories and job fault injection."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tillhouse.session import build_session
from tillhouse.sources import parquet
from tillhouse.sources.warehouse import Warehouse

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a deliberately non-UTC session, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return input directories by name: realistic data at three scales, edge cases and empty tables."""
    test_data_dir = Path(os.environ["TEST_DATA_DIR"])
    generated_dir = tmp_path_factory.mktemp("inputs")
    return {
        "small": str(test_data_dir / "sf0.001"),
        "medium": str(test_data_dir / "sf0.01"),
        "large": str(test_data_dir / "sf0.1"),
        "awkward": samples.write_dataset(
            generated_dir / "awkward", **samples.generate_edge_case_tables(seed=1)
        ),
        "empty": samples.write_dataset(generated_dir / "empty"),
    }


@pytest.fixture
def run_with_stop(monkeypatch):
    """Return a runner that interrupts a job right after its nth write, restarts it, then reruns it."""

    def run(job, after_write: int):
        original_write, write_results = parquet.write, []

        def write_then_interrupt(*args, **kwargs):
            write_results.append(original_write(*args, **kwargs))
            if len(write_results) >= after_write:
                raise InterruptedError
            return write_results[-1]

        with monkeypatch.context() as patch:
            patch.setattr(parquet, "write", write_then_interrupt)
            with pytest.raises((StreamingQueryException, InterruptedError)):
                job()
        assert len(write_results) >= after_write
        job()
        job()

    return run
