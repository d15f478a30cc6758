import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_export
from tests.support import EXPORT_SETTINGS, write_export, settings
from zonelake import Database, Lake

# Retry failed tasks to match cluster behaviour.
TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master(f"local[*,{TASK_ATTEMPTS}]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the sample export directory, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture(scope="session")
def exports(data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_edge_case_export(tmp_path_factory.mktemp("awkward")),
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=EXPORT_SETTINGS)
def source_dir(request, spark, exports):
    """Yield each export's directory with its Spark configuration applied."""
    with settings(spark, EXPORT_SETTINGS[request.param]):
        yield exports[request.param]
