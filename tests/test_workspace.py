from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import settings
from zonelake.concurrency import run_concurrently
from zonelake.functions import row_count
from zonelake.workspace import (
    checkpoint,
    materialize_with_metric,
    save,
    get_shared_folder,
)


def make_stub_session(master, configured_dir=None):
    """Build a stub SparkSession whose context has no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda *_: configured_dir)
    )


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))


def test_local_mode_creates_and_reuses_temp_folder():
    session = make_stub_session("local[2]")
    assert Path(get_shared_folder(session)).is_dir()
    assert get_shared_folder(session) == get_shared_folder(session)


@pytest.mark.parametrize("keep", [checkpoint, save])
def test_intermediate_results_are_written_to_shared_folder(spark, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    materialized_df, n_rows = materialize_with_metric(keep, spark.range(7), row_count())
    assert materialized_df.count() == n_rows == 7
    assert set(checkpoint_dir.rglob("part-*")) > files_before


def test_run_concurrently_finishes_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize("n_rows", [0, 5000])
def test_small_result_is_not_saved_as_one_file_per_shuffle_partition(spark, n_rows):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "300",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        saved_df, observed_count = materialize_with_metric(
            save, save(spark.range(n_rows)).distinct(), row_count()
        )
    assert saved_df.count() == observed_count == n_rows
    assert len(saved_df.inputFiles()) <= spark.sparkContext.defaultParallelism
