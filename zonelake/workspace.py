"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_SMALL_INPUT_BYTES_PER_CORE = 128 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and gets a temporary folder; a cluster may not.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="zonelake-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/zonelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, *, gather: bool = True) -> DataFrame:
    """Eagerly checkpoint ``df``. Intended for aggregates reused by several downstream steps."""
    get_shared_folder(df.sparkSession)
    return (_coalesce_if_small(df) if gather else df).checkpoint()


def save(
    df: DataFrame, read_as: StructType | None = None, *, gather: bool = True
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, using the ``read_as`` schema if given.

    Prefer this to :func:`checkpoint` for large results and loops. Parquet is compressed and
    columnar, and downstream plans see the actual size instead of an estimate inflated by each join.
    """
    path = make_unique_path(df.sparkSession, "step")
    (_coalesce_if_small(df) if gather else df).write.parquet(path)
    return df.sparkSession.read.schema(read_as or df.schema).parquet(path)


def materialize_with_metric(
    materialize: Callable[..., DataFrame], df: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Run :func:`save` or :func:`checkpoint` on ``df`` and compute ``metric`` in the same pass."""
    obs = Observation()
    saved_df = materialize(
        _coalesce_if_small(df).observe(obs, metric.alias("value")), gather=False
    )
    return saved_df, obs.get["value"]


def _coalesce_if_small(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input is small, to avoid many small files.

    Adaptive query execution does this automatically, but is not enabled in every session.
    """
    spark = df.sparkSession
    if all(spark.conf.get(name).lower() == "true" for name in _COALESCE_SETTINGS):
        return df
    n_cores = spark.sparkContext.defaultParallelism
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    n_bytes = sum(
        s.relation().sizeInBytes() for s in scans if s.nodeName() == "LogicalRelation"
    )
    is_small = n_bytes <= n_cores * _SMALL_INPUT_BYTES_PER_CORE
    is_overpartitioned = int(spark.conf.get("spark.sql.shuffle.partitions")) > n_cores
    return df.repartition(n_cores) if is_small and is_overpartitioned else df
