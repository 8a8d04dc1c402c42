"""Spark session setup, shared scratch storage, and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import Folder

T = TypeVar("T")

# Query planning relies on runtime statistics (AQE). Settings within a group depend on each other.
PLANNER_CONFIG_GROUPS = (
    # 10 MB of Parquet can hold millions of IDs, so keep the broadcast threshold for on-disk size low.
    {
        "spark.sql.autoBroadcastJoinThreshold": "2m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "24m",
    },
    # Use a shuffled hash join, which avoids sorting, when every build-side partition fits within this threshold.
    {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"},
    # Split skewed partitions aggressively, even if that adds a shuffle after the join.
    {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"},
    {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"},
)

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # A build generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_lock = threading.Lock()
_scratch_roots: dict[tuple[str, str | None], str] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the tuned default config, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    return apply_planner_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_planner_defaults(spark: SparkSession) -> SparkSession:
    """Apply each group in ``PLANNER_CONFIG_GROUPS`` unless any of its keys is already set on the session."""
    for group in PLANNER_CONFIG_GROUPS:
        if all(spark.conf.get(key, None) is None for key in group):
            for key, value in group.items():
                spark.conf.set(key, value)
    return spark


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path accessible to all executors, without creating it.

    The path is under ``spark.checkpoint.dir``, which is optional only in local mode, and is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _scratch_lock:
        if (sc.applicationId, checkpoint_dir) not in _scratch_roots:
            parent = (
                checkpoint_dir
                or sc.getCheckpointDir()
                or _local_temporary_folder(spark)
            )
            root = f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
            Folder(spark, root).create_temporary()
            _scratch_roots[sc.applicationId, checkpoint_dir] = root
    return f"{_scratch_roots[sc.applicationId, checkpoint_dir]}/{name}-{uuid.uuid4().hex[:12]}"


def _local_temporary_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(rows: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``rows`` to the shared scratch folder as Parquet and read them back.

    This truncates the lineage and tolerates executor loss. Unlike an RDD checkpoint, it computes the
    DataFrame only once, and downstream queries get column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently and return their results in order.

    A failing job does not cancel the others; its exception is raised after all jobs have finished.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
