"""Session helpers: a configured local session and shared scratch folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app: str = "reviewlens") -> SparkSession:
    """A session tuned for these analyses: AQE on, UTC session zone.

    The master and the number of shuffle partitions stay as ``spark-submit`` or the
    configuration files set them unless they are given here. Results never depend on
    the session zone; UTC only makes ad-hoc output readable. On a cluster, set
    ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session's configuration with one value changed for a while."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored intermediate results.

    It is ``spark.checkpoint.dir`` when set, else the context's checkpoint
    folder. When neither is set and Spark runs in local mode, a fresh folder
    under the system temporary directory becomes the context's checkpoint
    folder; on a cluster the setting is required, since executors must share
    the folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
            root = tempfile.mkdtemp(prefix="reviewlens-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/reviewlens/{purpose}-{uuid.uuid4().hex[:16]}"


def fresh_name(prefix: str) -> str:
    """A table or view name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
