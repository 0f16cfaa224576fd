"""Spark session settings and the shared work folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# splitting (one person or identifier may hold a large share of all rows),
# and a RocksDB state store for streaming deduplication.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    # Small inputs still spread CPU-heavy projections (hashing, JSON) over
    # the cores; large inputs are sized by the advisory size above.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A request body may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "vigil",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_base(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder is read from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a private temporary folder, since a
    machine-local folder is invisible to the executors of a cluster.
    """
    base = _checkpoint_base(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
            )
        base = tempfile.mkdtemp(prefix="vigil-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/vigil/{name}-{uuid.uuid4().hex[:12]}"
