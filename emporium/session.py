"""Spark session settings and the shared working folder.

Anything the library writes for itself (checkpoints, staged loads, run
folders) goes below the shared folder the cluster names in
``spark.checkpoint.dir``. It never falls back to one machine's disk on a
cluster; only a local-mode session, whose executors all share the driver's
disk, gets a temporary folder when none is named.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins from runtime
# sizes (a lookup side is broadcast only when its measured size is below the
# threshold), splits skewed join partitions and coalesces small shuffle
# partitions. ANSI mode makes bad casts and overflows fail loudly.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    master: str | None = None,
    app_name: str = "emporium",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so one partition holds roughly
    128-256 MB of shuffled data at the target scale; AQE coalesces them
    down on small inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediates.

    Read from the session: ``spark.checkpoint.dir`` or the directory set with
    ``SparkContext.setCheckpointDir``. When neither is set, a session running
    in local mode (driver and executors in one process, so one machine's disk
    is shared by all of them) gets a fresh temporary folder as its checkpoint
    directory; on a cluster this fails instead of using a folder only one
    machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (HDFS, object store or shared mount)"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emporium-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared root for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/emporium/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
