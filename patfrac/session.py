"""Session settings and the shared work folder.

Jobs stage intermediate tables and write their outputs under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage (HDFS, an object store, a network file system) so that staged tables
survive the loss of an executor; the library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins from
# measured sizes: a side is broadcast only when its measured size is under the
# adaptive threshold (static, estimate-based broadcasts are off), small shuffle
# partitions are coalesced and skewed ones split.  Stream state lives in
# RocksDB so that per-key version lists need not fit in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "patfrac", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (plus ``conf`` overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if it is unset."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/patfrac/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
