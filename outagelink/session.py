"""Session settings and the shared folder used for lineage cuts and written tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

from .schemas import DEFAULT_RUN_TS

# Settings the plans rely on: adaptive execution re-plans joins from measured
# sizes and splits skewed join partitions; stream state (one row per key) lives
# in RocksDB rather than on the heap; the session zone is pinned so that nothing
# depends on the machine's zone (all timestamps are wall-clock, NTZ).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    # Spark deletes a checkpoint once no table refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "outagelink", **conf: str) -> SparkSession:
    """A session with the recommended settings (used by the command line tool)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this application.

    The folder the cluster names in ``spark.checkpoint.dir`` is used when set.
    Only a local session without one gets a fresh folder of its own; on a
    cluster a shared folder is required, since executors must read it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="outagelink-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def run_timestamp(spark: SparkSession, run_ts: dt.datetime | None = None) -> dt.datetime:
    """The run's clock: the argument, else ``outagelink.run_ts``, else the default as-of time."""
    if run_ts is not None:
        return run_ts
    configured = spark.conf.get("outagelink.run_ts", None)
    if configured:
        return dt.datetime.fromisoformat(configured)
    return DEFAULT_RUN_TS


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Only the fetch job runs Python on the executors.  A deployment normally
    passes the package with ``--py-files``; when the workers cannot import it,
    the driver zips the installed package once per application and serves it
    with ``addPyFile``."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    archive = os.path.join(tempfile.mkdtemp(prefix="outagelink-pkg-"), "outagelink.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
