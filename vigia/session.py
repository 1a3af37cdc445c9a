"""Session defaults and the shared working folder.

Jobs that store results or keep stream state write under the folder the
cluster names in ``spark.checkpoint.dir``; on a cluster that must be shared
storage, since executors can be lost and their local disks with them. Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_local_fallback: dict[str, str] = {}

# Settings every vigia session wants unless it was given others: adaptive
# execution (runtime coalescing, broadcast of sides proven small by shuffle
# statistics, skew-join splitting), UTC session time and the RocksDB state store
# for long-lived stream state.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app: str = "vigia", driver_memory: str | None = None
) -> SparkSession:
    """Create (or return) a session with the vigia defaults.

    Only what is asked for here is set; master, shuffle partitions, memory and
    any other setting given to ``spark-submit`` otherwise stay as they are. A
    session with a local ``master`` runs every task in the driver's JVM, which
    then gets 16 GB unless told otherwise, and has no web page.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.ui.enabled", "false")
            driver_memory = driver_memory or "16g"
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored results, stream checkpoints and cut lineage.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets a
    fresh temporary folder; any other session must name one.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        base = configured.rstrip("/")
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        key = spark.sparkContext.applicationId
        if key not in _local_fallback:
            _local_fallback[key] = tempfile.mkdtemp(prefix="vigia-")
        base = _local_fallback[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base + "/rdd-checkpoints")
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/vigia-runs/{name}/{uuid.uuid4().hex}"
