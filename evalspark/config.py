"""Session settings and the shared work folder of the jobs.

Jobs that write (reports, stores, streaming checkpoints) put their output under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage on a cluster; only a local session without the setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, and turn joins into broadcasts once sizes are known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Calendar days and hours are UTC whatever the machine's zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (open replies, windows, recent keys) lives in RocksDB on
    # local disk rather than on the executor heap, so large state cannot
    # exhaust executor memory; it is still checkpointed to shared storage.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # JSON objects with a repeated key keep the last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}

_local_work_roots: dict[str, str] = {}


def build_session(
    app_name: str = "evalspark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_code() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions and classes of the package are pickled by value when Spark
    ships them to executors (``mapInPandas``, ``applyInPandasWithState``),
    so a worker needs only PySpark, pandas and PyArrow.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir``. A local session without that setting
    gets a new temporary folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example on HDFS or object storage) before running jobs that write"
        )
    app_id = spark.sparkContext.applicationId
    if app_id not in _local_work_roots:
        root = tempfile.mkdtemp(prefix="evalspark-")
        spark.sparkContext.setCheckpointDir(root)
        _local_work_roots[app_id] = root
    return _local_work_roots[app_id]


def source_key(folder: str) -> str:
    """Short stable key of an input folder, so outputs of two inputs never mix."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, job: str, folder: str, *parts: str) -> str:
    """Output folder of ``job`` run over the tables in ``folder``."""
    return "/".join([work_root(spark), "evalspark", job, source_key(folder), *parts])
