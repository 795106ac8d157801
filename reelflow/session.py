"""Session settings and shared working folders.

Jobs that write intermediate or final files take their location from the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster must be a shared file system. The library
never invents a machine-local folder; callers such as test harnesses may supply one when the
setting is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew splitting, and
# Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "reelflow", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Applies the runtime-settable part of the recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def child_session(spark: SparkSession) -> SparkSession:
    """A session for one job's own settings, which starts from the caller's current ones."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            child.conf.set(key, value)
    return child


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when unset."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Returns the checkpoint folder; sets ``fallback`` only when the session has none."""
    current = checkpoint_dir(spark)
    if current:
        return current
    if not fallback:
        raise RuntimeError("spark.checkpoint.dir is unset; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder jobs write to.

    On a cluster it must be configured (a shared folder). A single-machine session (``local``
    master) without one gets a fresh folder under the system temporary directory.
    """
    base = checkpoint_dir(spark)
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="reelflow-"))
    raise RuntimeError("spark.checkpoint.dir is unset; point it at a shared folder")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one job's files."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Serialises a module's functions and classes by value for executor-side Python.

    Executors then need no installed copy of this package for the code that runs in tasks
    (pandas UDFs, data sources, stateful stream functions).
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(module_name)
    if module is not None:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
