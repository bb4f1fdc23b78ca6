"""Spark session and shared-storage helpers."""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall clock for bucket labels, AQE for skew and
# partition coalescing, and Arrow for the few pandas-backed operators.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def ship_by_value(module) -> None:
    """Pickle ``module``'s functions by value, so executors need not install the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def get_session(master: str | None = None, app_name: str = "perpwatch", **conf: str) -> SparkSession:
    """Return a session configured for the jobs; extra settings override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local session without that setting
    gets a private folder of its own; a cluster session must name a shared one.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="perpwatch-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Folders that this process has created; nothing else is ever removed.
_created: set[str] = set()
_temporary: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("temporary", default=None)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, for one run's output table."""
    path = f"{shared_dir(spark)}/perpwatch/{name}-{uuid.uuid4().hex[:12]}"
    _created.add(path)
    return path


def remove(spark: SparkSession, path: str) -> bool:
    """Removes a folder that this process made, or one inside it; any other path is left alone."""
    if ".." in path or not any(path == made or path.startswith(made + "/") for made in _created):
        return False
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Drops the intermediate tables written inside the block when it ends, as each batch of a stream does."""
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            remove(spark, path)


def materialize(df, name: str = "stage", path: str | None = None):
    """Computes ``df`` once into a table in the shared folder and reads it back.

    This cuts the lineage like a reliable checkpoint but runs the plan only once (a
    checkpoint of an uncached plan computes it twice). ``path`` reuses one folder,
    overwritten on each call, as streaming batches do.
    """
    spark = df.sparkSession
    target = path or new_location(spark, name)
    if path is None and _temporary.get() is not None:
        _temporary.get().append(target)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
