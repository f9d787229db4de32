"""Session settings and shared output folders.

Jobs that write side outputs (rejects, quarantine, stored tables) put them
under the folder the cluster names in ``spark.checkpoint.dir`` (or, when none
is named, the SQL warehouse folder), so that they are on shared storage and
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "candlewick", **conf) -> SparkSession:
    """A session with UTC time, AQE and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Give executors this package, once per Spark context, so that Python tasks can import it there."""
    context = spark.sparkContext
    if getattr(context, "_has_candlewick", False):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="candlewick-")) / "candlewick.zip"
    with zipfile.ZipFile(archive, "w") as file:
        for module in package.rglob("*.py"):
            file.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._has_candlewick = True


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC; calendar features and ISO texts depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the SQL warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Where a job writes: ``output_dir`` if given, else a fresh run folder under the checkpoint root."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/candlewick/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Persist a frame that several later stages read, spilling to disk when memory is short."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a frame that reads it back.

    Iterative fits run many small jobs over the same rows; without a cut,
    each job re-analyses (and, after a lost executor, recomputes) the whole
    feature pipeline behind them.  A reliable checkpoint on the shared
    folder named by ``spark.checkpoint.dir`` survives executor loss.  When
    the session names none, a ``checkpoints`` folder under the SQL warehouse
    folder is used.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
