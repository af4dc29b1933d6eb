"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "helioframe",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Return a session tuned for the jobs of this library.

    Adaptive execution re-plans joins with measured sizes (a small side is
    broadcast only when its runtime size is under the threshold), coalesces
    small shuffle partitions and splits skewed ones. Timestamps are read and
    written in UTC. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep tables between runs write below it. On a
    cluster the folder must be visible to every executor, so it is never
    guessed there; only a local-mode session without the setting gets a
    fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no other executors to share with.
        path = tempfile.mkdtemp(prefix="run-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Writes a table below the shared folder and reads it back.

    The written copy cuts the lineage: later steps, loops and retries after
    a lost executor start from these files instead of recomputing the plan.
    """
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the Python workers, once per application.

    Grouped pandas functions refer to their code by module name, so every
    executor must be able to import ``helioframe``. The package is zipped on
    the driver and handed to ``addPyFile``, which serves it to executors the
    way ``--py-files`` does.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import helioframe
    package = os.path.dirname(os.path.abspath(helioframe.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="helioframe-code-"), "helioframe.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
