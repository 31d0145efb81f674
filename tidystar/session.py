"""Session helpers: checkpoint folder, scratch folders and the settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also set on the SparkContext.

    Lineage is cut with reliable checkpoints or written tables in this folder, which the
    cluster must make visible to every executor.  Only a local-mode session without the
    setting (a single machine, as in tests) gets a private temporary folder; on a cluster the
    setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder")
        root = tempfile.mkdtemp(prefix="tidystar-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for tables a job writes for itself."""
    return f"{checkpoint_root(spark)}/tidystar-{name}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that no zone-less value crosses a daylight-saving gap."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint root and read it back.

    This cuts the lineage like a checkpoint does, but in a single job: a reliable checkpoint
    of an unpersisted plan computes the plan twice.  Row and partition order are not kept.
    ``compression`` names a parquet codec other than the session's.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidystar`` importable by Python workers (needed by ``mapInPandas`` steps).

    The package is zipped once per application into the checkpoint root and added with
    ``addPyFile``; where the library is already installed on the executors this only adds
    a second copy to their path.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tidystar-package-"), "tidystar.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    _shipped.add(app)
