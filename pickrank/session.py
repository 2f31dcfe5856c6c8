"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

log = logging.getLogger("pickrank.session")

_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pickrank", local_memory: str = "8g") -> SparkSession:
    """A session with the settings the operators assume.

    UTC session time (months are UTC months), adaptive execution for runtime
    re-planning of joins and skewed shuffles, and Arrow for Python hand-offs.
    On a local master the driver JVM is also every executor, so its heap
    (``local_memory``) is what aggregations and sorts get before spilling.
    """
    builder = SparkSession.builder.master(master)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", local_memory)
    builder = (
        builder
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is set as the
    checkpoint directory, since there the local disk is the whole cluster.
    Elsewhere an unset directory is an error: executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pickrank-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (idempotent per app).

    Python UDFs and ``mapInArrow`` functions are pickled by reference, so
    workers must be able to import ``pickrank``. On a cluster, ship it the
    usual way (``spark-submit --py-files`` or an installed package). On a
    local master, where the driver's disk is the whole cluster, the package
    is zipped once and handed to ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if not sc.master.startswith("local"):
        shipped = spark.conf.get("spark.submit.pyFiles", "") or ""
        if "pickrank" not in shipped:
            log.info("pickrank is not in spark.submit.pyFiles; workers must have it installed")
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="pickrank-pyfiles-")
    zip_path = os.path.join(out_dir, "pickrank.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zip_path)


def materialize(df):
    """Eagerly checkpoint a DataFrame into the shared checkpoint folder.

    Cuts lineage so later actions read one written copy: the copy survives
    lost executors, and expensive upstream work (page parsing) runs once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
