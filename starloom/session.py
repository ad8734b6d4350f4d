"""Session construction and shared scratch locations.

Jobs that cut lineage or stage intermediate tables write below the folder
that the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so a lost executor never takes an intermediate result with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for epoch decoding, ANSI
# semantics (bad casts raise unless try_cast is used), and adaptive execution
# so that join strategy, partition coalescing and skew splitting are decided
# from runtime sizes rather than guesses.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the runtime settings that change results (time zone, ANSI)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    ``spark.checkpoint.dir`` names it.  Where that is unset, a folder below
    the SQL warehouse is used, which every executor can reach as well.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = (spark.conf.get("spark.checkpoint.dir", None)
                      or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        spark.sparkContext.setCheckpointDir(configured)
        current = spark.sparkContext.getCheckpointDir()
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers on every executor.

    Operators that run Python on executors (Arrow-batched scans, stateful
    stream functions) call this first.  Where the package is installed on
    the cluster already, the shipped copy is simply unused.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="starloom-pkg-"), "starloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
