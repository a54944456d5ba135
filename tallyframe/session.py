"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "tallyframe", warehouse: str | None = None) -> SparkSession:
    """Return a session configured for the ledger jobs.

    On a cluster, pass nothing and let spark-submit supply master, memory and
    partition counts.  Adaptive query execution stays on so that joins against
    small registries become broadcasts only when their measured size allows it,
    and skewed shuffle partitions (a dominant counterparty or item) are split.
    Jobs keep their results in ``warehouse``, Spark's own default if not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage that every executor sees; it is
    read from the session, and a cluster session without it raises ValueError.  Only
    a local master gets a folder under the system temporary folder instead.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^-]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder; executors of {master} "
                             "do not see this machine's temporary folder")
        configured = os.path.join(tempfile.gettempdir(), "tallyframe-checkpoints", uuid.uuid4().hex)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def ship_package(spark: SparkSession) -> str | None:
    """Make this package importable by Python workers (once per session).

    Pandas UDFs and the matching scan run in Python workers; on a cluster the
    package is normally passed with ``--py-files``.  This zips the installed package
    into a local temporary folder and hands the zip to ``addPyFile``, which copies it
    to every executor.  Returns the zip's path, or None if it was shipped before.
    """
    marker = "tallyframe.shipped"
    if spark.conf.get(marker, "false") == "true":
        return None
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tallyframe-package-"), "tallyframe-package.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for base, _folders, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(marker, "true")
    return target
