"""Per-batch tables: outputs partitioned by batch id and state snapshots versioned by batch id.

A micro-batch ``n`` reads state version ``n - 1`` and writes outputs and state
version ``n`` into folders named after ``n``.  Replaying a batch after a failure
overwrites exactly those folders, so every batch is applied once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


@contextmanager
def stream_settings(spark: SparkSession, provider: str | None = None) -> Iterator[None]:
    """Settings for a streaming query that is started inside: its shuffle partitions and state store.

    Streams do not merge small shuffle partitions, and the first start fixes their number.  Each costs a task,
    a file in every table, and a Python worker and a commit if it keeps state, however few rows a micro-batch
    brings.  So there are two for every core, and no more than the session has.
    """
    shuffles = "spark.sql.shuffle.partitions"
    settings = {shuffles: str(min(int(spark.conf.get(shuffles)), max(8, 2 * spark.sparkContext.defaultParallelism)))}
    if provider:
        settings["spark.sql.streaming.stateStore.providerClass"] = provider
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_output(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")


def written_output(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Like ``write_output``; returns the rows as read back, whose plan no longer holds the steps that made them."""
    write_output(df, root, name, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}/batch_id={batch_id}")


def write_once(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Like ``write_output``, but a batch that was written whole stays, as another stream may be reading it."""
    if not _fs_exists(df.sparkSession, f"{root}/{name}/batch_id={batch_id}/_SUCCESS"):
        write_output(df, root, name, batch_id)


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that needs no Python worker to make."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_output(spark: SparkSession, root: str, name: str, schema: T.StructType,
                before: int | None = None) -> DataFrame:
    """All batches of an output table (optionally only batches before ``before``)."""
    path = f"{root}/{name}"
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not _fs_exists(spark, path):
        return _no_rows(spark, full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        df = df.filter(F.col("batch_id") < F.lit(before))
    return df


def write_state(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/state/{name}/v={batch_id}")


def _versions(spark: SparkSession, base: str) -> list[int]:
    """Completed state versions under ``base`` (folders ``v=<n>`` holding ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return out


def read_state(spark: SparkSession, root: str, name: str, schema: T.StructType,
               batch_id: int) -> DataFrame:
    """State as left by the latest batch before ``batch_id`` (empty when none)."""
    base = f"{root}/state/{name}"
    earlier = [v for v in _versions(spark, base) if v < batch_id]
    if not earlier:
        return _no_rows(spark, schema)
    return spark.read.schema(schema).parquet(f"{base}/v={max(earlier)}")
