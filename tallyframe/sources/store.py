"""The persisted ledger: eleven Parquet tables with declared schemas, plus the document log.

Parquet has no MERGE, so every write goes to a fresh version folder and a
table is never overwritten while a plan reads it.  ``current`` names the
version readers should use.  A version may hold only new and changed rows and
name the earlier ones that it builds on.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql import types as T

from tallyframe.session import checkpoint_root

DEC = T.DecimalType(18, 4)
DEC38 = T.DecimalType(38, 4)

_INVOICE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("entity_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("total", DEC), T.StructField("items_json", T.StringType()),
    T.StructField("status", T.StringType())])
_RECEIPT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("inv_id", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("amount", DEC38),
    T.StructField("matched_amount", DEC38), T.StructField("status", T.StringType())])
_BUCKET = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("parent_id", T.StringType()), T.StructField("item_name", T.StringType()),
    T.StructField("qty_total", DEC), T.StructField("qty_fulfilled", DEC38),
    T.StructField("unit_price", DEC), T.StructField("status", T.StringType())])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "inv_rec": _INVOICE,
    "inv_sent": _INVOICE,
    "rec_rec": _RECEIPT,
    "rec_sent": _RECEIPT,
    "payment_to_be_sent_inv": _BUCKET,
    "payment_to_be_received_inv": _BUCKET,
    "payment_to_be_done_rec": _BUCKET,
    "payment_received_rec": _BUCKET,
    "entity_master": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("merit", T.LongType()), T.StructField("streak", T.LongType())]),
    "merit_audit_trail": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("step", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()), T.StructField("entity_id", T.LongType()),
        T.StructField("entity_name", T.StringType()), T.StructField("change", T.LongType()),
        T.StructField("reason", T.StringType()), T.StructField("timestamp", T.TimestampNTZType())]),
    "market_index": T.StructType([
        T.StructField("item_name", T.StringType()), T.StructField("avg_price", DEC),
        T.StructField("last_updated", T.DateType())]),
}

LEDGER_TABLES = list(TABLE_SCHEMAS)

#: What tells the rows of a table apart when a later version changes some of them.
TABLE_KEYS = {name: ["id"] for name in ("inv_rec", "inv_sent", "rec_rec", "rec_sent", "entity_master")} | {
    name: ["seq", "line_no"] for name in ("payment_to_be_sent_inv", "payment_to_be_received_inv", "payment_to_be_done_rec", "payment_received_rec")} | {
    "merit_audit_trail": ["seq", "step", "line_no"], "market_index": ["item_name"]}
POINTER = "version string, documents array<string>, written_at long"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once into the shared checkpoint folder and read back.

    This cuts lineage: what reads them does not compute them again, also after an executor is lost.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> None:
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode(mode).parquet(f"{folder.rstrip('/')}/{name}")


def write_earlier(spark: SparkSession, version: str, earlier: Sequence[str]) -> None:
    """Make ``version`` hold only what changed since the ``earlier`` ones, given from the oldest on."""
    spark.createDataFrame(list(enumerate(earlier)), "place int, folder string").coalesce(1).write.parquet(f"{version}/earlier")


@lru_cache(1024)  # a version is never written again
def layers(spark: SparkSession, version: str) -> list[str]:
    """The folders that make up a version, from the oldest on."""
    try:
        rows = spark.read.schema("place int, folder string").parquet(f"{version.rstrip('/')}/earlier").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return [*[r.folder for r in sorted(rows)], version.rstrip("/")]


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table; of a row that later layers of a ledger changed, the latest form counts."""
    schema = schema or TABLE_SCHEMAS[name]
    folders = layers(spark, folder) if name in TABLE_KEYS else [folder.rstrip("/")]
    parts = [spark.read.schema(schema).parquet(f"{f}/{name}") for f in folders]
    if len(parts) == 1:
        return parts[0]
    first, *later = parts
    keys, changed = TABLE_KEYS[name], later[0]
    if len(later) > 1:
        rows = reduce(DataFrame.unionByName, [part.withColumn("layer", F.lit(i)) for i, part in enumerate(later)])
        rest = [c for c in schema.fieldNames() if c not in keys]
        changed = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "layer").alias("row")).select(*keys, "row.*").select(schema.fieldNames())
    # The first layer holds most rows. They are not grouped, and filters reach its files.
    replaced = changed.select(*[F.col(c).alias(f"new_{c}") for c in keys])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in keys])
    return first.join(replaced, same, "left_anti").unionByName(changed)


def write_current(spark: SparkSession, root: str, version: str, documents: Sequence[str] = ()) -> None:
    """Point readers at ``version`` once it is complete, and at the folders that hold its decoded documents.

    Pointers are only added and the latest counts, so a crash here leaves the ledger before it.
    """
    spark.createDataFrame([(version, list(documents), time.time_ns())], POINTER).coalesce(1) \
        .write.mode("append").parquet(f"{root.rstrip('/')}/current")


def read_pointer(spark: SparkSession, root: str) -> Row | None:
    """The latest ``(version, documents)``, or None if no ledger was ever written; an unreadable pointer raises."""
    try:
        pointers = spark.read.schema(POINTER).parquet(f"{root.rstrip('/')}/current")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return pointers.agg(F.max_by(F.struct("version", "documents"), "written_at")).first()[0]


def read_current(spark: SparkSession, root: str) -> str | None:
    """The folder of the current version, or None if no ledger was ever written."""
    pointer = read_pointer(spark, root)
    return pointer and pointer["version"]
