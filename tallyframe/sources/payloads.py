"""Decode extractor responses into the parsed document log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import payload as P
from tallyframe.functions import policy

EXTRACTIONS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

ITEM_TYPE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("qty", T.DecimalType(18, 4)),
    T.StructField("price", T.DecimalType(18, 4)),
]))

PARSED_COLUMNS = ["seq", "outcome", "id", "type", "vendor_name", "client_name", "doc_date",
                  "total", "confidence_score", "items"]


def read_extractions(spark: SparkSession, path: str) -> DataFrame:
    """Read extractor responses with their declared schema (no inference)."""
    return spark.read.schema(EXTRACTIONS_SCHEMA).parquet(path)


def decode(extractions: DataFrame) -> DataFrame:
    """Decode every response row; keeps ``source``, ``processed_at`` and ``payload``.

    Narrow: no shuffle.  ``outcome`` is ``empty`` for a null payload or one that
    decodes to an empty value, ``malformed`` when the text is not exactly one JSON
    object with well-typed known fields, else ``parsed``.  Fields of rows that are
    not parsed are null.
    """
    P.accept_repeated_keys(extractions.sparkSession)
    text = P.clean_text(F.col("payload"))
    df = extractions.select("seq", "source", "processed_at", "payload",
                            text.alias("_text"))
    df = df.withColumn("_w", P.single_value(F.col("_text")))
    v = F.try_variant_get(F.col("_w"), "$[0]", "variant")
    df = df.withColumn("_v", F.when(P.first_char(F.col("_text")) == F.lit("{"), v))
    names = ("id", "type", "vendor_name", "client_name", "date", "total",
             "confidence_score", "items")
    # Read each known field once into its own column; the checks below reuse them.
    df = df.select("seq", "source", "processed_at", "payload", "_text", "_w", "_v",
                   *[F.try_variant_get(F.col("_v"), "$." + n, "variant").alias("_f_" + n)
                     for n in names])
    df = df.withColumn("_items", P.item_fields(F.col("_f_items")))
    fld = {n: F.col("_f_" + n) for n in names}
    kinds_ok = (P.string_kind_ok(fld["id"]) & P.string_kind_ok(fld["type"])
                & P.string_kind_ok(fld["vendor_name"]) & P.string_kind_ok(fld["client_name"])
                & P.string_kind_ok(fld["date"])
                & P.number_kind_ok(fld["total"]) & P.decimal_fits(fld["total"])
                & P.number_kind_ok(fld["confidence_score"])
                & P.items_ok(fld["items"], F.col("_items")))
    outcome = (F.when(F.col("payload").isNull(), F.lit(policy.EMPTY))
               .when(F.col("_w").isNull(), F.lit(policy.MALFORMED))
               .when(P.is_empty_text(F.col("_text")), F.lit(policy.EMPTY))
               .when(F.col("_v").isNull(), F.lit(policy.MALFORMED))
               .when(kinds_ok, F.lit(policy.PARSED))
               .otherwise(F.lit(policy.MALFORMED)))
    df = df.withColumn("outcome", outcome)
    ok = F.col("outcome") == F.lit(policy.PARSED)
    date_text = P.to_string(fld["date"])
    # As one generated row: a later filter then reads the finished fields. Moved below this step,
    # it would hold the parsing once for every use of a field.
    return df.select(F.inline(F.array(F.struct(
        "seq", "source", "processed_at", "payload", "outcome",
        F.when(ok, P.to_string(fld["id"])).alias("id"),
        F.when(ok, P.to_string(fld["type"])).alias("type"),
        F.when(ok, P.to_string(fld["vendor_name"])).alias("vendor_name"),
        F.when(ok, P.to_string(fld["client_name"])).alias("client_name"),
        F.when(ok, P.calendar_date(date_text)).alias("doc_date"),
        F.when(ok, P.to_decimal(fld["total"])).alias("total"),
        F.when(ok, F.try_variant_get(fld["confidence_score"], "$", "double")).alias("confidence_score"),
        F.when(ok, P.items_value(F.col("_items"))).cast(ITEM_TYPE).alias("items"),
    ))))


def payload_parse(extractions: DataFrame) -> DataFrame:
    """The parsed log in the published column order, one row per distinct response.

    Copies are dropped after decoding, so the raw text is never shuffled or sorted.
    """
    return decode(extractions).select(*PARSED_COLUMNS).dropDuplicates(["seq"])
