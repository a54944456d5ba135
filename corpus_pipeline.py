"""From raw documents to packed training sequences.

Five stages, each over all that the one before kept: documents that break a quality rule go,
one document of each near-duplicate group stays, documents with benchmark passages go, secrets
are blanked out, and the rest is packed into sequences.  Every stage's rows are written
to the shared checkpoint folder and read back, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from tallyframe.llm.storage import new_folder, stored, table


def obey_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.rule_ledger(docs).filter(quality_rules.passes("v1")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = decontamination.with_leaks(docs, table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(docs.columns)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    clean = secret_scan.redacted(secret_scan.scan_versions(docs, new_folder(spark, "secret-ledger")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(packing.measured(docs))


STAGES = [
    ("quality rules", obey_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns where each kept document was packed."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
