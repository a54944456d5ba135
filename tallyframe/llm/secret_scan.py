"""Secret scanning over a ledger of contents.

Every version of every text is addressed by its SHA-256.  The ledger remembers which
contents a version of the rules has read, so a scan reads only what it has not seen and
the findings reach all places that hold the same content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.storage import new_folder, table
from tallyframe.session import ship_package

RULES_VERSION = "2"
#: What stands between the lines of a key, in quoted or escaped texts too.
_MARK = r"""(?:\\[nrt]|[\s"'`+>\#*|,;])"""
#: A PEM key up to its END line.  Where that is missing, its header lines and base64 lines count; a
#: short line is the last.
_PRIVATE_KEY = re.compile(r"""
    -----BEGIN\ ([A-Z\ ]*)PRIVATE\ KEY-----
    (?: (?:(?!-----)[\s\S])*+ -----END\ \1PRIVATE\ KEY-----
      | (?: MARK*+ (?:Proc-Type|DEK-Info):\ *[^\s\\]++ (?:\s*\n(?=\s*\n))?+ )*+
        (?: MARK*+ [A-Za-z0-9+/]{40,}+ ={0,2}+ )*+
        (?: (?![\ \t\r]*\n[\ \t\r]*\n) MARK++ [A-Za-z0-9+/]++ (?: =++ | (?=["',;\ \t]*+(?:[\r\n\\]|\Z)) ) )?+
    )""".replace("MARK", _MARK), re.A | re.X)
#: Kinds in the order of spans with the same start: pattern, group whose length counts, least length.
RULES: dict[str, tuple[re.Pattern, int, int]] = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    "private_key": (_PRIVATE_KEY, 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def secret_spans(text: str | None) -> list[dict]:
    """Where secrets stand, in code points with exclusive ends, by start and then kind."""
    found = [(m.start(), order, kind, m.end())
             for order, (kind, (pattern, group, least)) in enumerate(RULES.items())
             for m in pattern.finditer(text or "") if m.end(group) - m.start(group) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def _ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """What this version of the rules has read so far; None before the first scan."""
    try:
        rows = spark.read.parquet(f"{folder}/rules={RULES_VERSION}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.dropDuplicates(["blob"])  # two scans at once may both have read a content


def scan_versions(versions: DataFrame, ledger_folder: str, text_col: str = "text") -> DataFrame:
    """Scan what is new in ``versions`` and return its rows with ``blob`` and ``secrets``.

    ``versions`` holds one row per path and version, with any columns besides the text.
    ``secrets`` lists ``(kind, start, end)`` and is empty where nothing was found; a null text
    counts as empty.  Repeated rows and equal texts are read once.  Contents are added to
    the ledger before the join, so a failed run repeats no finished scan.
    """
    spark = versions.sparkSession
    address = F.sha2(F.coalesce(versions[f"`{text_col}`"], F.lit("")), 256)
    blobs = versions.select(address.alias("blob"), versions[f"`{text_col}`"].alias("text")).dropDuplicates(["blob"])
    seen = _ledger(spark, ledger_folder)
    unseen = blobs if seen is None else blobs.join(seen.select("blob"), "blob", "left_anti")
    added = StructType([StructField("secrets", ArrayType(SPAN))])
    scanned = with_text_columns(unseen, "text", added, lambda texts: [[secret_spans(t) for t in texts]])
    scanned.select("blob", "secrets").write.mode("append").parquet(f"{ledger_folder}/rules={RULES_VERSION}")
    findings = _ledger(spark, ledger_folder).filter(F.size("secrets") > 0)
    kept = [versions[f"`{c}`"] for c in versions.columns if c.lower() not in ("blob", "secrets")]
    return versions.select(*kept, address.alias("blob")).join(findings, "blob", "left").select(
        *[F.col(f"`{c}`") for c in versions.columns if c.lower() not in ("blob", "secrets")], "blob",
        F.coalesce("secrets", F.array().cast(ArrayType(SPAN))).alias("secrets"))


def redacted(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``scan_versions`` with ``[kind]`` in place of each secret; overlapping spans become one."""
    ship_package(rows.sparkSession)

    @F.pandas_udf("string")
    def without(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in parts:
            yield pd.Series([_replace(t, s) for t, s in zip(texts, spans)], dtype=object)

    clean = F.when(F.size("secrets") > 0, without(F.col(f"`{text_col}`"), F.col("secrets"))).otherwise(F.col(f"`{text_col}`"))
    return rows.withColumn(text_col, clean)


def _replace(text: str | None, spans: list) -> str | None:
    if text is None:
        return None
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, found through a new ledger: counts per kind, a digest and all spans."""
    rows = scan_versions(table(spark, folder, "documents").select("doc_id", "text"), new_folder(spark, "secret-ledger"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return rows.select("doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                       listed(F.col("secrets")).alias("spans"))
