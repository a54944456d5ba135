"""Ingest: the document log, header table, invoice lines and ingest audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import names, policy
from tallyframe.sources.payloads import decode

DEC = "decimal(18,4)"

INGEST_COLUMNS = ["seq", "outcome", "doc_type", "doc_id", "entity_name", "entity_id",
                  "is_error", "stored", "line_count"]


def documents(extractions: DataFrame) -> DataFrame:
    """Every distinct extractor response, decoded, classified and routed.

    One row per ``seq``.  Parsed rows get ``doc_type`` (one of the four stored
    types, exact), ``doc_id`` (the extracted id, or a SHA-256 of source and
    payload when absent), ``entity_name``, ``is_error`` (confidence below the
    threshold) and ``stored`` (first response per type and id).  Only responses that
    could not be parsed keep their ``payload``.

    Plan: decoding is narrow.  One shuffle keyed by document (or by ``seq`` for
    rows with no document key) both removes re-delivered copies, which share all
    values and therefore the key, and finds the first version of each document.
    """
    parsed = F.col("outcome") == F.lit(policy.PARSED)
    known_type = F.when(parsed & F.col("type").isin(*policy.DOC_TYPES), F.col("type"))
    # What follows from other columns is left out here and added again after the shuffle.
    dec = decode(extractions).select(
        "seq", "source", "processed_at", "outcome", "vendor_name", "client_name", "doc_date", "total", "confidence_score", "items",
        known_type.alias("doc_type"), F.when(known_type.isNull(), F.col("type")).alias("_other_type"),
        F.when(parsed, F.coalesce(F.col("id"), F.sha2(
            F.concat(F.col("source"), F.lit("\n"), F.col("payload")), 256))).alias("doc_id"),
        F.col("id").isNotNull().alias("_has_id"),
        F.when(~parsed, F.col("payload")).alias("payload"),
    )
    # Rows without a storable type are keyed by their own seq so they spread evenly.
    lone = F.when(F.col("doc_type").isNull(), F.col("seq"))
    dec = dec.withColumn("_lone", lone)
    w = Window.partitionBy("doc_type", "doc_id", "_lone").orderBy("seq")
    dec = (dec.withColumn("_prev", F.lag("seq").over(w))
              .withColumn("_rank", F.row_number().over(w)))
    dec = dec.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("seq")))
    stored = F.coalesce(F.col("doc_type").isNotNull() & (F.col("_rank") == 1), F.lit(False))
    return dec.select(
        "seq", "source", "processed_at", "outcome", F.when(F.col("_has_id"), F.col("doc_id")).alias("id"),
        F.coalesce("doc_type", "_other_type").alias("type"), "vendor_name", "client_name", "doc_date", "total",
        "confidence_score", "items", "doc_type", "doc_id",
        F.when(parsed, names.entity_name(F.col("vendor_name"), F.col("client_name"))).alias("entity_name"),
        F.when(parsed, F.coalesce(F.col("confidence_score"), F.lit(float(policy.ABSENT_CONFIDENCE)))
               < F.lit(float(policy.CONFIDENCE_THRESHOLD))).alias("is_error"),
        "payload", stored.alias("stored"),
        F.when(stored, F.coalesce(F.size("items"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("line_count"))


def with_entity_ids(docs: DataFrame) -> DataFrame:
    """Attach ``entity_id``, the first ``seq`` that carried the name.

    ``docs`` is read twice, once for two narrow columns; pass a written table, so that
    responses are not decoded again.
    """
    registry = (docs.filter(F.col("outcome") == F.lit(policy.PARSED)).groupBy("entity_name")
                .agg(F.min("seq").alias("entity_id")))
    return docs.join(registry, "entity_name", "left")


def only_later(extractions: DataFrame, known: DataFrame) -> DataFrame:
    """Responses later than all ``known`` documents; ValueError if an earlier one is not among those.

    Only ``seq`` is compared, before anything is decoded, so responses that come again cost next to nothing.
    """
    last = known.agg(F.max("seq")).first()[0]
    if last is None:
        return extractions
    missed = extractions.select("seq").filter(F.col("seq") <= last).join(known.select("seq"), "seq", "left_anti").agg(F.min("seq")).first()[0]
    if missed is not None:
        raise ValueError(f"response {missed} is new but earlier than {last}, which the ledger holds; build it again")
    return extractions.filter(F.col("seq").isNull() | (F.col("seq") > last))


def keep_first(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` after the ``known`` documents; one that is stored there stays the first version."""
    taken = known.filter("stored").select("doc_type", "doc_id", F.lit(True).alias("_taken"))
    first = F.col("stored") & F.col("_taken").isNull()
    return docs.join(taken, ["doc_type", "doc_id"], "left").withColumns({
        "stored": first, "line_count": F.when(first, F.col("line_count")).otherwise(F.lit(0))}).select(docs.columns)


def document_ingest(log: DataFrame) -> DataFrame:
    return log.select(*INGEST_COLUMNS)


def invoice_headers(log: DataFrame) -> DataFrame:
    """First version of each stored document per (type, id), all four types."""
    status = F.when(F.col("doc_type").isin(*policy.INVOICE_TYPES), F.lit(policy.INCOMPLETE)) \
        .otherwise(F.lit(policy.COMPLETED))
    return log.filter("stored").select(
        "doc_type", F.col("doc_id").alias("id"), "seq", "entity_id", "entity_name",
        F.col("doc_date").alias("date"), "total", "items", status.alias("status"))


def _bucket_of(doc_type):
    return (F.when(doc_type == F.lit(policy.INVOICE_RECEIVED), F.lit(policy.BUCKET_PAYABLE_INVOICE))
            .when(doc_type == F.lit(policy.INVOICE_SENT), F.lit(policy.BUCKET_RECEIVABLE_INVOICE)))


def document_lines(log: DataFrame, doc_types) -> DataFrame:
    """Item lines of stored documents of the given types, one row per item in list order."""
    docs = log.filter(F.col("stored") & F.col("doc_type").isin(*doc_types))
    return docs.select("doc_type", "seq", F.col("doc_id").alias("parent_id"), "processed_at",
                       "entity_id", "entity_name", "doc_date",
                       F.posexplode("items").alias("line_no", "item")) \
        .select("doc_type", "seq", F.col("line_no").cast("int").alias("line_no"), "parent_id",
                "processed_at", "entity_id", "entity_name", "doc_date",
                F.col("item.name").alias("item_name"), F.col("item.qty").alias("qty"),
                F.col("item.price").alias("price"))


def open_buckets(log: DataFrame) -> DataFrame:
    """One Incomplete tracking line per item of every stored invoice."""
    lines = document_lines(log, policy.INVOICE_TYPES)
    return lines.select(
        _bucket_of(F.col("doc_type")).alias("bucket"), "seq", "line_no", "parent_id", "item_name",
        F.col("qty").alias("qty_total"), F.lit(0).cast(DEC).alias("qty_fulfilled"),
        F.col("price").alias("unit_price"), F.lit(policy.INCOMPLETE).alias("status"))


def duplicate_documents(log: DataFrame) -> DataFrame:
    """Each (type, id) carried by two or more parsed responses, with first and last copy."""
    rows = log.filter((F.col("outcome") == F.lit(policy.PARSED)) & F.col("doc_type").isNotNull())
    agg = rows.groupBy("doc_type", "doc_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("entity_name", "seq").alias("first_entity"),
        F.max_by("entity_name", "seq").alias("last_entity"),
        (F.count_distinct("entity_name") == 1).alias("same_entity"))
    return agg.filter(F.col("copies") >= 2)


def header_total_check(headers: DataFrame) -> DataFrame:
    """Stated total against the sum of qty * price over each stored invoice's items."""
    inv = headers.filter(F.col("doc_type").isin(*policy.INVOICE_TYPES))
    # Two decimal(37,8) add up without losing a place; wider ones would be rounded.
    exact = "decimal(37,8)"
    priced = F.filter(F.coalesce(F.col("items"), F.array()), lambda it: it["qty"].isNotNull() & it["price"].isNotNull())
    total = F.aggregate(priced, F.lit(0).cast(exact), lambda acc, it: (acc + (it["qty"] * it["price"]).cast(exact)).cast(exact))
    amounts = F.when(F.size(priced) > 0, total)
    out = inv.select("doc_type", "id", "total", amounts.cast("decimal(38,4)").alias("lines_amount"))
    diff = (F.col("total").cast("decimal(38,4)") - F.col("lines_amount")).cast("decimal(38,4)")
    return out.withColumn("difference", diff).withColumn(
        "matches", F.when(F.col("difference").isNotNull(), F.col("difference") == F.lit(0)))


def quarantine_summary(log: DataFrame) -> DataFrame:
    """Daily count of unusable responses by outcome, with distinct sources."""
    bad = log.filter(F.col("outcome").isin(policy.EMPTY, policy.MALFORMED))
    return bad.groupBy(F.to_date("processed_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("source").alias("sources"))


def daily_intake(log: DataFrame) -> DataFrame:
    """Per processing day and document type: parsed, stored, lines opened, stated totals, errors."""
    rows = log.filter((F.col("outcome") == F.lit(policy.PARSED)) & F.col("doc_type").isNotNull())
    return rows.groupBy(F.to_date("processed_at").alias("day"), "doc_type").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if("stored").alias("stored"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum(F.when(F.col("stored"), F.col("total"))).cast("decimal(38,4)").alias("stored_total"),
        F.count_if("is_error").alias("errors"))


def quarantine(log: DataFrame) -> DataFrame:
    """Empty and malformed responses with their outcome and payload, for the quarantine table."""
    return log.filter(F.col("outcome") != F.lit(policy.PARSED)).select(
        "seq", "source", "processed_at", "outcome", "payload")


# Reference SQL (DuckDB dialect, over tables registered under their names), used by tests.
# The common prefix decodes every distinct response into the document log ``d``.
DOCUMENT_LOG_SQL = r"""
WITH x AS (SELECT DISTINCT seq, source, processed_at, payload FROM extractions),
t AS (SELECT *, replace(replace(regexp_replace(payload, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '```json', ''), '```', '') AS txt FROM x),
k AS (
  SELECT *,
    payload IS NOT NULL AND json_valid(txt) AND regexp_matches(txt, '^[ \t\r\n]*[\[{"0-9tfn-]') AS ok_json
  FROM t),
c AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'empty'
         WHEN NOT ok_json THEN 'malformed'
         WHEN regexp_full_match(txt, '[ \t\r\n]*(\{[ \t\r\n]*\}|\[[ \t\r\n]*\]|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?)[ \t\r\n]*') THEN 'empty'
         WHEN json_type(txt) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(txt, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(txt, '$.type'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(txt, '$.vendor_name'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(txt, '$.client_name'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(txt, '$.date'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(txt, '$.total'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           OR coalesce(json_type(txt, '$.confidence_score'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           OR (json_type(txt, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND TRY_CAST(json_extract_string(txt, '$.total') AS DECIMAL(18,4)) IS NULL)
           OR coalesce(json_type(txt, '$.items'), 'NULL') NOT IN ('ARRAY', 'NULL')
           OR (json_type(txt, '$.items') = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform(
                 json_extract(txt, '$.items[*]'),
                 lambda e: json_type(e) = 'OBJECT'
                      AND coalesce(json_type(e, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
                      AND coalesce(json_type(e, '$.qty'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                      AND coalesce(json_type(e, '$.price'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                      AND (json_type(e, '$.qty') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                           OR TRY_CAST(json_extract_string(e, '$.qty') AS DECIMAL(18,4)) IS NOT NULL)
                      AND (json_type(e, '$.price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                           OR TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18,4)) IS NOT NULL))), TRUE))
           THEN 'malformed'
         ELSE 'parsed' END AS outcome
  FROM k),
p AS (
  SELECT seq, source, processed_at, payload, outcome, txt,
         CASE WHEN outcome = 'parsed' THEN json_extract_string(txt, '$.id') END AS id,
         CASE WHEN outcome = 'parsed' THEN json_extract_string(txt, '$.type') END AS type,
         CASE WHEN outcome = 'parsed' THEN json_extract_string(txt, '$.vendor_name') END AS vendor_name,
         CASE WHEN outcome = 'parsed' THEN json_extract_string(txt, '$.client_name') END AS client_name,
         CASE WHEN outcome = 'parsed' AND regexp_full_match(json_extract_string(txt, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(json_extract_string(txt, '$.date'), '%Y-%m-%d') AS DATE) END AS doc_date,
         CASE WHEN outcome = 'parsed' THEN TRY_CAST(json_extract_string(txt, '$.total') AS DECIMAL(18,4)) END AS total,
         CASE WHEN outcome = 'parsed' THEN TRY_CAST(json_extract_string(txt, '$.confidence_score') AS DOUBLE) END AS confidence_score,
         CASE WHEN outcome = 'parsed' AND json_type(txt, '$.items') = 'ARRAY' THEN json_array_length(txt, '$.items') END AS n_items
  FROM c),
r AS (
  SELECT *,
         CASE WHEN outcome = 'parsed' AND type IN ('inv_rec', 'inv_sent', 'rec_rec', 'rec_sent') THEN type END AS doc_type,
         CASE WHEN outcome = 'parsed' THEN coalesce(id, sha256(source || chr(10) || payload)) END AS doc_id,
         CASE WHEN outcome = 'parsed' THEN coalesce(nullif(vendor_name, ''), nullif(client_name, ''), 'Unknown Entity') END AS entity_name,
         CASE WHEN outcome = 'parsed' THEN coalesce(confidence_score, 100) < 90 END AS is_error
  FROM p),
d AS (
  SELECT r.*,
         CASE WHEN outcome = 'parsed' THEN min(seq) OVER (PARTITION BY entity_name) END AS entity_id,
         coalesce(doc_type IS NOT NULL
                  AND seq = min(seq) OVER (PARTITION BY doc_type, doc_id), FALSE) AS stored
  FROM r)
"""

DOCUMENT_INGEST_SQL = DOCUMENT_LOG_SQL + """
SELECT seq, outcome, doc_type, doc_id, entity_name, CAST(entity_id AS BIGINT) AS entity_id, is_error, stored,
       CAST(CASE WHEN stored THEN coalesce(n_items, 0) ELSE 0 END AS INTEGER) AS line_count
FROM d
"""

QUARANTINE_SUMMARY_SQL = DOCUMENT_LOG_SQL + """
SELECT CAST(processed_at AS DATE) AS day, outcome, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(DISTINCT source) AS BIGINT) AS sources
FROM d WHERE outcome IN ('empty', 'malformed') GROUP BY 1, 2
"""

DUPLICATE_DOCUMENTS_SQL = DOCUMENT_LOG_SQL + """
SELECT doc_type, doc_id, CAST(count(*) AS BIGINT) AS copies, CAST(min(seq) AS BIGINT) AS first_seq,
       CAST(max(seq) AS BIGINT) AS last_seq, arg_min(entity_name, seq) AS first_entity,
       arg_max(entity_name, seq) AS last_entity, count(DISTINCT entity_name) = 1 AS same_entity
FROM d WHERE outcome = 'parsed' AND doc_type IS NOT NULL
GROUP BY doc_type, doc_id HAVING count(*) >= 2
"""

DAILY_INTAKE_SQL = DOCUMENT_LOG_SQL + """
SELECT CAST(processed_at AS DATE) AS day, doc_type, CAST(count(*) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE stored) AS BIGINT) AS stored,
       CAST(sum(CASE WHEN stored THEN coalesce(n_items, 0) ELSE 0 END) AS BIGINT) AS line_count,
       CAST(sum(CASE WHEN stored THEN total END) AS DECIMAL(38,4)) AS stored_total,
       CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS errors
FROM d WHERE outcome = 'parsed' AND doc_type IS NOT NULL GROUP BY 1, 2
"""

LATE_DOCUMENTS_SQL = DOCUMENT_LOG_SQL + """
, h AS (
  SELECT doc_type, doc_id AS id, CAST(entity_id AS BIGINT) AS entity_id, doc_date AS date,
         CAST(processed_at AS DATE) AS processed_on,
         CAST(date_diff('day', doc_date, CAST(processed_at AS DATE)) AS INTEGER) AS lag_days
  FROM d WHERE stored AND doc_date IS NOT NULL)
SELECT *, CASE WHEN lag_days > 90 THEN 'back_dated' ELSE 'future_dated' END AS kind
FROM h WHERE lag_days > 90 OR lag_days < 0
"""

# Item lines of stored invoices, numbered from 0 in list order.
INVOICE_LINES_SQL = DOCUMENT_LOG_SQL + """
, li AS (
  SELECT seq, doc_type, doc_id, processed_at, doc_date, entity_id, entity_name,
         unnest(json_extract(txt, '$.items[*]')) AS e,
         unnest(range(CAST(json_array_length(txt, '$.items') AS BIGINT))) AS line_no
  FROM d WHERE stored AND doc_type IN ('inv_rec', 'inv_sent') AND n_items > 0),
lines AS (
  SELECT seq, CAST(line_no AS INTEGER) AS line_no, doc_type, doc_id, processed_at, doc_date, entity_id,
         entity_name, json_extract_string(e, '$.name') AS item_name,
         TRY_CAST(json_extract_string(e, '$.qty') AS DECIMAL(18,4)) AS qty,
         TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18,4)) AS price
  FROM li)
"""

OPEN_BUCKETS_SQL = INVOICE_LINES_SQL + """
SELECT CASE doc_type WHEN 'inv_rec' THEN 'payment_to_be_sent_inv' ELSE 'payment_to_be_received_inv' END AS bucket,
       seq, line_no, doc_id AS parent_id, item_name, qty AS qty_total,
       CAST(0 AS DECIMAL(18,4)) AS qty_fulfilled, price AS unit_price, 'Incomplete' AS status
FROM lines
"""

HEADER_TOTAL_CHECK_SQL = INVOICE_LINES_SQL + """
, amounts AS (
  SELECT seq, CAST(sum(qty * price) AS DECIMAL(38,4)) AS lines_amount FROM lines GROUP BY seq)
SELECT d.doc_type, d.doc_id AS id, d.total, a.lines_amount,
       CAST(d.total - a.lines_amount AS DECIMAL(38,4)) AS difference,
       d.total - a.lines_amount = 0 AS matches
FROM d LEFT JOIN amounts a ON a.seq = d.seq
WHERE d.stored AND d.doc_type IN ('inv_rec', 'inv_sent')
"""

# Exact mean of 4-place prices rounded half up: integer arithmetic on the sum in 1e-4 units.
_MEAN_SQL = """CASE WHEN count(price) > 0 THEN CAST(
    sign(sum(price * 10000)) * ((2 * abs(CAST(sum(price * 10000) AS HUGEINT)) + count(price)) // (2 * count(price)))
    / 10000 AS DECIMAL(18,4)) END"""

MARKET_INDEX_SQL = INVOICE_LINES_SQL + """
SELECT item_name, """ + _MEAN_SQL + """ AS avg_price, max(doc_date) AS last_updated
FROM lines WHERE doc_type = 'inv_rec' AND item_name IS NOT NULL GROUP BY item_name
"""

MARKET_INDEX_MONTHLY_SQL = INVOICE_LINES_SQL + """
SELECT item_name, CAST(date_trunc('month', processed_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       """ + _MEAN_SQL + """ AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM lines WHERE doc_type = 'inv_rec' AND item_name IS NOT NULL GROUP BY 1, 2
"""
