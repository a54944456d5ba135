"""Read scanned pages: printed characters become the payloads that ingestion takes.

Every different cell is named once, by the glyph it differs least from, and the names are joined
back to the pages.  Lines, fields and item rows then follow from where characters stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tallyframe.functions import names, policy
from tallyframe.functions.typeface import glyphs
from tallyframe.sources import store
from tallyframe.sources.page_images import page_cells
from tallyframe.sources.scans import accepted

READ, BLANK, UNREADABLE = "read", "blank", "unreadable"
#: A cell that differs from every glyph by more dots than this is not a known character.
MOST_STRAY_DOTS = 3
UNKNOWN = "?"
OWN_COMPANY = "TALLOWFIELD TRADING LTD"

_DOCUMENTS = {"INVOICE": (policy.INVOICE_SENT, policy.INVOICE_RECEIVED), "RECEIPT": (policy.RECEIPT_SENT, policy.RECEIPT_RECEIVED)}
_HEADINGS = "^ *(ITEM +QTY +PRICE|QTY +PRICE +ITEM) *$"


def named_marks(cells: DataFrame) -> DataFrame:
    """``(dots, mark, stray)``: the character of each different cell, and by how many dots it differs."""
    nearest = F.array_min(F.array(*[
        F.struct(F.bit_count(F.col("dots").bitwiseXOR(F.lit(dots))).alias("stray"), F.lit(mark).alias("mark")) for mark, dots in glyphs().items()]))
    marks = cells.filter("dots IS NOT NULL").select("dots").distinct().withColumn("nearest", nearest)
    known = F.col("nearest.stray") <= MOST_STRAY_DOTS
    return marks.select("dots", F.when(known, F.col("nearest.mark")).otherwise(F.lit(UNKNOWN)).alias("mark"), F.col("nearest.stray").alias("stray"))


def page_lines(cells: DataFrame) -> DataFrame:
    """One row for each page: whether it was ``readable``, its printed ``lines`` from top to bottom, with
    characters at their places, and the share of characters that are ``clear``."""
    marks = cells.join(named_marks(cells), "dots", "left")
    printed = F.col("mark") != F.lit(" ")
    line = marks.groupBy("path", "modified_at", "readable", "line").agg(
        F.sort_array(F.collect_list(F.when(printed, F.struct("place", "mark")))).alias("marks"),
        F.count(F.when(printed, 1)).alias("printed"), F.count(F.when(printed & (F.col("stray") <= 1), 1)).alias("clear"))
    text = F.aggregate("marks", F.lit(""), lambda text, m: F.concat(F.rpad(text, m["place"], " "), m["mark"]))
    lines = F.sort_array(F.collect_list(F.when(F.col("printed") > 0, F.struct("line", text.alias("text")))))
    return line.groupBy("path", "modified_at", "readable").agg(
        F.transform(lines, lambda x: x["text"]).alias("lines"), F.try_divide(F.sum("clear"), F.sum("printed")).alias("clear"))


def _field(text: Column, label: str) -> Column:
    """What follows a label, up to a wider gap or the end of its line."""
    return F.nullif(F.regexp_extract(text, f"(?m)(?:^ *|  ){label}: (.*?) *(?:$|  )", 1), F.lit(""))


def _items(lines: Column) -> Column:
    """The rows under the table headings; quantity and price end where their headings end."""
    head = F.get(F.filter(lines, lambda x: x.rlike(_HEADINGS)), F.lit(0))
    qty_end, price_end, item_start = F.instr(head, "QTY") + 2, F.instr(head, "PRICE") + 4, F.instr(head, "ITEM")
    below = F.slice(lines, F.array_position(lines, head).cast("int") + 1, F.greatest(F.size(lines), F.lit(1)))

    def item(row: Column) -> Column:
        qty = F.regexp_extract(F.rpad(F.substring(row, F.lit(1), qty_end), qty_end, " "), "(\\S+)$", 1)
        name_end = F.when(item_start < qty_end, qty_end - F.length(qty)).otherwise(F.length(row))
        return F.struct(
            F.nullif(F.trim(F.substring(row, item_start, name_end - item_start + 1)), F.lit("")).alias("name"),
            qty.try_cast("decimal(18,4)").alias("qty"),
            F.trim(F.substring(row, qty_end + 1, price_end - qty_end)).try_cast("decimal(18,4)").alias("price"))

    return F.when(head.isNotNull(), F.transform(F.filter(below, lambda x: ~x.rlike("^ *TOTAL: ")), item))


def document_extraction(files: DataFrame, own_company: str = OWN_COMPANY) -> DataFrame:
    """``(path, modified_at, outcome, payload)`` for each scanned page of an accepted file type.

    ``files`` lists image files as Spark's ``binaryFile`` source does.  ``outcome`` is ``read``, ``blank`` or
    ``unreadable``; only read pages have a ``payload``, a JSON object with the fields found: ``id``, ``type``,
    ``vendor_name``, ``client_name``, ``date``, ``total``, ``items``, and as ``confidence_score`` the percentage of
    characters with at most one stray dot.  Invoices and receipts that ``own_company`` issued are sent ones, all
    others received.  If the issuer is missing, the addressee decides.  Any other title becomes the type in lower case.
    """
    cells = store.written(page_cells(files.filter(accepted(F.col("path")))), "page-cells")
    pages = page_lines(cells).withColumn("text", F.array_join("lines", "\n"))
    pages = pages.withColumns({
        "title": F.regexp_extract("text", "^ *(.*?) *(?:  |\\n|$)", 1), "issuer": _field(F.col("text"), "FROM"), "addressee": _field(F.col("text"), "TO")})
    sent = F.coalesce(F.col("issuer") == own_company, F.col("addressee") != own_company)
    kind = F.lower("title")
    for title, (if_sent, if_received) in _DOCUMENTS.items():
        kind = F.when((F.col("title") == title) & sent, F.lit(if_sent)).when((F.col("title") == title) & ~sent, F.lit(if_received)).otherwise(kind)
    payload = F.to_json(F.struct(
        _field(F.col("text"), "NO").alias("id"), kind.alias("type"), F.when(~sent, F.col("issuer")).alias("vendor_name"),
        F.col("addressee").alias("client_name"), _field(F.col("text"), "DATE").alias("date"),
        _field(F.col("text"), "TOTAL").try_cast("decimal(18,4)").alias("total"),
        F.round(F.col("clear") * 100, 1).alias("confidence_score"), _items(F.col("lines")).alias("items")))
    outcome = F.when(~F.col("readable"), F.lit(UNREADABLE)).when(F.size("lines") == 0, F.lit(BLANK)).otherwise(F.lit(READ))
    return pages.select("path", "modified_at", outcome.alias("outcome"), F.when(outcome == READ, payload).alias("payload"))


PAYLOAD = ("id string, type string, vendor_name string, client_name string, date string, total decimal(18,4), "
           "confidence_score double, items array<struct<name string, qty decimal(18,4), price decimal(18,4)>>")


def _printed_names(uses: DataFrame, name: str) -> DataFrame:
    """``(kind, name, n, printed)``: each different name with how often it is used and how it looks in print.

    The names are written before they are converted.  A later filter on ``printed`` would otherwise be moved down to
    the uses and convert every one of them.
    """
    counts = store.written(uses.filter("name IS NOT NULL").groupBy("kind", "name").agg(F.count("*").alias("n")), name)
    return counts.withColumn("printed", names.printed_name(F.col("name")))


def _best_known(uses: DataFrame) -> DataFrame:
    """``(kind, printed, known)``: the most used of the names that look alike in print, of equal ones the first."""
    alike = _printed_names(uses, "known-names").filter("printed != ''").groupBy("kind", "printed")
    return alike.agg(F.min(F.struct((-F.col("n")).alias("rank"), "name")).alias("best")).select("kind", "printed", F.col("best.name").alias("known"))


def recognise_names(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """``pages`` with a ``payload`` that spells parties and items as the known ``documents`` do.

    Print lacks case and accents.  A name becomes the known one with the same letters and digits, and stays as
    printed if there is none.
    """
    party, item = F.lit("party").alias("kind"), F.lit("item").alias("kind")
    parties = documents.filter(F.col("outcome") == policy.PARSED).select(party, F.col("entity_name").alias("name"))
    items = documents.filter("stored").select(item, F.explode("items.name").alias("name"))
    read = pages.withColumn("page", F.from_json("payload", PAYLOAD))
    # One row per name on a page, joined to what is known and gathered again as the page's own small dictionary.
    own = read.select("path", F.explode(F.array_union(
        F.transform(F.array("page.vendor_name", "page.client_name"), lambda n: F.struct(F.lit("party").alias("kind"), n.alias("name"))),
        F.transform(F.coalesce("page.items", F.array().cast("array<struct<name string, qty decimal(18,4), price decimal(18,4)>>")),
                    lambda i: F.struct(F.lit("item").alias("kind"), i["name"].alias("name"))))).alias("own")).select("path", "own.*")
    known_names = _printed_names(own, "names-on-pages").join(_best_known(parties.union(items)), ["kind", "printed"]).select("kind", "name", "known")
    entry = F.struct(F.concat_ws(":", "kind", "name").alias("key"), F.col("known").alias("value"))
    spelt = own.join(known_names, ["kind", "name"]).groupBy("path").agg(F.map_from_entries(F.collect_set(entry)).alias("spelt"))

    def name(kind: str, value: Column) -> Column:
        return F.coalesce(F.try_element_at("spelt", F.concat(F.lit(f"{kind}:"), value)), value)

    page = F.struct(*[
        F.transform("page.items", lambda i: F.struct(name("item", i["name"]).alias("name"), i["qty"].alias("qty"), i["price"].alias("price"))).alias(c)
        if c == "items" else name("party", F.col(f"page.{c}")).alias(c) if c in ("vendor_name", "client_name") else F.col(f"page.{c}").alias(c)
        for c in [field.split()[0] for field in PAYLOAD.split(", ") if field.split()[0] in read.schema["page"].dataType.names]])
    return read.join(spelt, "path", "left").withColumn("payload", F.to_json(page)).select(pages.columns)
