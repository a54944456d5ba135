"""Pages printed for these tests, with made-up parties and goods, are read back as payloads."""

import datetime
import json
import random
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.functions import names
from tallyframe.functions.typeface import HEIGHT, WIDTH, glyphs
from tallyframe.operators.reading import document_extraction, recognise_names
from tallyframe.plans import jobs
from tallyframe.plans.ledger import ADJUSTMENT_SCHEMA
from tallyframe.sources import inflation, payloads

US = "TALLOWFIELD TRADING LTD"
ROWS = [("PAPER CLIP, A3 (SKU 00FF12)", "12", "4.15"), ("J&Q ZINC BOX-LID", "1.5", ""), ("GLUE", "3", "1200.0005")]


def png(lines, margin=(3, 4), scale=1, stray=0, cut=None):
    width = max(map(len, lines), default=20) + 2
    dots = np.zeros((margin[1] + 10 * (len(lines) + 1), margin[0] + 6 * width), np.uint8)
    marks = glyphs()
    for y, line in enumerate(lines):
        for x, mark in enumerate(line):
            bits = np.array([marks[mark] >> i & 1 for i in range(WIDTH * HEIGHT - 1, -1, -1)]).reshape(HEIGHT, WIDTH)
            top, left = margin[1] + 10 * y, margin[0] + 6 * x
            dots[top:top + HEIGHT, left:left + WIDTH] = bits
    dots = dots.repeat(scale, 0).repeat(scale, 1)
    rng = random.Random(len(lines))
    for _ in range(stray):
        dots[rng.randrange(dots.shape[0]), rng.randrange(dots.shape[1])] ^= 1
    raw = b"".join(b"\0" + np.packbits(1 - row).tobytes() for row in dots)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    head = struct.pack(">IIBBBBB", dots.shape[1], dots.shape[0], 1, 0, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))[:cut]


def table(prices_first):
    if prices_first:
        return ["    QTY       PRICE  ITEM", *[f"{q:>7}  {p:>10}  {n}" for n, q, p in ROWS]]
    return [f"{'ITEM':40}{'QTY':>8}{'PRICE':>12}", *[f"{n:40}{q:>8}{p:>12}".rstrip() for n, q, p in ROWS]]


def printed(title, sender, receiver, prices_first=False, without=()):
    fields = {"NO": "AB-0071", "DATE": "2024-02-29", "FROM": sender, "TO": receiver}
    fields = [f"{k}: {v}" for k, v in fields.items() if k not in without]
    top = [f"{title:40}{fields.pop(1)}", *fields] if prices_first else [title, "", *fields]
    return [*top, "", *table(prices_first), "", "TOTAL: 49.80"]


@pytest.fixture(scope="module")
def read(spark):
    pages = {
        "a/sent.png": png(printed("INVOICE", US, "NORTH & SONS")),
        "a/double.PNG": png(printed("RECEIPT", "QUAY (WEST) CO.", US, True), scale=2, stray=20),
        "a/no_sender.png": png(printed("INVOICE", US, "NORTH & SONS", True, ["FROM"]), (0, 0), stray=8),
        "a/no_number.png": png(printed("RECEIPT", US, "NORTH & SONS", without=["NO", "TO"]), (5, 9)),
        "a/note.png": png(printed("DELIVERY NOTE", "QUAY (WEST) CO.", US)),
        "b/blank.png": png([], stray=6), "b/white.png": png([]), "b/empty.png": b"", "b/broken.png": png(printed("INVOICE", US, "X"), cut=300),
        "b/text.jpg": b"no image", "c/other.tmp": png(["INVOICE"]),
    }
    at = datetime.datetime(2024, 3, 1)
    files = spark.createDataFrame([(p, at, len(c), bytearray(c)) for p, c in pages.items()], "path string, modificationTime timestamp, length long, content binary")
    return {r.path: r for r in document_extraction(files).collect()}


def test_outcomes(read):
    assert {p: r.outcome for p, r in read.items() if p[0] == "b"} == {
        "b/blank.png": "blank", "b/white.png": "blank", "b/empty.png": "unreadable", "b/broken.png": "unreadable", "b/text.jpg": "unreadable"}
    assert all((r.payload is None) == (r.outcome != "read") for r in read.values()) and "c/other.tmp" not in read


def test_fields_and_items(read):
    items = [{"name": n, "qty": float(q)} | ({"price": float(p)} if p else {}) for n, q, p in ROWS]
    common = {"id": "AB-0071", "date": "2024-02-29", "total": 49.8, "items": items}
    expected = {
        "a/sent.png": {"type": "inv_sent", "client_name": "NORTH & SONS"},
        "a/double.PNG": {"type": "rec_rec", "vendor_name": "QUAY (WEST) CO.", "client_name": US},
        "a/no_sender.png": {"type": "inv_sent", "client_name": "NORTH & SONS"},
        "a/no_number.png": {"type": "rec_sent", "id": None},
        "a/note.png": {"type": "delivery note", "vendor_name": "QUAY (WEST) CO.", "client_name": US},
    }
    for path, fields in expected.items():
        found = json.loads(read[path].payload)
        assert found.pop("confidence_score") > 95
        assert found == {k: v for k, v in (common | fields).items() if v is not None}, path


def test_ingestion_takes_the_payloads(spark, read):
    rows = [(i, p, datetime.datetime(2024, 3, 2), r.payload) for i, (p, r) in enumerate(read.items()) if r.payload]
    parsed = payloads.decode(spark.createDataFrame(rows, payloads.EXTRACTIONS_SCHEMA)).collect()
    assert {r.outcome for r in parsed} == {"parsed"} and all(len(r["items"]) == 3 for r in parsed)


def test_no_pages(spark):
    assert document_extraction(spark.createDataFrame([], "path string, modificationTime timestamp, content binary")).collect() == []


def test_a_name_is_converted_once_for_all_its_uses(spark, tmp_path, monkeypatch):
    seen = tmp_path / "seen"

    @F.pandas_udf("string")
    def noted(values: pd.Series) -> pd.Series:
        with open(seen, "a") as file:
            file.writelines(f"{value}\n" for value in values)
        return values.str.upper()

    monkeypatch.setattr(names, "printed_name", noted)
    documents = spark.range(500).selectExpr("'parsed' AS outcome", "'Quay' AS entity_name", "true AS stored", "array(named_struct('name', 'Glue')) AS items")
    pages = spark.createDataFrame([("a.png", '{"vendor_name": "QUAY", "items": [{"name": "GLUE"}]}')], "path string, payload string")
    assert json.loads(recognise_names(pages, documents).first().payload) == {"vendor_name": "Quay", "items": [{"name": "Glue"}]}
    assert len(seen.read_text().splitlines()) < 50


def test_an_inbox_is_added_to_the_ledger_once(spark, tmp_path):
    inbox, root = tmp_path / "inbox", str(tmp_path / "ledger")
    known = {"id": "K1", "type": "inv_sent", "client_name": "Nørth & Sons", "items": [{"name": "J&Q zinc BOX-LID", "qty": 9, "price": 1}, {"name": "Glüe", "qty": 1, "price": 2}]}
    responses = [(5, "old.png", datetime.datetime(2024, 1, 1), json.dumps(known))]
    spark.createDataFrame(responses, payloads.EXTRACTIONS_SCHEMA).write.parquet(str(tmp_path / "in" / "extractions.parquet"))
    feed, adjustments = spark.createDataFrame([], inflation.FEED_SCHEMA), spark.createDataFrame([], ADJUSTMENT_SCHEMA)
    feed.write.parquet(str(tmp_path / "in" / "inflation_feed.parquet"))
    adjustments.write.parquet(str(tmp_path / "in" / "merit_adjustments.parquet"))
    jobs.ledger_build(spark, str(tmp_path / "in"), root)
    files = {"a/receipt.png": png(printed("RECEIPT", US, "NORTH & SONS")), "a/b/blank.PNG": png([]), "empty.png": b"", "notes.txt": b"stays"}
    for path, content in files.items():
        (inbox / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox / path).write_bytes(content)
    args = (spark, root, str(inbox), str(tmp_path / "archive"), feed, adjustments, datetime.datetime(2026, 1, 1))
    rows = [tuple(r) for r in jobs.inbox_process(*args).collect()]
    assert rows == [("a/receipt.png", "AB-0071", "rec_sent", "Nørth & Sons", True, 3, 2)]
    left = {str(p.relative_to(inbox)) for p in inbox.rglob("*") if p.is_file()}
    kept = {"/".join(p.relative_to(tmp_path / "archive").parts[1:]) for p in (tmp_path / "archive").rglob("*") if p.is_file() and p.suffix != ".crc"}
    assert left == {"notes.txt"} and kept == {"read/a/receipt.png", "blank/a/b/blank.PNG", "unreadable/empty.png"}
    assert jobs.inbox_process(*args).collect() == []
