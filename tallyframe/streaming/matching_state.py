"""Receipts matched to invoice lines as they arrive, with open lines in Spark's keyed state store.

The extraction stream writes the item lines of new documents (``ledger_stream``).  This second stream
reads them and keeps, for each side and exact item name, the queue of its open invoice lines.  A receipt
touches the oldest lines only, and completed lines leave the state, so the work of a micro-batch follows
the lines it brings and not what is open.  The same state keeps each item's totals for the fulfilment report.

All lines of an item in one batch of the extraction stream lie in one file, so they arrive together and in
order.  Lines at or below the last one applied are repeats, for example of a batch that was written twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tallyframe.functions import policy
from tallyframe.functions.fifo import COMPLETED, PARTIAL, SCALE
from tallyframe.operators.reconcile import invoice_lines_in, receipt_lines_in
from tallyframe.streaming.state import stream_settings

DEC, DEC38 = "decimal(18,4)", "decimal(38,4)"
LINES = ("side string, item_name string, is_receipt boolean, seq long, line_no int, parent_id string, "
         "qty decimal(18,4), price decimal(18,4)")
RESULT = ("side string, receipt_seq long, receipt_line_no int, receipt_id string, item_name string, qty_received decimal(18,4), "
          "unit_price decimal(18,4), invoice_seq long, invoice_line_no int, invoice_id string, fulfilled_after decimal(38,4), "
          "status_after string, last_seq long, last_line long, total decimal(38,4), got decimal(38,4)")
# Quantities travel as integers scaled by 10**4, prices as text: both stay exact, and neither is ever NaN.
_OUTPUT = ("side string, receipt_seq long, receipt_line_no int, receipt_id string, item_name string, qty_scaled long, price string, "
           "invoice_seq long, invoice_line_no int, invoice_id string, fulfilled_scaled long, status_after string, "
           "last_seq long, last_line long, total_scaled long, got_scaled long")
_TYPES = {name: {"long": "Int64", "int": "Int32", "string": object}[kind] for name, kind in (c.split() for c in _OUTPUT.split(", "))}
#: Lines of an item that lie in one value of the state store.
BLOCK = 64
#: Shares that the items are dealt to; a task holds the new lines of one share at a time.
SHARES = 512
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def item_lines(log: DataFrame) -> DataFrame:
    """The lines of stored documents in the form this stream reads, each item's in one partition."""
    invoices = invoice_lines_in(log).select(
        "side", "item_name", F.lit(False).alias("is_receipt"), "seq", "line_no", "parent_id", "qty", "price")
    receipts = receipt_lines_in(log).select(
        "side", "item_name", F.lit(True).alias("is_receipt"), F.col("receipt_seq").alias("seq"), F.col("receipt_line_no").alias("line_no"),
        F.col("receipt_id").alias("parent_id"), F.col("qty_received").alias("qty"), F.col("unit_price").alias("price"))
    return invoices.unionByName(receipts).repartition("side", "item_name")


class OpenLines(StatefulProcessor):
    """The open invoice lines of a share of the items: a queue for each, kept in blocks of places.

    A call to the state store or a frame of rows costs far more than a line, so many items are handled at once
    and lines next to each other are read and written together.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.queues = handle.getMapState(
            "queues", "item string", "head long, tail long, last_seq long, last_line long, lines long, total long, counted long, got long")
        self.blocks = handle.getMapState("blocks", "item string, block long", "lines string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # One micro-batch's lines of the share: bounded by the trigger size.
        batch = pd.concat(list(rows)).sort_values(["side", "item_name", "seq", "line_no"])
        lines = zip(*[batch[c].tolist() for c in ("side", "item_name", "is_receipt", "seq", "line_no", "parent_id", "qty_scaled", "has_qty", "price")])
        out = []
        for (side, item), of_item in groupby(lines, itemgetter(0, 1)):
            out += self._item(side, item, of_item)
        # Column by column, as a frame of mixed rows would turn long numbers with gaps into floats.
        values = zip(*out) if out else [()] * len(_TYPES)
        yield pd.DataFrame({name: pd.array(list(column), dtype=kind) for (name, kind), column in zip(_TYPES.items(), values)})

    def _item(self, side: str, item: str | None, batch: Iterator[tuple]) -> list[tuple]:
        """Apply the new lines of one item in order; returns its receipt lines and its totals."""
        name = side if item is None else f"{side}:{item}"
        head, tail, last_seq, last_line, lines, total, counted, got = self.queues.getValue((name,)) or (0, 0, -1, -1, 0, 0, 0, 0)
        blocks, changed, out = {}, set(), []

        def block(place: int) -> list:
            number = place // BLOCK
            if number not in blocks:
                stored = self.blocks.getValue((name, number))
                blocks[number] = json.loads(stored[0]) if stored else []
            return blocks[number]

        for _, _, is_receipt, seq, line_no, parent, qty, has_qty, price in batch:
            if (seq, line_no) <= (last_seq, last_line):
                continue
            last_seq, last_line = seq, line_no
            if not is_receipt:
                lines, total, counted = lines + 1, total + qty, counted + has_qty
                if has_qty and item is not None:
                    block(tail).append([seq, line_no, parent, qty, 0])
                    changed.add(tail // BLOCK)
                    tail += 1
                continue
            match = (None,) * 5
            if has_qty and item is not None and head < tail:
                line = block(head)[head % BLOCK]
                line[4], got = line[4] + qty, got + qty
                done = line[4] >= line[3]
                match = (*line[:3], line[4], COMPLETED if done else PARTIAL)
                changed.add(head // BLOCK)
                if done:
                    block(head)[head % BLOCK] = None
                    head += 1
            out.append((side, seq, line_no, parent, item, qty if has_qty else None, price, *match, *(None,) * 4))
        for number in changed:
            # The block that the next line goes to stays, so that its lines keep their places.
            if head < min(tail, (number + 1) * BLOCK) or (number == tail // BLOCK and tail % BLOCK):
                self.blocks.updateValue((name, number), (json.dumps(blocks[number]),))
            elif self.blocks.containsKey((name, number)):
                self.blocks.removeKey((name, number))
        self.queues.updateValue((name,), (head, tail, last_seq, last_line, lines, total, counted, got))
        if lines:
            out.append((side, None, None, None, item, None, None, *(None,) * 5, last_seq, last_line, total if counted else None, got))
        return out

    def close(self) -> None:
        pass


def start(spark: SparkSession, lines_dir: str, output_dir: str, checkpoint: str, available_now: bool = True):
    """Match the lines that the extraction stream writes to ``lines_dir``; results go to ``output_dir`` exactly once."""
    # A repeated batch replaces its files; those that vanished come again under other names.
    lines = spark.readStream.schema(LINES).option("ignoreMissingFiles", True).option("recursiveFileLookup", True).parquet(lines_dir)
    scaled = lines.select(
        "side", "item_name", "is_receipt", "seq", F.col("line_no").cast("long"), "parent_id", F.col("qty").isNotNull().alias("has_qty"),
        F.coalesce((F.col("qty") * SCALE).cast("long"), F.lit(0)).alias("qty_scaled"), F.col("price").cast("string").alias("price"))
    shared = scaled.withColumn("share", F.pmod(F.xxhash64("side", "item_name"), F.lit(SHARES)))
    found = shared.groupBy("share").transformWithStateInPandas(OpenLines(), _OUTPUT, "append", "none")

    def unscaled(name, kind):
        return (F.col(name).cast("decimal(38,0)") / F.lit(SCALE)).cast(kind)

    result = found.select(
        "side", "receipt_seq", "receipt_line_no", "receipt_id", "item_name", unscaled("qty_scaled", DEC).alias("qty_received"),
        F.col("price").cast(DEC).alias("unit_price"), "invoice_seq", "invoice_line_no", "invoice_id",
        unscaled("fulfilled_scaled", DEC38).alias("fulfilled_after"), "status_after",
        "last_seq", "last_line", unscaled("total_scaled", DEC38).alias("total"), unscaled("got_scaled", DEC38).alias("got"))
    writer = result.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint).outputMode("append")
    with stream_settings(spark, _ROCKSDB):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every receipt line applied so far, with the invoice line it went to."""
    return spark.read.schema(RESULT).parquet(output_dir).filter("receipt_seq IS NOT NULL").drop("last_seq", "last_line", "total", "got")


def fulfilment(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per item, the quantity invoiced to clients and received so far, from the latest of its totals."""
    rows = spark.read.schema(RESULT).parquet(output_dir).filter(
        F.col("receipt_seq").isNull() & (F.col("side") == F.lit(policy.SIDE_RECEIVABLE)))
    latest = F.max_by(F.struct("total", "got"), F.struct("last_seq", "last_line"))
    return rows.groupBy("item_name").agg(latest.alias("last")).select("item_name", "last.*")
