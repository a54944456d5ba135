"""Remove word sequences that occur more than once in a corpus, by recompression.

Recompression gives equal word sequences equal symbols (see ``repeats``).  Each window of
words has one of its symbols as its anchor, and equal windows have equal anchors.  So:

1. Anchors, about one per ten words, are counted over all texts.
2. Only windows whose anchor occurs again are named in full and counted; that verifies them.
3. Words in windows that occur again are removed.

Texts that are equal as a whole share one name and are looked at once.  Names have 64 bits:
among the windows of a billion documents, fewer than one in a million is confused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tallyframe.llm.repeats import anchors
from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.storage import stored, table
from tallyframe.llm.text_arrays import joined, window_names, word_bounds, word_names
from tallyframe.session import ship_package

WINDOW, ROUNDS = 35, 2


def _word_names(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per run of texts: its bounds, the names of all its words, and where each text's words begin."""
    for first, last, data, text_starts in joined(texts):
        begin, end = word_bounds(data)
        yield first, last, word_names(data, begin, end), np.searchsorted(begin, text_starts)


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are wanted; looks each run of equal neighbours up once.  ``wanted`` is sorted and not empty."""
    runs = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    different = values[runs]
    at = np.minimum(np.searchsorted(wanted, different), len(wanted) - 1)
    return np.repeat(wanted[at] == different, np.diff(runs, append=len(values)))


def _packed(rows: DataFrame) -> DataFrame:
    """Compress ``text``, so that moving texts between tasks costs less."""
    added = StructType([StructField("text", BinaryType())])

    def compress(texts: list[str | None]) -> list[list[bytes]]:
        packer = zstandard.ZstdCompressor(3)
        return [[packer.compress((t or "").encode("utf-8", "surrogatepass")) for t in texts]]

    return with_text_columns(rows, "text", added, compress)


def _unpacked(text: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text)


def repeated_windows(texts: DataFrame, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """``(name, starts)`` per different text: the first words of its windows that also start elsewhere.

    ``texts`` has a column ``name``, equal for equal texts, and ``text``.  Copies of a text count
    as one here.  Texts without such windows are left out.
    """
    ship_package(texts.sparkSession)

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, last, words, firsts in _word_names(list(batch["text"])):
                _, found, places = anchors(words, window, rounds, firsts)
                owner = np.searchsorted(firsts, places, "right") - 1
                order = np.lexsort((found, owner))
                found, owner = found[order], owner[order]
                new = np.ones(len(found) + 1, bool)
                new[1:-1] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                once = np.flatnonzero(new[:-1])
                yield pd.DataFrame({"anchor": found[once].view(np.int64), "name": batch["name"].to_numpy()[first:last][owner[once]],
                                    "again": ~new[once + 1]})

    def name_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # an anchor that occurs again in one text does so in all, so texts can share one list
            shared = np.unique(np.concatenate(batch["anchors"].to_list()).astype(np.int64).view(np.uint64))
            texts = [_unpacked(text).decode("utf-8", "surrogatepass") for text in batch["text"]]
            for first, last, words, firsts in _word_names(texts):
                starts = np.flatnonzero(_among(anchors(words, window, rounds, firsts)[0], shared))
                owner = np.searchsorted(firsts, starts, "right") - 1
                yield pd.DataFrame({"window": window_names(words, window)[starts].view(np.int64),
                                    "name": batch["name"].to_numpy()[first:last][owner], "start": (starts - firsts[owner]).astype(np.int32)})

    found = texts.mapInPandas(find_anchors, "anchor long, name long, again boolean")
    shared = (found.groupBy("anchor").agg(F.min("name").alias("low"), F.max("name").alias("high"), F.max("again").alias("again"))
              .filter("low != high OR again").select("anchor"))
    by_text = found.join(shared, "anchor").groupBy("name").agg(F.collect_set("anchor").alias("anchors"))
    each = _packed(texts).groupBy("name").agg(F.first("text").alias("text"))
    windows = stored(each.join(by_text, "name").mapInPandas(name_windows, "window long, name long, start int"), "windows")
    often = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    return windows.join(often, "window").groupBy("name").agg(F.collect_list("start").alias("starts"))


def without_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with the words that lie in a repeated window removed, and ``n_words`` and ``n_removed``.

    Every occurrence goes, the first included; what is left is judged on the texts as they
    came.  Words are joined by single spaces.  Null, empty and blank texts become empty, and
    texts shorter than a window keep all words.  Repeated rows repeat each other's windows.
    """
    hidden = "name of the text"
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", text_col.lower())]
    text = F.coalesce(docs[f"`{text_col}`"], F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("name"), text.alias("text"))
    copied = texts.groupBy("name").agg(F.count("*").alias("copies")).filter("copies > 1")
    marks = repeated_windows(texts, window, rounds).join(copied, "name", "full").withColumnRenamed("name", hidden)
    rows = _packed(docs.select(*[docs[f"`{c}`"] for c in kept], F.xxhash64(text).alias(hidden), text.alias("text")))
    marked = rows.join(marks, hidden, "left").drop(hidden)
    made = StructType([StructField(text_col, StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])

    @F.pandas_udf(made)
    def cut(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for packed, starts, copies in parts:
            rows = []
            for text, some, copied in zip(packed, starts, copies.notna()):
                words = _unpacked(text).split()
                change = np.zeros(len(words) + window, np.int64)
                begin = np.arange(len(words) - window + 1) if copied else np.asarray([] if some is None else some, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + window, -1)
                left = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
                rows.append((b" ".join(left).decode("utf-8", "surrogatepass"), len(words), len(words) - len(left)))
            yield pd.DataFrame(rows, columns=made.names)

    done = marked.select(*[F.col(f"`{c}`") for c in kept], cut("text", "starts", "copies").alias("cut"))
    return done.select(*[F.col(f"`{c}`") for c in kept], "cut.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the others."""
    rows = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
