"""Printed characters of scanned pages as rows of a table.

Only this step looks at image files: it decodes a one-bit PNG, finds resolution and margins, and
cuts the page into character cells.  What the cells say is left to Spark (``operators.reading``).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyframe.functions.typeface import HEIGHT, WIDTH
from tallyframe.session import ship_package

#: A character cell: the dots of a glyph and the empty ones after them.
CELL_WIDTH, CELL_HEIGHT = WIDTH + 1, HEIGHT + 3
#: Pages whose cells make up one block of rows.
PAGES_HELD = 100
CELLS = "path string, modified_at timestamp, readable boolean, line int, place int, dots long"


def decode_png(content: bytes) -> np.ndarray:
    """The dots of a one-bit greyscale PNG, 1 for black; ValueError if it is broken off or of another kind."""
    if content[:8] != b"\x89PNG\r\n\x1a\n":
        raise ValueError("not a PNG file")
    at, size, data = 8, None, b""
    while at + 8 <= len(content):
        length, kind = struct.unpack(">I4s", content[at:at + 8])
        body = content[at + 8:at + 8 + length]
        if kind == b"IHDR" and len(body) == 13:
            *size, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", body)
            if (depth, colour, interlaced) != (1, 0, 0):
                raise ValueError("not a one-bit greyscale image")
        elif kind == b"IDAT":
            data += body
        at += length + 12
    if size is None:
        raise ValueError("no image header")
    width, height = size
    row_bytes = (width + 7) // 8
    try:
        rows = np.frombuffer(zlib.decompress(data), np.uint8).reshape(height, row_bytes + 1)
    except zlib.error as error:
        raise ValueError("broken image data") from error
    if rows[:, 0].any():
        raise ValueError("filtered rows are not expected in one-bit images")
    return 1 - np.unpackbits(rows[:, 1:], axis=1)[:, :width]


def _single_resolution(dots: np.ndarray) -> np.ndarray:
    """Halve an image whose dots come in squares of four, stray dots apart."""
    height, width = (n // 2 * 2 for n in dots.shape)
    rows = dots[:height:2, :width] + dots[1:height:2, :width]
    squares = rows[:, ::2] + rows[:, 1::2]
    whole = np.count_nonzero(squares == 4)
    return (squares >= 3).astype(np.uint8) if whole > np.count_nonzero(squares) - whole else dots


def character_cells(dots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, place and dots of every cell with two dots or more.

    The grid starts where the gaps between characters and lines hold the fewest dots.
    """
    dots = _single_resolution(dots)
    columns, rows = dots.sum(0), dots.sum(1)
    left = min(range(CELL_WIDTH), key=lambda x: columns[(x + WIDTH) % CELL_WIDTH::CELL_WIDTH].sum())
    top = min(range(CELL_HEIGHT), key=lambda y: sum(rows[(y + gap) % CELL_HEIGHT::CELL_HEIGHT].sum() for gap in range(HEIGHT, CELL_HEIGHT)))
    # A margin narrower than a cell may hide the start of the first one.
    framed = np.pad(dots, ((CELL_HEIGHT - top, CELL_HEIGHT), (CELL_WIDTH - left, CELL_WIDTH)))
    lines, places = framed.shape[0] // CELL_HEIGHT, framed.shape[1] // CELL_WIDTH
    cells = framed[:lines * CELL_HEIGHT, :places * CELL_WIDTH].reshape(lines, CELL_HEIGHT, places, CELL_WIDTH)
    bits = cells[:, :HEIGHT, :, :WIDTH].transpose(0, 2, 1, 3).reshape(lines, places, -1)
    line, place = np.nonzero(bits.sum(2) >= 2)
    weights = 1 << np.arange(WIDTH * HEIGHT - 1, -1, -1, dtype=np.int64)
    return line, place, bits[line, place].astype(np.int64) @ weights


def _cells_of_file(content: bytes | None) -> tuple[bool, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whether an image file is readable, and its character cells."""
    try:
        return True, character_cells(decode_png(content or b""))
    except ValueError:
        return False, (np.empty(0, np.int64),) * 3


def page_cells(files: DataFrame) -> DataFrame:
    """The character cells of image files ``(path, modificationTime, content)``, one row each.

    A page without any has a single row without ``dots``; ``readable`` is false there if the file could
    not be decoded, for example because it is empty or broken off.
    """
    ship_package(files.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_HELD):
                path, modified, content = batch.slice(start, PAGES_HELD).columns
                readable, cells = zip(*[_cells_of_file(c.as_py()) for c in content])
                counts = np.array([len(dots) for _, _, dots in cells])
                page = np.repeat(np.arange(len(counts)), np.maximum(counts, 1))
                none = (counts == 0)[page]
                columns = []
                for values, kind in zip(zip(*cells), (pa.int32(), pa.int32(), pa.int64())):
                    column = np.zeros(len(page), np.int64)
                    column[~none] = np.concatenate(values)
                    columns.append(pa.array(column, kind, mask=none))
                yield pa.RecordBatch.from_arrays([path.take(pa.array(page)), modified.take(pa.array(page)), pa.array(np.array(readable)[page]), *columns],
                                                 names=["path", "modified_at", "readable", "line", "place", "dots"])

    return files.select("path", F.col("modificationTime").alias("modified_at"), "content").mapInArrow(cut, CELLS)
