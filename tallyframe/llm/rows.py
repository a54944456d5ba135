"""Add columns computed from a text to a table's rows, keeping all other columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyframe.session import ship_package

Compute = Callable[[list[str | None]], Sequence[Sequence]]


def with_text_columns(rows: DataFrame, text_col: str, added: StructType, compute: Compute) -> DataFrame:
    """Append the columns of ``added``; ``compute`` turns a list of texts into one sequence per column.

    Values of the other columns pass through unread, whatever their types and nulls.
    A new column replaces one of the same name.
    """
    ship_package(rows.sparkSession)
    names = {field.name.lower() for field in added}
    kept = [name for name in rows.columns if name.lower() not in names]
    types = [to_arrow_type(field.dataType) for field in added]
    hidden = "text read for new columns"
    own = rows.select(*[rows[f"`{name}`"] for name in kept], rows[f"`{text_col}`"].alias(hidden))
    out = [*kept, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(batch.column(len(kept)).to_pylist())
            made = [pa.array(v, type=t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], names=out)

    return own.mapInArrow(run, StructType([*own.schema.fields[:-1], *added.fields]))
