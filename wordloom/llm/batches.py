"""Run a vectorised text function over a DataFrame in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wordloom.llm.words import CHUNK_BYTES, pieces


def map_texts(
    df: DataFrame,
    rows: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    text: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `rows` to pieces of `df` whose texts take about `size` bytes together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, size):
                yield rows(piece)

    return df.mapInArrow(run, schema)


def add_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    fields: str,
    text: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns that `compute` derives from the text column.

    An input column named like a new one is replaced by it; all others pass unchanged.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in df.columns if c not in new.names]

    def rows(piece: pa.RecordBatch) -> pa.RecordBatch:
        made = compute(piece.column(piece.schema.get_field_index(text)))
        arrays = [piece.column(piece.schema.get_field_index(c)) for c in kept]
        return pa.RecordBatch.from_arrays(arrays + [made[c] for c in new.names], names=[*kept, *new.names])

    return map_texts(df, rows, StructType([df.schema[c] for c in kept] + new.fields), text, size)
