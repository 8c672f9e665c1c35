"""Arrow batches cut by the size of their texts, so that a few very long ones never pile up in a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BYTES_AT_ONCE = 4 << 20


def by_text_size(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BYTES_AT_ONCE
                 ) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``most`` bytes of ``column``, or of a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]], schema: str) -> DataFrame:
    """Run Python over the rows of ``df``, which has a column ``text``, a few megabytes of text at a time.

    ``make`` is called once per task and returns a function from a piece of the table to output columns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, step = to_arrow_schema(fields), make()
        for piece in by_text_size(batches):
            out = step(piece)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)
