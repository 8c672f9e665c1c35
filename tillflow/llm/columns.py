"""Adding Python-made columns to a table without passing its other columns through Python's row lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_ROWS_AT_ONCE = 512


def with_row_results(df: DataFrame, inputs: list[str], make: Callable[[], Callable[[dict], dict]], added: str
                     ) -> DataFrame:
    """``df`` with the columns ``added`` (a schema string), computed from ``inputs``.

    ``make`` is called once per task and returns a function from input columns to
    added columns, one value per row. Columns of the same names are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    fields = StructType([*kept, *new.fields])
    places = [df.columns.index(f.name) for f in kept]
    read = {name: df.columns.index(name) for name in inputs}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, arrow = make(), to_arrow_schema(new)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                out = step({name: part.column(k).to_pylist() for name, k in read.items()})
                arrays = [part.column(k) for k in places] + [pa.array(out[f.name], f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(arrays, names=fields.names)

    return df.mapInArrow(run, fields)
