"""Words, word hashes and window hashes shared by the corpus operators.

A word is a run of bytes other than the six ASCII white-space characters, so one
definition serves every language and no letter is ever changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

# The same words as ``words`` below, for Spark's regular-expression functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD95))
_ROWS_AT_ONCE = 512


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8; ``lower`` changes only A-Z. Null has none."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, many: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, many), np.uint64, len(many))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WindowHashes:
    """Hashes of all windows of ``width`` words, from word hashes, in linear time.

    A window's hash is a polynomial in its word hashes, modulo 2**64, read off
    prefix sums. ``which`` picks one of two independent functions.
    """

    def __init__(self, width: int, which: int = 0):
        self.width, self.base, self.which = width, _BASES[which], which
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 2 * len(self.powers), 4096)
            inverse = np.uint64(pow(int(self.base), -1, 2**64))
            steps = np.full(n, self.base), np.full(n, inverse)
            for s in steps:
                s[0] = 1
            self.powers, self.inverses = (np.multiply.accumulate(s) for s in steps)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        n = len(hashes)
        if n < self.width:
            return np.empty(0, np.uint64)
        self._grow(n)
        h = mixed(hashes ^ self.base) if self.which else hashes
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(h * self.powers[:n], out=sums[1:])
        return mixed((sums[self.width:] - sums[:-self.width]) * self.inverses[:n - self.width + 1])


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict[str, object]]], schema: str
             ) -> DataFrame:
    """Run Python over the rows of ``df``, a few hundred at a time.

    ``make`` is called once per task and returns a function from columns (lists)
    to output columns (lists or arrays of equal length, any number of rows).
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)
        step = make()
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                out = step({n: part.column(k).to_pylist() for k, n in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)
