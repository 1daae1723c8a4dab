"""Shared helpers: per-text Arrow mapping and vectorised hashing of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 17), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word: runs of bytes other than ASCII white space."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~SPACE[raw]
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


def word_hashes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes; the same for the same word anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    weighted = (raw.astype(np.uint64) + np.uint64(1)) * _power("up", len(raw))[: len(raw)]
    weighted[SPACE[raw]] = 0
    return mix(np.add.reduceat(weighted, starts) * _power("down", len(raw))[starts])


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    return np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)


def map_texts(df: DataFrame, key: str, text: str, make: Callable[[], Callable[[str], tuple]],
              fields: Iterable[tuple[str, str]]) -> DataFrame:
    """The key and the fields that a function returns for each whole text (NULL counts as empty).

    ``make`` is called once per task and returns the function, so that what is
    costly to build is built once.
    """
    schema = T.StructType([df.schema[key]])
    for name, kind in fields:
        schema = schema.add(name, kind)
    arrow = [to_arrow_type(f.dataType) for f in schema.fields[1:]]

    def run(batches):
        function = make()
        for batch in batches:
            rows = [function(t or "") for t in batch.column(1).to_pylist()]
            columns = list(zip(*rows)) if rows else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, arrow))], schema.names)

    return df.select(key, text).mapInArrow(run, schema)


def most_frequent(rows: DataFrame, bound: int) -> tuple[int, pa.Table]:
    """The rows with the greatest counts ``n``, brought to the driver: all whose n has at least so many bits, ``bound`` rows at most."""
    bits = F.length(F.bin("n"))
    sizes = {r["bits"]: r["count"] for r in rows.groupBy(bits.alias("bits")).count().collect()}
    least, room = 65, bound
    while least > 1 and sizes.get(least - 1, 0) <= room:
        least -= 1
        room -= sizes.get(least, 0)
    return least, rows.where(bits >= least).toArrow()
