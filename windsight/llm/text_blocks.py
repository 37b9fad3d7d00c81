"""Shared helpers: reading text tables, Arrow batch maps and word hashing.

Words are runs of bytes other than ASCII white space, so ``bytes.split``
finds them without decoding the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windsight.session import ship_package

#: Distinct words whose hashes a Python worker remembers before it starts over.
REMEMBERED_WORDS = 200_000


def read_text_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """Apply ``rows`` to every Arrow batch; it returns the output columns by
    name, in the order and types of ``schema``, a struct or DDL of plain types."""
    ship_package(df.sparkSession)
    names = schema.names if isinstance(schema, StructType) else [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = rows(batch)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in map(out.get, names)], names)

    return df.mapInArrow(run, schema)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of each text; a null text has none."""
    values = batch.column(column).cast(pa.large_binary()).to_pylist()
    return [v or b"" for v in values]


class _WordHash(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHash()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer, so that comparing values is like drawing lots."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, by doubling."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        total = np.zeros(n, np.uint64)
        power, span, block, at = pow(_BASE, 1, 1 << 64), 1, words, 0
        while True:
            if size & span:
                total = total * np.uint64(power) + block[at:at + n]
                at += span
            if span * 2 > size:
                return mix(total)
            block = block[:-span] * np.uint64(power) + block[span:]
            power = power * power % (1 << 64)
            span *= 2


def cover(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Mask of the ``size`` places that lie in ``[s, s + width)`` for a start s."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, size), -1)
    return np.cumsum(edges[:-1]) > 0


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
