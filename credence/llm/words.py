"""Words of texts as NumPy arrays: splitting, hashing and sliding windows.

Tasks receive texts as UTF-8 bytes in Arrow batches. A batch is worked on in
slices of a few megabytes, so that memory per task depends on neither the
number of documents nor the batch size; only a single longer text makes a
slice longer. A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2_000_000

_WHITE = bytes([9, 10, 11, 12, 13, 32])
# Words are runs of anything but ASCII white space; letters stay as they are.
AS_WRITTEN = bytes(32 if b in _WHITE else b for b in range(256))
# The same words with A-Z lower-cased.
LOWER = AS_WRITTEN.lower()
# Words are runs of ASCII digits, letters (lower-cased) and non-ASCII characters.
ALPHANUMERIC = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 8)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of several texts, in order: ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = _power_table(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.multiply(_BYTE_CODES[self.data], up[:len(self.data)], out=sums[1:])
        np.add.accumulate(sums, out=sums)
        return _mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.ends[word]].tobytes()


def split(texts: list[bytes], table: bytes) -> Words:
    """The words of ``texts`` after mapping their bytes through ``table``."""
    data = np.frombuffer(b"\n".join([*texts, b""]).translate(table), np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    np.not_equal(data, 32, out=inside[1:], casting="unsafe")
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes, regardless of text borders."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, seed, np.uint64)
    factor = np.uint64(0xD6E8FEB86659FD93)
    for i in range(width):
        out *= factor
        out += hashes[i:i + n]
    return _mix(out)


def inside_one_text(words: Words, width: int) -> np.ndarray:
    """Whether the window of ``width`` words starting at each word stays within one text.

    Has one entry per window of ``window_hashes``.
    """
    n = max(0, int(words.first[-1]) - width + 1)
    room = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.arange(width, n + width) <= room


def cover(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in any of the spans ``starts[i]:ends[i]``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of one value per word, for each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def with_bytes(docs: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """The named columns and the text as UTF-8 bytes, which tasks read without decoding."""
    return docs.select(*columns, F.col(text).cast("binary").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes each in the column ``text``."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.nan_to_num(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(float)) if len(batch) else []
        start = 0
        total = 0.0
        for row, size in enumerate(sizes):
            if row > start and total + size > limit:
                yield batch.slice(start, row - start), [t or b"" for t in column.slice(start, row - start).to_pylist()]
                start, total = row, 0.0
            total += size
        if start < len(batch):
            yield batch.slice(start), [t or b"" for t in column.slice(start).to_pylist()]


def keyed(docs: DataFrame, column: str, fields: str) -> T.StructType:
    """Schema of results per document: ``column``, under the name doc_id, then ``fields`` in DDL."""
    return T.StructType([T.StructField("doc_id", docs.schema[column].dataType), *T.StructType.fromDDL(fields)])


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct ``row`` beside its text.

    With ``row`` as document id, an operator hands every column through, so
    its verdict can filter documents without a join.
    """
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), "text")
