"""Documents packed into fixed-length token sequences with little slack.

Packing is by minimum bin slack: for each sequence a subset-sum search over
the lengths still available finds the fullest combination that holds the
longest of them, and that combination is taken out. Only how many pieces have
which length matters for this, so the search works on at most ``capacity``
counts, whatever the number of documents: a combination found once is taken
as often as the counts allow. Each piece then finds its sequence from its
length and its running number among the pieces of that length.
"""

from __future__ import annotations

import os
import secrets
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.llm.tokens import encoder
from credence.session import run_folder, table_path

CAPACITY = 1024
# The token that ends every document.
END = 2


def fullest(available: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most as often as it is available, whose sum comes closest to ``room`` from below."""
    steps = []
    reached = 1  # bit s: a sum of s can be made
    for length in sorted(available, reverse=True):
        times = min(available[length], room // length)
        part = 1
        while times > 0 and not reached >> room & 1:
            part = min(part, times)
            steps.append((length, part, reached))
            reached |= reached << length * part & (2 << room) - 1
            times -= part
            part *= 2
    total = reached.bit_length() - 1
    chosen = []
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * part
            total -= length * part
    return chosen


def combinations(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """How often to build which sequence, until every piece is used; ``counts`` gives the pieces of each length."""
    left = {length: n for length, n in counts.items() if n}
    while left:
        longest = max(left)
        rest = {length: n - (length == longest) for length, n in left.items()}
        chosen = [longest, *fullest(rest, capacity - longest)]
        used = Counter(chosen)
        times = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        yield times, chosen


def _places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Columns: length, first number, pieces per sequence, first sequence, offset; sorted by length and number.

    A row says where the pieces of one length go from the given number on.
    """
    taken, rows, sequence = Counter(), [], 0
    for times, chosen in combinations(counts, capacity):
        offset = 0
        for length, n in sorted(Counter(chosen).items(), reverse=True):
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", capacity: int = CAPACITY,
                 end: int = END, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and the end token, cut into pieces of at most ``capacity`` ids.

    Only longer documents are cut; their first piece is the one that may be
    shorter. A NULL text counts as empty. Columns: doc_id, piece, start,
    length, ids_crc32, ids (NULL unless ``with_ids``), and task and number,
    which count the pieces of each length in a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        task, seen = secrets.randbits(63), Counter()
        for batch, texts in w.slices(batches):
            rows, at = [], []
            for i, ids in enumerate(encode([t.decode("utf-8", "replace") for t in texts])):
                ids += struct.pack("<I", end)
                stop, start, piece = len(ids) // 4, 0, 0
                while start < stop:
                    length = (stop - start - 1) % capacity + 1 if piece == 0 else capacity
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((piece, start, length, zlib.crc32(own), own if with_ids else None, task, seen[length]))
                    at.append(i)
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.record_batch([batch.column(0).take(pa.array(at)), *map(pa.array, columns, kinds)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "number"])

    schema = w.keyed(docs, doc_id, "piece int, start long, length long, ids_crc32 long, ids binary, task long, number long")
    return w.with_bytes(docs.select(F.col(doc_id).alias("doc_id"), "text"), "doc_id").mapInArrow(
        cut, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to a written table of ``token_pieces``."""
    own = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = own.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n"))
    counts = {r["length"]: r["n"] for r in own.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    length, first, each, sequence, offset = _places(counts, capacity).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (length << 48) + first
        for batch in batches:
            own_length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy() + batch.column("before").to_numpy()
            row = np.searchsorted(keys, (own_length << 48) + number, "right") - 1
            turn, slot = np.divmod(number - first[row], each[row])
            keep = [n for n in batch.schema.names if n not in ("task", "number", "before")]
            yield pa.record_batch([*(batch.column(n) for n in keep), sequence[row] + turn, offset[row] + slot * own_length],
                                  names=[*keep, "sequence_id", "offset"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name not in ("task", "number"))
    return (pieces.join(earlier.select("length", "task", "before"), ["length", "task"])
            .select(*pieces.columns, "before").mapInArrow(place, f"{kept}, sequence_id long, offset long"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens.

    ``tokenizer`` is a tokenizer file; by default byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names.
    """
    return pack_documents(spark, spark.read.parquet(table_path(base_dir, "documents")), tokenizer)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of ``docs`` with its place in a packed sequence."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "token_pieces")
    token_pieces(docs, tokenizer).drop("ids").write.parquet(folder)
    return pack(spark.read.parquet(folder))
