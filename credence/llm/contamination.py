"""Benchmark passages inside documents.

Every passage of ``window`` consecutive words of a benchmark item is looked
for in every document; an item with fewer words is one shorter passage. The
search is a prefix-filtered set join: a passage's shingles are ordered by how
rare they are in the documents, and as all of them must occur, its rarest one
suffices as join key. A key found in a document fixes where the passage would
have to lie; it must fit into the document there (length and position), and
then all its words are compared.

Memory: passages are searched in blocks of ``block_passages``. Only a block's
index travels to the tasks, so its size does not depend on the benchmark's.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.session import run_folder, table_path

SHINGLE = 5


class _Membership:
    """Finds hashes in a sorted array; a small bit table turns most others away first."""

    BITS = 20

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[keys >> np.uint64(64 - self.BITS)] = True

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - self.BITS)])
        found = np.searchsorted(self.keys, hashes[at])
        found[found == len(self.keys)] = 0
        return at[self.keys[found] == hashes[at]] if len(self.keys) else at[:0]


def _passages(items: DataFrame, item_id: str, window: int) -> DataFrame:
    """One row per passage: the item's id and the hashes of the passage's words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches):
            words = w.split(texts, w.ALPHANUMERIC)
            hashes = words.hashes()
            ids, found = [], []
            for item, a, b in zip(batch.column(0).to_pylist(), words.first[:-1], words.first[1:], strict=True):
                own = {hashes[s:min(s + window, b)].tobytes() for s in range(a, max(a + (b > a), b - window + 1))}
                ids += [item] * len(own)
                found += sorted(own)
            yield pa.record_batch({"item": pa.array(ids, pa.string()), "words": pa.array(found, pa.binary())})

    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), "text")
    return w.with_bytes(named, "item").mapInArrow(cut, "item string, words binary")


class _Index:
    """A block of passages, their shingles, and later the rarest shingle of each."""

    def __init__(self, rows: tuple, window: int):
        self.items = [r["item"] for r in rows]
        self.length = np.array([len(r["words"]) // 8 for r in rows], np.int64)
        self.words = np.zeros((len(rows), window), np.uint64)
        for i, r in enumerate(rows):
            self.words[i, :self.length[i]] = np.frombuffer(r["words"], np.uint64)
        self.widths = sorted({min(SHINGLE, int(n)) for n in self.length})

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, offset and hash of each shingle of the passages that are cut into this width."""
        own = np.flatnonzero(np.minimum(self.length, SHINGLE) == width)
        passage, offset, found = [], [], []
        for i in own:
            got = w.window_hashes(self.words[i, :self.length[i]], width, seed=width)
            passage.append(np.full(len(got), i))
            offset.append(np.arange(len(got)))
            found.append(got)
        return np.concatenate(passage), np.concatenate(offset), np.concatenate(found)

    def choose(self, frequency: dict[int, int]) -> None:
        """Keep each passage's rarest shingle as its key."""
        self.keys = {} if self.items else {1: (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))}
        for width in self.widths:
            passage, offset, found = self.shingles(width)
            rarity = np.array([frequency.get(int(x), 0) for x in found.view(np.int64)])
            order = np.lexsort((offset, found, rarity, passage))
            order = order[np.concatenate([[True], np.diff(passage[order]) > 0])]
            order = order[np.argsort(found[order], kind="stable")]
            self.keys[width] = found[order], passage[order], offset[order]


def _frequencies(docs: DataFrame, index: _Index) -> dict[int, int]:
    """How often each shingle of the block occurs in all documents."""
    if not index.items:
        return {}
    wanted = {width: np.unique(index.shingles(width)[2]) for width in index.widths}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {width: _Membership(keys) for width, keys in wanted.items()}
        totals = {width: np.zeros(len(keys), np.int64) for width, keys in wanted.items()}
        for _, texts in w.slices(batches):
            words = w.split(texts, w.ALPHANUMERIC)
            hashes = words.hashes()
            for width, keys in wanted.items():
                got = w.window_hashes(hashes, width, seed=width)[w.inside_one_text(words, width)]
                hit = np.searchsorted(keys, got[known[width].positions(got)])
                totals[width] += np.bincount(hit, minlength=len(keys))
        for width, keys in wanted.items():
            some = totals[width] > 0
            yield pa.record_batch({"shingle": keys[some].view(np.int64), "n": totals[width][some]})

    counted = w.with_bytes(docs).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {r["shingle"]: r["n"] for r in counted.collect()}  # at most the shingles of one block


def _matches(words: w.Words, hashes: np.ndarray, index: _Index, known: dict[int, _Membership]) -> tuple[np.ndarray, np.ndarray]:
    """Start and passage of each occurrence in a slice of documents."""
    doc, starts, passages = words.doc, [], []
    for width, (keys, passage, offset) in index.keys.items():
        got = w.window_hashes(hashes, width, seed=width)
        at = known[width].positions(got)
        low, high = np.searchsorted(keys, got[at], "left"), np.searchsorted(keys, got[at], "right")
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        start, which = at - offset[entry], passage[entry]
        fits = (start >= words.first[doc[at]]) & (start + index.length[which] <= words.first[doc[at] + 1])
        start, which = start[fits], which[fits]
        for k in range(index.words.shape[1]):
            same = (k >= index.length[which]) | (hashes[np.minimum(start + k, len(hashes) - 1)] == index.words[which, k])
            start, which = start[same], which[same]
        starts.append(start)
        passages.append(which)
    return np.concatenate(starts), np.concatenate(passages)


def _search(docs: DataFrame, doc_id: str, index: _Index) -> DataFrame:
    """Per document: its number of words, the spans covered by passages, and their items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {width: _Membership(keys) for width, (keys, _, _) in index.keys.items()}
        items = np.array(index.items, object)
        for batch, texts in w.slices(batches):
            words = w.split(texts, w.ALPHANUMERIC)
            start, which = _matches(words, words.hashes(), index, known)
            hit = np.zeros(words.first[-1] + 2, np.int8)
            hit[1:-1] = w.cover(start, start + index.length[which], words.first[-1])
            border = np.zeros(len(hit), bool)
            border[words.first + 1] = True  # a span ends with its document
            begin = np.flatnonzero(hit[1:] & ((hit[1:] > hit[:-1]) | border[1:]))
            end = np.flatnonzero(hit[:-1] & ((hit[1:] < hit[:-1]) | border[1:]))
            found = [[] for _ in texts]
            spans = [[] for _ in texts]
            doc = words.doc
            for d, item in sorted(set(zip(doc[start].tolist(), items[which].tolist(), strict=True))):
                found[d].append(item)
            for a, b in zip(begin.tolist(), end.tolist(), strict=True):
                d = doc[a]
                spans[d].append({"start": a - words.first[d], "end": b - words.first[d]})
            yield pa.record_batch([batch.column(0), pa.array(np.diff(words.first), pa.int64()),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(found, pa.list_(pa.string()))], names=["doc_id", "n_words", "spans", "items"])

    schema = w.keyed(docs, doc_id, "n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    return w.with_bytes(docs.select(F.col(doc_id).alias("doc_id"), "text"), "doc_id").mapInArrow(
        scan, schema)


# Merges overlapping spans (sorted by start) and sums their lengths.
_COVERED = """aggregate(array_sort(spans), struct(0L AS total, 0L AS reached),
    (a, s) -> struct(a.total + greatest(0L, s.end - greatest(s.start, a.reached)) AS total,
                     greatest(a.reached, s.end) AS reached), a -> a.total)"""


def find_passages(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", item_id: str = "item_id",
                  window: int = 13, block_passages: int = 200_000) -> DataFrame:
    """Where passages of benchmark ``items`` occur in ``docs``; both have a ``text`` column.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside
    any occurrence), spans (word ranges covered) and items (sorted ids of the
    items with an occurring passage). Words are runs of ASCII digits and
    letters, lower-cased, and non-ASCII characters. NULL or empty texts have
    no words: such documents have no hits, such items no passages. An item
    with a NULL id has the id ''. Other columns of either table are ignored.
    """
    def search(rows: DataFrame, column: str, block: tuple) -> DataFrame:
        index = _Index(block, window)
        index.choose(_frequencies(rows, index))
        return _search(rows, column, index)

    blocks = batched(_passages(items, item_id, window).toLocalIterator(), block_passages)
    first, second = next(blocks, ()), next(blocks, ())
    if not second:
        out = search(docs, doc_id, first)
    else:
        # Rows get numbers of their own, as ids may repeat. A block's finds are written before the next one is read.
        spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "passages")
        docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id")).alias("doc_id"), "text") \
            .write.parquet(f"{folder}/documents")
        for number, block in enumerate(chain((first, second), blocks)):
            search(spark.read.parquet(f"{folder}/documents"), "doc_id", block).write.parquet(f"{folder}/found/block={number}")
        out = spark.read.parquet(f"{folder}/found").groupBy("doc_id.row").agg(
            F.any_value("doc_id.id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return out.select("doc_id", "n_words", F.expr(_COVERED).alias("n_hit"), "spans", "items")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the document's words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found in it."""
    found = find_passages(spark.read.parquet(table_path(base_dir, "documents")),
                          spark.read.parquet(table_path(base_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
