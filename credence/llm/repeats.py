"""Removal of passages that already occur earlier in the corpus.

Documents are parsed as in relative Lempel-Ziv compression: the earlier text
is the reference, and a document is a sequence of factors copied from it and of
words of its own. Factors of at least ``window`` words are duplicates.

The reference is indexed in blocks. A block is the run of windows that share
an anchor, the four-word shingle with the smallest hash in each of them, so
the same passage is cut into the same blocks wherever it stands. Blocks meet
by their anchors; where two share only some windows, as at the end of a factor,
these windows are told apart one by one. A factor then runs on for as long as
its windows continue in the same source.

Within a slice of a few megabytes of text repeated windows are found at once
and only their first occurrence is sent on. A passage in a third of all
documents thus costs a row for each slice, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.session import table_path

WINDOW = 20
ANCHOR = 4
# Documents without an id come last in the order of the corpus.
NO_ID = (1 << 63) - 1
_PLACE = np.uint64((1 << 25) - 1)

_MATCH = "doc long, start long, count long, source long, source_start long"
_BLOCK = f"anchor long, {_MATCH}, hashes binary"


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window the place of its anchor, the leftmost of its shingles with the smallest hash."""
    shingles = w.window_hashes(hashes, ANCHOR)
    least = shingles & ~_PLACE | np.arange(len(shingles), dtype=np.uint64)
    width, n = 1, window - ANCHOR + 1
    while width < n:
        step = min(width, n - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & _PLACE).astype(np.int64)


def _runs(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs in which each of the arrays stays the same."""
    n = len(same[0])
    new = np.ones(n, bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in same], axis=0) if n else False
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, n))


def _matches(doc: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> dict[str, np.ndarray]:
    """Repeated windows, in order, as runs that continue in the same source."""
    at, count = _runs(doc, start - np.arange(len(start)), source, source_start - np.arange(len(start)))
    return {"doc": doc[at], "start": start[at], "count": count, "source": source[at], "source_start": source_start[at]}


def index_blocks(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Blocks of ``docs`` (doc long, text), and matches between documents of one slice, which have no hashes."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches, 2 * w.SLICE_BYTES):
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            words = w.split([texts[i] for i in order], w.AS_WRITTEN)
            hashes = words.hashes()
            at = np.flatnonzero(w.inside_one_text(words, window))
            if not len(at):
                continue
            row = words.doc[at]
            doc, start = ids[order][row], at - words.first[row]
            found = w.window_hashes(hashes, window, seed=window)[at]
            _, first, which = np.unique(found, return_index=True, return_inverse=True)
            first = first[which]
            again = (doc[first] != doc) | (start[first] != start)
            match = _matches(doc[again], start[again], doc[first][again], start[first][again])
            spread = w.window_hashes(match["doc"].view(np.uint64), 1).view(np.int64)
            yield pa.record_batch({"anchor": spread} | match | {"hashes": pa.nulls(len(spread), pa.binary())})
            new = ~again
            anchor, doc, start, row, at = _anchors(hashes, window)[at][new], doc[new], start[new], row[new], at[new]
            block, count = _runs(anchor, row, at - np.arange(len(at)))
            data = found[new].astype(np.uint32)
            borders = np.append(block, len(at)).astype(np.int32) * 4
            yield pa.record_batch({
                "anchor": w.window_hashes(hashes, ANCHOR)[anchor[block]].view(np.int64), "doc": doc[block],
                "start": start[block], "count": count, "source": np.zeros(len(block), np.int64),
                "source_start": np.zeros(len(block), np.int64),
                "hashes": pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(borders), pa.py_buffer(data)])})

    return w.with_bytes(docs, "doc").mapInArrow(index, _BLOCK)


def match_blocks(blocks: DataFrame) -> DataFrame:
    """Runs of windows that occur earlier: doc, start, count, and where their first occurrence is."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What the last anchor's windows were, as its blocks may go on in the next batch.
        last, kept = None, [np.zeros(0, t) for t in (np.uint64, np.int64, np.int64)]
        for batch in batches:
            known = batch.column("hashes").is_null().to_numpy(zero_copy_only=False)
            columns = [c for c in batch.schema.names if c not in ("anchor", "hashes")]
            yield pa.record_batch([batch.column(c).filter(pa.array(known)) for c in columns], names=columns)
            blocks = batch.filter(pa.array(~known))
            if not len(blocks):
                continue
            anchor, doc, start, count = (blocks.column(c).to_numpy() for c in ("anchor", "doc", "start", "count"))
            row = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            data = np.frombuffer(b"".join(blocks.column("hashes").to_pylist()), np.uint32).astype(np.uint64)
            # The anchor's 64 bits and the window's 32 identify a window.
            key = w.window_hashes(anchor.view(np.uint64)[row] * np.uint64(0x9E3779B97F4A7C15) + data, 1)
            doc, start, anchors = doc[row], start[row] + within, anchor[row]
            if anchors[0] == last:
                key, doc, start = (np.concatenate(x) for x in zip(kept, (key, doc, start), strict=True))
                anchors = np.concatenate([np.full(len(kept[0]), last), anchors])
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            origin = first[which]
            again = (doc[origin] != doc) | (start[origin] != start)
            again[:len(key) - len(row)] = False  # these were told before
            yield pa.record_batch(_matches(doc[again], start[again], doc[origin][again], start[origin][again]))
            last = anchors[-1]
            own = first[anchors[first] == last]
            kept = [key[own], doc[own], start[own]]

    return (blocks.repartition("anchor").sortWithinPartitions("anchor", "doc", "start").mapInArrow(match, _MATCH))


def factors(matches: list[dict], window: int = WINDOW) -> list[dict]:
    """A document's factors, left to right: word range and where it was copied from.

    Each factor takes the match that reaches furthest from where the last one
    ended, continued through the next matches for as long as these go on in
    the same source.
    """
    found = []
    for m in sorted(matches, key=lambda m: (m["start"], -m["count"])):
        end = m["start"] + m["count"] + window - 1
        shift = m["start"] - m["source_start"]
        last = found[-1] if found else None
        if last and last["source"] == m["source"] and last["start"] - last["source_start"] == shift and m["start"] <= last["end"]:
            last["end"] = max(last["end"], end)
        elif not last or end > last["end"]:
            found.append({"start": m["start"], "end": end, "source": m["source"], "source_start": m["source_start"]})
    return found


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Remove every word of ``docs`` in a window of words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id (an integer), or further
    left in the same one. Returns doc_id, n_words, n_removed, text (the words
    kept, joined by one space) and factors (word range, source id and start).
    NULL texts count as empty, and shorter ones than a window stay as they
    are. Rows without an id come last in the order. Rows with the same id
    count as one document: they don't repeat each other word by word, and what
    is removed from one is removed from all. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    matches = match_blocks(index_blocks(rows, window)).groupBy("doc").agg(
        F.collect_list(F.struct("start", "count", "source", "source_start")).alias("matches"))
    factor = "struct<start:long,end:long,source:long,source_start:long>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches):
            totals, removed, kept, parsed = [], [], [], []
            for text, found in zip(texts, batch.column("matches").to_pylist(), strict=True):
                words = text.split()
                own = factors(found or [], window)
                totals.append(len(words))
                left, at = [], 0
                for f in own:
                    left += words[at:f["start"]]
                    at = max(at, f["end"])
                left += words[at:]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
                parsed.append(own)
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string()), pa.array(parsed, pa.list_(pa.struct(
                                       [(n, pa.int64()) for n in ("start", "end", "source", "source_start")])))],
                                  names=["doc_id", "n_words", "n_removed", "text", "factors"])

    joined = rows.join(matches, "doc", "left")
    return w.with_bytes(joined, "doc_id", "matches").mapInArrow(
        cut, w.keyed(docs, doc_id, f"n_words long, n_removed long, text string, factors array<{factor}>"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words and removed words, with a digest of what is kept."""
    kept = remove_repeats(spark.read.parquet(table_path(base_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
