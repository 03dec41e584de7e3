"""Licence phrases and licence notices in documents.

Short phrases that name a licence are found word by word. Notices, which may
be worded or wrapped a little differently, are found by a set-similarity join:
a window of text meets a template if it holds at least nine tenths of the
template's distinct words. A window starts at any word and runs on across line
breaks for half again as many words as the template has, or to the end of its
first line if that is farther. The words of each template are ordered by how
rare they are in all documents; a matching window must hold one of the first
few (prefix filter), and such a word is passed over if too few of the
template's words stand within reach of it (positional filter). The windows
around what is left are compared in full.

Where one template's words are all part of another's, as the GPL's notice is of
the LGPL's, the more specific one wins: the words that meet the shorter template
must not enclose a word that only the longer one has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.session import table_path

# Licence label of each phrase.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Parts of common licence notices, with their labels.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2"),
    ("gpl", "licensed under the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-nc-sa", "licensed under cc by nc sa"),
    # Conditions that follow the opening, for files that quote only these.
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the software"),
]
CONTAINED = 90  # per cent of a template's words


class _Phrase:
    def __init__(self, text: str, label: str):
        self.label, self.hashes = label, w.split([text.encode()], w.ALPHANUMERIC).hashes()

    def starts(self, hashes: np.ndarray, words: w.Words) -> np.ndarray:
        """The words at which the phrase starts."""
        at = np.flatnonzero(hashes[:max(0, len(hashes) - len(self.hashes) + 1)] == self.hashes[0])
        for k in range(1, len(self.hashes)):
            at = at[hashes[at + k] == self.hashes[k]]
        return at[w.inside_one_text(words, len(self.hashes))[at]]


class _Template:
    def __init__(self, label: str, text: str, frequency: dict[int, int]):
        found = np.unique(w.split([text.encode()], w.ALPHANUMERIC).hashes()).tolist()
        self.label, self.words = label, np.array(sorted(found, key=lambda x: (frequency.get(x, 0), x)), np.uint64)
        self.least = -(-CONTAINED * len(found) // 100)
        self.prefix = self.words[:len(found) - self.least + 1]
        self.reach = 3 * len(text.split()) // 2
        self.others = self.words[:0]

    def know(self, templates: list[_Template]) -> None:
        """Note the words that set more specific templates apart from this one."""
        wider = [t.words for t in templates if len(t.words) > len(self.words) and np.isin(self.words, t.words).all()]
        self.others = np.setdiff1d(np.concatenate([self.words[:0], *wider]), self.words)

    def is_own(self, hashes: np.ndarray) -> bool:
        """Whether the fewest words from the start of ``hashes`` that meet the template hold none of a more specific one."""
        found, first = np.unique(hashes, return_index=True)
        end = np.sort(first[np.isin(found, self.words)])[self.least - 1]
        return not np.isin(hashes[:end], self.others).any()

    def compare(self, hashes: np.ndarray, at: np.ndarray, line: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of the windows that pass the filters, and how many of the template's distinct words each holds.

        Takes the hashes, places, lines and texts of words, in order. Only windows
        that start at a word of the template matter.
        """
        own = np.flatnonzero(np.isin(hashes, self.words))
        hashes, at, line, text = hashes[own], at[own], line[own], text[own]
        rare = np.flatnonzero(np.isin(hashes, self.prefix))
        # The first window that reaches each word; windows end with their text.
        low = np.minimum(np.searchsorted(at, at - self.reach, "right"), np.searchsorted(line, line))
        low = np.maximum(low, np.searchsorted(text, text))
        rare = rare[np.searchsorted(low, rare, "right") - low[rare] >= self.least]
        if not len(rare):
            return rare, rare
        # A word counts in the windows that reach it and start after its last occurrence.
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        since = low.copy()
        since[order[1:][same]] = np.maximum(low[order[1:][same]], order[:-1][same] + 1)
        held = np.cumsum(np.bincount(since, minlength=len(own))) - np.arange(len(own))
        starts = np.flatnonzero(w.cover(low[rare], rare + 1, len(own)))
        return own[starts], held[starts]


def _lines(texts: list[bytes], words: w.Words) -> np.ndarray:
    """The line that each word stands in, numbered over all texts."""
    return np.searchsorted(np.flatnonzero(np.frombuffer(b"\n".join([*texts, b""]), np.uint8) == 10), words.starts)


def _word_counts(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """Occurrences of the ``wanted`` word hashes in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for _, texts in w.slices(batches):
            hashes = w.split(texts, w.ALPHANUMERIC).hashes()
            at = np.searchsorted(wanted, hashes)
            total += np.bincount(np.where(wanted[np.minimum(at, len(wanted) - 1)] == hashes, at, len(wanted)), minlength=len(total))
        yield pa.record_batch({"word": wanted.view(np.int64), "n": total[:-1]})

    rows = w.with_bytes(docs).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"] % (1 << 64): r["n"] for r in rows}


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licences named or quoted in ``docs``.

    Returns doc_id, n_words, places (start and label of every phrase), labels
    (sorted, of phrases and templates) and score (the largest share of a
    template's words in a window that was compared; 1 where a phrase occurs).
    Words are runs of ASCII digits and letters, lower-cased, and non-ASCII
    characters. NULL and empty texts hold nothing. Rows are searched one by
    one, also repeated ones; other columns are ignored.
    """
    known = [_Phrase(text, label) for text, label in phrases.items()]
    wanted = np.unique(np.concatenate([w.split([t.encode()], w.ALPHANUMERIC).hashes() for _, t in templates]))
    frequency = _word_counts(docs, wanted)
    notices = [_Template(label, text, frequency) for label, text in templates]
    for t in notices:
        t.know(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches):
            words = w.split(texts, w.ALPHANUMERIC)
            hashes, doc = words.hashes(), words.doc
            places, labels, scores = [[] for _ in texts], [set() for _ in texts], np.zeros(len(texts))
            for phrase in known:
                for at in phrase.starts(hashes, words).tolist():
                    d = doc[at]
                    places[d].append({"start": at - words.first[d], "label": phrase.label})
                    labels[d].add(phrase.label)
                    scores[d] = 1.0
            at = np.flatnonzero(np.isin(hashes, wanted))
            line, near, text = _lines(texts, words)[at], hashes[at], doc[at]
            last = np.searchsorted(text, np.arange(len(texts)), "right")
            for t in notices:
                start, held = t.compare(near, at, line, text)
                np.maximum.at(scores, text[start], held / len(t.words))
                for i in start[held >= t.least].tolist():
                    d = text[i]
                    if t.label not in labels[d] and (not len(t.others) or t.is_own(near[i:last[d]])):
                        labels[d].add(t.label)
            yield pa.record_batch([batch.column(0), pa.array(np.diff(words.first), pa.int64()),
                                   pa.array(places, pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
                                   pa.array([sorted(x) for x in labels], pa.list_(pa.string())), pa.array(scores)],
                                  names=["doc_id", "n_words", "places", "labels", "score"])

    schema = w.keyed(docs, doc_id, "n_words long, places array<struct<start:long,label:string>>, labels array<string>, score double")
    return w.with_bytes(docs.select(F.col(doc_id).alias("doc_id"), "text"), "doc_id").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of every document, with the number and range of its licence phrases."""
    found = find_licenses(spark.read.parquet(table_path(base_dir, "documents")))
    named = F.array_sort(F.array_distinct("places.label"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
                        F.array_join(named, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
