"""Tokens of one tokenizer aligned with those of another by the bytes that they cover.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the text can be cut for both: the cuts give groups of tokens that cover
the same bytes, and the two tokens that end at a cut are linked. How often two
ids are linked in the whole corpus tells which tokens correspond, for example to
carry embeddings or probabilities over to another vocabulary.

Cuts are found by divide and conquer: the common end nearest to the middle of
an interval splits it in two, and an interval without a common end is a group.

Hardly any token goes on after a word into the space that follows, so both
kinds end there. A worker aligns each distinct word once and puts texts together
from their words; where a token might go on, the whole text is one word.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.llm.tokens import TextEncoder, byte_tokens
from credence.session import run_folder, table_path

# Words that a worker keeps, the characters of the longest, and the words that are encoded as one text.
CACHED_WORDS = 100_000
LONGEST_WORD = 100
WORDS_AT_ONCE = 500
# Bytes of text that are put together at a time; their tokens take many times as much memory.
TEXT_BYTES = 1_000_000
_WORDS = re.compile(r" *[^ ]+(?: +\Z)?| +")


def joints(tokens: list[bytes]) -> set[str]:
    """Characters with a space after them inside a token; an empty one, which every text has, if a token cuts the character."""
    found = {pair for t in tokens if b" " in t.lstrip(b" ") for pair in re.findall("[^ ] ", t.decode("utf-8", "replace"))}
    return {"" if "\ufffd" in pair else pair for pair in found}


class BytePairTokens:
    """Byte-level BPE from a tokenizers file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.encoder = TextEncoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        self.bytes = byte_tokens(path)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoder.encode_once(f" {t}") for t in texts]


class PieceTokens:
    """Pieces of a sentencepiece model, which puts a space before the text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                      else b"" if model.is_control(i) or model.is_unknown(i)
                      else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, "<u4") for ids in self.model.encode(texts, num_threads=1)]


_loaded: dict[tuple[type, str], object] = {}


def _tokens(kind: type, path: str):
    """This worker's tokenizer for a file, with the bytes of its tokens and their number."""
    if (kind, path) not in _loaded:
        tokens = _loaded[kind, path] = kind(path)
        tokens.width = np.fromiter(map(len, tokens.bytes), np.int64, len(tokens.bytes))
    return _loaded[kind, path]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b``, both strictly ascending, at which they have the same value.

    All intervals of ``a`` of one depth of the recursion are treated together.
    From its middle outwards, each interval bisects ``b`` for the values that it
    meets until one is common, and is then split there.
    """
    low, high = np.array([0]), np.array([len(a)])
    found = [(np.zeros(0, np.int64),) * 2]
    while len(low):
        cut, match = np.full(len(low), -1), np.zeros(len(low), np.int64)
        middle, open_, step = (low + high) // 2, np.flatnonzero(high > low), 0
        while len(open_):
            for side in (step, -step) if step else (0,):
                at = middle[open_] + side
                inside = (at >= low[open_]) & (at < high[open_])
                rest = open_[~inside]
                tried, at = open_[inside], at[inside]
                place = np.searchsorted(b, a[at])
                hit = (place < len(b)) & (b[np.minimum(place, len(b) - 1)] == a[at])
                cut[tried[hit]], match[tried[hit]] = at[hit], place[hit]
                open_ = np.concatenate([rest, tried[~hit]])
            step += 1
            open_ = open_[(middle[open_] + step < high[open_]) | (middle[open_] - step >= low[open_])]
        some = np.flatnonzero(cut >= 0)
        cut = cut[some]
        found.append((cut, match[some]))
        low, high = np.concatenate([low[some], cut + 1]), np.concatenate([cut, high[some]])
    places_a, places_b = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(places_a)
    return places_a[order], places_b[order]


def _written(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, last: np.ndarray, texts: list[str]) -> list[str]:
    """Groups as text, like ``a1,a2|b1;a3|b2,b3;``, cut after the groups numbered ``last``.

    ``texts`` are the ids followed by a comma, then by a bar, a semicolon, and a semicolon and a line feed.
    """
    n = len(texts) // 4
    group_a = np.searchsorted(cut_a, np.arange(len(a)))
    group_b = np.searchsorted(cut_b, np.arange(len(b)))
    code = np.empty(len(a) + len(b), np.int64)
    place_a = np.arange(len(a)) + np.append(0, cut_b + 1)[group_a]
    place_b = np.arange(len(b)) + (cut_a + 1)[group_b]
    code[place_a], code[place_b] = a, b
    code[place_a[cut_a]] += n
    code[place_b[cut_b]] += 2 * n
    code[place_b[cut_b[last]]] += n
    return "".join(map(texts.__getitem__, code.tolist())).split("\n")[:-1]


class _AlignedWords:
    """Aligned words by number: their tokens, links and written groups.

    A word stands with the spaces before it, less one, as every word has a
    space before it.
    """

    def __init__(self, byte_pairs: str, pieces: str):
        self.both = _tokens(BytePairTokens, byte_pairs), _tokens(PieceTokens, pieces)
        self.joints = set().union(*(joints(t.bytes) for t in self.both)) if self.both[0].encoder.by_piece else {""}
        self.going_on = {" ", *(pair[:1] for pair in self.joints)}  # last characters after which a token may go on
        numbers = [str(i) for i in range(max(len(t.bytes) for t in self.both))]
        self.marked = [n + mark for mark in (",", "|", ";", ";\n") for n in numbers]
        self.number: dict[str, int] = {}
        self.written: list[str] = []
        self.sizes = np.zeros((4, 0), np.int64)  # tokens of both kinds, links, and 1 if a tokenizer doesn't give the word back
        self.links = np.zeros(0, "<u8")
        self.kept = 0

    def words(self, text: str) -> list[str]:
        if not text or any(pair in text for pair in self.joints):
            return [text] if text else []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [word[1:] for word in _WORDS.findall(f" {text}")]
        return text.split(" ")

    def _encode(self, words: list[str], alone: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both kinds for the words that both tokenizers give back, and which these are."""
        def encoded(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
            found = zip(texts, *(t.encode(texts) for t in self.both), strict=True)
            return [ids if all(b"".join(map(t.bytes.__getitem__, i.tolist())) == f" {text}".encode() for t, i in zip(self.both, ids, strict=True))
                    else None for text, *ids in found]

        runs = [words[k:k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)] + [[word] for word in alone]
        parts, fits = [(np.zeros(0, "<u4"),) * 2], []
        for run, ids in zip(runs, encoded([" ".join(run) for run in runs]), strict=True):
            single = [ids] if ids or len(run) == 1 else encoded(run)
            parts += [i for i in single if i]
            fits += [True] * len(run) if ids else [i is not None for i in single]
        return *(np.concatenate(ids) for ids in zip(*parts, strict=True)), np.array(fits)

    def _learn(self, words: list[str], alone: list[str]) -> None:
        """Align new words; those to be encoded ``alone`` come last and are not kept."""
        self.kept = min(CACHED_WORDS, self.kept + len(words))
        a, b, fits = self._encode(words, alone)
        words = words + alone
        ends_a, ends_b = (np.cumsum(t.width[ids]) for t, ids in zip(self.both, (a, b), strict=True))
        at_a, at_b = common_ends(ends_a, ends_b)
        ends = np.cumsum(np.fromiter((len(word.encode()) + 1 for word in words), np.int64, len(words)) * fits)
        upto = np.stack([np.searchsorted(e, ends, "right") for e in (ends_a, ends_b, ends_a[at_a])])
        written = iter(_written(a, b, at_a, at_b, upto[2, fits] - 1, self.marked))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)), strict=True))
        self.written += [next(written) if fit else "" for fit in fits.tolist()]
        self.sizes = np.concatenate([self.sizes, np.vstack([np.diff(upto, prepend=0), ~fits])], axis=1)
        self.links = np.concatenate([self.links, a[at_a].astype("<u8") << np.uint64(32) | b[at_b]])

    def _forget(self) -> None:
        """Drop the words that are not to be kept, which came last."""
        while len(self.number) > self.kept:
            self.number.popitem()
        del self.written[self.kept:]
        self.sizes = self.sizes[:, :self.kept]
        self.links = self.links[:self.sizes[2].sum()]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Of each text the tokens of both kinds, groups, these as text, and links."""
        self._forget()
        cut = [self.words(text) for text in texts]
        new = set().union(*cut).difference(self.number)
        if new:
            alone = [word for word in new if len(word) > LONGEST_WORD or word[-1] in self.going_on or "" in self.joints]
            self._learn(list(new.difference(alone)), alone)
        at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64)
        first = np.cumsum([0, *map(len, cut)])
        sizes = self.sizes[:, at]
        n_a, n_b, n_links, misfits = (w.per_text(s, first).tolist() for s in sizes)
        start = (np.cumsum(self.sizes[2]) - self.sizes[2])[at] - (np.cumsum(sizes[2]) - sizes[2])
        links = self.links[np.repeat(start, sizes[2]) + np.arange(sizes[2].sum())].tobytes()
        at, end = at.tolist(), 0
        for k, misfit in enumerate(misfits):
            begin, end = end, end + 8 * n_links[k]
            if misfit:
                yield 0, 0, 0, "", b""
            else:
                groups = "".join(map(self.written.__getitem__, at[first[k]:first[k + 1]]))
                yield n_a[k], n_b[k], n_links[k], groups[:-1], links[begin:end]


_aligned: dict[tuple[str, str], _AlignedWords] = {}


def _aligned_words(byte_pairs: str, pieces: str) -> _AlignedWords:
    """This worker's aligned words for two tokenizer files."""
    if (byte_pairs, pieces) not in _aligned:
        _aligned[byte_pairs, pieces] = _AlignedWords(byte_pairs, pieces)
    return _aligned[byte_pairs, pieces]


def aligned_tokens(docs: DataFrame, byte_pairs: str, pieces: str, *, doc_id: str = "doc_id") -> DataFrame:
    """Tokens, groups and links of each document's text.

    ``byte_pairs`` is a byte-level BPE file, ``pieces`` a sentencepiece model.
    A text that is NULL or empty, or that either tokenizer doesn't give back
    byte for byte, has no tokens. Columns: doc_id, n_a, n_b, n_groups,
    groups_sha256 (empty without tokens) and links, the linked ids of both as
    unsigned 64-bit numbers, the first id in the upper half.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _aligned_words(byte_pairs, pieces)
        for batch, texts in w.slices(batches, TEXT_BYTES):
            rows = [(a, b, n, hashlib.sha256(groups.encode()).hexdigest() if groups else "", links)
                    for a, b, n, groups, links in known.align([t.decode("utf-8", "replace") for t in texts])]
            yield pa.record_batch([batch.column(0), *map(pa.array, zip(*rows, strict=True))],
                                  names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    schema = w.keyed(docs, doc_id, "n_a long, n_b long, n_groups long, groups_sha256 string, links binary")
    return w.with_bytes(docs.select(F.col(doc_id).alias("doc_id"), "text"), "doc_id").mapInArrow(align, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each two ids are linked: link, n, and best, whether no other link of its second id is as frequent.

    One of two linked tokens ends with the other, so there are at most as many
    different links as the tokens of both vocabularies have bytes: under a
    million for vocabularies of 50,000 tokens, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, column in w.slices(batches, text="links"):
            links, n = np.unique(np.frombuffer(b"".join(column), "<i8"), return_counts=True)
            yield pa.record_batch([links, n], names=["link", "n"])

    counts = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    same = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds n_links, n_best (links that are the most frequent of their second id) and count_sum to a written table.

    The counts go to all tasks; ``link_counts`` bounds their number.
    """
    counts = link_counts(aligned).orderBy("link").toArrow()
    known, n, best = (counts[c].to_numpy() for c in ("link", "n", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in w.slices(batches, text="links"):
            place = np.searchsorted(known, np.frombuffer(b"".join(column), "<i8"))
            first = np.cumsum([0, *(len(links) // 8 for links in column)])
            results = [np.diff(first), w.per_text(best[place], first), w.per_text(n[place], first)]
            yield pa.record_batch([*batch.columns, *(r.astype(np.int64) for r in results)],
                                  names=[*batch.schema.names, "n_links", "n_best", "count_sum"])

    schema = w.keyed(aligned, "doc_id", "n_a long, n_b long, n_groups long, groups_sha256 string, links binary, "
                                        "n_links long, n_best long, count_sum long")
    return aligned.mapInArrow(look_up, schema)


def aligned_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document's tokens, with how common its links are in the corpus.

    ``tokenizers`` is the folder of byte_bpe_50k.json and piece_bpe_32k.model;
    by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    folder = run_folder(spark, "aligned_tokens")
    aligned_tokens(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model").write.parquet(folder)
    found = with_link_counts(spark.read.parquet(folder))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
