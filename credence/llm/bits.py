"""Probability of texts by online logistic mixing of hashed-context bit predictors.

A word is coded byte by byte, each byte as eight binary decisions. For every
decision several predictors look up how often the next bit was 1 after their
own context: the last one to six bytes of the word, or all of it so far. A
logistic mixer combines them with weights that depend on the bit's place and on
how many contexts are known (the gate); it learns online, correcting its
weights after each block of words. An adaptive map then refines the result by
how often the bit came out as 1 where the mixer had said the same before.

All of this depends on a word and its text's language alone, so it is learnt and
applied once for each distinct pair, weighted by its occurrences. While learning, a word's
occurrence is left out of the counts that predict it. The tables have fixed
sizes, as contexts are hashed; the counts cover all training words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.session import run_folder, table_path

# How many preceding bytes each predictor sees beside the language; None: the whole word so far.
ORDERS = (1, 2, 3, 4, 6, None)
# One more predictor sees the whole word so far, but not the language.
PREDICTORS = len(ORDERS) + 1
SLOT_BITS = 20
# Language names are open-ended; predictors tell this many apart.
LANGUAGES = 64
PRIOR = 0.05
GATES = 8 * (PREDICTORS + 1)
LEVELS = 33  # of the adaptive map, for log-odds from -8 to 8
BLOCK = 4096  # words between two corrections of the mixer
RATE = 0.15
CHUNK = 8192
# The token that ends each text. Words hold no white space, so none is equal to it.
END = b"\n"
# So many of the most frequent words go to every task; the others are joined.
FREQUENT_WORDS = 1 << 18


def language_slot(lang: str | None) -> int:
    return zlib.crc32((lang or "").strip().lower().encode()) % LANGUAGES


def _contexts(words: w.Words, languages: np.ndarray) -> np.ndarray:
    """For each byte and predictor a hash of the language and of the bytes before it in its word."""
    data = words.data.astype(np.uint64)
    lengths = words.ends - words.starts + 1
    place = np.arange(len(data)) - np.repeat(words.starts, lengths)
    language = np.repeat((languages.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F), lengths)
    hashes, own = [], np.zeros(len(data), np.uint64)
    for k in range(1, max(o for o in ORDERS if o) + 1):
        before = np.zeros(len(data), np.uint64)
        before[k:] = data[:-k] + np.uint64(1)
        own = own * np.uint64(0x100000001B3) + np.where(place >= k, before, np.uint64(0))
        if k in ORDERS:
            hashes.append(own + np.uint64(k << 56) + language)
    up, down = w._power_table(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * up[:len(data)])])
    start = np.arange(len(data)) - place
    whole = (sums[:-1] - sums[start]) * down[start]
    return np.array([*hashes, whole + language, whole])


def _decisions(texts: list[bytes], languages: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits of all bytes: its index, values, and the predictors' slots; and each byte's word."""
    lengths = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends = np.cumsum(lengths) - 1
    hashes = _contexts(w.Words(data, ends - lengths + 1, ends, np.array([0, len(texts)])), languages)
    word = np.repeat(np.arange(len(texts)), lengths)
    for bit in range(8):
        node = (1 << bit | data.astype(np.int64) >> 8 - bit).astype(np.uint64)
        slots = (hashes + node * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        slots ^= slots >> np.uint64(32)
        slots = (slots * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        yield bit, data >> 7 - bit & 1, slots, word


class Mixer:
    """The predictors' counts, the gated weights, and the adaptive map."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None, refined: np.ndarray | None = None):
        self.counts = counts  # predictor, slot, bit value
        self.weights = np.full((GATES, PREDICTORS), 0.3) if weights is None else weights
        self.refined = refined  # gate, level: log-odds

    def __getstate__(self) -> dict:
        """Tasks get the counts compressed, as most slots of a small corpus are empty."""
        return vars(self) | {"counts": (self.counts.shape, zlib.compress(self.counts, 1))}

    def __setstate__(self, state: dict) -> None:
        shape, packed = state["counts"]
        vars(self).update(state | {"counts": np.frombuffer(zlib.decompress(packed), np.float32).reshape(shape)})

    def inputs(self, bit: int, values: np.ndarray, slots: np.ndarray, left_out: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's log-odds and the gate; ``left_out`` occurrences of the word itself are not counted."""
        row = np.arange(PREDICTORS)[:, None] << SLOT_BITS
        zeros, ones = np.moveaxis(self.counts.reshape(-1, 2).take(slots + row, axis=0), 2, 0)
        if left_out:
            own = left_out * values.astype(np.float32)
            ones, zeros = np.maximum(ones - own, 0), np.maximum(zeros - (left_out - own), 0)
        known = (ones + zeros > 1).sum(0)
        return np.log((ones + PRIOR) / (zeros + PRIOR)), bit * (PREDICTORS + 1) + known

    def mix(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(x * weight[gate] for x, weight in zip(odds, self.weights.T)), -12, 12)

    def correct(self, odds: np.ndarray, gate: np.ndarray, mixed: np.ndarray, values: np.ndarray, times: np.ndarray) -> None:
        """One online step: move each gate's weights against the error of its decisions."""
        p = 1 / (1 + np.exp(-mixed))
        for k in range(PREDICTORS):
            slope = np.bincount(gate, times * (values - p) * odds[k], GATES)
            bend = np.bincount(gate, times * np.maximum(p * (1 - p), 1e-3) * odds[k] ** 2, GATES)
            self.weights[:, k] += RATE * np.clip(slope / (bend + 1), -1, 1)

    def refine(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The mean of the mixer's log-odds and those of the adaptive map, between whose levels it interpolates."""
        at = (np.clip(mixed, -7.999, 7.999) + 8) * (LEVELS - 1) / 16
        low = at.astype(int)
        mapped = self.refined[gate, low] * (1 - at + low) + self.refined[gate, low + 1] * (at - low)
        return (mixed + mapped) / 2

    def log10(self, texts: list[bytes], languages: np.ndarray) -> np.ndarray:
        """Log10 of the probability of each word."""
        total = np.zeros(len(texts))
        for bit, values, slots, word in _decisions(texts, languages):
            odds, gate = self.inputs(bit, values, slots)
            final = self.refine(self.mix(odds, gate), gate)
            total -= np.bincount(word, np.logaddexp(0, np.where(values == 1, -final, final)), len(texts))
        return total / np.log(10)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray, np.ndarray]]:
    """Runs of rows of a vocabulary, with their words, languages and occurrences."""
    for batch in batches:
        for start in range(0, len(batch), size):
            part = batch.slice(start, size)
            yield (part, part.column("word").to_pylist(), part.column("language").to_numpy(),
                   part.column("own").to_numpy().astype(float))


def _summed(vocabulary: DataFrame, task, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all tasks of the array that ``task`` makes from its blocks, added up in chunks by Spark."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = task(batches).astype(np.float32).ravel()
        for start in range(0, len(flat), CHUNK):
            yield pa.record_batch({"start": [start], "part": [flat[start:start + CHUNK].tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32).astype(float) for p in rows["part"])
        return pd.DataFrame({"start": rows["start"].iloc[:1], "part": [total.astype(np.float32).tobytes()]})

    parts = vocabulary.mapInArrow(make, "start long, part binary").groupBy("start").applyInPandas(add, "start long, part binary")
    out = np.zeros(int(np.prod(shape)), np.float32)
    for r in parts.toLocalIterator():
        part = np.frombuffer(r["part"], np.float32)
        out[r["start"]:r["start"] + len(part)] = part
    return out.reshape(shape)


def train(vocabulary: DataFrame) -> Mixer:
    """Learn from ``vocabulary``: language, word (binary) and own, their occurrences in training texts."""
    seen = vocabulary.where("own > 0").select("language", "word", "own")

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((PREDICTORS, 2 << SLOT_BITS), np.float32)
        for _, texts, languages, n in _blocks(batches, 64 * BLOCK):
            for _, values, slots, word in _decisions(texts, languages):
                times = n[word].astype(np.float32)
                for k in range(PREDICTORS):
                    np.add.at(counts[k], 2 * slots[k] + values, times)
        return counts

    counts = _summed(seen, count, (PREDICTORS, 1 << SLOT_BITS, 2))
    untrained = Mixer(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """What one task's pass finds: each gate's weights times the decisions seen there, these, and how
        often a bit was 0 or 1 at each level of the mixer's log-odds."""
        mixer, decisions = untrained, np.zeros(GATES)  # each task has its own copy
        outcomes = np.zeros(GATES * LEVELS * 2)
        for _, texts, languages, n in _blocks(batches, BLOCK):
            for bit, values, slots, word in _decisions(texts, languages):
                odds, gate = mixer.inputs(bit, values, slots, left_out=1)
                mixed, times = mixer.mix(odds, gate), n[word]
                level = np.rint((np.clip(mixed, -8, 8) + 8) * (LEVELS - 1) / 16).astype(int)
                outcomes += np.bincount((gate * LEVELS + level) * 2 + values, times, len(outcomes))
                mixer.correct(odds, gate, mixed, values, times)
                decisions += np.bincount(gate, times, GATES)
        return np.column_stack([mixer.weights * decisions[:, None], decisions, outcomes.reshape(GATES, -1)])

    learnt = _summed(seen, learn, (GATES, PREDICTORS + 1 + LEVELS * 2)).astype(float)
    decisions, outcomes = learnt[:, PREDICTORS, None], learnt[:, PREDICTORS + 1:].reshape(GATES, LEVELS, 2)
    weights = np.where(decisions > 0, learnt[:, :PREDICTORS] / np.maximum(decisions, 1), 0.3)
    expected = 1 / (1 + np.exp(-np.linspace(-8, 8, LEVELS)))
    refined = np.log((outcomes[..., 1] + 20 * expected) / (outcomes[..., 0] + 20 * (1 - expected)))
    return Mixer(counts, weights, refined)


def is_held_out(doc_id: str | None) -> bool:
    return zlib.crc32((doc_id or "").encode()) % 10 == 0


def _keys(hashes: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """One key for a word's hash and a language."""
    return (hashes ^ (languages.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """Distinct tokens of ``docs`` (doc_id, lang, text) by language, with their occurrences in training texts.

    Returns language, word, own (occurrences in this language), n (in all
    languages) and first, which is true in one row of each word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches, 4 * w.SLICE_BYTES):
            weight = np.array([not is_held_out(i) for i in batch.column(0).to_pylist()], np.int64)
            slots = np.array([language_slot(x) for x in batch.column(1).to_pylist()])
            words = w.split(texts, w.LOWER)
            doc = words.doc
            _, first, which = np.unique(_keys(words.hashes(), slots[doc]), return_index=True, return_inverse=True)
            n = np.bincount(which, weight[doc], len(first)).astype(np.int64)
            own = np.unique(slots)
            yield pa.record_batch({"language": np.concatenate([slots[doc[first]], own]),
                                   "word": pa.array([*map(words.text, first), *[END] * len(own)], pa.binary()),
                                   "own": np.concatenate([n, [weight[slots == x].sum() for x in own]])})

    named = docs.select(F.col("doc_id").cast("string"), "lang", "text")
    counted = (w.with_bytes(named, "doc_id", "lang").mapInArrow(count, "language long, word binary, own long")
               .groupBy("language", "word").agg(F.sum("own").alias("own")))
    same = Window.partitionBy("word")  # a row for each language at most
    return (counted.withColumn("n", F.sum("own").over(same))
            .withColumn("first", F.col("language") == F.min("language").over(same)))


def score_words(vocabulary: DataFrame, mixer: Mixer, tokens: int, distinct: int) -> DataFrame:
    """Per language and word: key, own, known, base (log10 of its smoothed frequency), score (log10 by the model).

    The key of an end token is its language.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, languages, _ in _blocks(batches, 8 * BLOCK):
            n = rows.column("n").to_numpy()
            is_end = np.array([t == END for t in texts])
            keys = languages.astype(np.int64)
            real = b" ".join(t for t in texts if t != END)
            keys[~is_end] = _keys(w.split([real], w.LOWER).hashes(), languages[~is_end])
            yield pa.record_batch({"key": keys, "own": rows.column("own"), "known": (n > 0).astype(np.int64),
                                   "base": np.log10((n + 0.1) / (tokens + 0.1 * (distinct + 1))),
                                   "score": mixer.log10(texts, languages)})

    return vocabulary.select("language", "word", "own", "n").mapInArrow(
        score, "key long, own long, known long, base double, score double")


def _sum_frequent(docs: DataFrame, frequent: pd.DataFrame) -> DataFrame:
    """Per document the sums over tokens in ``frequent``, and the keys of its other words."""
    frequent = frequent.sort_values("key")
    keys, table = frequent["key"].to_numpy(), frequent[["known", "base", "score"]].to_numpy(float)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches):
            slots = np.array([language_slot(x) for x in batch.column(2).to_pylist()])
            ends = table[np.searchsorted(keys, slots)]
            words = w.split(texts, w.LOWER)
            own = _keys(words.hashes(), slots[words.doc])
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = keys[at] == own
            sums = [w.per_text(np.where(hit, table[at, k], 0), words.first) + ends[:, k] for k in range(3)]
            borders = np.concatenate([[0], np.cumsum(w.per_text(~hit, words.first))]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.array([is_held_out(i) for i in batch.column(1).to_pylist()]),
                                   pa.array(np.diff(words.first) + 1), pa.array([len(t) for t in texts], pa.int64()),
                                   *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(borders), pa.array(own[~hit]))],
                                  names=["doc_id", "held_out", "n_tokens", "n_bytes", "known", "base", "score", "others"])

    keyed = docs.select("doc_id", F.col("doc_id").cast("string").alias("name"), "lang", "text")
    return w.with_bytes(keyed, "doc_id", "name", "lang").mapInArrow(scan, w.keyed(
        docs, "doc_id", "held_out boolean, n_tokens long, n_bytes long, known double, base double, score double, others array<long>"))


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, lang, text), lower-cased, learnt from nine tenths of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte (NULL for empty texts). Every text ends with an end
    token; a NULL text has only that. Rows are scored one by one, also
    repeated ones; a NULL id or language counts as ''. Other columns are ignored.
    """
    folder = run_folder(spark, "text_scores")
    # In mixed order, as the mixer learns online and would follow the alphabet.
    count_words(docs).sortWithinPartitions(F.xxhash64("word", "language")).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    size = vocabulary.agg(F.coalesce(F.sum("own"), F.lit(0)).alias("tokens"),
                          F.count_if(F.col("first") & (F.col("n") > 0)).alias("distinct")).first()
    score_words(vocabulary, train(vocabulary), *size).write.parquet(f"{folder}/words")
    scores = spark.read.parquet(f"{folder}/words")
    is_end = F.col("key").between(0, LANGUAGES - 1)
    frequent = scores.orderBy(F.desc(is_end), F.desc("own"), "key").limit(FREQUENT_WORDS).drop("own").toPandas()
    _sum_frequent(docs, frequent).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    others = (found.select("row", F.explode("others").alias("key")).join(scores, "key").groupBy("row")
              .agg(*(F.sum(c).alias(f"other_{c}") for c in ("known", "base", "score"))))
    total = {c: F.col(c) + F.coalesce(F.col(f"other_{c}"), F.lit(0)) for c in ("known", "base", "score")}
    bits = -total["score"] * float(np.log2(10)) / F.nullif(F.col("n_bytes"), F.lit(0))
    return found.drop("others").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", total["known"].cast("long").alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"), total["base"].alias("base_score"),
        total["score"].alias("score"), bits.alias("bits_per_byte"))


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of every document under a model of the corpus."""
    return score_texts(spark, spark.read.parquet(table_path(base_dir, "documents")))
