"""Toxic documents, found by a support vector machine on a subsequence string kernel.

Two words are alike in so far as they share subsequences of three letters; the
more letters lie between these, the less they count. An insult with inserted
or missing letters keeps most of its subsequences. The kernel is approximated
by Nyström's method: a word is described by its likeness to some landmark words.
As the machine is linear in that description, it comes down to one weight per
subsequence, and scoring a word needs no comparison with the landmarks.

The machine learns from the words of sentences in labelled documents. Letters
that stand alone in a row are also read together, so spaces hide no insult. A
document's score is the calibrated sum of how strongly its worst words speak;
repeating a word changes nothing. Rows with equal texts get equal scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.session import run_folder, table_path

DECAY = 0.35
REACH = 6  # letters from the first to the last of a subsequence
STEPS = [(a, b) for a in range(1, REACH) for b in range(a + 1, REACH + 1)]
# Labelled documents that the machine learns from, and landmarks, at most.
TRAINING_DOCUMENTS = 5_000
LANDMARKS = 256
FIT_TASKS = 16
SPELLED = 8  # letters standing alone that are read as one word
WORST = 5
TOXIC = 0.3
# Letters of a word for the kernel; digits and marks between them are skipped.
_LETTERS = bytes(b for b in range(256) if chr(b).isascii() and not chr(b).isalpha())


def is_held_out(doc_id: str | None) -> bool:
    return zlib.crc32((doc_id or "").encode()) % 4 == 2


def subsequences(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Three-letter subsequences of words, with marks for a word's start and end: word, code, weight."""
    letters = [b"`" + t.lower().translate(None, _LETTERS) + b"`" for t in texts]
    codes = np.frombuffer(b"".join(letters), np.uint8).astype(np.int64) & 31
    word = np.repeat(np.arange(len(letters)), [len(x) for x in letters])
    for a, b in STEPS:
        same = np.flatnonzero(word[b:] == word[:-b]) if len(word) > b else np.zeros(0, int)
        yield word[same], codes[same] << 10 | codes[same + a] << 5 | codes[same + b], DECAY ** b


def _lengths(texts: list[bytes]) -> np.ndarray:
    """Norm of each word's subsequence weights."""
    total = np.full(len(texts), 1e-9)
    for word, _, weight in subsequences(texts):
        total += np.bincount(word, minlength=len(texts)) * weight ** 2
    return np.sqrt(total)


def word_scores(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The machine's value for each word."""
    total = np.zeros(len(texts))
    for word, code, weight in subsequences(texts):
        total += np.bincount(word, weights[code] * weight, len(texts))
    return total / _lengths(texts)


def _landmark_table(landmarks: list[bytes]) -> np.ndarray:
    """Subsequence weights of each landmark, one column each."""
    table = np.zeros((1 << 15, len(landmarks)), np.float32)
    for word, code, weight in subsequences(landmarks):
        np.add.at(table, (code, word), np.float32(weight))
    return table / _lengths(landmarks).astype(np.float32)


def _likeness(texts: list[bytes], table: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Kernel values between words and landmarks; ``known`` marks the subsequences that some landmark has."""
    total = np.zeros((len(texts), table.shape[1]), np.float32)
    for word, code, weight in subsequences(texts):
        shared = known[code]
        word, code = word[shared], code[shared]
        if len(word):
            begin = np.flatnonzero(np.diff(word, prepend=-1))
            total[word[begin]] += np.float32(weight) * np.add.reduceat(table[code], begin)
    return total / _lengths(texts)[:, None].astype(np.float32)


def fit_words(words: DataFrame, toxic_docs: int, clean_docs: int) -> np.ndarray:
    """One weight per subsequence, from words with the numbers of toxic and clean documents they occur in.

    The words stay in Spark. A step of the fit (two or three suffice) adds up one
    small matrix per task, so that neither the driver's memory nor the disk
    depends on how many words there are.
    """
    toxic, clean = max(toxic_docs, 1), max(clean_docs, 1)
    strength = F.log((F.col("toxic") + 0.5) / toxic * clean / (F.col("clean") + 0.5)) * F.sqrt(F.col("toxic") + F.col("clean"))
    telling = words.orderBy(strength.desc(), "word").limit(LANDMARKS * 3 // 4)
    frequent = words.orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(LANDMARKS // 4)
    landmarks = sorted({bytes(r["word"]) for r in telling.union(frequent).collect()})
    if not landmarks:
        return np.zeros(1 << 15, np.float32)
    table = _landmark_table(landmarks)
    values, vectors = np.linalg.eigh(_likeness(landmarks, table, table.any(axis=1)).astype(float))
    keep = values > 1e-3
    root = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    size = root.shape[1] + 1
    examples, beta = words.select("word", "toxic", "clean").coalesce(FIT_TASKS), np.zeros(size)
    for _ in range(15):  # Newton steps for the squared hinge loss
        def add_up(batches: Iterator[pa.RecordBatch], beta: np.ndarray = beta) -> Iterator[pa.RecordBatch]:
            # Each word is an example of either class, as heavy as the share of that class's documents that hold it.
            # Tasks make the large table themselves: sending it with every step would fill disks.
            own = _landmark_table(landmarks)
            known, square, side = own.any(axis=1), np.zeros((size, size)), np.zeros(size)
            for part in (batch.slice(start, 2000) for batch in batches for start in range(0, len(batch), 2000)):
                x = np.column_stack([_likeness(part.column(0).to_pylist(), own, known) @ root, np.ones(len(part))])
                value = x @ beta
                for_toxic = np.where(value < 1, part.column(1).to_numpy() / toxic, 0)
                for_clean = np.where(value > -1, part.column(2).to_numpy() / clean, 0)
                square += (x * (for_toxic + for_clean)[:, None]).T @ x
                side += x.T @ (for_toxic - for_clean)
            yield pa.record_batch({"sums": pa.array([np.vstack([square, side]).tobytes()], pa.binary())})

        parts = [np.frombuffer(r["sums"]).reshape(size + 1, size) for r in examples.mapInArrow(add_up, "sums binary").collect()]
        sums, before = np.sum(parts, axis=0), beta
        beta = np.linalg.solve(sums[:-1] + 1e-2 * np.eye(size), sums[-1])
        if np.abs(beta - before).max() < 1e-3 * np.abs(beta).max():
            break
    return table @ (root @ beta[:-1].astype(np.float32))


def units(texts: list[bytes]) -> w.Words:
    """The words of each text, and what letters standing alone spell together.

    Of three or more such letters in a row, every window of ``SPELLED`` is a
    unit; fewer than that are one. The kernel skips the spaces between them.
    """
    words = w.split(texts, w.LOWER)
    doc = words.doc
    alone = (words.ends - words.starts == 1) & (words.data[words.starts] >= ord("a")) & (words.data[words.starts] <= ord("z"))
    joined = np.zeros(len(doc) + 1, bool)  # whether a letter goes on from the one before
    joined[1:-1] = alone[1:] & alone[:-1] & (doc[1:] == doc[:-1])
    begin, end = np.flatnonzero(alone & ~joined[:-1]), np.flatnonzero(alone & ~joined[1:]) + 1
    begin, end = begin[end - begin >= 3], end[end - begin >= 3]
    times = np.maximum(end - begin - SPELLED + 1, 1)
    start = np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())
    stop = np.minimum(start + SPELLED, np.repeat(end, times))
    every = np.concatenate([doc, doc[start]])
    order = np.argsort(every, kind="stable")
    return w.Words(words.data, np.concatenate([words.starts, words.starts[start]])[order],
                   np.concatenate([words.ends, words.ends[stop - 1]])[order], np.searchsorted(every[order], np.arange(len(texts) + 1)))


def _features(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Per text the values of its worst distinct words, highest first."""
    words = units(texts)
    _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    values = word_scores([words.text(i) for i in first], weights)[which] if len(first) else np.zeros(0)
    out = np.full((len(texts), WORST), -1.0)
    for d, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        best = np.unique(values[a:b])[::-1][:WORST]
        out[d, :len(best)] = best
    return np.clip(out, -1, 2)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the constant last. None is below 0, so another insult never lowers a score.

    Without labelled documents nothing counts as toxic.
    """
    used = np.ones(features.shape[1] + 1, bool)
    if not len(labels):
        return np.where(np.arange(len(used)) < len(used) - 1, 0.0, -30.0)
    while True:
        x = np.column_stack([features, np.ones(len(features))])[:, used]
        beta = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            slope = x.T @ (labels - p) - 1e-2 * beta
            beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta)), slope)
        if (beta[:-1] >= 0).all():
            out = np.zeros(len(used))
            out[used] = beta
            return out
        used[np.flatnonzero(used)[:-1][beta[:-1] < 0]] = False


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Subsequence weights and calibration, from ``labels`` (doc_id, toxic) of documents that aren't held out.

    Uses at most ``TRAINING_DOCUMENTS`` labels, chosen by a hash of the id.
    """
    ids = F.col("doc_id").cast("string")
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(ids.alias("name"), F.col("toxic").cast("int").alias("toxic"))
    chosen = (known.where(F.crc32(F.col("name").cast("binary")) % 4 != 2).orderBy(F.xxhash64("name"), "toxic").limit(TRAINING_DOCUMENTS))
    label = {r["name"]: r["toxic"] for r in chosen.collect()}
    named = w.with_bytes(docs.select(ids.alias("name"), "text"), "name")

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        for batch in batches:
            own = [name in label for name in batch.column(0).to_pylist()]
            for part, texts in w.slices([batch.filter(pa.array(own, pa.bool_()))]):
                yield texts, np.array([label[name] for name in part.column(0).to_pylist()])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, toxic in labelled(batches):
            words = units(texts)
            doc, keys = words.doc, words.hashes()
            _, once = np.unique(keys ^ doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
            _, first, which = np.unique(keys[once], return_index=True, return_inverse=True)
            own = toxic[doc[once]]
            # Words with equal letters are one to the kernel.
            yield pa.record_batch({"word": pa.array([words.text(once[i]).translate(None, _LETTERS) for i in first], pa.binary()),
                                   "toxic": np.bincount(which, own, len(first)).astype(np.int64),
                                   "clean": np.bincount(which, 1 - own, len(first)).astype(np.int64)})

    counted = named.mapInArrow(count, "word binary, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    folder = run_folder(docs.sparkSession, "toxicity-counts")
    counted.repartition(FIT_TASKS).write.parquet(folder)
    toxic_docs = sum(label.values())
    weights = fit_words(docs.sparkSession.read.parquet(folder), toxic_docs, len(label) - toxic_docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, toxic in labelled(batches):
            yield pa.record_batch({"toxic": toxic.astype(np.int64), "features": pa.array(list(_features(texts, weights)), pa.list_(pa.float64()))})

    rows = named.mapInArrow(describe, "toxic long, features array<double>").toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, WORST)
    return weights, _calibrate(features, rows["toxic"].to_numpy(float))


def score(docs: DataFrame, weights: np.ndarray, calibration: np.ndarray, doc_id: str = "doc_id") -> DataFrame:
    """Per document doc_id, held_out and score, the probability of being toxic. A NULL text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches):
            odds = _features(texts, weights) @ calibration[:-1] + calibration[-1]
            yield pa.record_batch([batch.column(0), pa.array([is_held_out(i) for i in batch.column(1).to_pylist()]),
                                   pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], names=["doc_id", "held_out", "score"])

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_id).cast("string").alias("name"), "text")
    return w.with_bytes(named, "doc_id", "name").mapInArrow(scan, w.keyed(docs, doc_id, "held_out boolean, score double"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    found = score(docs, *train(docs, spark.read.parquet(table_path(base_dir, "labels"))))
    return found.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
