"""Aligned tokens of two tokenizers against sets of byte ends, over invented texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from credence.llm import alignment
from credence.llm.tokens import byte_tokens

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made up for the test: other scripts, white space, names of special tokens, and a sign that the second tokenizer reads as a space.
TEXTS = ["The quick brown fox", None, "", " ", "two  spaces\n\nand lines", "naïve café 日本語 😀", "<|endoftext|> and </s>", "a▁b",
         "same words the same", "same words the same", "the " * 4000, "x" * 2000, "<0x41> 12345", "\t"]


def expected(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = (os.path.join(folder, f) for f in FILES)
    first, second = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    first.encode_special_tokens = True
    a_bytes, b_bytes = byte_tokens(a_file), alignment.PieceTokens(b_file).bytes
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if any(b"".join(table[i] for i in ids) != f" {text}".encode() for table, ids in ((a_bytes, a), (b_bytes, b))):
            a, b = [], []
        ends_a = {end: i + 1 for i, end in enumerate(accumulate(len(a_bytes[i]) for i in a))}
        ends_b = {end: i + 1 for i, end in enumerate(accumulate(len(b_bytes[i]) for i in b))}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[i:ends_a[end]], b[j:ends_b[end]])))
            i, j = ends_a[end], ends_b[end]
            links.append((a[i - 1], b[j - 1]))
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(i, a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for i, (a, b, g, links, digest) in enumerate(rows)]


def test_alignment(spark, tmp_path):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, links string")
    alignment.aligned_tokens(docs.repartition(3), *files).write.parquet(f"file://{tmp_path}/aligned")
    found = alignment.with_link_counts(spark.read.parquet(f"file://{tmp_path}/aligned"))
    names = "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    assert sorted(tuple(r[c] for c in names) for r in found.collect()) == expected(TEXTS)


def test_no_documents(spark, tmp_path):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    docs = spark.createDataFrame([], "doc_id long, text string")
    alignment.aligned_tokens(docs, *files).write.parquet(f"file://{tmp_path}/aligned")
    assert alignment.with_link_counts(spark.read.parquet(f"file://{tmp_path}/aligned")).count() == 0


def test_common_ends_are_those_of_both_sets():
    rng = np.random.default_rng(1)
    for share in (0.02, 0.5, 0.95):
        a, b = (np.flatnonzero(rng.random(3000) < share) for _ in range(2))
        at_a, at_b = alignment.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    assert len(alignment.common_ends(a[:0], b)[0]) == 0


def test_texts_put_together_from_words_are_aligned_as_a_whole(monkeypatch):
    monkeypatch.setattr(alignment, "CACHED_WORDS", 5)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    known = alignment._AlignedWords(*files)
    # Made up for the test: spaces at the ends and in runs, and no-break spaces, which one tokenizer joins with spaces.
    texts = ["a ", " a", "a  b ", "x\n y \n\n  z", "x\xa0 \xa0 \xa0y z", "x\xa0", "\xa0y", "x" * 500 + " a", "a▁b c", *(t or "" for t in TEXTS)]
    for _ in range(2):
        found = [(a, b, n, hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, n, groups, _ in known.align(texts)]
        assert found == [(a, b, n, digest) for _, a, b, n, _, _, _, digest in expected(texts)]
        assert known.kept <= 5


def test_links_are_counted_in_slices(spark, monkeypatch):
    """A task's memory doesn't depend on how many documents an Arrow batch has."""
    rows = [(i, np.full(100_000, i, "<u8").tobytes()) for i in range(8)]
    aligned = spark.createDataFrame(rows, "doc_id long, links binary").coalesce(1)
    runs = spark.sparkContext.accumulator(0)

    def unique(values, runs=runs, find=np.unique, **options):
        runs.add(1)
        return find(values, **options)

    monkeypatch.setattr(alignment, "np", type("Watched", (), {"unique": staticmethod(unique), "frombuffer": staticmethod(np.frombuffer)}))
    assert sorted((r["link"], r["n"]) for r in alignment.link_counts(aligned).collect()) == [(i, 100_000) for i in range(8)]
    assert runs.value >= 4  # of two documents at most
