"""Operators with exact results, each against a plain computation over invented rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import uuid
from collections import Counter

import pytest

from credence.llm import archives, contamination, licenses, near_duplicates, packing, repeats

PASSAGE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    PASSAGE, PASSAGE, f"Before it {PASSAGE} and after", "", None, "short text", "short  TEXT",
    "again " * 90, " ".join(f"w{i * i % 97}" for i in range(400)), f"{PASSAGE} one more end", "été à la mer " * 3,
    " ".join(f"long{i % 5000}" for i in range(30_000)), "a\n\nb ### $5\na\na b c a b c", "\t\n ",
]
WHITE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names operators also use for results."""
    rows = [(i, t, "en", 1, "x", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, row string, items string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeats_are_the_windows_that_start_earlier(docs, empty):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words = WHITE.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(x for k, x in enumerate(words) if k not in gone))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_rows_do_not_remove_each_other(spark):
    rows = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (None, PASSAGE)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.remove_repeats(rows).collect()) == [(0, 60), (1, 0), (1, 0)]


def test_near_duplicates_follow_every_link(spark, empty):
    base = [f"t{i}" for i in range(100)]
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1:]]) for k in range(0, 100, 7)] + [" ".join(base)] * 3 + TEXTS
    sets = []
    for text in texts:
        words = WHITE.findall(lower(text))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(spark, rows).collect())
    assert found == [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]
    assert near_duplicates.near_duplicates(spark, empty).count() == 0


def test_benchmark_passages_in_blocks_of_any_size(spark, docs, empty):
    items = spark.createDataFrame([("a", " ".join(PASSAGE.split()[10:30])), ("b", "Short, text!"), ("c", None), (None, "la mer")],
                                  "item_id string, text string")
    windows = {}
    for r in items.collect():
        words = ALPHANUMERIC.findall(lower(r["text"]))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(r["item_id"] or "")
    expected = {}
    for i, text in enumerate(TEXTS):
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        expected[i] = (len(words), len(hit), sorted(found))
    for block in (3, 1000):
        rows = contamination.find_passages(docs, items, block_passages=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected
    assert contamination.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.find_passages(empty, items).count() == 0


def test_blocks_of_passages_keep_repeated_and_missing_ids(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (1, "other words"), (None, PASSAGE), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", PASSAGE), ("b", "other words")], "item_id string, text string")
    want = sorted([("1", 60, "a"), ("1", 60, "a"), ("1", 2, "b"), ("None", 60, "a"), ("None", 0, "")])
    for block in (7, 200_000):
        found = contamination.find_passages(docs, items, block_passages=block).collect()
        assert sorted((str(r["doc_id"]), r["n_hit"], ",".join(r["items"])) for r in found) == want


def test_license_phrases_and_notices(spark):
    texts = ["Released under the MIT License, under the MIT license", "Licensed under the GNU General\tPublic License, version 3",
             "the general public", None, "Apache License, Version 2.0\nCC BY-NC"]
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == [["mit"], ["gpl"], [], [], ["apache-2", "cc-by-nc"]]
    assert [p["start"] for p in rows[0]["places"]] == [1, 5]


def test_wrapped_license_notices(spark):
    notices = [text for _, text in licenses.TEMPLATES]
    wrapped = ["/*\n" + "\n".join(" * " + " ".join(t.split()[i:i + 5]) for i in range(0, len(t.split()), 5)) + "\n */" for t in notices]
    apart = "\n".join(notices[0].split()[:12]) + "\nother" * 40 + "\n" + "\n".join(notices[0].split()[12:])
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate([*wrapped, apart, None])), "doc_id long, text string")).collect()
    labels = {r["doc_id"]: r["labels"] for r in rows}
    assert all(label in labels[i] for i, (label, _) in enumerate(licenses.TEMPLATES))
    assert labels[len(notices)] == labels[len(notices) + 1] == []


def test_the_most_specific_license_notice_wins(spark):
    texts = {"licensed under the GNU Lesser General Public License": ["lgpl"],
             "licensed under the GNU Affero General Public License": ["agpl"],
             "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"], "licensed under CC BY-SA": ["cc-by-sa"],
             "the tool is licensed under the GNU General Public License, its core is "
             "licensed under the GNU Lesser General Public License": ["gpl", "lgpl"],
             "licensed under the GNU General Public License": ["gpl"]}
    docs = spark.createDataFrame([(t, t, 1) for t in texts], "doc_id string, text string, score int")
    assert {r["doc_id"]: r["labels"] for r in licenses.find_licenses(docs).collect()} == texts


def test_license_notices_equal_a_plain_search(spark):
    # Random word orders, made up for the test. No template's words are part of another's.
    templates = [("x", "a b c d e f g h i j"), ("y", "k l m n a b")]
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefghijklmnopq") + rng.choice(["", "", "", "\n"]) for _ in range(rng.randrange(60))) for _ in range(400)]

    def plain(text: str) -> list[str]:
        found, words = set(), [(w, n) for n, line in enumerate(text.split("\n")) for w in line.split()]
        for label, template in templates:
            own = template.split()
            for i, (_, line) in enumerate(words):
                window = {w for k, (w, n) in enumerate(words[i:]) if k < 3 * len(own) // 2 or n == line}
                if 10 * len(window & set(own)) >= 9 * len(own):
                    found.add(label)
        return sorted(found)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(docs, phrases={}, templates=templates).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    assert len({tuple(r["labels"]) for r in rows}) > 2


def test_packing_restores_every_document(spark, docs):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*TEXTS, "mixed 漢字 and\x1c  spaces<|endoftext|>", "don't  stop \n\n now"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    packing.token_pieces(rows, path, with_ids=True).write.parquet(folder)
    packed = packing.pack(spark.read.parquet(folder))
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        found.setdefault(r["doc_id"], []).extend(sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]].tolist())
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END] for i, t in enumerate(texts)}
    assert max(map(len, sequences.values())) <= packing.CAPACITY


def test_combinations_use_every_piece_once():
    counts = {1024: 3, 700: 5, 324: 4, 300: 9, 24: 2, 1: 7}
    used = Counter()
    for times, chosen in packing.combinations(counts, 1024):
        assert sum(chosen) <= 1024
        used.update({length: n * times for length, n in Counter(chosen).items()})
    assert used == counts


def test_archives_return_what_was_written(spark):
    html = ["<p>same</p>", "<p>same</p>", None, "", "x" * 300_000, "é\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    found = {r["page_id"]: tuple(r)[1:] for r in archives.archive_pages(pages, folder).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        last = max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert found[i] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                            "response" if last == i else "revisit", None if last == i else last)
