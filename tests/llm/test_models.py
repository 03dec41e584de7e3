"""Learnt operators: accuracy on held-out rows, and results on odd rows."""

from __future__ import annotations

import os

import numpy as np

from credence.llm import bits, secrets, toxicity


def test_toxicity_ranks_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = (rows["score"][rows["toxic"] == k].to_numpy() for k in (1, 0))
    assert np.mean(toxic[:, None] > clean[None]) > 0.9
    assert rows["predicted"][rows["toxic"] == 0].mean() < 0.1


def test_text_probability_beats_word_frequencies(spark, mid_dir):
    rows = bits.document_probabilities(spark, mid_dir).where("held_out").toPandas()
    assert rows["score"].sum() > rows["base_score"].sum()


def test_secrets_are_redacted_and_numbers_stay(spark):
    # All keys and numbers here are made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    texts = [f'token = "{key[i:]}{key[:i]}" and more' for i in range(12)] + [f"call 98079157628{i:05d} now" for i in range(12)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "site", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, value int")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(spark, docs).collect()}
    assert all(clean[i] == f'token = "{secrets.HIDDEN}" and more' for i in range(12))
    assert all(clean[i] == texts[i] for i in range(12, len(texts)))


def test_assigned_values_are_judged_at_each_place(spark):
    # All keys, passwords and numbers here are made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    turned = [key[i:] + key[:i] for i in range(24)]
    texts = [f'token = "{k}" and more' for k in turned[:12]] + [f"commit id: {k} is old" for k in turned[12:]]
    texts += [f"password = Ab{i}ub4dor&{i}x" for i in range(12)] + [f"password: {word} here" for word in ("required", "optional", "missing") * 4]
    hidden = {"password = Tr0ub4dor&3": "Tr0ub4dor&3", f"commit id: {turned[0]}, later api_key = {turned[0]}": turned[0]}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *hidden])], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(spark, docs).collect()}
    for i, (text, value) in enumerate(hidden.items(), len(texts)):
        assert clean[i] == text.replace(value, secrets.HIDDEN)
    assert all(clean[i] == texts[i] for i in [*range(12, 24), *range(36, 48)])


def test_insults_are_found_once_each_and_across_spaces(spark):
    # Made-up words stand in for insults.
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("aeionrst"), 6)) for _ in range(60)]
    bad = ["zwuggop", "kvimpux"]
    texts = [" ".join([*rng.choice(plain, 12), *(rng.choice(bad, 1) if i % 3 == 0 else [])]) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    learnt = toxicity.train(docs, labels)
    start = " ".join(plain[:12])
    trials = [start, f"{start} zwuggop", f"{start} zwuggop" + " zwuggop" * 9, f"{start} z w u g g o p", f"{start} zwu-xggop",
              f"{start} zwuggop kvimpux", None, "", "x " * 50_000]
    odd = spark.createDataFrame([(1, t, i) for i, t in enumerate(trials)], "doc_id long, text string, score int")
    score = {r["text"]: r["score"] for r in toxicity.score(odd.withColumn("doc_id", odd["score"]), *learnt).join(
        odd.select("text", odd["score"].alias("doc_id")), "doc_id").collect()}
    plain_score, once, often, spaced, inserted, both = (score[t] for t in trials[:6])
    assert plain_score < toxicity.TOXIC <= min(once, spaced, inserted)
    assert once == often <= both
    assert score[None] == score[""] < toxicity.TOXIC and len(score) == len(trials)
    empty = toxicity.train(docs.limit(0), labels.limit(0))
    assert toxicity.score(odd, *empty).where("score < 0.01").count() == len(trials) and toxicity.score(docs.limit(0), *learnt).count() == 0
