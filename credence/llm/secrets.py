"""Credentials in documents: candidates by pattern, false positives removed by a random forest.

Everything runs as DataFrame functions. A candidate is a long run of key
characters with a digit in it, or any value of six or more characters assigned
to a credential's name. Most long runs are no secrets (numbers, identifiers,
file names), nor is every assigned value ("password: required"), so a forest
judges each one by its length, its changes between letters, digits and cases,
how much of it dictionary words cover, the path or source it comes from, and
the words before it. A value that repeats is judged at each of its places.

The forest learns from labelled findings. Where none are given, those that
speak for themselves are taken from the documents: values assigned to a
credential's name are secrets unless they are short plain words; plain numbers,
and values said to be a checksum, commit or other reference, are not. Each one is learnt twice, the second time
without its neighbours, so that the forest also knows secrets by their looks.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.session import run_folder, table_path

# Runs of at least 16 key characters, one of them a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_-]{16,}+=*+"
_NAMES = r"(?:token|secret|passw(?:or)?d|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credential)s?[\"']?"
CREDENTIAL = "(?i)" + _NAMES + r"\s*(:=|=>|=|:|\s)\s*[\"'`]?$"
# Values assigned to a credential's name; a full stop or comma at the end is not part of them.
# The search goes from sign to sign and looks back for the name, as names are tried slowly.
ASSIGNED = r"(?i)[:=](?<=" + _NAMES + r"\s{0,3}[:=])[=>]?\s*[\"'`]?([^\s\"'`\\<>(){}\[\],;]{5,}[^\s\"'`\\<>(){}\[\],;.:])"
PLAIN_WORD = "^[A-Za-z]?[a-z._-]{1,14}$"
REFERENCE = r"(?i)(sha-?\d*|md5|checksum|digest|commit|revision|uuid|guid|isbn|order|invoice|phone|card|iban|build|id)[\"']?\s*(=|:|#|\s)\s*[\"'`]?$"
# Words that are common in identifiers, file names and placeholders.
DICTIONARY = ("account", "address", "and", "archive", "backup", "build", "changeme", "class", "client", "config", "data", "default",
              "document", "dummy", "error", "example", "file", "for", "from", "function", "image", "index", "info", "item", "label",
              "list", "message", "method", "name", "number", "object", "order", "page", "product", "project", "release", "report",
              "request", "response", "sample", "section", "server", "service", "session", "source", "string", "table", "test", "the",
              "time", "type", "update", "user", "value", "version", "with", "your")
UNLIKELY_PATH = r"(?i)(^|[/_.-])(test|tests|doc|docs|example|examples|sample|samples|fixture|fixtures)([/_.-]|$)"
BEFORE = 48  # characters before a value that are looked at
# Labelled findings that the forest learns from, at most.
TRAINING_FINDINGS = 20_000
TREES = 20
FEATURES = ["size", "changes", "digits", "uppers", "kinds", "covered", "named", "referred", "quoted", "unlikely_path"]
HIDDEN = "[SECRET]"


def _key(docs: DataFrame) -> Column:
    """The document's id as text; a document without one goes by its text."""
    return F.coalesce(docs["doc_id"].cast("string"), F.concat(F.lit("#"), F.xxhash64(docs["text"]).cast("string")))


def candidates(docs: DataFrame) -> DataFrame:
    """Distinct candidates of each document: key, value, path, and each different text before the value."""
    path = docs["source"].cast("string") if "source" in docs.columns else F.lit("")
    values = F.array_union(F.regexp_extract_all(docs["text"], F.lit(CANDIDATE), F.lit(0)),
                           F.regexp_extract_all(docs["text"], F.lit(ASSIGNED), F.lit(1)))
    found = docs.select(_key(docs).alias("key"), F.coalesce(path, F.lit("")).alias("path"), docs["text"], values.alias("values"))
    # The text is shortened to what stands before each place of a value before rows multiply.
    near = F.expr(f"""flatten(transform(values, v -> transform(
        array_distinct(transform(slice(split(text, concat('\\\\Q', v, '\\\\E')), 1, size(split(text, concat('\\\\Q', v, '\\\\E'))) - 1),
                                 part -> right(part, {BEFORE}))),
        b -> struct(v AS value, b AS before))))""")
    return found.where(F.size("values") > 0).select("key", "path", F.explode(near).alias("f")).select("key", "path", "f.*")


def describe(findings: DataFrame) -> DataFrame:
    """Adds the forest's features to findings (value, before, path)."""
    value = F.col("value")
    size = F.length(value)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    count = lambda pattern: size - F.length(F.regexp_replace(value, pattern, ""))
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return findings.withColumns({
        "size": size.cast("double"),
        "changes": (F.length(F.regexp_replace(kinds, r"(.)\1*", "$1")) - 1) / size,
        "digits": count("[0-9]") / size, "uppers": count("[A-Z]") / size,
        "kinds": F.size(F.array_distinct(F.split(value, ""))) / size,
        "covered": (size - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))) / size,
        "named": flag("before", CREDENTIAL), "referred": flag("before", REFERENCE), "quoted": flag("before", r"[\"'`]$"),
        "unlikely_path": flag("path", UNLIKELY_PATH)})


def evident(findings: DataFrame) -> DataFrame:
    """The findings that speak for themselves, with ``is_secret``."""
    secret = F.col("before").rlike(CREDENTIAL)
    other = F.col("value").rlike("^[0-9-]+$") | F.col("value").rlike(PLAIN_WORD) | F.col("before").rlike(REFERENCE)
    return findings.withColumn("is_secret", F.when(other, 0).when(secret, 1)).where("is_secret IS NOT NULL")


def train(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from findings (value, before, path, is_secret); None unless there are findings of both kinds.

    Uses at most ``TRAINING_FINDINGS`` of each kind, chosen by a hash.
    """
    chosen = labelled.where("value IS NOT NULL").dropDuplicates(["value", "before", "is_secret"])
    order = [F.xxhash64("value", "before"), "value"]
    kinds = [chosen.where(F.col("is_secret") == k).orderBy(*order).limit(TRAINING_FINDINGS) for k in (0, 1)]
    if any(k.isEmpty() for k in kinds):
        return None
    rows = kinds[0].unionByName(kinds[1]).select("value", "before", "path", F.col("is_secret").cast("double").alias("is_secret"))
    twice = describe(rows.unionByName(rows.withColumn("before", F.lit(""))))
    forest = RandomForestClassifier(featuresCol="features", labelCol="is_secret", numTrees=TREES, maxDepth=6, seed=7)
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(twice))


def judge(findings: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Adds the probability of being a secret; without a forest every candidate counts as one."""
    if forest is None:
        return findings.withColumn("score", F.lit(1.0))
    described = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(findings))
    return forest.transform(described).select(*findings.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(spark: SparkSession, docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Candidates of ``docs`` (doc_id, text, and source if it has one) with their scores; 0.5 or more is a secret.

    ``labelled`` holds reviewed findings (value, before, path, is_secret).
    NULL and empty texts have no candidates. A value that repeats in a document
    has a row for each different text before it; its highest score counts.
    Rows with the same id are one document.
    """
    folder = run_folder(spark, "secrets")
    candidates(docs).write.parquet(folder)
    found = spark.read.parquet(folder)
    return judge(found, train(evident(found) if labelled is None else labelled))


def _hide(text: Column, value: Column) -> Column:
    """``text`` without ``value``, but for places where it is part of a longer word."""
    return F.regexp_replace(text, F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), value, F.lit(r"\E(?![A-Za-z0-9])")), F.lit(HIDDEN))


def redact(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, each secret in the text replaced by a mark. Longer values go first."""
    longest = F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a))
    found = find_secrets(spark, docs).where("score >= 0.5").groupBy("key").agg(longest.alias("found"))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), _key(docs).alias("key"))
    text = F.aggregate(F.coalesce("found", F.array().cast("array<string>")), F.col("row.text"), _hide)
    joined = rows.join(found, "key", "left").withColumn("clean", text)
    return joined.select(*(F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of candidates and secrets, the highest score, and digests of the secrets."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    secret = F.col("score") >= 0.5
    found = find_secrets(spark, docs).groupBy("key").agg(
        F.size(F.collect_set("value")).cast("long").alias("candidates"), F.max("score").alias("score"),
        F.array_sort(F.collect_set(F.when(secret, F.sha2("value", 256)))).alias("digests"))
    # Only documents without an id need their text for the key.
    return docs.select("doc_id", _key(docs).alias("key")).join(found, "key", "left").select(
        "doc_id", F.coalesce("candidates", F.lit(0)).alias("n_candidates"), F.greatest(F.size("digests"), F.lit(0)).cast("long").alias("n_secrets"),
        F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("digests", F.array().cast("array<string>")).alias("secret_sha256"))
