"""Groups of nearly equal documents, by word shingles and Jaccard similarity.

Every shingle has one hash, and a document's sketch holds its ``SKETCH``
smallest ones. The work goes in steps that each leave fewer documents:

1. Documents with equal shingle sets become one node of the graph.
2. Inverted lists of the sketches' values show which values are shared. Two
   similar documents share most of theirs, so a node with few shared values has
   no partner.
3. The other nodes retain all their values. These are ordered by how rare they
   are, and each node enters only the lists of its rarest ones: similar nodes
   must meet there, while common lines and passages bring nobody together.
4. In each list the node with the fewest changes of its own serves as hub. Each
   node is compared with the hub that it meets most often, which joins the
   copies of a text to a group without comparing them with each other.
5. Remaining pairs of different groups, if their sizes and places in the lists
   admit enough common values, are compared as well.

A comparison first estimates the similarity from the sketch of both nodes'
union and then confirms it on the full sets. Only step 2 and the estimate rest
on samples; with the margins used here, a pair at the threshold is missed about
once in a hundred million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.session import run_folder, table_path

SHINGLE = 5
SKETCH = 32
# Shared values that a sketch of SKETCH values needs at least, six deviations below 3/4 of them.
LEAST_SHARED = 9
# Lowest similarity that the union's sketch may estimate for a pair.
LEAST_ESTIMATE = 0.3


def shingle_sets(texts: list[bytes], width: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order; shorter texts have one for all their words."""
    words = w.split(texts, w.LOWER)
    hashes = words.hashes()
    shingles = w.window_hashes(hashes, width, seed=width).view(np.int64)
    return [np.unique(shingles[a:b - width + 1]) if b - a >= width else
            w.window_hashes(hashes[a:b], b - a, seed=b - a).view(np.int64) if b > a else shingles[:0]
            for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _node(values: np.ndarray) -> int:
    """One number for a set."""
    return int(w._mix(np.array([w._mix(values.view(np.uint64).copy()).sum()], np.uint64) + np.uint64(len(values))).view(np.int64)[0])


def sketch(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, doc, text): its node, the size of its shingle set, and its sketch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches):
            sets = shingle_sets(texts)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([_node(s) for s in sets], pa.int64()),
                                   pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                                  names=["doc_id", "doc", "node", "n", "sketch"])

    return w.with_bytes(docs, "doc_id", "doc").mapInArrow(
        scan, w.keyed(docs, "doc_id", "doc long, node long, n long, sketch array<long>"))


def _candidates(nodes: DataFrame) -> DataFrame:
    """Nodes whose sketches share enough values with others."""
    values = nodes.select("node", "n", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").count().where("count > 1").select("value")
    # Up to three quarters of the sketch's size both sets of a pair are retained in full.
    least = F.when(F.col("n") <= SKETCH * 3 // 4, F.ceil(F.col("n") * 3 / 4)).otherwise(LEAST_SHARED)
    return values.join(shared, "value").groupBy("node", "n").count().where(F.col("count") >= least).select("node")


def _full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """All shingles of ``nodes`` (node, doc): node, n, values."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.slices(batches):
            sets = shingle_sets(texts)
            own = [i for i, node in enumerate(batch.column(0).to_pylist()) if node == _node(sets[i])]
            yield pa.record_batch({"node": batch.column(0).take(pa.array(own, pa.int64())),
                                   "n": pa.array([len(sets[i]) for i in own], pa.int64()),
                                   "values": pa.array([sets[i] for i in own], pa.list_(pa.int64()))})

    return w.with_bytes(docs.join(nodes, "doc"), "node").mapInArrow(scan, "node long, n long, values array<long>")


def _rare_lists(sets: DataFrame) -> DataFrame:
    """The inverted lists of each node's rarest values: value, node, n, and the value's place in the node's order.

    Of n values a similar node has at least 3/4, so one of the first n/4 + 1 is shared.
    """
    values = sets.select("node", "n", F.explode("values").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("times")).where("times > 1")
    ordered = values.join(shared, "value").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("times", "value"))).alias("found"))
    place = F.col("n") - F.size("found") + F.col("pos")
    return (ordered.select("node", "n", "found", F.posexplode("found")).select("node", "n", place.alias("place"), "col.value")
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * 3 / 4)))


def _admits(a: str, b: str) -> Column:
    """Whether two nodes that meet at these places can share 3/7 of the sum of their sizes."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (7 * rest >= 3 * (n + m))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a similarity of 3/4 or more."""
    left, right = (sets.select(F.col("node").alias(x), F.col("values").alias(f"{x}_values")) for x in "ab")
    joined = pairs.join(left, "a").join(right, "b")
    small = [F.slice(f"{x}_values", 1, 2 * SKETCH) for x in "ab"]
    union = F.slice(F.array_sort(F.array_union(*small)), 1, 2 * SKETCH)
    estimate = F.size(F.array_intersect(F.array_intersect(*small), union)) / F.size(union)
    common = F.size(F.array_intersect("a_values", "b_values"))
    total = F.size("a_values") + F.size("b_values") - common
    return joined.where(estimate >= LEAST_ESTIMATE).where(100 * common >= 75 * total).select("a", "b")


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with: node, group.

    Labels spread to neighbours and then along labels, so the number of rounds
    grows with the logarithm of a component's diameter.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    labels = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("group"))
    turn = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("group").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "group", F.least("group", "near").alias("lower"))
        if lower.where("lower < group").isEmpty():
            return labels
        jump = labels.select(F.col("node").alias("lower"), F.col("group").alias("further"))
        labels = lower.join(jump, "lower").select("node", F.least("lower", "further").alias("group"))
        turn += 1


def _grouped(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists with each node's group, without those that have a single group."""
    own = lists.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    several = own.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                       F.min("n").alias("least"), F.max(F.col("n") - F.col("place")).alias("most"))
    rest = F.least(F.col("n") - F.col("place"), F.col("most"))
    return (own.join(several.where("low < high"), "value")
            .where(7 * rest >= 3 * (F.col("n") + F.greatest("least", F.ceil(F.col("n") * 3 / 4))))
            .select("value", "node", "n", "place", "group"))


def link(spark: SparkSession, sets: DataFrame, folder: str) -> DataFrame:
    """Groups of similar nodes: node, group; nodes without a partner may be absent."""
    _rare_lists(sets).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    hubs = lists.groupBy("value").agg(F.min_by(F.struct("node", "n", "place"), F.struct("place", "node")).alias("hub")).select("value", "hub.*")
    met = (lists.alias("x").join(hubs.alias("h"), "value").where("x.node != h.node").where(_admits("x", "h"))
           .groupBy(F.col("x.node").alias("a"), F.col("h.node").alias("b")).count())
    best = met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    _similar(best, sets).write.parquet(f"{folder}/hub_links")
    found = spark.read.parquet(f"{folder}/hub_links")
    groups = components(spark, found, f"{folder}/hub_groups")
    _grouped(lists, groups).write.parquet(f"{folder}/open_lists")
    left = spark.read.parquet(f"{folder}/open_lists")
    pairs = (left.alias("x").join(left.alias("y"), "value").where("x.group < y.group").where(_admits("x", "y"))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    _similar(pairs, sets).write.parquet(f"{folder}/other_links")
    return components(spark, found.union(spark.read.parquet(f"{folder}/other_links")), f"{folder}/groups")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Groups of documents (doc_id, an integer, and text) linked by a similarity of 0.75 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether that is the document itself). NULL texts and
    texts without words are linked with nothing. Rows with the same id are
    compared each by its text. Rows without an id come last: their
    component_id is NULL and they are kept unless linked to one with an id.
    Other columns are ignored.
    """
    folder = run_folder(spark, "near_duplicates")
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), "text")
    sketch(rows).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    nodes = sketches.where("n > 0").groupBy("node").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    chosen = _candidates(nodes).join(nodes.select("node", "doc"), "node")
    _full_sets(rows, chosen).dropDuplicates(["node"]).write.parquet(f"{folder}/sets")
    groups = link(spark, spark.read.parquet(f"{folder}/sets"), folder)
    owned = nodes.select("node", "doc").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = owned.groupBy("group").agg(F.min("doc").alias("first"))
    smallest = owned.join(first, "group").select("node", "first")
    found = F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc"))
    return sketches.drop("sketch").join(smallest, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.nullif(found, F.lit((1 << 63) - 1)).alias("component_id"), (found == F.col("doc")).alias("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; ids are expected to be unique."""
    dropped = near_duplicates(spark, docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(spark, spark.read.parquet(table_path(base_dir, "documents")))
