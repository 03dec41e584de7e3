"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns across the cluster, so those that start
alike stand together. With the number of turns that each shares with the one
before it (the LCP), the members of a prefix are an interval of rows. Every
turn of every conversation is a candidate prefix; binary searches over a sparse
table of range minima find its left and right extent, each on its own, and the
first member reports the prefix. Counts over an interval are differences of
running sums.

Tasks do this for their own range of rows. A prefix that goes on in the next
range is reported by each of them in part, and the parts are added up. There
are at most as many such prefixes for each border as the conversations beside it
have turns, whatever the number of their members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.session import run_folder

# Prefixes that cross a border are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_ROWS = 500_000
_TURN = 16  # bytes of a turn's digest
_NOTHING = hashlib.sha256().digest()
# Columns of the prefixes that tasks report.
_NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends binary, ids string")


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text) with its turns in order.

    ``turns`` of the result is an array of (role, text). A NULL turn number
    comes first, rows with equal numbers are ordered by role and text, and a
    NULL role or text is empty. Rows without a conv_id belong to no
    conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _sorted_paths(talks: DataFrame) -> DataFrame:
    """Each conversation's id, turn digests in one binary and text lengths, sorted, with the number of its range."""
    digests = F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    paths = talks.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(digests, "")).alias("path"),
                         F.transform("turns", lambda t: F.char_length(t["text"])).alias("chars"))
    return (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .withColumn("part", F.spark_partition_id()).checkpoint())


def _shared_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // _TURN
    differ = np.frombuffer(a[:n * _TURN], np.uint8) != np.frombuffer(b[:n * _TURN], np.uint8)
    return int(differ.argmax()) // _TURN if differ.any() else n


def _borders(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range, the turns that its first row shares with the row before it and its last with the one after; -1 at the ends."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, *rows = (c.to_pylist() for c in batch.columns)
            shared = [(-1 if before is None else _shared_turns(before, first), -1 if after is None else _shared_turns(last, after))
                      for before, first, last, after in zip(*rows, strict=True)]
            yield pa.record_batch([pa.array(part, pa.int32()), *(pa.array(c, pa.int32()) for c in zip(*shared, strict=True))],
                                  names=["part", "before", "after"])

    order = Window.orderBy("part")  # one row for each range
    ends = paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    rows = ends.select("part", F.lag("last").over(order).alias("before"), "first", "last", F.lead("first").over(order).alias("after"))
    return {r["part"]: (r["before"], r["after"]) for r in rows.mapInArrow(compare, "part int, before int, after int").collect()}


class RangeMinimum:
    """Minima of any interval of ``values`` from a sparse table: row k holds those of 2**k neighbours."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > 1 << len(self.rows) - 1:
            half = 1 << len(self.rows) - 1
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of values[first..last], for many intervals."""
        out = np.empty(len(first), self.rows[0].dtype)
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        for k in np.unique(level):
            some = np.flatnonzero(level == k)
            out[some] = np.minimum(self.rows[k][first[some]], self.rows[k][last[some] + 1 - (1 << k)])
        return out

    def right_extent(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place p >= at for which no value of at+1..p is below ``least``."""
        at = at.copy()
        for k in reversed(range(len(self.rows))):
            row = self.rows[k]
            inside = at + 1 < len(row)
            at += (inside & (row[np.where(inside, at + 1, 0)] >= least)) << k
        return at

    def left_extent(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place p <= at for which no value of p+1..at is below ``least``."""
        at = at.copy()
        for k in reversed(range(len(self.rows))):
            start = at + 1 - (1 << k)
            inside = start > 0
            at -= (inside & (self.rows[k][np.where(inside, start, 0)] >= least)) << k
        return at


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _nodes(ids: np.ndarray, paths: list[bytes], chars: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The prefixes of one range of sorted conversations; see ``_NODES`` for the columns.

    ``before`` and ``after`` are the turns shared across the range's borders.
    A prefix shared so far has a ``key``, as it may be only a part.
    """
    n = len(ids)
    size = np.fromiter(map(len, paths), np.int64, n) // _TURN
    first = _running(size)
    digest = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    row = np.repeat(np.arange(n), size)
    place = np.arange(len(row)) - first[row]
    other = first[np.maximum(row - 1, 0)] + place
    known = (row > 0) & (place < size[row - 1])
    same = known & (digest[np.where(known, other, 0)] == digest).all(axis=1) if len(row) else known
    differs = np.append(np.flatnonzero(~same), len(row))
    lcp = np.minimum(differs[np.searchsorted(differs, first[:-1])], first[1:]) - first[:-1]

    # A candidate for each conversation's first d turns, d from 0; that of d - 1 turns stands before it.
    base = first[:-1] + np.arange(n)
    owner = np.repeat(np.arange(n), size + 1)
    depth = np.arange(len(owner)) - base[owner]
    table = RangeMinimum(lcp)
    left, right = table.left_extent(owner, depth), table.right_extent(owner, depth)
    smallest = RangeMinimum(ids).between(left, right)

    shared = lcp.copy()  # with the conversation before, also across the border
    shared[0] = before
    following = np.append(lcp[1:], after)
    text = _running(chars)
    length = text[first[:-1] + np.maximum(shared, 0)] - text[first[:-1]]  # code points in the shared turns
    repeated, leaves = _running(length), _running(following < size)
    new = depth > shared[owner]  # stands here for the first time in the whole order
    children = np.bincount((base[left] + depth)[np.flatnonzero(new & (depth > 0)) - 1], minlength=len(owner))

    chosen = np.flatnonzero(left == owner)
    own, d, last = owner[chosen], depth[chosen], right[chosen]
    above = text[first[own] + np.maximum(d - 1, 0)] - text[first[own]]
    later = last - own + ~new[chosen]  # members but the very first
    start = own + new[chosen]
    saved = repeated[last + 1] - repeated[start] - later * above
    is_open = (own == 0) & (d <= before) | (last == n - 1) & (d <= after)
    parent = chosen - 1
    parent_open = (d > 0) & ((left[parent] == 0) & (d - 1 <= before) | (right[parent] == n - 1) & (d - 1 <= after))

    # Conversations that end at a prefix are the first of its members.
    run = np.flatnonzero((lcp != size) | (size != np.roll(size, 1)) | (np.arange(n) == 0))
    run_end = dict(zip(run.tolist(), [*run[1:].tolist(), n], strict=True))
    names = [str(i) for i in ids.tolist()]
    ends, pieces = [_NOTHING] * len(chosen), [None] * len(chosen)
    for k in np.flatnonzero(d == size[own]).tolist():
        listed = ",".join(names[own[k]:run_end[int(own[k])]])
        if is_open[k]:
            pieces[k] = listed
        else:
            ends[k] = hashlib.sha256(listed.encode()).digest()

    keys: dict[int, list[bytes]] = {}

    def key(r: int, turns: int) -> bytes:
        if r not in keys:
            state, keys[r] = hashlib.sha256(), []
            for i in range(max(before, after) + 1):
                keys[r].append(state.digest())
                state.update(paths[r][i * _TURN:(i + 1) * _TURN])
        return keys[r][turns]

    own_list, d_list = own.tolist(), d.tolist()
    own_key, parent_key = [None] * len(chosen), [None] * len(chosen)
    for k in np.flatnonzero(is_open).tolist():
        own_key[k] = key(own_list[k], d_list[k])
    for k in np.flatnonzero(parent_open).tolist():
        parent_key[k] = key(own_list[k], d_list[k] - 1)
    return pa.record_batch([
        pa.array(own_key, pa.binary()), pa.array(parent_key, pa.binary()), smallest[chosen], d,
        pa.array(smallest[parent], mask=(d == 0) | parent_open), last - own + 1, children[chosen], leaves[last + 1] - leaves[own],
        saved, pa.array(ends, pa.binary()), pa.array(pieces, pa.string())], names=[c.split()[0] for c in _NODES.split(", ")])


def _hash_pieces(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each key, whose pieces are read one after the other in the order of ``conv_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key != current:
                    if current is not None:
                        done.append((current, state.digest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            if done:
                yield pa.record_batch([pa.array(c, pa.binary()) for c in zip(*done, strict=True)], names=["key", "ends"])
        if current is not None:
            yield pa.record_batch([pa.array([current], pa.binary()), pa.array([state.digest()], pa.binary())], names=["key", "ends"])

    pieces = parts.where("ids IS NOT NULL").select("key", F.col("first_end").alias("conv_id"), "ids")
    return pieces.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(run, "key binary, ends binary")


def prefix_trie(talks: DataFrame) -> DataFrame:
    """Every distinct prefix of ``talks`` (conv_id, turns as an array of (role, text)), one row each.

    conv_id: its smallest member; depth: its turns, 0 for the root, which all
    conversations share, also those without turns; parent_conv_id: the
    smallest member of the prefix one turn shorter; n_convs: members;
    n_children: prefixes one turn longer; n_leaves: prefixes without children
    among it and those below; saved_tokens: code points of text that need not
    be processed again if each prefix from here on is processed once;
    ends_sha256: hash of the comma-joined ids, in ascending order, of the
    conversations that end here. conv_id is expected to be unique and not
    NULL. Without conversations there are no prefixes, not even a root.
    """
    spark = talks.sparkSession
    paths = _sorted_paths(talks)
    borders = _borders(paths)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if batches:
            rows = pa.Table.from_batches(batches).combine_chunks()
            chars = rows["chars"].combine_chunks()
            yield _nodes(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), chars.flatten().to_numpy(zero_copy_only=False),
                         *borders[rows["part"][0].as_py()])

    folder = run_folder(spark, "prefix_trie")
    paths.mapInArrow(find, _NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    parts = nodes.where("key IS NOT NULL").withColumn("first_end", F.substring_index("ids", ",", 1).cast("long"))
    values = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    joined = parts.groupBy("key").agg(F.first("parent_key").alias("parent_key"), *(
        (F.min if c in ("conv_id", "depth") else F.sum)(c).alias(c) for c in values))
    joined = joined.join(_hash_pieces(parts), "key", "left").withColumn("ends", F.coalesce("ends", F.lit(_NOTHING)))
    joined.write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    parents = F.broadcast(parents) if parents.count() <= BROADCAST_ROWS else parents
    whole = nodes.where("key IS NULL").unionByName(joined, allowMissingColumns=True)
    return whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("open_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.lower(F.hex("ends")).alias("ends_sha256"))
