"""Exact Jaccard join of documents on word n-grams, with a prefix tree.

Every document is the set of its hashed five-word shingles, in one global order: rare shingles
first.  Two sets that are similar enough share one of their first shingles, and so many of them
that counting these rules out nearly all pairs.  The rest is verified on the whole sets: the
sets to compare with one document form a prefix tree, which is traversed so that sets with the
same beginning share the overlap counted so far, and a subtree is left as soon as what remains
of its sets can't reach the threshold.

Groups of thousands of near copies never form all their pairs.  Equal sets are one node from the
start.  Each node is first compared with one hub of each group it is in, the node with most of
its shingles in common with others, as the original of edited copies has.  Only nodes that are
not yet connected afterwards are compared with each other.

White space separates words and A-Z are lower-cased.  A document with fewer than five words has
them all as its one shingle; one without words or text has none and links with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from casewise.llm.common import shielded, stored, table
from casewise.llm.components import components

WORDS = 5
#: Least similarity, in hundredths.
LEAST = 75
#: Counters of shingle frequency; two shingles may share one, which only costs time.
COUNTERS = 1 << 20
SLICES = 64
#: Bits that mark documents whose texts are needed; documents that share one only cost time.
MARKS = 1 << 26
#: Words remembered per task before the memory is emptied.
KNOWN_WORDS = 200_000
#: Sets compared with one document in one step.
TREE_SETS = 500


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of ``text``, hashed and in order of their hash."""
    # On bytes, lower() and split() know ASCII letters and white space only.
    words = np.array([hashes[w] for w in (text or "").encode().lower().split()], np.uint64)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ words[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def node_of(found: np.ndarray) -> int:
    """A number for a set of shingles; equal sets have the same."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) >> 1


def measure(docs: DataFrame) -> DataFrame:
    """The stored nodes of ``docs``: rows with ``doc_id``, ``size``, ``node`` (null if empty), and
    from each task rows with a ``slice`` of the counters and its ``counts`` of shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "size", "node", "slice", "counts"]
        for batch in batches:
            sizes, nodes = [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), hashes)
                np.add.at(counts, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
                sizes.append(len(found))
                nodes.append(node_of(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.nulls(len(sizes), pa.int64()), pa.nulls(len(sizes), pa.binary())],
                names=names)
        parts = counts.astype(np.uint32).reshape(SLICES, -1)
        none = pa.nulls(SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(np.arange(SLICES)),
             pa.array([zstandard.compress(p.tobytes()) for p in parts])], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(read, 
        "doc_id long, size long, node long, slice long, counts binary"),
                  "jaccard-nodes")


def shingle_ranks(measured: DataFrame) -> np.ndarray:
    """The rank of each counter by how often it was hit, from 0 up to the mean."""

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zstandard.decompress(x.as_py()), np.uint32).astype(np.int64)
                    for x in rows["counts"])
        return pa.table({"slice": rows["slice"][:1], "counts": pa.array([total.tobytes()])})

    total = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for row in measured.filter("slice is not null").select("slice", "counts").groupBy(
            "slice").applyInArrow(add, "slice long, counts binary").collect():
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    share = np.maximum(total.ravel() / max(total.mean(), 1.0), 1.0)
    return np.minimum(8 * np.log2(share), 127).astype(np.int8)


def ordered(found: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """``found`` in the global order."""
    return found[np.lexsort((found, ranks[(found % np.uint64(COUNTERS)).astype(np.int64)]))]


def first_shingles(size: int) -> int:
    """How many shingles to look at so that similar sets share one of them."""
    return size - -(-LEAST * size // 100) + 1


def shared_shingles(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """(``shingle``, ``node``, ``size``): the first shingles that several nodes have.

    A shingle travels as the lower half of its hash, which its owner completes with its own
    number.  Two shingles may become one by it, which only costs time.
    """
    owners = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = ("shingles", "nodes", "sizes", "counts")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ranks = WordHashes(), shared_ranks.value
        for batch in batches:
            sets = {}
            for text in batch.column(0):
                found = shingles(text.as_py(), hashes)
                if len(found) and (node := node_of(found)) not in sets:
                    sets[node] = ordered(found, ranks)[:first_shingles(len(found))], len(found)
            if not sets:
                continue
            every = np.concatenate([s for s, _ in sets.values()])
            which = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets.values()])
            nodes = np.fromiter(sets, np.int64)
            sizes = np.array([n for _, n in sets.values()], np.int64)
            owner = ((every >> np.uint64(32)) % np.uint64(owners)).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(owners + 1))
            rows = []
            for at in range(owners):
                mine = order[cuts[at]:cuts[at + 1]]
                if len(mine):
                    used, counts = np.unique(which[mine], return_counts=True)
                    rows.append((at, every[mine].astype(np.uint32).tobytes(), nodes[used].tobytes(),
                                 sizes[used].astype(np.int32).tobytes(),
                                 counts.astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             names=["owner", *fields])

    def group(rows: pa.Table) -> pa.Table:
        def column(name: str, kind) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_py(), kind) for x in rows[name]])

        counts = column("counts", np.int32)
        keys = column("shingles", np.uint32).astype(np.int64) + (rows["owner"][0].as_py() << 32)
        nodes = np.repeat(column("nodes", np.int64), counts)
        sizes = np.repeat(column("sizes", np.int32), counts)
        order = np.lexsort((nodes, keys))
        keys, nodes, sizes = keys[order], nodes[order], sizes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes, sizes = keys[new], nodes[new], sizes[new]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        length = np.diff(np.append(start, len(keys)))
        several = np.repeat(length > 1, length)
        return pa.table({"shingle": keys[several], "node": nodes[several],
                         "size": sizes[several].astype(np.int64)})

    dealt = docs.select("text").mapInArrow(
        deal, "owner long, " + ", ".join(f"{f} binary" for f in fields))
    return stored(dealt.groupBy("owner").applyInArrow(
        group, "shingle long, node long, size long"), "jaccard-shared")


def least_shared(a: str, b: str) -> str:
    """How many of their first shingles similar sets of sizes ``a`` and ``b`` share at least:
    those after the first of either set add at most its other shingles."""
    return (f"(ceil({LEAST} * ({a} + {b}) / {100 + LEAST})"
            f" - ceil({LEAST} * greatest({a}, {b}) / 100) + 1)")


def enough_shared(shared: str, a: str, b: str) -> str:
    """Whether sets of sizes ``a`` and ``b`` that share so many of their first shingles may be
    similar."""
    return (f"100 * least({a}, {b}) >= {LEAST} * greatest({a}, {b})"
            f" and {shared} >= {least_shared(a, b)}")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of a node and the hub of a group, if they share enough shingles."""
    common = shared.groupBy("node").agg(
        (F.count(F.lit(1)) / F.max("size")).alias("common"))
    weighted = shared.join(common, "node")
    hubs = weighted.groupBy("shingle").agg(
        F.max(F.struct("common", "node", "size")).alias("hub"))
    pairs = weighted.join(hubs, "shingle").groupBy(
        F.col("node").alias("a"), F.col("hub.node").alias("b"), "size",
        F.col("hub.size").alias("hub_size")).agg(F.count(F.lit(1)).alias("n"))
    return pairs.filter(F.col("a") != F.col("b")).filter(
        enough_shared("n", "size", "hub_size")).select("a", "b")


def open_pairs(shared: DataFrame, linked: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes in different components that may be similar.

    Similar nodes share several of their first shingles, at least ``least_shared``.  So they also
    meet at the rarest of these, where each has enough commoner ones left.  A node therefore stays
    away from its commonest shingles, which a large group of copies has, unless others there
    differ from it in size.
    """
    placed = shared.join(linked, "node", "left").select(
        "shingle", "node", "size", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count(F.lit(1)).alias("nodes"), F.min("size").alias("smallest"),
        F.max("size").alias("largest")).filter("low < high").drop("low", "high")
    commonest = Window.partitionBy("node").orderBy(F.desc("nodes"), "shingle")
    # The fewest are needed with partners that differ most in size; rounding may add one.
    smallest = f"greatest(smallest, floor({LEAST} * size / 100))"
    largest = f"least(largest, ceil(100 * size / {LEAST}))"
    least = F.expr(f"least({least_shared('size', smallest)}, {least_shared('size', largest)}) - 1")
    placed = placed.join(several, "shingle").withColumn(
        "place", F.row_number().over(commonest)).filter(F.col("place") >= least)
    owners = 4 * int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("shingle", "ascending"), ("component", "ascending")])
        key, node, size, part, place = (rows[c].to_numpy() for c in (
            "shingle", "node", "size", "component", "place"))
        # Each node meets those of its shingle that belong to a later component.
        change = np.flatnonzero(np.append((key[1:] != key[:-1]) | (part[1:] != part[:-1]), True))
        ends = np.flatnonzero(np.append(key[1:] != key[:-1], True)) + 1
        at = np.arange(len(key))
        after = change[np.searchsorted(change, at)] + 1
        end = ends[np.searchsorted(ends, at, side="right")]
        out = []
        step = np.cumsum(end - after) // 2_000_000
        for s in np.unique(step):
            mine = at[step == s]
            count = (end - after)[mine]
            left = np.repeat(mine, count)
            right = np.arange(count.sum()) + np.repeat(after[mine] - np.cumsum(count) + count,
                                                       count)
            small = np.minimum(size[left], size[right])
            large = np.maximum(size[left], size[right])
            least = -(-LEAST * (small + large) // (100 + LEAST)) + -LEAST * large // 100 + 1
            near = (100 * small >= LEAST * large) & (
                np.minimum(place[left], place[right]) >= least)
            left, right = node[left[near]], node[right[near]]
            out.append(pa.table({"a": np.minimum(left, right), "b": np.maximum(left, right)})
                       .group_by(["a", "b"]).aggregate([]))
        return pa.concat_tables(out)

    return placed.withColumn("owner", F.pmod(F.xxhash64("shingle"), F.lit(owners))).groupBy(
        "owner").applyInArrow(pair, "a long, b long").distinct()


def tree_overlaps(asked: np.ndarray, sets: list[bytes]) -> Iterator[int]:
    """The places in ``sets`` of those similar to ``asked``.

    In sorted order, neighbours share their path from the root of the prefix tree as far as
    they are equal; only what follows is counted.
    """
    asked = np.sort(asked)
    arrays = {i: np.frombuffer(s, ">u8") for i, s in enumerate(sets)}
    path, hits, dead = np.empty(0, ">u8"), np.zeros(1, np.int64), 0
    for i in sorted(arrays, key=sets.__getitem__):
        own = arrays[i]
        width = min(len(own), len(path))
        same = own[:width] == path[:width]
        common = width if same.all() else int(same.argmin())
        need = -(-LEAST * (len(own) + len(asked)) // (100 + LEAST))
        if dead and common >= dead and hits[dead] + len(own) - dead < need:
            continue  # in a subtree that was left
        common, dead = min(common, len(hits) - 1), 0
        found = [hits[:common + 1]]
        for at in range(common, len(own), 64):
            part = own[at:at + 64].astype(np.uint64)
            place = np.minimum(np.searchsorted(asked, part), len(asked) - 1)
            found.append(found[-1][-1] + np.cumsum(asked[place] == part))
            seen = at + len(part)
            if found[-1][-1] + len(own) - seen < need:
                dead = seen
                break
        path, hits = own, np.concatenate(found)
        if not dead and hits[len(own)] >= need:
            yield i


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets are similar."""
    steps = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / TREE_SETS).alias("steps"))
    spread = pairs.join(steps, "b").select(
        "a", "b", F.pmod(F.xxhash64("a"), F.col("steps")).cast("int").alias("step"))
    trees = spread.join(sets.withColumnRenamed("node", "a"), "a").select("a", "b", "step", "set")
    roots = steps.join(sets.withColumnRenamed("node", "b"), "b").select(
        "b", F.explode(F.sequence(F.lit(0), (F.col("steps") - 1).cast("int"))).alias("step"),
        "set").toDF("root", "step_of_root", "asked")

    def traverse(root: pa.Table, tree: pa.Table) -> pa.Table:
        if not root.num_rows or not tree.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        asked = np.frombuffer(root["asked"][0].as_py(), ">u8").astype(np.uint64)
        found = list(tree_overlaps(asked, tree["set"].to_pylist()))
        return tree.select(["a", "b"]).take(pa.array(found, pa.int64()))

    return roots.groupBy("root", "step_of_root").cogroup(trees.groupBy("b", "step")).applyInArrow(
        traverse, "a long, b long")


def marks(ids: DataFrame) -> Callable[[str], Column]:
    """Tells of a column whether its values may be in the one column of ``ids``.

    One bit per hashed id, ``MARKS`` in all, so that most texts needn't be shuffled to a join.
    """
    def spot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MARKS))

    at = ids.select((spot(ids.columns[0]) + 1).alias("at"))  # Spark's bitmaps count from 1
    bits = np.zeros((MARKS // 32768, 4096), np.uint8)
    for number, part in at.groupBy(F.bitmap_bucket_number("at")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at"))).collect():
        bits[number - 1] = np.frombuffer(part, np.uint8)
    shared_bits = ids.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf(BooleanType())
    def is_marked(spots: pd.Series) -> pd.Series:
        return pd.Series(shared_bits.value[spots // 8] >> (spots % 8) & 1 == 1)

    return lambda column: is_marked(spot(column))


def sets_of(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, ranks: np.ndarray) -> DataFrame:
    """The stored (``node``, ``set``) of the nodes ``wanted``, most common shingles first."""
    shared_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    chosen = stored(nodes.join(wanted, "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id")), "jaccard-chosen")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text.as_py(), hashes) for text in batch.column("text")]
            data = [ordered(s, shared_ranks.value)[::-1].astype(">u8").tobytes() for s in sets]
            known = [node_of(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(known, pa.int64()), batch.column("node"), pa.array(data, pa.binary())],
                names=["node", "wanted", "set"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(
        marks(chosen.select("doc_id"))("id"))
    # Repeated rows are read once.  Rows with a repeated id may have other texts.
    joined = texts.join(chosen, F.col("id").eqNullSafe(F.col("doc_id"))).withColumn(
        "mark", F.xxhash64("text")).dropDuplicates(["node", "mark"]).select("text", "node")
    found = joined.mapInArrow(read, "node long, wanted long, set binary")
    return stored(found.filter("node = wanted").select("node", "set"), "jaccard-sets")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, its own included) and the ``node`` of its set."""
    measured = measure(docs)
    ranks = shingle_ranks(measured)
    nodes = measured.filter("slice is null").select("doc_id", "size", "node")
    shared = shared_shingles(docs, ranks)
    stars = stored(hub_pairs(shared), "jaccard-stars")
    links = link(docs, nodes, stars, ranks)
    rest = stored(open_pairs(shared, components(links)), "jaccard-pairs")
    linked = components(links.unionByName(link(docs, nodes, rest, ranks)))
    placed = nodes.join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = placed.filter("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"), "node")


def link(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """The stored links among ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return stored(verify(pairs, sets_of(docs, nodes, wanted, ranks)), "jaccard-links")


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links all documents of ``documents`` that share three quarters of their shingles."""
    return near_duplicates(table(spark, tables_dir, "documents")).drop("node")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with the group's smallest id.

    Rows count by id and text, so other texts under a repeated or null id stay.  Rows without
    words are nobody's copies and all stay.
    """
    return shielded(docs, ("doc_id", "text"), one_of_each)


def one_of_each(docs: DataFrame) -> DataFrame:
    """See :func:`keep_one_of_each`; ``docs`` must have no columns ``_key``."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    # With keys for ids, each group has a number of its own.
    groups = stored(near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).filter(
        "node is not null").groupBy(F.col("doc_id").alias("_key"), "component_id").agg(
        F.count(F.lit(1)).alias("rows")), "jaccard-groups")
    # Rows that are alone in their group stay where they are; only others meet their group.
    several = groups.groupBy("component_id").agg(F.sum("rows").alias("n")).filter("n > 1")
    grouped = marks(groups.join(several, "component_id", "left_semi").select("_key"))("_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key"))
    chosen = groups.join(keyed.select("_key", "doc_id").distinct(), "_key").groupBy(
        "component_id").agg(first.alias("first")).select("first._key")
    once = keyed.filter(has_words & grouped).join(chosen, "_key", "left_semi").dropDuplicates(
        ["_key"])
    return once.unionByName(keyed.filter(~has_words | ~grouped)).select(*docs.columns)
