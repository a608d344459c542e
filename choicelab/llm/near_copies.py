"""Groups documents that are near copies of each other.

Two documents link when their sets of five-word runs have a Jaccard similarity of 0.8
or more; a group is everything reachable by links. The work has three parts:

1. Documents with equal sets become one class. Each class gets a sketch (the smallest
   run hash in each of 128 ranges of hash values) and keys made of four of its values.
   Classes that share a key are tied to the key's first class if their sketches agree
   enough, and ties make families. A passage that many documents hold can bring unlike
   classes under one key. Those that the first refuses are compared with each other by
   their sketches if they are few. If they are many, they are looked up again under keys of
   more values, which part unlike classes fast; each level makes a fixed number of keys
   for a class. A crowd that outlasts the last level is one family.
   All this only picks what to compare. In 400,000 random draws, the keys of the first level
   missed a pair of similarity 0.8 with a chance of 5 in 10**8, those of the others up to
   1 in 10**4.
2. Within a family the sets are joined exactly by signature trees.
3. Families larger than a block are compared in blocks: each with the first block, then
   whatever is outside that block's largest group with all blocks. No task gets more
   than two blocks.

Edge cases: NULL, empty and wordless texts have no runs and link with nothing, not even
each other. A text of fewer than five words has all its words as its one run. Repeated
texts are linked. Rows that repeat a key are returned as often, all in one group. A row
without a key is in the group of its equals, or in none. Only the key and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .signature_tree import Groups, build_tree, join_trees
from .stored import stored
from .text_arrays import BASE, FOLD, mixed, shingle_sets, text_blocks

WORDS = 5
RANGES = 128
#: Sketch values in a key, and keys of a class, at each level.
LEVELS = ((4, 48), (7, 144), (10, 288), (13, 576))
#: A class joins the family of a key's first class if their sketches agree by this much.
AGREEMENT = 0.4
#: A class that agrees with a key's first by less may still be similar to one that the first refuses.
CERTAIN = 0.7
#: So many classes of one key at most are compared pair by pair, and tied if their sketches agree by this much.
FEW = 256
LIKELY = 0.5
BLOCK = 128
#: Up to so many ids (16 bytes each) go to every executor, so that only the texts they name are shuffled.
BROADCAST_ROWS = 1 << 22
LOWEST = np.arange(RANGES, dtype=np.uint64) << np.uint64(57)
#: Orders in which to look for a range that is not empty.
ORDERS = mixed(np.arange(1, 256 * RANGES + 1, dtype=np.uint64) * BASE).reshape(256, RANGES).argsort(axis=1)


def sketch(own: np.ndarray) -> np.ndarray:
    """The least hash in each range (0: none) of a sorted set."""
    at = np.searchsorted(own, LOWEST)
    least = own[np.minimum(at, len(own) - 1)]
    return np.where((at < len(own)) & (least >> np.uint64(57) == LOWEST >> np.uint64(57)), least, np.uint64(0))


def sketch_keys(least: np.ndarray, level: int) -> np.ndarray:
    """The keys of a sketch: each mixes values found by looking through the ranges in some of the orders.

    Two sets find the same value in an order as often as their sketches agree, however few
    ranges they fill.
    """
    values, number = LEVELS[level]
    orders = ORDERS[: min(len(ORDERS), values * number)]
    at = orders[:, 0] if least.all() else orders[np.arange(len(orders)), (least != 0)[orders].argmax(axis=1)]
    found = mixed(least[at] * FOLD + at.astype(np.uint64))
    picks = (mixed(np.arange(1, values * number + 1, dtype=np.uint64) * FOLD) % np.uint64(len(orders))).reshape(values, number)
    keys = np.arange(number, dtype=np.uint64) * BASE
    for pick in picks.astype(np.int64):
        keys = keys * FOLD + found[pick]
    return mixed(keys)


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            size, same, values, keys = [], [], [], []
            for own in shingle_sets(block, WORDS):
                size.append(len(own))
                if len(own):
                    same.append(np.array([mixed(own).sum(), mixed(own ^ FOLD).sum()], dtype=np.uint64).tobytes())
                    least = sketch(own)
                    values.append((least % np.uint64(127) + (least > 0)).astype(np.int8))
                    keys.append(sketch_keys(least, 0).view(np.int64))
                else:
                    same.append(None)
                    values.append(np.zeros(0, np.int8))
                    keys.append(np.zeros(0, np.int64))
            ids = batch["id"].slice(block.first, len(size))
            yield pa.RecordBatch.from_arrays([ids, pa.array(size, pa.int64()), pa.array(same, pa.binary()), pa.array(values, pa.list_(pa.int8())), pa.array(keys, pa.list_(pa.int64()))], names=["id", "n", "same", "sketch", "keys"])


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of sketches as a matrix."""
    return column.flatten().to_numpy().reshape(-1, RANGES)


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far the sketches of each two classes agree, and their shared keys unless that settles them."""
    for batch in batches:
        own, other = _matrix(batch["sketch"]), _matrix(batch["other"])
        agreement = ((own == other) & (own != 0)).sum(axis=1) / ((own != 0) | (other != 0)).sum(axis=1)
        keys = pc.if_else(pa.array(agreement < CERTAIN), batch["keys"], pa.scalar(None, batch["keys"].type))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["lead"], pa.array(agreement), keys], names=["id", "lead", "agreement", "keys"])


def likely_pairs(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose sketches agree, as few as connect all rows that do."""
    groups, left, right = Groups(list(range(len(sketches)))), [], []
    filled = sketches != 0
    for i in range(len(sketches) - 1):
        equal = ((sketches[i] == sketches[i + 1 :]) & filled[i]).sum(axis=1)
        either = (filled[i] | filled[i + 1 :]).sum(axis=1)
        for j in (i + 1 + np.flatnonzero(equal >= LIKELY * either)).tolist():
            if groups.find(i) != groups.find(j):
                groups.join(i, j)
                left.append(i)
                right.append(j)
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def _pair_up(table: pa.Table) -> pa.Table:
    """Ties between the classes of one key."""
    table = table.sort_by("id")
    a, b = likely_pairs(_matrix(table["sketch"].combine_chunks()))
    return pa.table({"a": table["id"].take(pa.array(a)), "b": table["id"].take(pa.array(b))})


def _next_keys(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for id, own in zip(batch["id"].to_pylist(), _matrix(batch["sketch"]).astype(np.uint64)):
            keys = sketch_keys(own, level).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), id)), pa.array(keys)], names=["id", "key"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            found = [own.view(np.int64) for own in shingle_sets(block, WORDS)]
            ids, family = (batch[c].slice(block.first, len(found)) for c in ("id", "family"))
            yield pa.RecordBatch.from_arrays([ids, family, pa.array(found, pa.list_(pa.int64()))], names=["id", "family", "runs"])


def _groups(table: pa.Table) -> tuple[list[int], list[np.ndarray], list[list[int]], Groups]:
    """Ids and sets of a group's rows, the rows of side 0 and 1, and the rows joined by what is known of their components."""
    sets = [np.asarray(x.values).view(np.uint64) for x in table["runs"].combine_chunks()]
    known: dict[int, int] = {}
    groups = Groups([known.setdefault(c, i) for i, c in enumerate(table["component"].to_pylist())])
    sides = [[i for i, s in enumerate(table["side"].to_pylist()) if s == side] for side in (0, 1)]
    return table["id"].to_pylist(), sets, sides, groups


def _ties(ids: list[int], groups: Groups, main: int) -> pa.Table:
    """Each id with the smallest id of its component, and whether row ``main`` is in that component."""
    first: dict[int, int] = {}
    roots = [groups.find(i) for i in range(len(ids))]
    for root, own in zip(roots, ids):
        first[root] = min(first.get(root, own), own)
    return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array([first[r] for r in roots], pa.int64()), "main": pa.array([r == roots[main] for r in roots])})


def _link_block(table: pa.Table) -> pa.Table:
    """Links a block of a family (side 0) within itself and to the family's first block (side 1), if that is another."""
    ids, sets, (own, first), groups = _groups(table)
    trees = [build_tree(sets, items) for items in (first, own) if items]
    join_trees(trees[0], trees[0], sets, groups)
    members: dict[int, list[int]] = {}
    for i in first or own:
        members.setdefault(groups.find(i), []).append(ids[i])
    # Every block of the family must pick the same group, in whatever order its rows come.
    main = max(members, key=lambda r: (len(members[r]), -min(members[r])))
    if len(trees) > 1:
        join_trees(trees[1], trees[1], sets, groups)
        join_trees(trees[1], trees[0], sets, groups)
    return _ties(ids, groups, main)


def _link_rest(table: pa.Table) -> pa.Table:
    """Links sets outside a family's main component (side 0) to any block of the family (side 1)."""
    ids, sets, sides, groups = _groups(table)
    join_trees(build_tree(sets, sides[0]), build_tree(sets, sides[1]), sets, groups)
    return _ties(ids, groups, 0)


def candidate_families(classes: DataFrame) -> DataFrame:
    """``id`` and ``family`` of the classes (``id``, ``sketch``, ``keys``) that may have a similar set elsewhere."""
    sketches = classes.select("id", "sketch")
    keys, links = classes.select("id", F.explode("keys").alias("key")), []
    for level in range(len(LEVELS)):
        shared = keys.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").select("key", "lead")
        met = keys.join(shared, "key").where("id <> lead").groupBy("id", "lead").agg(F.collect_set("key").alias("keys"))
        both = met.join(sketches, "id").join(sketches.select(F.col("id").alias("lead"), F.col("sketch").alias("other")), "lead")
        scored = stored(both.mapInArrow(_agreement, "id long, lead long, agreement double, keys array<long>"), f"copy-ties-{level}")
        links.append(scored.where(F.col("agreement") >= AGREEMENT).select(F.col("id").alias("a"), F.col("lead").alias("b")))

        # Under a key that refuses nobody, all are in one family already.
        left = scored.select("id", "agreement", F.explode("keys").alias("key"))
        crowds = left.groupBy("key").agg(F.count("*").alias("n"), F.min("agreement").alias("least"), F.min("id").alias("first"))
        left = stored(left.select("id", "key").join(crowds.where((F.col("n") > 1) & (F.col("least") < AGREEMENT)).drop("least"), "key"), f"copy-refused-{level}")
        few = left.where(F.col("n") <= FEW).join(sketches, "id").groupBy("key").applyInArrow(_pair_up, "a long, b long")
        links.append(stored(few, f"copy-pairs-{level}"))
        left = left.where(F.col("n") > FEW)
        if left.isEmpty():
            break
        if level + 1 < len(LEVELS):
            crowded = left.select("id").distinct().join(sketches, "id")
            keys = stored(crowded.mapInArrow(partial(_next_keys, level=level + 1), "id long, key long"), f"copy-keys-{level + 1}")
    else:
        links.append(left.select(F.col("id").alias("a"), F.col("first").alias("b")))
    return connected_components(reduce(DataFrame.unionByName, links)).withColumnRenamed("component", "family")


def link_families(sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the sets (``id``, ``family``, ``runs``) after linking those of each family."""
    sizes = sets.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")).cast("int")
    placed = stored(sets.join(sizes, "family").withColumn("block", own), "family-sets")
    columns = ["family", "part", "block", "id", "runs", "component", "side"]
    schema = "a long, b long, main boolean"
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    alone = placed.withColumns({"part": F.lit(0), "component": F.col("id"), "side": F.lit(0)})
    beside = placed.where("blocks > 1 AND block = 0").withColumns({"part": F.lit(0), "component": F.col("id"), "side": F.lit(1)}).withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)))
    ties = alone.select(columns).unionByName(beside.select(columns)).groupBy("family", "block").applyInArrow(_link_block, schema)
    ties = stored(ties, "family-ties")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return ties.select(F.col("a").alias("id"), F.col("b").alias("component"))

    known = large.join(ties.groupBy("a").agg(F.max("main").alias("main"), F.min("b").alias("b")), F.col("id") == F.col("a"))
    known = known.withColumn("component", F.when(F.col("main"), F.col("family")).otherwise(-1 - F.col("id")))
    parts = known.where("NOT main").groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    known = stored(known.join(parts, "family"), "family-known")
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int")
    outside = known.where("NOT main").withColumns({"part": part, "block": spread("blocks"), "side": F.lit(0)})
    everyone = known.withColumns({"part": spread("parts"), "side": F.lit(1)})
    rest = outside.select(columns).unionByName(everyone.select(columns)).groupBy("family", "part", "block").applyInArrow(_link_rest, schema)
    whole = placed.where("blocks = 1").select("id")
    done = ties.join(whole, F.col("a") == F.col("id"), "left_semi").select(F.col("a").alias("id"), F.col("b").alias("component"))
    crowded = ties.join(whole, F.col("a") == F.col("id"), "left_anti")
    return done.unionByName(connected_components(crowded.unionByName(rest).select("a", "b")))


def group_near_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` (size of its set of runs) and ``component_id`` (smallest key of its group) of every row."""
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    facts = stored(texts.mapInArrow(_facts, "id long, n long, same binary, sketch array<tinyint>, keys array<long>"), "copy-facts")
    copies = stored(facts.where("n > 0").groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("same", "first"), "copy-classes")
    whole = facts.select("id", "n", "same").join(copies, "same", "left").select("id", "n", F.coalesce("first", "id").alias("first"))
    whole = stored(whole, "copy-members")
    repeats = whole.where("first <> id").select("id")
    classes = stored(facts.where("n > 0").select("id", "sketch", "keys").join(repeats, "id", "left_anti"), "copy-distinct")
    families = stored(candidate_families(classes), "copy-families")
    if families.count() <= BROADCAST_ROWS:
        families = F.broadcast(families)
    sets = texts.join(families, "id").mapInArrow(_sets, "id long, family long, runs array<long>")
    linked = link_families(sets).groupBy(F.col("id").alias("first")).agg(F.min("component").alias("component"))
    return whole.join(linked, "first", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
