"""Removes passages that occur more than once in a collection of texts.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else is
removed. Comparing all suffixes of all texts would be far too much, so the work is dealt
out by anchors:

1. Each window of ``LENGTH`` bytes belongs to the 32-byte piece in it with the smallest
   hash, its anchor. Equal windows have equal anchors at equal places, so repeats can
   only lie between windows with the same anchor. Neighbouring windows with one anchor
   are one row, about one row per 200 bytes of text. Rows whose whole stretch of text
   occurs twice are repeats; rows with an anchor found nowhere else are not.
2. For the other anchors, a task sorts the texts from the anchor on (an enhanced suffix
   array), and scans it with a stack for its common-prefix intervals: the groups of
   places that agree for a number of bytes to the right. Within an interval, places are
   told apart by what stands to the left. Each part that differs further left is a
   maximal repeat with all its occurrences.
3. An anchor with more than ``GROUP`` different surroundings is not gathered. Its windows
   are split by their distance from the anchor and matched by the longer piece that the
   windows of each part have in common, down to single windows if need be.

Edge cases: a NULL text is empty. Texts shorter than ``LENGTH`` bytes lose nothing.
Repeats within one text count, overlapping ones too, and are judged on the texts as
given, not on what is left. Keys are unique. Only the key and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .text_arrays import Block, range_hash, running_hash, text_blocks

LENGTH = 400
PIECE = 32
GROUP = 256
#: Rows of different anchors that are compared in one call.
TOGETHER = 1000
#: Widths of the parts, in window starts, that crowded anchors are split into, one after the other.
SPLITS = (47, 6, 1)
HALF = np.uint64(32)
ROW = "id long, low int, high int, at int, key long, span long"


def anchor_rows(block: Block) -> tuple[np.ndarray, ...]:
    """Text number, first and last window start, anchor place, anchor hash and stretch hash of each row."""
    data, offsets = block.data, block.offsets
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    running = running_hash(data)
    places = np.arange(len(data) - PIECE + 1)
    pieces = range_hash(running, places, places + PIECE)
    least = (pieces >> HALF << HALF) | places.astype(np.uint64)
    width, done = LENGTH - PIECE + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(count + 1, dtype=np.int64)
    long_ones = np.flatnonzero(np.diff(offsets) >= LENGTH)
    np.add.at(inside, offsets[long_ones], 1)
    np.add.at(inside, offsets[long_ones + 1] - LENGTH + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    low = np.flatnonzero(new)
    ends = inside.copy()
    ends[:-1] &= (at[1:] != at[:-1]) | ~inside[1:]
    high = np.flatnonzero(ends)
    owner = np.searchsorted(offsets, low, side="right") - 1
    start, place = offsets[owner], at[low]
    span = range_hash(running, low, high + LENGTH) + (place - low).astype(np.uint64)
    return owner, low - start, high - start, place - start, pieces[place].view(np.int64), span.view(np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            owner, low, high, at, key, span = anchor_rows(block)
            ids = batch["id"].take(pa.array(owner + block.first))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x.astype(np.int32)) for x in (low, high, at)), pa.array(key), pa.array(span)], names=["id", "low", "high", "at", "key", "span"])


def match_rows(rows: DataFrame, step: str) -> tuple[DataFrame, DataFrame]:
    """Splits rows with a shared anchor: stretches that occur twice, and one row of each stretch to compare further.

    The second part has the rows whose anchor has several surroundings; ``known``
    marks those that need no answer of their own. Counts are stored before they are
    joined back, so that Spark can split the rows of a very frequent anchor.
    """
    keys = rows.groupBy("key").agg(F.count("*").alias("n"), (F.min("span") < F.max("span")).alias("mixed")).where("n > 1").drop("n")
    shared = stored(rows.join(stored(keys, f"{step}-keys"), "key"), f"{step}-shared")
    others = [c for c in shared.columns if c not in ("key", "span", "known")]
    spans = shared.groupBy("key", "span").agg(F.count("*").alias("n"), F.max("known").alias("known"), *[F.first(c).alias(c) for c in others])
    spans = stored(spans, f"{step}-spans")
    covered = shared.where("NOT known").join(spans.where("n > 1").select("key", "span"), ["key", "span"])
    covered = covered.select("id", F.col("low").alias("start"), (F.col("high") + LENGTH).alias("end"))
    return covered, spans.where("mixed").withColumn("known", F.col("known") | (F.col("n") > 1)).drop("n", "mixed")


def split_rows(rows: DataFrame, width: int) -> DataFrame:
    """Splits each row into parts of ``width`` window starts, keyed by the bytes that all windows of the part share."""
    reach = LENGTH - PIECE
    number = lambda start: F.floor((F.col(start) - F.col("at") + reach) / width).cast("int")
    parts = rows.withColumn("part", F.explode(F.sequence(number("low"), number("high")))).withColumn("first", (F.col("at") + F.col("part") * width - reach).cast("int"))
    low, high = F.greatest("low", "first"), F.least(F.col("high"), F.col("first") + width - 1)
    piece = lambda start, end: F.substring(F.col("around"), start - F.col("low") + 1, end - start)
    core = piece(F.col("first") + width - 1, F.col("first") + LENGTH)
    around = piece(low, high + LENGTH)
    return parts.select(
        "id", low.alias("low"), high.alias("high"), "at", F.xxhash64("key", "part", core).alias("key"),
        F.xxhash64(low - F.col("at"), around).alias("span"), "known", around.alias("around"),
    )


def common_length(a: bytes, b: bytes) -> int:
    """Number of equal bytes at the start of both."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def maximal_repeats(around: list[bytes], at: list[int], least: int = LENGTH) -> Iterator[tuple[list[int], list[int], int]]:
    """Groups of places that agree on ``least`` bytes or more around their anchors.

    Place ``i`` has the text ``around[i]`` with its anchor at ``at[i]``. Yields the
    places of each group, how far each agrees to the left with another of the group, and
    how far all agree to the right. Common-prefix intervals of the sorted right sides are
    found with a stack; each interval is cut where neighbours, ordered by their reversed
    left sides, agree too little.
    """
    right = [a[i:] for a, i in zip(around, at)]
    left = [a[:i][::-1] for a, i in zip(around, at)]
    order = sorted(range(len(at)), key=right.__getitem__)
    rank = {i: r for r, i in enumerate(sorted(range(len(at)), key=left.__getitem__))}
    prefix = [common_length(right[i], right[j]) for i, j in zip(order, order[1:])] + [0]
    stack: list[tuple[int, int]] = []
    for place, shared in enumerate(prefix):
        first = place
        while stack and stack[-1][0] > shared:
            depth, first = stack.pop()
            members = sorted(order[first : place + 1], key=rank.__getitem__)
            agree = [common_length(left[i], left[j]) for i, j in zip(members, members[1:])] + [-1]
            begin = 0
            for i, n in enumerate(agree):
                if n + depth < least or n < 0:
                    if i > begin:
                        far = [max(agree[k] if k < i else 0, agree[k - 1] if k > begin else 0) for k in range(begin, i + 1)]
                        yield members[begin : i + 1], far, depth
                    begin = i + 1
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def _compare(table: pa.Table) -> pa.Table:
    """Repeats among the rows of each anchor; ``table`` has all rows of its anchors."""
    table = table.sort_by("key")
    keys = table["key"].to_numpy()
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    ids, low, at, known, around = (table[c].to_pylist() for c in ("id", "low", "at", "known", "around"))
    out = []
    for a, b in zip(cuts, cuts[1:]):
        for members, far, depth in maximal_repeats(around[a:b], [at[i] - low[i] for i in range(a, b)]):
            out += [(ids[a + i], at[a + i] - n, at[a + i] + depth) for i, n in zip(members, far) if not known[a + i]]
    columns = list(zip(*dict.fromkeys(out))) or [(), (), ()]
    return pa.table({"id": pa.array(columns[0], pa.int64()), "start": pa.array(columns[1], pa.int32()), "end": pa.array(columns[2], pa.int32())})


def compare_rows(rows: DataFrame, total: int) -> DataFrame:
    """Repeats among rows with the same anchor, compared for about ``TOGETHER`` rows at once.

    The rows are grouped, not just repartitioned: Spark may leave out a repartition by
    the key of a join before it, and then deal the rows of one anchor to several tasks.
    """
    group = F.pmod("key", F.lit(total // TOGETHER + 1)).alias("group")
    return rows.select("id", "low", "at", "key", "known", "around", group).groupBy("group").applyInArrow(_compare, "id long, start int, end int")


def find_repeats(texts: DataFrame) -> DataFrame:
    """Byte ranges (``id``, ``start``, ``end``, may overlap) of ``texts`` (``id``, ``text``) that occur elsewhere too."""
    rows = stored(texts.mapInArrow(_rows, ROW), "anchor-rows").withColumn("known", F.lit(False))
    covered, left = match_rows(rows, "anchors")
    bytes_of = F.substring(F.col("text").cast("binary"), F.col("low") + 1, F.col("high") + LENGTH - F.col("low"))
    left = stored(left.join(texts, "id").withColumn("around", bytes_of).drop("text"), "anchor-surroundings")
    for width in (*SPLITS, 0):
        sizes = left.groupBy("key").agg((F.count("*") > GROUP).alias("crowded"))
        sized = left.join(sizes, "key")
        covered = covered.unionByName(compare_rows(sized.where("NOT crowded"), left.count()))
        crowded = sized.where("crowded").drop("crowded")
        if not width or crowded.isEmpty():
            break
        more, left = match_rows(split_rows(crowded, width), f"split-{width}")
        covered, left = covered.unionByName(more), stored(left, f"split-{width}-left")
    return covered


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` of the text, the removed ``spans`` (start, end) and the ``kept`` bytes of every row."""
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    ranges = find_repeats(texts).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, size = [], [], []
            for text, own in zip(batch["text"], batch["ranges"]):
                data = text.as_py().encode() if text.is_valid else b""
                merged: list[list[int]] = []
                if own.is_valid:
                    start, end = own.values.flatten()
                    order = np.argsort(start.to_numpy(), kind="stable")
                    for a, b in zip(start.to_numpy()[order].tolist(), end.to_numpy()[order].tolist()):
                        if merged and a <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], b)
                        else:
                            merged.append([a, b])
                edges = [0, *(x for span in merged for x in span), len(data)]
                size.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(size, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], names=[key, "n_bytes", "spans", "kept"])

    schema = f"`{key}` long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return texts.join(ranges, "id", "left").mapInArrow(cut, schema)
