"""Shards of equal size that keep linked documents together.

Documents with equal texts are linked. Balanced label propagation starts from a hash
of the key and then, round by round, moves members of a group to the shard where most
of the group already is, as far as that shard has room or others leave it in exchange. Groups that fit end up whole;
one larger than a shard's room is spread over several. Documents without a link fill
the seats left over, so that the row counts of any two shards differ by at most one.

Rounds work on counts per group and shard, not on documents, so a group with a third
of all rows costs no more than any other.

Edge cases: NULL text counts as empty, and all empty texts are one group. With fewer
rows than shards some shards stay empty; an empty table gives an empty result. Keys may
be NULL or repeat. Columns other than the key, the text and those to carry are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import numbered, stored

SHARDS = 16
ROUNDS = 5
FINE = 1 << 20


def move_limits(wanted: dict[tuple[int, int], int], room: list[int]) -> list[int]:
    """How many documents may move from shard ``a`` to ``b``, at place ``a * shards + b``.

    As many as want to come the other way, so that sizes stay as they are, and a share
    of the free seats of ``b``.
    """
    shards = len(room)
    limits = [0] * (shards * shards)
    for b in range(shards):
        left = {a: wanted.get((a, b), 0) - min(wanted.get((a, b), 0), wanted.get((b, a), 0)) for a in range(shards)}
        free, total = room[b], sum(left.values())
        for a in range(shards):
            share = min(left[a], -(-free * left[a] // total) if total else 0)
            limits[a * shards + b] = wanted.get((a, b), 0) - left[a] + share
            free, total = free - share, total - left[a]
    return limits


def propagate(cells: DataFrame, seats: list[int], slices: int) -> DataFrame:
    """One round: members of each group (``group``, ``shard``, ``n``) move to its fullest shard within the limits.

    Limits are shared out over ``slices`` of the groups by what each wants to move, so that
    no task ranks all moves between two shards; small moves go first, so that few groups are
    split, and none where all have room.
    """
    load = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [max(0, most - load.get(s, 0)) for s, most in enumerate(seats)]
    best = cells.groupBy("group").agg(F.max_by("shard", F.struct("n", F.xxhash64("group", "shard"))).alias("to"))
    aimed = stored(cells.join(best, "group"), "shard-moves")
    moves = aimed.where("shard <> to").withColumn("slice", F.pmod(F.xxhash64("group"), F.lit(slices)))
    wants = moves.groupBy("shard", "to", "slice").agg(F.sum("n").alias("want"))
    wanted = {(r["shard"], r["to"]): r["n"] for r in wants.groupBy("shard", "to").agg(F.sum("want").alias("n")).collect()}
    limit = F.element_at(F.array(*[F.lit(x) for x in move_limits(wanted, room)]), F.col("shard") * len(seats) + F.col("to") + 1)
    pair = Window.partitionBy("shard", "to")
    upto, total = F.sum("want").over(pair.orderBy("slice")), F.sum("want").over(pair)
    part = lambda n: F.floor(limit.cast("decimal(19,0)") * n.cast("decimal(19,0)") / total)
    shares = wants.select("shard", "to", "slice", (part(upto) - part(upto - F.col("want"))).cast("long").alias("share"))
    queue = Window.partitionBy("shard", "to", "slice").orderBy("n", "group").rowsBetween(Window.unboundedPreceding, -1)
    queued = moves.withColumn("ahead", F.coalesce(F.sum("n").over(queue), F.lit(0))).join(shares, ["shard", "to", "slice"])
    moved = queued.withColumn("moved", F.greatest(F.lit(0), F.least("n", F.col("share") - F.col("ahead"))).cast("long"))
    split = F.array(F.struct(F.col("shard"), (F.col("n") - F.col("moved")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("moved").alias("n")))
    after = moved.select("group", F.inline(split)).where("n > 0").unionByName(aimed.where("shard = to").select("group", "shard", "n"))
    return after.groupBy("group", "shard").agg(F.sum("n").alias("n"))


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS, rounds: int = ROUNDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns to ``carry``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in a shard) of every row."""
    whole = F.coalesce(F.col(text), F.lit(""))
    facts = docs.select(key, *carry, (F.octet_length(whole) + F.lit(1)).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"), F.xxhash64(whole).alias("group"))
    facts = stored(facts.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")), "shard-facts")
    total = facts.count()
    seats = [total // shards + (s < total % shards) for s in range(shards)]
    slices = max(1, total // (shards * shards * 100_000))

    cells = facts.groupBy("group", "shard").agg(F.count("*").alias("n"))
    linked = cells.groupBy("group").agg(F.sum("n").alias("members")).where("members > 1")
    cells = stored(cells.join(linked.select("group"), "group", "left_semi"), "shard-cells-0")
    for i in range(rounds):
        cells = stored(propagate(cells, seats, slices), f"shard-cells-{i + 1}")

    # A group's members are dealt out by hash in proportion to its counts per shard.
    upto = Window.partitionBy("group").orderBy("shard")
    every = Window.partitionBy("group")
    bounds = cells.withColumn("upto", F.sum("n").over(upto) / F.sum("n").over(every) * FINE)
    dealt = bounds.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("dealt"))
    ticket = F.pmod(F.xxhash64(F.col(key), F.lit("deal")), F.lit(FINE))
    placed = facts.drop("shard").join(dealt, "group", "left").withColumn(
        "shard", F.element_at(F.filter("dealt", lambda x: x["upto"] > ticket), 1)["shard"]
    ).drop("dealt", "group")
    placed = stored(placed, "shard-placed")

    seat = F.element_at(F.array(*[F.lit(s) for s in seats]), F.col("shard") + 1)
    grouped = numbered(placed.where("shard IS NOT NULL"), key, ["shard"], total, "slot")
    grouped = stored(grouped.withColumn("kept", F.col("slot") < seat), "shard-grouped")
    taken = {r["shard"]: r["n"] for r in grouped.where("kept").groupBy("shard").agg(F.count("*").alias("n")).collect()}
    free, spans = 0, []
    for s in range(shards):
        spans.append((free, s, taken.get(s, 0)))
        free += seats[s] - taken.get(s, 0)
    spans = [x for i, x in enumerate(spans) if x[0] < (spans[i + 1][0] if i + 1 < shards else free)]
    others = placed.where("shard IS NULL").unionByName(grouped.where("NOT kept").select(placed.columns)).withColumn("pool", F.lit(0))
    others = numbered(others, key, ["pool"], total, "at")
    table = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(s).alias("shard"), F.lit(t).alias("taken")) for a, s, t in spans or [(0, 0, 0)]])
    span = F.element_at(F.filter(table, lambda x: x["first"] <= F.col("at")), -1)
    others = others.withColumn("span", span).select(key, *carry, "size", "text_crc32", F.col("span.shard").alias("shard"), (F.col("at") - F.col("span.first") + F.col("span.taken")).alias("slot"))
    both = grouped.where("kept").select(key, *carry, "size", "text_crc32", "shard", "slot").unionByName(others)
    return both.select(key, *carry, "size", "text_crc32", F.col("shard").cast("int"), F.col("slot").cast("long"))
