"""Sharding by balanced label propagation.

Documents that share a link value, such as equal texts, are linked.  All start in
a shard drawn by hash.  In each round linked documents move to the shard that holds
most of their neighbours, as far as that shard has room; the quota leaves linked
documents no more than a shard's fair share.  Full shards cannot take anyone in, so
groups that are then still apart, though they would fit, change places as wholes.
Documents without links then even out the shards exactly, so that few links are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import checkpointed
from tasador.llm.row_numbers import PARTS, numbered

#: Movers to one shard are admitted in steps: small groups first, since large ones have to
#: be split anyway if they don't fit.  Groups of like size are told apart by a hash.
STEP = "cast(log2(members) AS int) * 64 + pmod(xxhash64(link), 64)"


def propagate(nodes: DataFrame, shards: int, quota: int, turn: int) -> tuple[DataFrame, int]:
    """One round over linked ``nodes`` (link, shard, ...): the nodes after it, and how many moved."""
    held = {r["shard"]: r["count"] for r in nodes.groupBy("shard").count().collect()}
    room = F.array(*[F.lit(max(0, quota - held.get(s, 0))) for s in range(shards)])
    near = nodes.groupBy("link", "shard").count()
    open_shards = F.when(room[F.col("shard")] > 0, F.struct("count", F.xxhash64("link", "shard"), "shard"))
    around = near.groupBy("link").agg(
        F.max(open_shards)["shard"].alias("best"), F.sum("count").alias("members"),
        F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias("near"))
    # Of two equal shards the one with room wins, else one drawn by hash for all of a link.
    wishes = (nodes.join(around, "link").withColumn("full", room[F.col("shard")] == 0)
              .withColumn("wish", F.expr(
                  "if(best <> shard AND (near[best] > near[shard] OR near[best] = near[shard] "
                  "AND (full OR xxhash64(link, best) > xxhash64(link, shard))), best, NULL)"))
              .withColumn("step", F.expr(STEP)).drop("near", "best", "full", "members"))
    # How much of each step a shard can take: all, none, or a share of one.
    asked = wishes.where("wish IS NOT NULL").groupBy("wish", "step").count()
    before = Window.partitionBy("wish").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    left = room[F.col("wish")] - F.coalesce(F.sum("count").over(before), F.lit(0))
    admitted = asked.select("wish", "step", (left / F.col("count")).alias("share")).where("share > 0")
    chance = F.xxhash64("doc_id", F.lit(turn)) / F.lit(2.0**64) + 0.5
    moved = (wishes.join(admitted, ["wish", "step"], "left")
             .withColumn("moves", F.coalesce(chance < F.col("share"), F.lit(False)))
             .withColumn("shard", F.when(F.col("moves"), F.col("wish")).otherwise(F.col("shard"))))
    after = checkpointed(moved.select(*nodes.columns, "moves"))
    return after.drop("moves"), after.where("moves").count()


def fair_shares(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def places(groups: dict[int, int], room: list[int], spread: bool) -> tuple[int, list[tuple[int, int, int, int]]]:
    """How many groups find no room, and (members, start, end, shard) for the others.

    ``groups`` has the number of groups of each size; those numbered from start to end - 1
    among their size go to the shard.  Large groups choose first.  They are dealt evenly
    over the shards, or else fill one after the other.
    """
    room, found, left = list(room), [], 0
    for members, count in sorted(groups.items(), reverse=True):
        start = 0
        for most in [-(-count // len(room)), count] if spread else [count]:
            for shard, free in enumerate(room):
                taken = min(most, count - start, free // members)
                if taken:
                    found.append((members, start, start + taken, shard))
                    room[shard] -= taken * members
                    start += taken
        left += count - start
    return left, found


def reunited(linked: DataFrame, due: list[int]) -> DataFrame:
    """``linked`` with the groups in one shard each that fit one but were left apart.

    They go where the other groups leave room; if that is in too small pieces, all groups
    are placed anew.  Only the numbers of groups of each size are looked at as a whole.
    Groups that no shard can take whole lose their mark ``linked`` and fill what is left.
    """
    groups = checkpointed(linked.groupBy("link").agg(F.count("*").alias("members"), F.min("shard").alias("low"), F.max("shard").alias("high"))
                          .select("link", "members", F.expr("if(low = high, low, -1)").alias("home")))
    kinds = groups.groupBy("members", "home").count().collect()
    room, every, apart = list(due), {}, {}
    for members, home, count in kinds:
        if members <= due[0]:
            every[members] = every.get(members, 0) + count
            if home < 0:
                apart[members] = count
            else:
                room[home] -= members * count
    if len(every) < len({k["members"] for k in kinds}):
        large = groups.where(F.col("members") > due[0]).select("link")
        for shard, count in linked.join(F.broadcast(large), "link", "left_semi").groupBy("shard").count().collect():
            room[shard] -= count
    fits = min(room) >= 0
    if fits and not apart:
        return linked
    plans = [(*places(apart, room, True), f"home < 0 AND members <= {due[0]}")] if fits else []
    if not plans or plans[0][0]:
        plans += [(*places(every, due, spread), "true") for spread in (True, False)]
    _, found, movers = min(plans, key=lambda plan: plan[0])
    rooms = linked.sparkSession.createDataFrame(found, "size long, start long, end long, into int")
    moved = (numbered(groups.where(movers), "members", ["link"], f"pmod(xxhash64(link), {PARTS})", "nth")
             .join(F.broadcast(rooms), F.expr("members = size AND nth >= start AND nth < end"), "left")
             .select("link", "into", F.col("into").isNotNull().alias("whole")))
    return (linked.join(moved, "link", "left").withColumn("shard", F.coalesce("into", "shard"))
            .withColumn("linked", F.coalesce("whole", "linked")).select(*linked.columns))


def evened(placed: DataFrame, shards: int) -> DataFrame:
    """Give every row a slot and move rows out of full shards until counts differ by one at most.

    Linked rows take the first slots and rows without links the last; the last go.
    """
    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    have = [held.get(s, 0) for s in range(shards)]
    due = fair_shares(sum(have), shards)
    over, under = [0], [0]
    for s in range(shards):
        over.append(over[-1] + max(0, have[s] - due[s]))
        under.append(under[-1] + max(0, due[s] - have[s]))
    listed = lambda values: "array(" + ", ".join(f"{v}L" for v in values) + ")"
    half = PARTS // 2
    rows = numbered(placed, "shard", ["linked", "link", "doc_id"],
                    f"if(linked, pmod(xxhash64(link, doc_id), {half}), {half} + pmod(xxhash64(doc_id, link), {half}))", "slot")
    return (rows.withColumn("spare", F.expr(f"slot - {listed(due)}[shard]"))
            .withColumn("hole", F.expr(f"if(spare >= 0, spare + {listed(over)}[shard], NULL)"))
            .withColumn("into", F.expr(f"size(filter({listed(under[1:])}, full -> full <= hole))"))
            .withColumn("slot", F.expr(f"if(hole IS NULL, slot, {listed(have)}[into] + hole - {listed(under)}[into])"))
            .withColumn("shard", F.expr("if(hole IS NULL, shard, into)"))
            .drop("spare", "hole", "into"))


def balanced_shards(items: DataFrame, shards: int = 8, rounds: int = 12) -> DataFrame:
    """``items`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``items`` needs doc_id and link; rows with equal link are linked, a null links
    with nothing.  Numbers of rows per shard differ by one at most.  Linked rows
    share a shard unless they are too many for one, or groups of such sizes cannot
    fill the shards evenly.  Rounds end when nothing moves, or after ``rounds``; what
    they leave apart is then placed group by group.  Repeated rows are linked like others and each get a slot;
    other columns stay, and earlier columns of the result's names are replaced.
    """
    others = [c for c in items.columns if c not in ("doc_id", "link", "shard", "slot")]
    groups = items.groupBy("link").count().where("link IS NOT NULL AND count > 1").select("link", F.lit(True).alias("linked"))
    nodes = checkpointed(
        # In a struct, other columns cannot clash with those of the search.
        items.select("doc_id", "link", F.struct(*others).alias("others")).join(groups, "link", "left")
        .select("doc_id", "link", "others", F.coalesce("linked", F.lit(False)).alias("linked"))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int")))
    linked, single = nodes.where("linked"), nodes.where("NOT linked")
    due = fair_shares(nodes.count(), shards)
    for turn in range(rounds):
        linked, moves = propagate(linked, shards, due[-1], turn)
        if not moves:
            break
    linked = checkpointed(reunited(linked, due))
    placed = evened(linked.unionByName(single), shards)
    return placed.select("doc_id", "link", *[F.col("others")[c].alias(c) for c in others], "shard", "slot")
