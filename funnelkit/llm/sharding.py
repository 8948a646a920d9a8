"""Shards of nearly equal size, cut by a k-d tree over document metadata.

The tree is grown level by level. Each node is cut along its widest
dimension at the weighted median of its documents, until the leaves reach
the target size. Medians come from histograms that are refined around the
cut, so a job returns a bounded number of sums to the driver and no node's
documents ever meet in one task. The finished tree is a short expression
that any document can be sent through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import running_total, stored, text_of

#: Layout of a position in a dimension: coordinate, then group, then part.
COORDINATE_BITS, GROUP_BITS, PART_BITS = 20, 28, 15
BINS = 4096
#: Share of a node's weight that a cut may be off for want of another look.
NEGLIGIBLE = 0.0005


@dataclass
class Node:
    """A box of the tree: its shards, and the cut once it has one."""

    first: int
    count: int
    dimension: int | None = None
    cut: int | None = None
    off: float = 0.0
    below: Node | None = None
    above: Node | None = None

    def leaves(self) -> list[Node]:
        if self.below is None:
            return [self]
        return self.below.leaves() + self.above.leaves()


def _leaf_of(node: Node, keys: list[str]) -> Column:
    if node.below is None:
        return F.lit(node.first)
    at = F.col(keys[node.dimension])
    return F.when(at < node.cut, _leaf_of(node.below, keys)).otherwise(_leaf_of(node.above, keys))


def _cuts(points: DataFrame, nodes: list[Node], keys: list[str], boxes: dict) -> None:
    """Set the cut of each node: the position closest to its weighted share.

    ``boxes`` holds each node's weight and its range in every dimension. The
    range around the cut is divided into bins again and again, until the bin
    at the cut is a single position or weighs next to nothing.
    """
    ranges = {n.first: boxes[n.first]["range"][n.dimension] for n in nodes}
    before = dict.fromkeys(ranges, 0)
    missing = {n.first: n for n in nodes}
    while missing:
        steps = points.sparkSession.createDataFrame(
            [
                (first, n.dimension, ranges[first][0], (ranges[first][1] - ranges[first][0]) // BINS + 1)
                for first, n in missing.items()
            ],
            "node int, dimension int, low long, width long",
        )
        # One row per node of the tree, so at most as many as shards.
        bins = (
            points.join(F.broadcast(steps), "node")
            .select(
                "node", "size", "low", "width", F.get(F.array(*keys), F.col("dimension")).alias("at")
            )
            .withColumn("bin", F.expr("(at - low) div width"))
            .where((F.col("at") >= F.col("low")) & (F.col("bin") < BINS))
            .groupBy("node", "bin")
            .agg(F.sum("size").alias("size"), F.min("at").alias("low"), F.max("at").alias("high"))
            .collect()
        )
        sums: dict[int, list[tuple[int, int, int]]] = {}
        for r in bins:
            sums.setdefault(r["node"], []).append((r["low"], r["high"], r["size"]))
        for first, n in list(missing.items()):
            weight = boxes[first]["weight"]
            target = weight * (n.count // 2) / n.count
            low, high, size = 0, 0, 0
            for low, high, size in sorted(sums[first]):
                if before[first] + size >= target:
                    break
                before[first] += size
            if low == high or size <= weight * NEGLIGIBLE:
                over, under = before[first] + size - target, target - before[first]
                n.cut = high + 1 if over <= under else low
                n.off = min(over, under)
                del missing[first]
            else:
                ranges[first] = (low, high)


def sharded(
    docs: DataFrame,
    id_column: str = "doc_id",
    shards: int | None = None,
    target_bytes: int | None = None,
    split_above: float = 0.5,
    uneven: float = 0.005,
) -> DataFrame:
    """``id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per document.

    ``size`` is the text's length in UTF-8 bytes plus 1 (a null text counts
    as empty). Give the number of ``shards``, or ``target_bytes`` for as many
    as that takes. The dimensions are the text's length, its bytes per
    character and its fingerprint. Equal texts coincide in all of them, so
    they stay together, unless they fill more than ``split_above`` of a shard
    and a cut runs through them. Where that leaves a cut off by more than
    ``uneven`` of a shard, narrower dimensions are tried too. Slots number a shard's documents from 0.
    Repeated rows each get a slot of their own; an empty table has no shards.
    """
    data = text_of().cast("binary")
    length, size = F.length(text_of()), F.octet_length(text_of())
    span = float(2**COORDINATE_BITS - 1)
    sized = stored(
        docs.select(
            F.col(id_column).alias("id"),
            (size + 1).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"),
            F.floor(F.least(F.log2(length + 1.0) / 32, F.lit(1.0)) * span).alias("d0"),
            F.floor(F.coalesce((size - length) / (3.0 * F.greatest(length, F.lit(1))), F.lit(0.0)) * span).alias("d1"),
            F.xxhash64(data).alias("group"),
        ),
        "shards",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        shards = max(1, -(-total // target_bytes))
    # At most shards / split_above groups can be that large.
    heavy = (
        sized.groupBy("group")
        .agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > total * split_above / shards)
        .select("group", F.ceil(8 * F.col("bytes") * shards / (total * split_above)).alias("parts"))
    )
    part = F.coalesce(
        F.pmod(F.xxhash64("id", F.lit(1)), F.least("parts", F.lit(2**PART_BITS))), F.lit(0)
    )
    low_bits = F.shiftleft(F.shiftrightunsigned("group", 64 - GROUP_BITS), PART_BITS) + part
    keys = ["k0", "k1", "k2"]
    fingerprint = F.shiftrightunsigned("group", 64 - COORDINATE_BITS)
    placed = stored(
        sized.join(F.broadcast(heavy), "group", "left").select(
            "id",
            "size",
            "text_crc32",
            *[
                (F.shiftleft(c.cast("long"), GROUP_BITS + PART_BITS) + low_bits).alias(k)
                for k, c in zip(keys, (F.col("d0"), F.col("d1"), fingerprint), strict=True)
            ],
        ),
        "shards",
    )
    root = Node(0, shards)
    while total and (grow := [n for n in root.leaves() if n.count > 1]):
        points = placed.withColumn("node", _leaf_of(root, keys))
        stats = points.groupBy("node").agg(
            F.sum("size").alias("weight"),
            *[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)],
        )
        weights = {
            r["node"]: {"weight": r["weight"], "range": [(r[f"min_{k}"], r[f"max_{k}"]) for k in keys]}
            for r in stats.collect()
        }
        grow = [n for n in grow if n.first in weights]
        if not grow:
            break
        shift = GROUP_BITS + PART_BITS
        widest = {
            n.first: sorted(
                range(len(keys)),
                key=lambda k, box=weights[n.first]["range"]: (box[k][0] >> shift) - (box[k][1] >> shift),
            )
            for n in grow
        }
        best: dict[int, tuple[float, int, int]] = {}
        retry = grow
        for choice in range(len(keys)):
            for n in retry:
                n.dimension = widest[n.first][choice]
            _cuts(points, retry, keys, weights)
            for n in retry:
                found = (n.off, n.dimension, n.cut)
                best[n.first] = min(best.get(n.first, found), found, key=lambda x: x[0])
            # A large group of equal texts at the median: try the next widest dimension.
            retry = [n for n in retry if best[n.first][0] > uneven * weights[n.first]["weight"] / n.count]
            if not retry:
                break
        for n in grow:
            _, n.dimension, n.cut = best[n.first]
            half = n.count // 2
            n.below, n.above = Node(n.first, half), Node(n.first + half, n.count - half)
    blocks = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    in_shards = placed.select(
        "id",
        "size",
        "text_crc32",
        _leaf_of(root, keys).cast("int").alias("shard"),
        F.pmod(F.xxhash64("id", "k2"), F.lit(blocks)).alias("_block"),
    )
    return running_total(in_shards, F.lit(1), "slot", ["shard"], "_block", ["id"]).drop("_block")
