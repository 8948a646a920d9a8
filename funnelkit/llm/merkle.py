"""A Merkle manifest of a dataset, with a proof for every document.

Each document is a leaf. Leaves are ordered within their group (a language,
say); every eight neighbours are hashed into one node, level by level, until
one is left. The groups' roots form a tree of the same kind above them. The
root alone then pins down every document, and a document is checked against
it with the nodes beside its path.

Proofs are made in the manner of an Octopus multiproof. A leaf partition is
an aligned block of :data:`BLOCK` neighbouring leaves. It names the few nodes
that none of its leaves can derive, fetches them once, derives all interior
nodes that its leaves share, and expands the proof of each leaf on the spot.
So the nodes that tasks exchange grow with the number of blocks, not with
the number of documents, and no task holds more than one block at a time,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from funnelkit.llm.common import share_package, stored
from funnelkit.operators.keys import number_rows

if TYPE_CHECKING:
    import pandas as pd

WIDTH = 8
BLOCK_HEIGHT = 4
#: Leaves of one partition: 8 ** 4.
BLOCK = WIDTH**BLOCK_HEIGHT


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row's values.

    A value enters as its number of UTF-8 bytes, a colon and itself, a null
    as ``-``, so that no two different rows give the same input.
    """
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree: the least h with 8 ** h >= leaves."""
    bits = F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(F.lit(0))
    return F.ceil(bits / 3).cast("int")


def _joined(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, "").cast("binary"), 256)


def _parents(hashes: Column) -> Column:
    """The next level above all nodes of one level of a block, in order."""
    runs = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / WIDTH).cast("int"))
    return F.transform(runs, lambda run: _joined(F.slice(hashes, run * WIDTH + 1, F.lit(WIDTH))))


def _levels_above(nodes: DataFrame, highest: int) -> DataFrame:
    """``nodes`` (tree, height, level, index, hash; one level) and all above."""
    levels = [nodes]
    first = nodes.select(F.min("level")).first()[0]
    for level in range(first or 0, highest):
        below = levels[-1].where(F.col("height") > level)
        levels.append(
            below.groupBy("tree", "height", F.floor(F.col("index") / WIDTH).alias("parent"))
            .agg(_joined(F.array_sort(F.collect_list(F.struct("index", "hash"))).getField("hash")).alias("hash"))
            .select("tree", "height", F.lit(level + 1).alias("level"), F.col("parent").alias("index"), "hash")
        )
    return reduce(DataFrame.unionByName, levels)


def _beside(leaves: Column, height: Column, node: Column, lowest: int) -> Column:
    """Coordinates (level, index) of the nodes beside a path to the root.

    ``node`` is the path's index at level ``lowest`` in a tree of ``leaves``
    leaves. None of them can be derived from what lies below ``node``.
    """

    def at(level: Column) -> Column:
        steps = F.pow(F.lit(WIDTH), level)
        own = F.floor(node / F.pow(F.lit(WIDTH), level - lowest)).cast("long")
        last = F.floor((leaves - 1) / steps).cast("long")
        first = own - own % WIDTH
        run = F.sequence(first, F.least(first + WIDTH - 1, last))
        return F.transform(F.filter(run, lambda i: i != own), lambda i: F.struct(level.alias("level"), i.alias("index")))

    levels = F.when(height > lowest, F.sequence(F.lit(lowest), height - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(levels, at))


def _hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expanded(batches: Iterator[pd.DataFrame], id_name: str) -> Iterator[pd.DataFrame]:
    """The proof of each leaf of each block, and what it leads to.

    A block holds its leaves in order and the fetched nodes beside its path
    as (upper tree?, level, index, hash).
    """
    import pandas as pd

    for batch in batches:
        for block in batch.itertuples(index=False):
            leaves = list(block.leaves)
            levels = [[leaf["leaf"] for leaf in leaves]]
            for _ in range(min(block.height, BLOCK_HEIGHT)):
                below = levels[-1]
                levels.append([_hashed("".join(below[i : i + WIDTH])) for i in range(0, len(below), WIDTH)])
            # Above the block, all its leaves share one path.
            above: dict[tuple[bool, int], tuple[list[str], list[str]]] = {}
            paths = {
                **{(False, lv): block.block // WIDTH ** (lv - BLOCK_HEIGHT) for lv in range(BLOCK_HEIGHT, block.height)},
                **{(True, lv): block.tree // WIDTH**lv for lv in range(block.upper_height)},
            }
            fetched = sorted((n["upper"], n["level"], n["index"], n["hash"]) for n in (block.fetched if block.fetched is not None else ()))
            for step in paths:
                above[step] = ([], [])
            for upper, level, index, node in fetched:
                above[upper, level][index > paths[upper, level]].append(node)
            shared = [("".join(before), "".join(after)) for before, after in above.values()]
            known: dict[tuple[str, str, str], str] = {}

            def fold(node: str, steps: list[tuple[str, str]]) -> str:
                for before, after in steps:
                    key = (before, node, after)
                    if key not in known:
                        known[key] = _hashed(before + node + after)
                    node = known[key]
                return node

            rows = []
            for i, leaf in enumerate(leaves):
                steps = []
                for level in levels[: min(block.height, BLOCK_HEIGHT)]:
                    first = i - i % WIDTH
                    steps.append(("".join(level[first:i]), "".join(level[i + 1 : first + WIDTH])))
                    i //= WIDTH
                steps += shared
                proof = _hashed("".join(before + after for before, after in steps))
                rows.append((leaf["id"], leaf["leaf"], block.subroot, block.root, proof, fold(leaf["received"], steps)))
            out = pd.DataFrame(rows, columns=[id_name, "leaf", "subroot", "root", "proof_sha256", "folded_root"])
            yield out.assign(verified=out["folded_root"] == out["root"])


def audited(
    docs: DataFrame,
    columns: Sequence[str],
    received: Mapping[str, str] | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
) -> DataFrame:
    """Check received documents against the manifest of the original ones.

    ``columns`` are hashed in their order. ``received`` maps those of them
    that came back from elsewhere to the columns that hold what came back.
    One row per document: id, its original leaf, its group's root (subroot),
    the root, the SHA-256 of its proof (the nodes beside its path, from the
    leaf up and from left to right), the root that the received document and
    the proof lead to, and whether that is the root.

    Leaves are ordered by id, equal ids by their hash, nulls first; groups by
    their bytes, null first. Repeated documents are leaves of their own. A
    tree of one leaf is that leaf. An empty table gives no rows. Columns
    other than the named ones are ignored.
    """
    spark = docs.sparkSession
    share_package(spark)
    received = received or {}
    id_type = docs.schema[id_col].dataType
    leaves = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(group_col).alias("group"),
            leaf_digest([F.col(c) for c in columns]).alias("leaf"),
            leaf_digest([F.col(received.get(c, c)) for c in columns]).alias("received"),
        ),
        "manifest-leaves",
    )
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "leaf", "received")]
    placed = stored(number_rows(leaves, order, "place"), "manifest-order")
    groups = placed.groupBy("group").agg(F.min("place").alias("start"), F.count("*").alias("n_leaves"))
    trees = stored(
        number_rows(groups, [F.col("start")], "tree").withColumns(
            {"tree": F.col("tree") - 1, "height": _height(F.col("n_leaves"))}
        ),
        "manifest-trees",
    )
    n_trees, highest = trees.select(F.count("*"), F.max("height")).first()
    upper_height = 0
    while WIDTH**upper_height < n_trees:
        upper_height += 1

    # One row per leaf partition; a partition's own root comes with it.
    indexed = placed.join(trees.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    blocks = (
        indexed.withColumn("index", F.col("place") - F.col("start"))
        .groupBy("tree", "height", "n_leaves", F.floor(F.col("index") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("index", "id", "leaf", "received"))).alias("leaves"))
    )
    hashes = F.col("leaves").getField("leaf")
    for level in range(BLOCK_HEIGHT):
        blocks = blocks.withColumn("_nodes", F.when(F.col("height") > level, _parents(hashes)).otherwise(hashes))
        hashes = F.col("_nodes")
    blocks = stored(blocks.withColumn("hash", F.element_at("_nodes", 1)).drop("_nodes"), "manifest-blocks")

    tops = blocks.select(
        "tree", "height", F.lit(BLOCK_HEIGHT).alias("level"), F.col("block").alias("index"), "hash"
    )
    inner = stored(_levels_above(tops, highest or 0), "manifest-nodes")
    subroots = inner.where(F.col("level") == F.greatest("height", F.lit(BLOCK_HEIGHT)))
    upper_leaves = subroots.select(
        F.lit(-1).cast("long").alias("tree"),
        F.lit(upper_height).alias("height"),
        F.lit(0).alias("level"),
        F.col("tree").alias("index"),
        "hash",
    )
    upper = stored(_levels_above(upper_leaves, upper_height), "manifest-roots")
    root = upper.where(F.col("level") == upper_height).select(F.col("hash").alias("root"))
    found = root.first()
    if found is None:
        found = {"root": None}

    # Each partition fetches the nodes that it cannot derive, once.
    own = _beside(F.col("n_leaves"), F.col("height"), F.col("block"), BLOCK_HEIGHT)
    above = _beside(F.lit(n_trees), F.lit(upper_height), F.col("tree"), 0)
    missing = blocks.select("tree", "block", F.explode(own).alias("node")).select(
        "tree", "block", F.col("tree").alias("node_tree"), "node.level", "node.index"
    ).unionByName(
        blocks.select("tree", "block", F.explode(above).alias("node")).select(
            "tree", "block", F.lit(-1).cast("long").alias("node_tree"), "node.level", "node.index"
        )
    )
    nodes = inner.unionByName(upper).select(F.col("tree").alias("node_tree"), "level", "index", "hash")
    fetched = (
        missing.join(nodes, ["node_tree", "level", "index"])
        .groupBy("tree", "block")
        .agg(F.collect_list(F.struct((F.col("node_tree") < 0).alias("upper"), "level", "index", "hash")).alias("fetched"))
    )
    complete = (
        blocks.drop("hash")
        .join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
        .join(fetched, ["tree", "block"], "left")
        .select(
            "tree",
            "height",
            "block",
            "subroot",
            F.lit(found["root"]).alias("root"),
            F.lit(upper_height).alias("upper_height"),
            F.transform("leaves", lambda x: F.struct(x["id"].alias("id"), x["leaf"].alias("leaf"), x["received"].alias("received"))).alias("leaves"),
            "fetched",
        )
    )
    texts = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
    layout = StructType(
        [StructField(id_col, id_type), *[StructField(n, StringType()) for n in texts], StructField("verified", BooleanType())]
    )
    return complete.mapInPandas(lambda batches: expanded(batches, id_col), layout)
