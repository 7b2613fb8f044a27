"""A Merkle manifest of a dataset: one digest vouches for all rows, a short proof for each.

Rows are the leaves of one binary tree per group (say, a language), and the
groups' roots are the leaves of a last tree. Digests are delivered by
time-forward processing: a node sends its digest to its parent through a
priority queue ordered by node label (level, then place), so each node finds
its children's digests at the head of the queue when its turn comes. A second
sweep runs in reversed order and hands each node the part of the proof that
lies above it, down to the leaves.

The queue is external: blocks of 2**LEVELS neighbouring nodes keep theirs in
memory, and Spark's shuffle sorts what goes from block to block. No step holds
more than one block, so a group may hold any share of the rows.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.common import written

#: Levels of a tree that are computed at once, from 2**LEVELS nodes or fewer.
LEVELS = 10
NODES = "tree string, at bigint, size bigint, digest string"
PROOFS = "proof array<string>, tops array<string>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of some texts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value as text that can't run into its neighbour: byte count, colon, value; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof (see :func:`with_proofs`)."""
    def parent(own: Column, entry: Column) -> Column:
        sibling = F.substring(entry, 2, 64)
        return digest(F.when(entry.startswith("<"), F.concat(sibling, own)).otherwise(F.concat(own, sibling)))

    return F.aggregate(proof, leaf, parent)


def siblings_digest(proof: Column) -> Column:
    """One digest over a proof's siblings, from the leaf upwards."""
    return digest(F.array_join(F.transform(proof, lambda entry: F.substring(entry, 2, 64)), ""))


def sweep_up(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """Digests of the nodes up to ``levels`` above neighbouring leaves, by level and place."""
    nodes = {(0, i): own for i, own in enumerate(leaves)}
    queue = [(1, i // 2, i, own) for i, own in enumerate(leaves)] if levels else []
    while queue:
        level, at = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, at):
            children.append(heapq.heappop(queue)[3])
        own = nodes[level, at] = sha256("".join(children).encode()).hexdigest()
        if level < levels:
            heapq.heappush(queue, (level + 1, at // 2, at, own))
    return nodes


def sweep_down(nodes: dict[tuple[int, int], str], levels: int, above: list[str]) -> list[list[str]]:
    """The proof of each leaf in order, given the part of it that lies above the top node."""
    proofs, queue = [], [(-levels, 0, above)]
    while queue:
        level, at, own = heapq.heappop(queue)
        if not level:
            proofs.append(own)
            continue
        left, right = (nodes.get((-level - 1, i)) for i in (2 * at, 2 * at + 1))
        heapq.heappush(queue, (level + 1, 2 * at, [f">{right}" if right else "", *own]))
        if right:
            heapq.heappush(queue, (level + 1, 2 * at + 1, [f"<{left}", *own]))
    return proofs


def _levels(size: int) -> int:
    """Levels that a block computes in a tree of ``size`` nodes: up to the root, if it's near."""
    return min(LEVELS, (size - 1).bit_length())


def _tops(key: tuple, block: pa.Table) -> pa.Table:
    size = block["size"][0].as_py()
    levels = _levels(size)
    top = sweep_up(block.sort_by("at")["digest"].to_pylist(), levels)[levels, 0]
    return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "size": [-(-size >> LEVELS)], "digest": [top]})


def _proofs(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
    block, levels = block.sort_by("at"), _levels(block["size"][0].as_py())
    nodes = sweep_up(block["digest"].to_pylist(), levels)
    proofs = sweep_down(nodes, levels, above["proof"][0].as_py())
    rest = block.drop_columns(["size", "digest", "block"])
    tops = [above["tops"][0].as_py()] * len(proofs)
    return rest.append_column("proof", pa.array(proofs, pa.list_(pa.string()))).append_column("tops", pa.array(tops, pa.list_(pa.string())))


def _block() -> Column:
    return F.shiftright("at", LEVELS).alias("block")


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Number the leaves of each tree by ``order``, from 0, and add the tree's size.

    Ranges of the order are sorted in parallel and counted per tree; a leaf's
    place is its place in the range plus the counts of earlier ranges.
    """
    order = ["tree", *order]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    rows = written(rows, "manifest-leaves").withColumn("part", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the nodes LEVELS above them, and so on, up to one root for each tree."""
    tiers, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1 or len(tiers) == 1:
        below = tiers[-1].select("tree", "at", "size", "digest", _block())
        tiers.append(written(below.groupBy("tree", "block").applyInArrow(_tops, NODES), "manifest-nodes"))
        size = -(-size >> LEVELS)
    return tiers


def _delivered(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand the proofs down from the roots (tree, at, proof, tops) to the leaves (row, proof, tops)."""
    for nodes in reversed(tiers[:-1]):
        kept = [c for c in ("tree", "at", "row") if c in nodes.columns]
        schema = ", ".join(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in kept)
        blocks = nodes.select(*kept, "size", "digest", _block()).groupBy("tree", "block")
        above = blocks.cogroup(above.select("tree", "at", "proof", "tops").groupBy("tree", "at")).applyInArrow(_proofs, f"{schema}, {PROOFS}")
    return above


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``rows``.

    ``leaf`` holds each row's digest. A group's leaves stand in the ``order`` of
    a column (nulls first, ties by digest); every two neighbours become one
    node, a last one alone becomes a node by itself, until one is left, the
    ``subroot``. Subroots in the order of their groups (null first, text by its
    bytes) become the ``root`` likewise.

    A ``proof`` has an entry for each level from the leaf to the root: the
    sibling's digest after ``<`` if it stands to the left or ``>`` if to the
    right, or empty text for a node without a sibling. Repeated rows are leaves
    of their own. Columns named like the new ones are replaced; an empty table
    stays empty.
    """
    tree = F.coalesce(F.concat(F.lit("v"), F.col(group).cast("string")), F.lit("")).alias("tree")
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")]).alias("row")
    # the key is a number or text that the row holds anyway; its digest breaks ties
    leaves = rows.select(tree, F.col(order).alias("key"), F.col(leaf).alias("digest"), kept)
    groups = _tiers(_placed(written(leaves, "manifest-rows"), ["key", "digest"]).drop("key"))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.struct("tree", "digest").alias("row"), F.col("tree").alias("key"), "digest")
    whole = _tiers(_placed(subroots, ["key"]).drop("key"))
    root = whole[-1].select("tree", "at", F.array().cast("array<string>").alias("proof"), F.array("digest").alias("tops"))
    above = _delivered(whole, root).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("bigint").alias("at"), "proof", F.concat(F.array("row.digest"), "tops").alias("tops"))
    done = _delivered(groups, written(above, "manifest-subroots"))
    return done.select("row.*", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "proof")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of a folder's documents by language, checked against rows of which some were altered.

    In every seventh document, by a checksum of its id, one more character is
    claimed than recorded; its digest then no longer leads to the root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def leaf(n_chars: Column) -> Column:
        return digest(*[field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))])

    altered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 0
    claimed = F.when(altered & F.col("n_chars").isNotNull(), leaf(F.col("n_chars").cast("bigint") + 1))
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), claimed.alias("claimed"))
    proven = with_proofs(rows, "leaf", "lang", "doc_id")
    found = folded(F.coalesce("claimed", "leaf"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), found.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
