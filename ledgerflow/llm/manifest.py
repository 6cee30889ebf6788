"""A Merkle manifest of a table: one root digest that covers every row, and a proof for each row.

The rows of one source, in order of their ids, are the leaves of a tree in which 16 neighbours share a
parent; the sources' roots are the leaves of one last tree. A tree is stored in aligned subtrees of
4,096 leaves, one row each, whose roots are the leaves of the next round. So a source of any size is
built by many tasks, and each round has 4,096 times fewer nodes.

Inside a subtree the digests lie in van Emde Boas order: the tree is split at half its height, the
upper half comes first, then every lower tree, each laid out in the same way. ``address`` says where a
node lies, and serves both to write the subtree and to find a leaf's siblings.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 16
LEVELS = 4
LEAVES = WIDTH ** (LEVELS - 1)
DIGEST = 32


def _above(nodes, levels: int):
    """How many nodes remain ``levels`` levels higher."""
    return -(-nodes // WIDTH**levels)


def _total(leaves, levels: int):
    return sum(_above(leaves, k) for k in range(levels))


def address(leaves, levels: int, level: int, index):
    """Where node ``index`` of ``level`` (0: the leaves) lies in a tree with so many leaves and levels.

    ``leaves`` and ``index`` may be numpy arrays.
    """
    if levels == 1:
        return index
    low = (levels + 1) // 2
    upper = _above(leaves, low)
    if level >= low:
        return address(upper, levels - low, level - low, index)
    width = WIDTH ** (low - 1)
    tree = index // WIDTH ** (low - 1 - level)
    inside = address(np.minimum(width, leaves - tree * width), low, level, index - tree * (width // WIDTH**level))
    return _total(upper, levels - low) + tree * _total(width, low) + inside


def levels_of(size: int) -> int:
    """Levels of the subtrees of a tree with ``size`` leaves: all of them have a root at the same height."""
    levels = 1
    while levels < LEVELS and size > WIDTH ** (levels - 1):
        levels += 1
    return levels


def layout(leaves: list[bytes], levels: int) -> bytes:
    """All digests of the tree over ``leaves``, its root first."""
    n = len(leaves)
    out = np.empty((_total(n, levels), DIGEST), np.uint8)
    nodes = leaves
    for level in range(levels):
        places = address(n, levels, level, np.arange(_above(n, level)))
        out[places] = np.frombuffer(b"".join(nodes), np.uint8).reshape(-1, DIGEST)
        run = out[places].tobytes().hex()
        nodes = [sha256(run[i:i + 2 * DIGEST * WIDTH].encode()).digest() for i in range(0, len(run), 2 * DIGEST * WIDTH)]
    return out.tobytes()


class Subtree:
    """A stored subtree, and the runs of siblings from its root up to that of the whole table."""

    def __init__(self, tree: bytes, leaves: int, levels: int, outer: Iterable[dict]):
        digests = np.frombuffer(tree, np.uint8).reshape(-1, DIGEST)
        self.levels = [digests[address(leaves, levels, k, np.arange(_above(leaves, k)))].tobytes() for k in range(levels)]
        self.outer = [(step["at"], step["run"].hex()) for step in outer]
        self._rest: dict[int, list[tuple[int, str]]] = {}
        self._folded: dict[tuple[int, str], str] = {}

    def leaf(self, index: int) -> str:
        return self.levels[0][index * DIGEST:(index + 1) * DIGEST].hex()

    def _run(self, level: int, index: int) -> tuple[int, bytes]:
        first = index // WIDTH * WIDTH
        return index - first, self.levels[level][first * DIGEST:(first + WIDTH) * DIGEST]

    def steps(self, index: int) -> list[tuple[int, bytes]]:
        """(place in the run, run) of a leaf and of each node above it, up to below this subtree's root."""
        return [self._run(k, index // WIDTH**k) for k in range(len(self.levels) - 1)]

    def _path(self, index: int) -> list[tuple[int, str]]:
        """The leaf's own step, then those above its parent, which its siblings share."""
        parent = index // WIDTH
        if parent not in self._rest:
            self._rest[parent] = [(at, run.hex()) for at, run in self.steps(index)[1:]] + self.outer
        if len(self.levels) == 1:
            return self.outer
        at, run = self._run(0, index)
        return [(at, run.hex()), *self._rest[parent]]

    def proof(self, index: int) -> str:
        size = 2 * DIGEST
        return sha256("".join(run[:at * size] + run[(at + 1) * size:] for at, run in self._path(index)).encode()).hexdigest()

    def fold(self, index: int, leaf: str) -> str:
        """The table's root as it follows from ``leaf`` and the stored siblings of leaf ``index``."""
        path = self._path(index)
        parent = _climbed(path[:1], leaf)
        key = (index // WIDTH, parent)
        if key not in self._folded:
            self._folded[key] = _climbed(path[1:], parent)
        return self._folded[key]


def _climbed(path: list[tuple[int, str]], digest: str) -> str:
    size = 2 * DIGEST
    for at, run in path:
        digest = sha256((run[:at * size] + digest + run[(at + 1) * size:]).encode()).hexdigest()
    return digest


def leaf_digest(columns: Iterable[Column]) -> Column:
    """The digest of one row: every value with its length in bytes before it, so no two rows read alike."""
    def framed(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(framed, columns)), 256))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place ``at`` within its ``tree``, and the tree's ``size``; any tree may span many tasks."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = stored(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-order")
    tree = Window.partitionBy("tree")
    parts = kept.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return kept.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _subtrees(nodes: DataFrame, *others: str) -> DataFrame:
    """Stores the nodes (tree, size, at, digest) of one round as subtrees; ``others`` are kept per node."""
    @F.arrow_udf("binary")
    def laid_out(digests: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([layout(d.as_py(), levels_of(n.as_py())) for d, n in zip(digests, sizes)], pa.binary())

    members = F.array_sort(F.collect_list(F.struct(F.col("at"), "digest", *others)))
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("at") / LEAVES).alias("block")).agg(members.alias("members"))
    return stored(grouped.select(
        "tree", "size", "block", F.size("members").alias("leaves"), *(F.col(f"members.{c}").alias(c) for c in others),
        laid_out("members.digest", "size").alias("layout")), "manifest-subtrees")


def _root() -> Column:
    return F.substring("layout", 1, DIGEST)


def _rounds(nodes: DataFrame, *others: str) -> list[DataFrame]:
    """The subtrees of every round, from the leaves up, until each tree has a single root."""
    rounds = [_subtrees(nodes, *others)]
    size = rounds[0].agg(F.max("size")).first()[0] or 0
    while size > LEAVES:
        rounds.append(_subtrees(rounds[-1].where(F.col("size") > LEAVES).select(
            "tree", F.ceil(F.col("size") / LEAVES).alias("size"), F.col("block").alias("at"), _root().alias("digest"))))
        size = -(-size // LEAVES)
    return rounds


def _roots(rounds: list[DataFrame]) -> DataFrame:
    done = [r.where(F.col("size") <= LEAVES).select("tree", _root().alias("digest")) for r in rounds]
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _with_paths(rounds: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The lowest subtrees with ``path``: the steps from their root up to that of the table.

    ``outer`` has the path from each tree's own root, and columns that go along with it.
    """
    along = [c for c in outer.columns if c != "tree"]
    paths = None
    for subtrees in reversed(rounds):
        done = subtrees.where(F.col("size") <= LEAVES).join(outer, "tree")
        if paths is not None:
            done = done.unionByName(subtrees.where(F.col("size") > LEAVES).join(paths, ["tree", "block"]))
        paths = _below(done, along) if subtrees is not rounds[0] else done
    return paths


def _below(subtrees: DataFrame, along: list[str]) -> DataFrame:
    """One row for each leaf of ``subtrees``, itself a subtree (tree, block) of the round below, with its path."""
    @F.arrow_udf("array<array<struct<at: int, run: binary>>>")
    def steps(trees: pa.Array, leaves: pa.Array, sizes: pa.Array, paths: pa.Array) -> pa.Array:
        out = []
        for tree, n, size, path in zip(*(c.to_pylist() for c in (trees, leaves, sizes, paths))):
            own = Subtree(tree, n, levels_of(size), ())
            out.append([[{"at": at, "run": run} for at, run in own.steps(i)] + path for i in range(n)])
        return pa.array(out, pa.list_(pa.list_(pa.struct([("at", pa.int32()), ("run", pa.binary())]))))

    others = [c for c in along if c != "path"]
    each = subtrees.select("tree", F.col("block").alias("upper"), *others, F.posexplode(steps("layout", "leaves", "size", "path")).alias("i", "path"))
    return each.select("tree", (F.col("upper") * LEAVES + F.col("i")).alias("block"), *others, "path")


def verified(docs: DataFrame, received: Column | None = None, columns: Iterable[str] = COLUMNS) -> DataFrame:
    """Builds the manifest of ``docs`` and checks every row against it.

    ``received`` is the text as another party holds it, by default the text itself; a row whose received
    text differs doesn't fold to the manifest's root. Returns doc_id, leaf, subroot, root, proof_sha256,
    folded_root and verified, one row for each row of ``docs``. Null ids come first among a source's
    rows, and rows that share an id are ordered by their digests. Documents without a source form a tree
    of their own, the first. An empty table gives no rows. Other columns play no part.
    """
    columns = list(columns)
    checked = [received if c == "text" and received is not None else F.col(c) for c in columns]
    source = F.col("source").cast("string")
    # Sorts before every named source.
    tree = F.coalesce(F.concat(F.lit("="), source), F.lit("-"))
    leaf, other = leaf_digest(map(F.col, columns)), leaf_digest(checked)
    forged = F.lit(None).cast("binary") if received is None else F.when(received.eqNullSafe(F.col("text")), None).otherwise(other)
    leaves = stored(docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), forged.alias("received")), "manifest-leaves")
    rounds = _rounds(_placed(leaves, ["doc_id", "digest"]), "doc_id", "received")

    roots = _roots(rounds).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    top = _rounds(_placed(roots, ["source_tree"]), "source_tree")
    whole = _roots(top).select("tree", F.array().cast("array<struct<at: int, run: binary>>").alias("path"), F.hex("digest").alias("root"))
    upper = _with_paths(top, whole)
    by_place = _below(upper, ["path", "root"]).withColumnRenamed("block", "at")
    named = upper.select("tree", (F.col("block") * LEAVES).alias("start"), F.posexplode("source_tree").alias("i", "source_tree")).select(
        "tree", (F.col("start") + F.col("i")).alias("at"), "source_tree")
    per_source = by_place.join(named, ["tree", "at"]).select(F.col("source_tree").alias("tree"), "path", "root").join(
        _roots(rounds).select("tree", F.hex("digest").alias("subroot")), "tree")

    @F.arrow_udf("array<struct<leaf: string, proof_sha256: string, folded_root: string>>")
    def judged(trees: pa.Array, leaves: pa.Array, sizes: pa.Array, paths: pa.Array, received: pa.Array) -> pa.Array:
        out = []
        for tree, n, size, path, texts in zip(*(c.to_pylist() for c in (trees, leaves, sizes, paths, received))):
            own = Subtree(tree, n, levels_of(size), path)
            out.append([{"leaf": own.leaf(i), "proof_sha256": own.proof(i), "folded_root": own.fold(i, t.hex() if t else own.leaf(i))}
                        for i, t in enumerate(texts)])
        return pa.array(out, pa.list_(pa.struct([(c, pa.string()) for c in ("leaf", "proof_sha256", "folded_root")])))

    found = _with_paths(rounds, per_source).select(
        F.lower("subroot").alias("subroot"), F.lower("root").alias("root"),
        F.explode(F.arrays_zip("doc_id", judged("layout", "leaves", "size", "path", "received").alias("row"))).alias("each"))
    return found.select("each.doc_id", "each.row.leaf", "subroot", "root", "each.row.proof_sha256", "each.row.folded_root",
                        (F.col("each.row.folded_root") == F.col("root")).alias("verified"))
