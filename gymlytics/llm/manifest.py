"""A digest tree over a dataset, and for every row the proof that it belongs to it.

Leaves are digests of rows. Within each group (such as a source) every three neighbouring nodes
become the digest of their concatenated digests, until one is left; the groups' last nodes form
a tree of the same kind, whose last node stands for the whole dataset. While a parent is hashed,
a copy of the hash state is kept before each child. To see what a changed child does to the root,
the state before it is resumed with the new digest and the siblings to its right only.

Trees are built and followed in blocks of 3**6 nodes, so a task never holds more than one block
and a billion rows need four passes.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymlytics.functions.ranking import global_position
from gymlytics.llm.storage import broadcast_if_few, stored

FAN_OUT = 3
LEVELS = 6
BLOCK = FAN_OUT ** LEVELS
PROOF = "array<struct<left:string,right:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: of every value its UTF-8 length, a colon and the text; a dash for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Parent:
    """The digest of up to three child digests, and the hash states before each of them."""

    def __init__(self, children: list[str]) -> None:
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        """The digests to the left and to the right of a child."""
        return "".join(self.children[:slot]), "".join(self.children[slot + 1:])


def resume(state: "sha256", digest: str, right: str) -> str:
    """The parent's digest when a child is replaced, from the state before that child."""
    state = state.copy()
    state.update((digest + right).encode())
    return state.hexdigest()


def parents(digests: list[str], nodes: int) -> list[list[Parent]]:
    """The levels above a block of a tree with that many nodes: up to the last node, or LEVELS of them."""
    levels: list[list[Parent]] = []
    while len(levels) < LEVELS if nodes > BLOCK else len(digests) > 1:
        levels.append([Parent(digests[i:i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _block(nodes: pa.Table) -> tuple[list[str], list[list[Parent]]]:
    digests = nodes["digest"].to_pylist()
    return digests, parents(digests, nodes["nodes"][0].as_py())


def _fold(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
    digests, levels = _block(nodes.sort_by("position"))
    return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "digest": [levels[-1][0].digest if levels else digests[0]],
                     "nodes": [-(-nodes["nodes"][0].as_py() // BLOCK)]})


def _prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The rows of a block with their proofs up to the root, and the root that `found` leads to."""
    nodes = nodes.sort_by("position")
    levels = _block(nodes)[1]
    upper = [(step["left"], step["right"], sha256(step["left"].encode())) for step in above["proof"][0].as_py()]
    lefts, rights, ends, roots = [], [], [0], []
    for place, digest in enumerate(nodes["found"].to_pylist()):
        for level in levels:
            place, slot = divmod(place, FAN_OUT)
            left, right = level[place].siblings(slot)
            digest = resume(level[place].states[slot], digest, right)
            lefts.append(left)
            rights.append(right)
        for left, right, state in upper:
            digest = resume(state, digest, right)
            lefts.append(left)
            rights.append(right)
        ends.append(len(lefts))
        roots.append(digest)
    steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
    return (nodes.drop_columns(["position", "nodes", "found"]).append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))
            .append_column("folded_root", pa.array(roots, pa.string())))


def _build(leaves: DataFrame, most: int) -> list[DataFrame]:
    """Nodes of each pass (tree, position, digest, nodes of the tree), the last one having one node a tree."""
    passes = [leaves.select("tree", "position", "digest", "nodes")]
    while most > 1:
        blocks = passes[-1].groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
        passes.append(stored(blocks.applyInArrow(_fold, "tree long, position long, digest string, nodes long"), "manifest-nodes"))
        most = -(-most // BLOCK)
    return passes


def _follow(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """nodes with their proofs; `above` has tree, position and proof of the node over each block."""
    fields = [f"`{c}` {t}" for c, t in nodes.dtypes if c not in ("position", "nodes", "found")]
    return (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK)).cogroup(above.groupBy("tree", "position"))
            .applyInArrow(_prove, ", ".join([*fields, f"proof {PROOF}", "folded_root string"])))


def _descend(passes: list[DataFrame], top: DataFrame) -> DataFrame:
    """tree, position and proof of the nodes over the blocks of the first pass."""
    above = top
    for nodes in reversed(passes[1:-1]):
        below = nodes.withColumns({"found": F.col("digest"), "place": F.col("position")})
        above = stored(_follow(below, above).select("tree", F.col("place").alias("position"), "proof"), "manifest-proofs")
    return above


def prove_rows(rows: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Group, id, leaf, subroot, root, proof, folded_root and verified of every row.

    `rows` has the digest of every row as it was recorded (`leaf`) and as it was found (`found`),
    see row_digest. Groups are ordered bytewise, null first; within a group, rows by id, null
    first, and rows of one id by leaf, equal ones being interchangeable. `subroot` is the
    group's last node. `proof` lists the digests left and right of the row's node, level by level up
    to `root`; `folded_root` follows from `found` and the proof, and `verified` says whether it is
    the root. A row alone in its dataset is the root, with an empty proof. Other columns are ignored.
    """
    rows = stored(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), "leaf", "found"), "manifest-leaves")
    groups = stored(global_position(rows.groupBy("group").agg(F.count("*").alias("nodes")), [F.col("group")], "tree"), "manifest-groups")
    n_groups, most = groups.agg(F.count("*"), F.coalesce(F.max("nodes"), F.lit(0))).first()

    marked = rows.join(broadcast_if_few(groups.withColumnRenamed("group", "g")), F.col("group").eqNullSafe(F.col("g"))).drop("g")
    placed = global_position(marked, [F.col("tree"), F.col("id"), F.col("leaf")], "place")
    starts = placed.groupBy("tree").agg(F.min("place").alias("start"))
    leaves = stored(placed.join(broadcast_if_few(starts), "tree").withColumn("position", F.col("place") - F.col("start"))
                    .withColumn("digest", F.col("leaf")).drop("place", "start"), "manifest-places")

    trees = _build(leaves, most)
    subroots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"), F.col("subroot").alias("digest"),
                           F.lit(n_groups).cast("long").alias("nodes"))
    over = _build(tops, n_groups)
    root = F.lit(over[-1].first()["digest"] if n_groups else None).cast("string")
    none = F.array().cast(PROOF).alias("proof")
    start = over[-1].select("tree", F.lit(0).cast("long").alias("position"), none)
    group_proofs = _follow(tops.withColumns({"found": F.col("digest"), "group_tree": F.col("position") + 1}), _descend(over, start))
    top = stored(group_proofs.select(F.col("group_tree").alias("tree"), F.lit(0).cast("long").alias("position"), "proof"), "manifest-proofs")
    proved = _follow(leaves.drop("digest").withColumn("digest", F.col("leaf")), _descend(trees, top))
    return (proved.join(broadcast_if_few(subroots), "tree")
            .select(F.col("group").alias(group_col), F.col("id").alias(id_col), "leaf", "subroot", root.alias("root"), "proof", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))
