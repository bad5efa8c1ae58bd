"""A Merkle tree over a set of documents, which proves for each one that it is unchanged.

Every document is a leaf of its group's tree, and the groups' roots are the leaves of one
more tree. Sixteen consecutive nodes are hashed into one, level by level. Only every second
level is written, as rows of up to 256 nodes that lie under one node two levels up. What a
proof needs of the level between is worked out again from such a row, used, and dropped. A
tree over 10^12 documents is five written tables this way, and no step needs the whole of it
in one place.

Digests are SHA-256 in lowercase hexadecimal and are joined as such text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.tables import stored
from lambdacart.operators.joins import broadcast_if_small
from lambdacart.operators.ranking import distributed_row_number

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
RUN = 16  # nodes hashed into one
STEPS = 2  # levels from one written table to the next
_PROOF = "array<struct<left:string,right:string>>"


def digest_of(fields: list[str | Column]) -> Column:
    """SHA-256 over the fields, each as its byte count, ``:`` and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def siblings_of(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the proof's siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _above(width: Column) -> Column:
    """How many nodes the level over ``width`` nodes has."""
    return F.ceil(width / RUN).cast("long")


def _hashed_runs(nodes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(RUN))
    return F.transform(starts, lambda start: F.sha2(F.array_join(F.slice(nodes, start, RUN), ""), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, width, node, ...) as one row for each run of RUN^STEPS places:
    ``members`` in order, and ``nodes0`` to ``nodesSTEPS``, the digests of each level from
    theirs to the next written one."""
    block = F.floor(F.col("at") / RUN ** STEPS).cast("long")
    found = nodes.groupBy("tree", block.alias("block")).agg(
        F.max("width").alias("width0"), F.sort_array(F.collect_list(F.struct("at", *(c for c in nodes.columns if c not in ("tree", "at", "width")))))
        .alias("members"))
    found = found.withColumn("nodes0", F.col("members.node"))
    for level in range(STEPS):
        below, width = F.col(f"nodes{level}"), F.col(f"width{level}")
        found = found.withColumn(f"nodes{level + 1}", F.when(width > 1, _hashed_runs(below)).otherwise(below)).withColumn(
            f"width{level + 1}", _above(width))
    return found


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The written levels over ``leaves`` (tree, at, node, ...), and (tree, node) with
    each tree's root. ``at`` counts a tree's leaves from 0."""
    widths = leaves.groupBy("tree").agg((F.max("at") + 1).alias("width"))
    nodes = stored(leaves.join(broadcast_if_small(widths, label="tree widths"), "tree"), "leaves")
    written, widest = [], nodes.agg(F.max("width")).first()[0] or 0
    while True:
        written.append(nodes)
        if widest <= 1:
            return written, nodes.select("tree", "node")
        nodes = stored(_blocks(nodes).select(
            "tree", F.col("block").alias("at"), F.col(f"width{STEPS}").alias("width"),
            F.element_at(f"nodes{STEPS}", 1).alias("node")), "level")
        widest = -(-widest // RUN ** STEPS)


def _proofs(written: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``written[0]`` with the columns ``proof`` and those of ``tops`` for each leaf.
    ``tops`` (tree, proof, ...) holds the proof of each tree's root within a greater tree."""
    passed = [c for c in tops.columns if c not in ("tree", "proof")]
    upper = tops.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(written[:-1] or written):
        rows = _blocks(nodes).join(broadcast_if_small(upper, label="upper proofs"), ["tree", "block"])
        rows = rows.withColumn("member", F.explode("members"))
        place, steps = F.col("member.at") % RUN ** STEPS, []
        for level in range(STEPS):
            own = F.floor(place / RUN ** level).cast("int")
            start = own - own % RUN
            steps.append(F.when(F.col(f"width{level}") > 1, F.struct(
                F.array_join(F.slice(f"nodes{level}", start + 1, own % RUN), "").alias("left"),
                F.array_join(F.slice(f"nodes{level}", own + 2, RUN - 1 - own % RUN), "").alias("right"))))
        proof = F.concat(F.filter(F.array(*steps), lambda step: step.isNotNull()), "proof").cast(_PROOF)
        found = rows.select("tree", "member.*", proof.alias("proof"), *passed)
        upper = found.select("tree", F.col("at").alias("block"), "proof", *passed)
    return found


def audit(docs: DataFrame, found: Column, fields: list[str] = FIELDS, key: str = "doc_id",
          group: str = "source") -> DataFrame:
    """Check documents against the tree of what was recorded: (key, leaf, subroot, root, proof,
    folded_root, verified), one row per row of ``docs``.

    ``leaf`` is the digest of the recorded ``fields``, ``found`` the digest of the document as it
    is now. ``proof`` lists the digests left and right of the leaf's way to the ``root``, through
    ``subroot``, the root of its group. ``folded_root`` is where ``found`` leads, and
    ``verified`` whether that is the root. Leaves stand in the order of the key, nulls first,
    equal keys in the order of their digests; groups in bytewise order, null first. A group of
    one leaf has that leaf as its root.
    """
    # A text for every group, so that null is a group too and stays the first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), digest_of(fields).alias("node"),
                         found.alias("found"))
    placed = distributed_row_number(leaves, "tree", [F.col("key"), F.col("node"), F.col("found")], "place")
    groups, subroots = _levels(placed.select("tree", (F.col("place") - 1).alias("at"), "node",
                                             F.struct("key", "found").alias("row")))
    whole = F.lit("all")
    inner = distributed_row_number(subroots.select(whole.alias("tree"), F.col("tree").alias("row"), "node"),
                                   "tree", [F.col("row")], "place")
    top, roots = _levels(inner.select("tree", (F.col("place") - 1).alias("at"), "node", "row"))
    above = _proofs(top, roots.select("tree", F.array().cast(_PROOF).alias("proof"), F.col("node").alias("root")))
    proofs = _proofs(groups, stored(above.select(F.col("row").alias("tree"), "proof", F.col("node").alias("subroot"),
                                                 "root"), "subroots"))
    folded = fold(F.col("row.found"), F.col("proof"))
    return proofs.select(F.col("row.key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "proof",
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
