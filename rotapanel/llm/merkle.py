"""Merkle tree over a table: prove that single rows belong to a published version of it.

Every row is a leaf. The leaves of a group, ascending by key, are hashed together three
at a time, then their hashes, until one is left, the group's subroot; the subroots form
the root in the same way. A row's proof holds the hashes beside its path to the root.
Whoever has the root can check a received row with its proof alone.

The tree is cut into blocks of 729 neighbouring nodes. Going up, each block is reduced to
one node. Going down, a block's nodes are cogrouped with the proof of the block itself, and
one task works out their proofs and folds the received rows into them. Positions come from
a sort over all tasks, so a group may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotapanel.llm.common import numbered, written

#: Nodes hashed together.
RUN = 3
#: Levels of the tree that one block spans: 729 nodes at its foot.
LEVELS = 6
#: Columns that a document's leaf covers.
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
#: Stands for the hash of the path's own node in a proof.
OWN = "*"


def leaf(columns: Sequence[Column]) -> Column:
    """Hex SHA-256 of the values, each as UTF-8 byte count, colon and text; a null is a hyphen."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    """Hex SHA-256 of a text."""
    return sha256(text.encode()).hexdigest()


def fold(own: str, proof: str) -> str:
    """The root that a leaf and its proof lead to. An empty proof leads to the leaf itself."""
    for step in proof.split("/") if proof else ():
        own = digest(step.replace(OWN, own))
    return own


def tree(nodes: list[str], group_size: int, levels: int) -> list[list[str]]:
    """The rows of hashes above a block's nodes, theirs first, up to the block's one node.

    A group within one block ends when one node is left; blocks of larger groups all span ``levels``.
    """
    rows = [nodes]
    while len(rows[-1]) > 1 or group_size > RUN**levels and len(rows) <= levels:
        rows.append([digest("".join(rows[-1][i : i + RUN])) for i in range(0, len(rows[-1]), RUN)])
    return rows


def proof_of(rows: list[list[str]], at: int) -> str:
    """Proof of the node number ``at`` up to the top of ``rows``: for each level its run, with ``*`` in its own place."""
    steps = []
    for row in rows[:-1]:
        first = at - at % RUN
        steps.append("".join(OWN if i == at else row[i] for i in range(first, min(first + RUN, len(row)))))
        at //= RUN
    return "/".join(steps)


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of ``nodes`` (``part``, ``position``, ``group_size``, ``leaf``), numbered by block."""
    width = RUN**levels

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        size = int(block["group_size"].iloc[0])
        top = tree(block["leaf"].tolist(), size, levels)[-1][0]
        return pd.DataFrame([(block["part"].iloc[0], block["position"].iloc[0] // width, -(-size // width), top)])

    blocks = nodes.select("part", "position", "group_size", "leaf").groupBy("part", F.floor(F.col("position") / width))
    return blocks.applyInPandas(reduce, "part string, position long, group_size long, leaf string")


def with_proofs(nodes: DataFrame, outer: DataFrame, levels: int, kept: Sequence[str] = ()) -> DataFrame:
    """The proof of each node, from those of their blocks.

    ``outer`` has a row for each block: ``part``, ``position`` (the block's number), ``proof``, ``subroot``
    and ``root``. A node's ``received`` leaf, if there is such a column, is folded into ``folded_root``.
    """
    folds = "received" in nodes.columns
    types = {field.name: field.dataType.simpleString() for field in nodes.schema}

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        rows = tree(block["leaf"].tolist(), int(block["group_size"].iloc[0]), levels)
        rest = above.iloc[0]
        proofs = ["/".join(filter(None, (proof_of(rows, at), rest["proof"]))) for at in range(len(block))]
        out = block[["part", "position", "leaf", *kept]].assign(proof=proofs, subroot=rest["subroot"], root=rest["root"])
        return out.assign(folded_root=[fold(*x) for x in zip(block["received"], proofs)]) if folds else out

    schema = ["part string", "position long", "leaf string", *[f"`{c}` {types[c]}" for c in kept]]
    schema += ["proof string", "subroot string", "root string", *["folded_root string"] * folds]
    blocks = nodes.groupBy("part", F.floor(F.col("position") / RUN**levels).alias("block"))
    return blocks.cogroup(outer.groupBy("part", F.col("position").alias("block"))).applyInPandas(finish, ", ".join(schema))


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the block roots above them, stage by stage, until each part has one node."""
    size = nodes.agg(F.max("group_size")).first()[0] or 1
    stages = [nodes]
    while len(stages) == 1 or size > 1:
        stages.append(written(block_roots(stages[-1], levels), "block-roots"))
        size = -(-size // RUN**levels)
    return stages


def manifest(
    table: DataFrame,
    key: str = "doc_id",
    group: str = "source",
    columns: Sequence[str] = DOCUMENT,
    received: Mapping[str, str] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row, and the check of its received copy.

    ``received`` names, for columns that came back from elsewhere, the column with the received value.
    ``folded_root`` is the root that the received row and the proof lead to; ``verified`` tells whether it
    is the root. Without ``received`` both follow from the row itself. ``levels`` sets the height of a block,
    not the result.

    Groups are ordered by name, null first. Rows with one key are ordered by leaf; nulls in any column are
    part of the leaf, a null key comes first. An empty table gives no rows.
    """
    back = received or {}
    leaves = table.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("part"),
        F.col(key).alias("key"),
        leaf([F.col(c) for c in columns]).alias("leaf"),
        leaf([F.col(back.get(c, c)) for c in columns]).alias("received"),
    )
    leaves = numbered(written(leaves, "leaves"), "part", ["key", "leaf"])
    stages = climb(leaves, levels)
    subroots = numbered(stages[-1].select("leaf", F.col("part").alias("name"), F.lit("").alias("part")), "part", ["name"])
    above = climb(subroots, levels)
    # From the root down to the subroots, and from each of them to its leaves.
    outer = above[-1].select("part", "position", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("leaf").alias("root"))
    for nodes in above[-2::-1]:
        outer = with_proofs(nodes, outer, levels, ["name"] if nodes is subroots else [])
    outer = outer.select(F.col("name").alias("part"), F.lit(0).cast("long").alias("position"), "proof", F.col("leaf").alias("subroot"), "root")
    for nodes in stages[-2:0:-1]:
        outer = with_proofs(nodes, written(outer, "proofs"), levels)
    found = with_proofs(leaves, written(outer, "proofs"), levels, ["key"])
    same = F.col("folded_root") == F.col("root")
    return found.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof", "folded_root", same.alias("verified"))


def siblings_digest(proof: Column) -> Column:
    """Hex SHA-256 of a proof's hashes, level by level, left to right."""
    return F.sha2(F.translate(proof, f"{OWN}/", ""), 256)
