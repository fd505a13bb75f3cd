"""Merkle trees stored as DataFrames, built by pivoting child digests into slot columns.

Conditional aggregates pivot each parent's children into one column per slot. Hashing the
concatenated columns gives the parent digest, and omitting a child's own column gives its siblings.
No step therefore handles more than one parent's children at a time, regardless of tree size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.ranking import add_row_numbers
from linkloom.core.scratch import materialize, materialize_with_metrics

_EMPTY_PROOF_SQL = "cast(array() AS array<struct<before: string, after: string>>)"


def digest(*texts: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the concatenated strings or string arrays."""
    return F.sha2(F.concat_ws("", *texts), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from ``leaf`` and ``proof``. Only the original leaf reproduces it."""
    return F.aggregate(
        proof, leaf, lambda node, step: digest(step.before, node, step.after)
    )


@dataclass(frozen=True)
class MerkleTrees:
    """One Merkle tree per ``tree`` value, materialized as one table per level from the leaves up.

    Every level has ``(tree, position, width, digest)``, where ``width`` is the tree's node count on
    that level. A tree's root is on the level where ``width`` is 1. Internal nodes also store their
    children's digests as ``slot_0``, ``slot_1`` and so on.
    """

    levels: Sequence[DataFrame]

    @classmethod
    def grow(cls, leaves: DataFrame, order: Sequence[str], fanout: int) -> MerkleTrees:
        """Build the trees over ``(tree, digest)`` rows. The leaves keep their other columns."""
        numbered = add_row_numbers(leaves, "tree", order)
        positioned = numbered.selectExpr(
            *leaves.columns, "pos - 1 AS position", "group_size AS width"
        )
        leaf_level, metrics = materialize_with_metrics(
            positioned, widest=F.max("width")
        )
        levels = [leaf_level]
        max_width = metrics["widest"] or 0
        while max_width > 1:
            levels.append(materialize(_parents(levels[-1].filter("width > 1"), fanout)))
            max_width = math.ceil(max_width / fanout)
        return cls(levels)

    @property
    def leaves(self) -> DataFrame:
        """The leaf level."""
        return self.levels[0]

    def roots(self) -> DataFrame:
        """Return each root as ``(tree, digest)``. The root of a single-leaf tree is that leaf."""
        roots_by_level = (
            level.filter("width = 1").select("tree", "digest") for level in self.levels
        )
        return reduce(DataFrame.union, roots_by_level)

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add the tree's ``root`` and an inclusion ``proof`` to any subset of the leaves.

        A proof has one step per level, bottom-up: the siblings ``before`` and ``after`` the node.
        Proofs are propagated top-down, so each step is computed once for all leaves below it.
        """
        top_level, *lower_levels = reversed([leaves, *self.levels[1:]])
        root_proofs = top_level.selectExpr(
            "*", "digest AS root", f"{_EMPTY_PROOF_SQL} AS proof"
        )
        return reduce(_propagate_proofs, lower_levels, root_proofs)

    def save(self, path: str) -> None:
        """Write each level to a new directory under ``path``."""
        for height, level in enumerate(self.levels):
            level.write.parquet(files.join_path(path, f"level-{height:02d}"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MerkleTrees:
        """Load trees written by :meth:`save`."""
        return cls(
            [
                spark.read.parquet(level)
                for level in files.glob_in_folder(spark, path, "level-*")
            ]
        )


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    slots = {
        f"slot_{slot}": F.max(
            F.when(F.col("position") % fanout == slot, F.col("digest"))
        )
        for slot in range(fanout)
    }
    sibling_groups = nodes.groupBy(
        "tree",
        F.expr(f"position div {fanout} AS position"),
        F.expr(f"(width + {fanout - 1}) div {fanout} AS width"),
    )
    pivoted = sibling_groups.agg(*(child.alias(name) for name, child in slots.items()))
    return pivoted.withColumn("digest", digest(*slots))


def _propagate_proofs(parents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the parent's root and proof to each node, prepending the node's own proof step."""
    slots = [name for name in parents.columns if name.startswith("slot_")]
    keyed_parents = parents.select(
        "tree",
        F.col("position").alias("run"),
        F.struct(*slots, "root", "proof").alias("parent"),
    )
    keyed_nodes = nodes.withColumn("run", F.expr(f"position div {len(slots)}"))
    # Force a sort-merge join: broadcasting the small node rows would leave the few parent tasks to
    # build all the long proofs.
    joined = keyed_nodes.join(keyed_parents.hint("merge"), ["tree", "run"], "left")

    node_slot = F.col("position") % len(slots)
    parent = F.col("parent")
    before = F.concat_ws(
        "", *(F.when(node_slot > slot, parent[name]) for slot, name in enumerate(slots))
    )
    after = F.concat_ws(
        "", *(F.when(node_slot < slot, parent[name]) for slot, name in enumerate(slots))
    )
    step = F.struct(before.alias("before"), after.alias("after"))
    return joined.select(
        *nodes.columns,
        F.coalesce(parent["root"], "digest").alias("root"),
        F.coalesce(
            F.array_prepend(parent["proof"], step), F.expr(_EMPTY_PROOF_SQL)
        ).alias("proof"),
    )
