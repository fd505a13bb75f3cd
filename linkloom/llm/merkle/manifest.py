"""Dataset manifests: a Merkle tree over each shard's rows, and a top-level tree over the shards.

Row contents are read once and never shuffled. Later stages shuffle only their digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

from linkloom.core import files
from linkloom.core.frames import create_local_df
from linkloom.core.scratch import materialize
from linkloom.core.skew import skew_join
from linkloom.llm.merkle.trees import MerkleTrees, digest, compute_root_from_proof

FANOUT = 8

_PROOF_COLUMNS = ("leaf", "subroot", "root", "proof")


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 length>:<text>``, or as ``-`` if it is null.

    The length prefix makes field boundaries unambiguous, and ``-`` distinguishes null from empty.
    Suitable for strings and integers. For fields of any type, use :func:`row_digest`.
    """
    return digest(*(_length_prefix(_to_column(field)) for field in fields))


def row_digest(df: DataFrame, fields: Sequence[str]) -> Column:
    """Return the :func:`leaf_digest` of the given columns of ``df`` in canonical form.

    Spark's string cast is unsuitable: it renders ``["a, b"]`` and ``["a", "b"]`` identically,
    timestamps depend on the session time zone, and floats depend on the Java version. Instead,
    arrays and structs are encoded as their length-prefixed elements, maps as their entries in byte
    order, timestamps as microseconds since the epoch, and floats in exact hexadecimal form.
    """
    columns = list(map(_to_column, fields))
    types = [field.dataType for field in df.select(columns).schema]
    return leaf_digest(*map(_canonicalize, columns, types))


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key: str,
    shard_by: str,
    keep: Sequence[str] = (),
    fanout: int = FANOUT,
) -> Manifest:
    """Build a manifest, hashing each row's ``fields`` into a leaf of its shard's tree.

    Shards are ordered by value, and leaves by ``key`` and then digest. Null is a valid shard or key
    and sorts first. Duplicate rows each get their own leaf. Strings are hashed in full, and an
    empty table has no root. Besides the key, only the columns in ``keep`` are stored with the
    leaves. Large shards are numbered and hashed across multiple tasks.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    leaves = df.select(
        F.struct(_to_column(shard_by).alias("value")).alias("tree"),
        _to_column(key).alias("key"),
        row_digest(df, fields).alias("digest"),
        # A unique tiebreaker lets duplicates of one row be numbered across multiple tasks.
        F.monotonically_increasing_id().alias("copy"),
        F.struct(*map(_to_column, dict.fromkeys([key, *keep]))).alias("kept"),
    )
    shard_trees = MerkleTrees.grow(
        materialize(leaves), ["key", "digest", "copy"], fanout
    )
    shard_roots = materialize(
        shard_trees.roots().selectExpr("0 AS tree", "tree AS shard", "digest")
    )
    return Manifest(
        list(fields), key, shard_trees, MerkleTrees.grow(shard_roots, ["shard"], fanout)
    )


@dataclass(frozen=True)
class Manifest:
    """Per-shard Merkle trees (``shards``) and the top-level tree over their roots (``crown``)."""

    fields: Sequence[str]
    key: str
    shards: MerkleTrees
    crown: MerkleTrees

    def root(self) -> str | None:
        """Return the root hash of the whole dataset, for publishing or signing."""
        root_row = self.crown.roots().first()
        return root_row and root_row.digest

    def proofs(self) -> DataFrame:
        """Return each row's key and kept columns, with its inclusion proof.

        ``leaf``, ``subroot``, ``root`` and ``proof`` replace any kept column of the same name.
        """
        top_level_proofs = self.crown.with_proofs(self.crown.leaves)
        shard_proofs = materialize(
            top_level_proofs.selectExpr("shard AS tree", "struct(root, proof) AS crown")
        )
        leaf_proofs = self.shards.with_proofs(
            skew_join(self.shards.leaves, shard_proofs, "tree")
        )
        kept_columns = leaf_proofs.schema["kept"].dataType.names
        return leaf_proofs.select(
            *(
                F.col("kept")[name].alias(name)
                for name in kept_columns
                if name.lower() not in _PROOF_COLUMNS
            ),
            F.col("digest").alias("leaf"),
            F.col("root").alias("subroot"),
            "crown.root",
            F.concat("proof", "crown.proof").alias("proof"),
        )

    def audit(self, df: DataFrame, trusted_root: str | None) -> DataFrame:
        """Return ``(key, status)`` for every key in ``df`` or in the manifest.

        Only leaves whose proofs verify against ``trusted_root`` are used, so a forged manifest
        cannot validate any row. The status is "intact" if the key's rows match its leaves exactly,
        "missing" if it has no rows, "unlisted" if it has no verified leaf, and otherwise "changed".
        """
        key = _to_column(self.key).alias("key")
        verified = self.proofs().filter(
            compute_root_from_proof("leaf", "proof") == F.lit(trusted_root)
        )
        actual = df.select(key, row_digest(df, self.fields))
        return _diff_leaves(verified.select(key, "leaf"), actual)

    def changes_since(self, earlier: Manifest) -> DataFrame:
        """Return ``(shard, key, change)`` for keys that differ from the ``earlier`` manifest.

        ``change`` is "added", "removed" or "changed". Neither dataset is read, and shards with an
        unchanged root are skipped. A row that moved is reported as removed from one shard and added
        to the other. Both manifests are trusted without verification.
        """
        if (list(earlier.fields), earlier.key) != (list(self.fields), self.key):
            raise ValueError(
                "manifests with different fields or keys cannot be compared"
            )
        diff = _diff_leaves(
            earlier._leaves_apart_from(self), self._leaves_apart_from(earlier)
        )
        changes = diff.filter("status != 'intact'").selectExpr(
            "key.*", "status AS change"
        )
        return changes.replace(
            {"unlisted": "added", "missing": "removed"}, subset="change"
        )

    def _leaves_apart_from(self, other: Manifest) -> DataFrame:
        changed_shards = self.crown.leaves.join(
            other.crown.leaves, ["shard", "digest"], "left_anti"
        )
        changed_trees = changed_shards.selectExpr("shard AS tree")
        leaves = skew_join(self.shards.leaves, changed_trees, "tree", "left_semi")
        return leaves.selectExpr("struct(tree.value AS shard, key)", "digest")

    def save(self, path: str) -> None:
        """Write the trees to a new directory, followed by a ``summary`` with the root hash."""
        self.shards.save(files.join_path(path, "shards"))
        self.crown.save(files.join_path(path, "crown"))
        summary = create_local_df(
            self.shards.leaves.sparkSession,
            [(self.root(), self.fields, self.key)],
            "root string, fields array<string>, key string",
        )
        summary.write.json(files.join_path(path, "summary"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written by :meth:`save`."""
        summary = spark.read.json(files.join_path(path, "summary")).first()
        trees = (
            MerkleTrees.load(spark, files.join_path(path, name))
            for name in ("shards", "crown")
        )
        return cls(summary.fields, summary.key, *trees)


def _diff_leaves(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two tables of keys and leaf digests, and return ``(key, status)``."""
    combined = expected.select("*", F.lit(-1)).union(actual.select("*", F.lit(1)))
    grouped = combined.toDF("key", "leaf", "surplus").groupBy("key", "leaf")
    leaf_flags = grouped.agg(
        F.expr("any(surplus < 0) AS is_listed"),
        F.expr("any(surplus > 0) AS is_present"),
        F.expr("sum(surplus) = 0 AS agrees"),
    )
    status = (
        F.when(F.every("agrees"), "intact")
        .when(~F.some("is_present"), "missing")
        .when(~F.some("is_listed"), "unlisted")
        .otherwise("changed")
    )
    return leaf_flags.groupBy("key").agg(status.alias("status"))


def _canonicalize(value: Column, kind: DataType) -> Column:
    match kind:
        case ArrayType(elementType=element_type):
            return F.array_join(
                F.transform(
                    value, lambda x: _length_prefix(_canonicalize(x, element_type))
                ),
                "",
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            entries = F.transform(
                F.map_entries(value), lambda x: _canonicalize(x, entry_type)
            )
            return F.array_join(F.sort_array(entries), "")
        case StructType():
            encoded_fields = (
                _length_prefix(_canonicalize(value[field.name], field.dataType))
                for field in kind
            )
            return F.when(value.isNotNull(), F.concat_ws("", *encoded_fields))
        case TimestampType():
            return F.unix_micros(value)
        case FloatType() | DoubleType():
            return F.when(
                value.isNotNull(), F.format_string("%a", value.cast("double"))
            )
    return value


def _length_prefix(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _to_column(field: Column | str) -> Column:
    return F.col(f"`{field.replace('`', '``')}`") if isinstance(field, str) else field
