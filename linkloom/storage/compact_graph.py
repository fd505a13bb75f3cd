"""Compressed sparse row (CSR) graph storage: contiguous vertex numbers and sorted edges."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.ranking import add_row_numbers
from linkloom.core.scratch import materialize
from linkloom.core.skew import skew_join
from linkloom.operators.graph.degrees import Graph, join_endpoints

_VERTEX_SCHEMA = "vertex_no bigint, vertex_id bigint, offset bigint"
_EDGE_SCHEMA = "edge_no bigint, src_no bigint, dst_no bigint"


class CompactGraph(NamedTuple):
    """The stored ``(vertex_no, vertex_id, offset)`` and ``(edge_no, src_no, dst_no)`` tables.

    Vertices are numbered from 0 in ascending id order, and edges from 0 in ``(src_no, dst_no)``
    order. A vertex's outgoing edges start at its ``offset``.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def save(cls, graph: Graph, folder: str) -> CompactGraph:
        """Convert a graph to CSR format and write it to a new folder."""
        spark = graph.edges.sparkSession
        edges = materialize(graph.edges)
        out_degrees = edges.groupBy(F.col("src").alias("vertex_id")).count()
        vertices = graph.vertices.join(out_degrees, "vertex_id", "left")
        vertices = vertices.selectExpr(
            "0 AS all", "vertex_id", "nvl(count, 0) AS n_edges"
        )
        numbered = add_row_numbers(vertices, "all", ["vertex_id"], weight="n_edges")
        numbered = numbered.selectExpr(
            "pos - 1 AS vertex_no", "vertex_id", "weight_before offset"
        )
        _write(numbered, files.join_path(folder, "vertices"))

        stored_vertices = spark.read.schema(_VERTEX_SCHEMA).parquet(
            files.join_path(folder, "vertices")
        )
        reindexed_edges = join_endpoints(
            edges, stored_vertices.selectExpr("vertex_id", "vertex_no AS no")
        )
        edge_counts = (
            reindexed_edges.groupBy("src_no", "dst_no")
            .count()
            .withColumn("all", F.lit(0))
        )
        ranked_edges = add_row_numbers(
            edge_counts, "all", ["src_no", "dst_no"], weight="count"
        )
        edge_no_expr = (
            "explode(sequence(weight_before, weight_before + count - 1)) AS edge_no"
        )
        _write(
            ranked_edges.selectExpr(edge_no_expr, "src_no", "dst_no"),
            files.join_path(folder, "edges"),
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CompactGraph:
        """Read a graph written by :meth:`save`."""
        return cls(
            spark.read.schema(_VERTEX_SCHEMA).parquet(
                files.join_path(folder, "vertices")
            ),
            spark.read.schema(_EDGE_SCHEMA).parquet(files.join_path(folder, "edges")),
        )

    def with_original_ids(self) -> DataFrame:
        """Return the edges with the original vertex ids added as ``src`` and ``dst``."""
        edges = self.edges
        for endpoint in ("src", "dst"):
            id_lookup = self.vertices.selectExpr(
                f"vertex_no AS {endpoint}_no", f"vertex_id AS {endpoint}"
            )
            edges = skew_join(edges, id_lookup, f"{endpoint}_no")
        return edges.select(*self.edges.columns, "src", "dst")


def _write(df: DataFrame, path: str) -> None:
    # Parquet v2 uses delta encoding, which stores ascending integers compactly.
    df.write.option("parquet.writer.version", "v2").parquet(path)
