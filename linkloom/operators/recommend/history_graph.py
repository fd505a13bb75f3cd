"""Join editor histories with the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.reports import with_total
from linkloom.core.skew import skew_join
from linkloom.operators.graph.cleaning import MAX_OUT_RATE, is_clean
from linkloom.operators.graph.degrees import vertex_degrees
from linkloom.operators.recommend.interactions import explode_histories


def restrict_to_clean_graph(
    histories: DataFrame, edges: DataFrame, max_out_rate: int = MAX_OUT_RATE
) -> DataFrame:
    """Filter each history to the pages that remain after graph cleaning.

    Returns ``(user_id, n_pages, n_in_graph, page_ids)``. Each history is collected into a single
    array, so it must fit in memory. The history job's limit on pages per editor ensures this.
    """
    vertices = vertex_degrees(edges).select(
        F.col("vertex_id").alias("page_id"), is_clean(max_out_rate).alias("kept")
    )
    return (
        skew_join(explode_histories(histories), vertices, "page_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.count("kept").alias("n_in_graph"),
            F.expr(
                "sort_array(collect_list(if(kept, struct(pos, page_id), NULL))).page_id AS page_ids"
            ),
        )
    )


def consecutive_edit_links(histories: DataFrame, edges: DataFrame) -> DataFrame:
    """Count pairs of consecutive history pages by the direction of the links between them.

    Returns ``(relation, n_steps, n_users, share)``.
    """
    pages_with_previous = explode_histories(histories).filter("pos > 1")
    transitions = pages_with_previous.selectExpr(
        "user_id",
        "least(previous, page_id) AS low",
        "greatest(previous, page_id) AS high",
        "previous < page_id AS ascending",
    )
    link_directions = edges.groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    ).agg(F.expr("max(src < dst) AS upward"), F.expr("max(src > dst) AS downward"))
    relation = (
        F.when(F.col("upward").isNull(), "none")
        .when(F.col("upward") & F.col("downward"), "both")
        .when(F.col("upward") == F.col("ascending"), "forward")
        .otherwise("backward")
    )
    relation_counts = (
        skew_join(transitions, link_directions, ["low", "high"], "left")
        .groupBy(relation.alias("relation"))
        .agg(
            F.count("*").alias("n_steps"), F.count_distinct("user_id").alias("n_users")
        )
    )
    return with_total(relation_counts, "n_steps").selectExpr(
        "relation", "n_steps", "n_users", "n_steps / total AS share"
    )
