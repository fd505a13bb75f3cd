"""Infer project labels for unlabelled articles from the link graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core.ranking import top_k_per_group
from linkloom.core.scratch import materialize, materialize_with_count
from linkloom.core.skew import HotKeys, RepeatedJoin, skew_join
from linkloom.operators.graph.degrees import symmetrize_edges
from linkloom.operators.projects import collect_label_lists

# Weight of a page's own label relative to that of one labelled neighbour.
_OWN_LABEL_WEIGHT = 3.0


def propagate_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(page_id, category, round_no, votes)`` for each vertex labelled by propagation.

    Each round, unlabelled vertices take the most common label among their labelled neighbours, with
    ties broken by name, until no more can be labelled. This is a breadth-first traversal, so only
    the latest frontier votes, and its neighbours all lie in the previous, current or next frontier.
    """
    frontiers = [materialize(labels.select("page_id", "category").distinct())]
    with RepeatedJoin(materialize(symmetrize_edges(edges)), "src") as neighbors:
        while True:
            labelled = reduce(
                DataFrame.union,
                (frontier.select("page_id") for frontier in frontiers[-2:]),
            )
            vote_counts = (
                neighbors.join(frontiers[-1].selectExpr("page_id AS src", "category"))
                .groupBy(F.col("dst").alias("page_id"), "category")
                .agg(
                    F.lit(len(frontiers)).alias("round_no"), F.count("*").alias("votes")
                )
                .join(labelled, "page_id", "left_anti")
            )
            top_labels = top_k_per_group(
                vote_counts, "page_id", [F.desc("votes"), "category"], 1
            )
            frontier, n_labelled = materialize_with_count(top_labels.drop("pos"))
            frontiers.append(frontier)
            if not n_labelled:
                return reduce(DataFrame.union, frontiers[1:])


def predict_projects(
    articles: DataFrame, edges: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to ``articles``, using ``labels`` as training data.

    The model is a table of project weights per page, estimated from the training labels of the page
    and its neighbours. Each article gets the project with the highest total weight across its
    neighbours, with the normalized weight as confidence. Articles with no evidence fall back to the
    largest project. Both columns are null only if there are no labels at all.
    """
    neighbors = materialize(symmetrize_edges(edges))
    src_hot_keys = HotKeys(neighbors, "src")
    examples = materialize(
        labels.groupBy("page_id")
        .agg(F.collect_set("category").alias("categories"))
        .selectExpr(
            "page_id",
            "explode(categories) AS category",
            "1 / size(categories) AS weight",
        )
    )

    def propagate_to_neighbors(evidence: DataFrame) -> DataFrame:
        messages = src_hot_keys.join(
            neighbors, evidence.withColumnRenamed("page_id", "src")
        )
        return messages.selectExpr("dst AS page_id", "category", "weight")

    own_labels = examples.withColumn("weight", F.col("weight") * _OWN_LABEL_WEIGHT)
    model = materialize(
        _compute_label_shares(own_labels.union(propagate_to_neighbors(examples)))
    )
    dst_hot_keys = HotKeys(neighbors.selectExpr("dst AS page_id"), "page_id")
    evidence = dst_hot_keys.join(
        propagate_to_neighbors(model), articles.select("page_id"), "left_semi"
    )
    predictions = _compute_label_shares(evidence).filter("place = 0")
    fallback = (
        _compute_label_shares(examples.withColumn("page_id", F.lit(0)))
        .filter("place = 0")
        .first()
    )
    return articles.join(predictions, "page_id", "left").select(
        *articles.columns,
        F.coalesce("category", F.lit(fallback and fallback.category)).alias(
            "predicted"
        ),
        F.coalesce("weight", F.lit(fallback and fallback.weight)).alias("confidence"),
    )


def predict_and_evaluate(
    articles: DataFrame, edges: DataFrame, labels: DataFrame, held_back: Column
) -> DataFrame:
    """Return ``(page_id, is_test, predicted, confidence, correct)`` for non-training articles.

    Labels of pages matching ``held_back`` are held out from training and used only for evaluation.
    """
    article_labels = materialize(skew_join(labels, articles, "page_id", "left_semi"))
    with_labels = articles.join(collect_label_lists(article_labels), "page_id", "left")
    to_predict = materialize(with_labels.filter(held_back | F.col("labels").isNull()))
    return predict_projects(
        to_predict, edges, article_labels.filter(~held_back)
    ).selectExpr(
        "page_id",
        "labels IS NOT NULL AS is_test",
        "predicted",
        "confidence",
        "if(labels IS NULL, NULL, array_contains(labels, predicted) <=> true) AS correct",
    )


def _compute_label_shares(evidence: DataFrame) -> DataFrame:
    """Rank each page's projects from 0 and normalize weights. Smoothing discounts weak evidence."""
    per_project = evidence.groupBy("page_id", "category").agg(
        F.round(F.sum("weight"), 9).alias("weight")
    )
    per_page = per_project.groupBy("page_id").agg(
        F.expr("sort_array(collect_list(struct(weight, category)), false) AS projects"),
        F.sum("weight").alias("total"),
    )
    return per_page.select("page_id", "total", F.posexplode("projects")).selectExpr(
        "page_id", "col.category", "col.weight / (total + 1) AS weight", "pos AS place"
    )
