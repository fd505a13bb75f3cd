"""Editor history queries that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.core.scratch import materialize
from linkloom.operators.graph.distances import link_distances
from linkloom.operators.recommend import (
    baselines,
    coediting,
    history_graph,
    interactions,
    metrics,
)
from linkloom.operators.recommend.similar_editors import find_similar_editors
from linkloom.plans.catalog import Catalog, new_output_path
from linkloom.storage.sinks import write_histories


def split_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all editor-page pairs, with a reproducible random 10% held out."""
    return interactions.split_interactions(Catalog(spark, data_dir).interactions())


def recent_edit_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's pages in order, with the most recent 10% held out."""
    return interactions.recent_edit_holdout(Catalog(spark, data_dir).histories())


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for recommending the 100 most edited articles to every editor."""
    train, test = Catalog(spark, data_dir).recent_split()
    return metrics.ranking_metrics(
        metrics.evaluate_shared_list(baselines.most_edited_pages(train), test)
    )


def link_neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each editor the 100 unseen articles most linked from their training articles."""
    catalog = Catalog(spark, data_dir)
    return baselines.link_neighbor_recommendations(
        catalog.recent_split().train, catalog.edges()
    )


def link_recommender_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate link-based recommendations per editor, to compare new and experienced editors."""
    catalog = Catalog(spark, data_dir)
    train, test = catalog.recent_split()
    recommendations = baselines.link_neighbor_recommendations(train, catalog.edges())
    scores = metrics.user_metrics(metrics.evaluation_pairs(recommendations, test))
    return (
        train.groupBy("user_id")
        .count()
        .toDF("user_id", "n_train")
        .join(scores, "user_id")
    )


def held_out_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance (up to 3 hops) from an editor's training set to each held-out page."""
    catalog = Catalog(spark, data_dir)
    return link_distances(*catalog.recent_split(), catalog.edges())


def histories_on_clean_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restrict histories to the cleaned graph, and write the non-empty ones as JSON lines."""
    catalog = Catalog(spark, data_dir)
    filtered_histories = materialize(
        history_graph.restrict_to_clean_graph(catalog.histories(), catalog.edges())
    )
    write_histories(
        filtered_histories.filter("size(page_ids) > 0"),
        new_output_path(spark, "histories"),
    )
    return filtered_histories


def consecutive_edit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often consecutive articles in an editor's history are linked."""
    catalog = Catalog(spark, data_dir)
    return history_graph.consecutive_edit_links(catalog.histories(), catalog.edges())


def coedited_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each article, find the top 10 other articles by number of shared editors."""
    return coediting.find_coedited_articles(Catalog(spark, data_dir).interactions())


def approx_similar_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editor pairs with Jaccard similarity >= 0.5: collaborators or duplicate accounts."""
    return find_similar_editors(Catalog(spark, data_dir).interactions())
