"""Queries that read and write the dump formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.staging import stage_dumps
from linkloom.operators.graph.degrees import count_edges
from linkloom.operators.recommend import interactions
from linkloom.plans.catalog import Catalog, new_output_path
from linkloom.sources.edge_list import parse_edge_list
from linkloom.sources.histories import parse_histories
from linkloom.sources.lines import ParseResult, read_lines
from linkloom.sources.revision_tsv import parse_revision_tsv
from linkloom.sources.sql_dump import LAYOUTS, parse_sql_dump, parse_table
from linkloom.storage import sinks


def read_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tuple of every well-formed INSERT line into an array of uncast strings."""
    return parse_sql_dump(Catalog(spark, data_dir).lines("sql_dump_lines")).rows


def stage_dump_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each SQL dump as a typed table and return the valid and rejected row counts."""
    return stage_dumps(
        Catalog(spark, data_dir).lines("sql_dump_lines"),
        new_output_path(spark, "staged"),
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every wiki's page dump into typed rows."""
    return _load_dump_table(spark, data_dir, "page")


def read_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every wiki's redirect dump into typed rows."""
    return _load_dump_table(spark, data_dir, "redirect")


def read_pagelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every wiki's pagelinks dump into typed rows."""
    return _load_dump_table(spark, data_dir, "pagelinks")


def read_categorylinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every wiki's categorylinks dump into typed rows."""
    return _load_dump_table(spark, data_dir, "categorylinks")


def read_revision_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the revision TSV into typed rows, quarantining malformed lines."""
    return _quarantine_rejects(
        parse_revision_tsv(Catalog(spark, data_dir).lines("revision_lines"))
    )


def write_revision_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded revisions as TSV and return the written lines."""
    output_path = new_output_path(spark, "revisions")
    sinks.write_revision_tsv(Catalog(spark, data_dir).table("revisions"), output_path)
    return read_lines(spark, output_path).select("line")


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct edge with its line count, quarantining malformed lines."""
    edges = _quarantine_rejects(
        parse_edge_list(Catalog(spark, data_dir).lines("edge_lines"))
    )
    return count_edges(edges).withColumnRenamed("n_edges", "n_lines")


def to_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct editor-page pairs in the history lines, quarantining invalid lines."""
    histories = _quarantine_rejects(
        parse_histories(Catalog(spark, data_dir).lines("history_lines"))
    )
    return interactions.to_interactions(histories)


def _load_dump_table(spark: SparkSession, data_dir: str, dump_name: str) -> DataFrame:
    lines = (
        Catalog(spark, data_dir)
        .lines("sql_dump_lines")
        .filter(F.col("dump_name") == dump_name)
    )
    return parse_table(lines, LAYOUTS[dump_name], keep=["wiki"]).rows


def _quarantine_rejects(parsed: ParseResult) -> DataFrame:
    staged = parsed.staged()
    staged.quarantine(new_output_path(parsed.records.sparkSession, "rejects"))
    return staged.rows
