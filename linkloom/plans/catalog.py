"""Source tables in a data directory, and the derived DataFrames that queries share."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.core import files
from linkloom.core.partitions import repartition_if_few_splits
from linkloom.core.scratch import new_scratch_path
from linkloom.operators import languages
from linkloom.operators.editors import filter_revisions
from linkloom.operators.links import resolve_links
from linkloom.operators.projects import article_projects
from linkloom.operators.recommend.interactions import (
    TrainTestSplit,
    recent_edit_holdout,
    to_interactions,
)
from linkloom.sources.edge_list import parse_edge_list
from linkloom.sources.entities import parse_entities
from linkloom.sources.histories import parse_histories
from linkloom.streaming.base import StreamJob, replay_table

log = logging.getLogger(__name__)

# Output directory for edge lists, models and rejected records. Defaults to the scratch directory.
OUTPUT_DIR_SETTING = "spark.linkloom.outputDir"

# Each pair is a wiki and its sister edition: one pair loaded as tables, one as raw dump lines.
LOADED_SITE = "nlwiki"
LOADED_SISTER_SITE = "bgwiki"
RAW_SITE, RAW_SISTER_SITE = "enwiki", "ukwiki"

TABLE_SCHEMAS = {
    "wiki_pages": f"{schemas.PAGES}, touched timestamp",
    "sister_pages": f"{schemas.PAGES}, touched timestamp",
    "page_redirects": schemas.REDIRECTS,
    "page_links": schemas.PAGE_LINKS,
    "category_links": schemas.CATEGORY_LINKS,
    "revisions": schemas.REVISIONS,
    "sql_dump_lines": "line_id bigint, wiki string, dump_name string, line string",
    "history_xml": "record_id bigint, page_xml string",
    "entity_lines": schemas.LINES,
    "revision_lines": schemas.LINES,
    "edge_lines": schemas.LINES,
    "history_lines": schemas.LINES,
    "documents": "doc_id bigint, text string",
}


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return an unused directory path for a query's side output."""
    output_dir = spark.conf.get(OUTPUT_DIR_SETTING, None)
    path = (
        files.join_path(output_dir, name)
        if output_dir
        else new_scratch_path(spark, name)
    )
    files.require_new_outputs(spark, **{name: path})
    log.info("writing %s to %s", name, path)
    return path


class Catalog:
    """Reader for a data directory that holds one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def backfill(self, job: StreamJob, name: str) -> DataFrame:
        """Replay a table through a streaming job in micro-batches and return the job's result."""
        return job.catch_up(replay_table(self._spark, self._path(name), job.schema))

    def lines(self, name: str) -> DataFrame:
        """Read a raw text table, repartitioning if needed so that parsing uses all cores."""
        df = self.table(name)
        return repartition_if_few_splits(df, df.columns[0])

    def sql_dumps(self, **dumps: tuple[str, str]) -> dict[str, DataFrame]:
        """Return the SQL dump lines for each ``(wiki, dump_name)``, keyed by argument name."""
        lines = self.lines("sql_dump_lines")
        return {
            name: lines.filter(
                (F.col("wiki") == wiki) & (F.col("dump_name") == dump_name)
            )
            for name, (wiki, dump_name) in dumps.items()
        }

    def link_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the loaded wiki's links, pages and redirects."""
        return (
            self.table("page_links"),
            self.table("wiki_pages"),
            self.table("page_redirects"),
        )

    def article_edges(self) -> DataFrame:
        """Return the loaded wiki's resolved links as ``(src, dst)``."""
        return resolve_links(*self.link_tables()).select("src", "dst")

    def labels(self) -> DataFrame:
        """Return the loaded wiki's distinct ``(page_id, category)`` project labels."""
        return article_projects(
            self.table("wiki_pages"), self.table("category_links").distinct()
        )

    def qualifying_revisions(self) -> DataFrame:
        """Return the loaded revisions that pass the default filter."""
        return filter_revisions(self.table("revisions"))

    def entities(self) -> DataFrame:
        """Return every version of every entity, with its sitelinks."""
        return parse_entities(self.lines("entity_lines")).rows

    def title_pairs(self, drop_digits: bool = True) -> DataFrame:
        """Return the title pairs of entities that appear in both loaded editions."""
        return languages.title_pairs(
            self.entities(), LOADED_SITE, LOADED_SISTER_SITE, drop_digits
        )

    def language_mapping(self) -> DataFrame:
        """Return the loaded editions' distinct ``(left_id, right_id)``, keeping numbered titles."""
        pages = self.table("wiki_pages"), self.table("sister_pages")
        return languages.map_languages(
            self.title_pairs(drop_digits=False), *pages
        ).distinct()

    def edges(self) -> DataFrame:
        """Parse the edge list into ``(src, dst)``."""
        return parse_edge_list(self.lines("edge_lines")).rows

    def histories(self) -> DataFrame:
        """Parse the history lines into ``(line_id, user_id, page_ids)``."""
        return parse_histories(self.lines("history_lines")).rows

    def interactions(self) -> DataFrame:
        """Return the distinct editor-page pairs in the histories."""
        return to_interactions(self.histories())

    def recent_split(self) -> TrainTestSplit:
        """Return a train/test split that holds out each editor's most recent pages."""
        return TrainTestSplit.of(recent_edit_holdout(self.histories()))

    def _path(self, name: str) -> str:
        return files.join_path(self._data_dir, f"{name}.parquet")
