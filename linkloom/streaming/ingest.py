"""Streaming ingestion jobs that validate and deduplicate incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.functions.times import utc_date, utc_year
from linkloom.sources.entities import parse_entities
from linkloom.sources.lines import ParseResult
from linkloom.streaming.base import StreamJob


class RevisionIngest(StreamJob):
    """Deduplicates revisions across all batches and stores them partitioned by year.

    Revisions with a null timestamp cannot be assigned a partition and go to the rejects table.
    """

    schema = schemas.REVISIONS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.revisions = self.table(
            "revisions",
            f"{schemas.REVISIONS}, year int",
            partition_by=["year"],
            bucket_by="unix_seconds(ts) div 86400",
        )
        self.rejects = self.table("rejects", f"{schemas.REVISIONS}, reason string")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = batch.withColumn("year", utc_year("ts"))
        years, n_null_ts = incoming_df.selectExpr(
            "collect_set(year)", "count_if(ts IS NULL)"
        ).first()
        if n_null_ts:
            self.rejects.write(
                incoming_df.filter("ts IS NULL").withColumn("reason", F.lit("no_time")),
                batch_id,
            )
        valid_df = incoming_df.filter("ts IS NOT NULL")
        existing_df = self.revisions.read(
            before=batch_id,
            where=F.col("year").isin(years),
            matching=valid_df.select("ts", "page_id").distinct(),
        )
        self.revisions.write(
            valid_df.subtract(existing_df.select(valid_df.columns)), batch_id
        )

    def result(self) -> DataFrame:
        """Return ``(edit_date, n_revisions, n_guest, n_minor)`` for each day in the table."""
        return (
            self.revisions.read()
            .groupBy(utc_date("ts").alias("edit_date"))
            .agg(
                F.count("*").alias("n_revisions"),
                F.count_if(F.col("user_id").isNull()).alias("n_guest"),
                F.count_if("minor").alias("n_minor"),
            )
        )


class SitelinkUpserts(StreamJob):
    """Upserts the sitelinks of each entity's latest version from a ``(line_id, line)`` stream.

    The latest version has the highest ``lastrevid``, with ties broken by the highest ``line_id``.
    It replaces all of the entity's sitelinks and is retained even if it has none, so an older
    version cannot restore deleted sitelinks.
    """

    schema = schemas.LINES
    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        version_schema = "lastrevid bigint, line_id bigint"
        self.entities = self.table(
            "entities", f"{schemas.SITELINKS}, {version_schema}", key=["entity_id"]
        )
        self.rejects = self.table("rejects", "reason string, raw string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Give each malformed line its own grouping key to avoid parsing every line twice.
        entity_key = F.expr("if(reason IS NULL, entity_id, NULL) AS entity")
        reject_key = F.expr(
            "if(reason IS NULL, NULL, xxhash64(line_id, raw)) AS reject"
        )
        latest_record = F.expr(
            "max_by(struct(*), struct(lastrevid, line_id)) AS winner"
        )
        return (
            parse_entities(stream)
            .records.groupBy(entity_key, reject_key)
            .agg(latest_record)
            .select("winner.*")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.entities.write(ParseResult(batch).rows, batch_id)
        self.rejects.write(ParseResult(batch).rejects, batch_id)

    def result(self) -> DataFrame:
        """Return ``(entity_id, site, title, lastrevid)`` for every current sitelink."""
        sitelinks = F.explode("sitelinks").alias("site", "title")
        return self.entities.read().select("entity_id", sitelinks, "lastrevid")
