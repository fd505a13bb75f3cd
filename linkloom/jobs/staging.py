"""Load SQL dumps into typed staging tables so that downstream jobs do not reparse them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.session import run_concurrently
from linkloom.sources.sql_dump import BAD_LINE, LAYOUTS, parse_table, split_tuples
from linkloom.storage.tables import StoredTable

REJECTS_TABLE = "rejects"


def get_staged_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Return the staging table for a dump type, or the rejects table, under ``folder``."""
    if name == REJECTS_TABLE:
        schema = "dump_name string, reason string, raw string"
    else:
        schema = ", ".join(
            f"{column} {field.sql_type}" for column, field in LAYOUTS[name].items()
        )
    return StoredTable(
        spark,
        files.join_path(folder, name),
        f"{schema}, wiki string",
        partition_by=["wiki"],
    )


def stage_dumps(lines_df: DataFrame, folder: str) -> DataFrame:
    """Load ``(wiki, dump_name, line)`` into one typed table per dump type, partitioned by wiki.

    A rerun overwrites the tables. Invalid records go to a rejects table with the rejection reason.
    Returns ``(wiki, dump_name, n_lines, n_bad_lines, n_usable, n_rejected)`` for the stored data.
    """
    spark = lines_df.sparkSession
    tables = {
        name: get_staged_table(spark, folder, name)
        for name in [*LAYOUTS, REJECTS_TABLE]
    }

    def stage_dump(dump_name: str) -> DataFrame:
        dump_lines_df = lines_df.filter(F.col("dump_name") == dump_name)
        parsed = parse_table(
            dump_lines_df, LAYOUTS[dump_name], keep=["wiki", "dump_name"]
        ).staged()
        tables[dump_name].replace(parsed.rows)
        rejected_df = parsed.records.filter("reason IS NOT NULL")
        return rejected_df.select("wiki", "dump_name", "reason", "raw")

    unknown_df = split_tuples(
        lines_df.filter(~F.col("dump_name").isin(*LAYOUTS)), ["wiki", "dump_name"]
    )
    reason = F.when(F.col("literals").isNull(), BAD_LINE).otherwise("unknown_dump")
    rejected_dfs = run_concurrently(
        spark, [partial(stage_dump, name) for name in LAYOUTS]
    )
    rejected_dfs.append(unknown_df.select("wiki", "dump_name", reason, "text"))
    tables[REJECTS_TABLE].replace(reduce(DataFrame.union, rejected_dfs))

    reject_measure = F.when(F.col("reason") == BAD_LINE, "n_bad_lines").otherwise(
        "n_rejected"
    )
    measure_dfs = [
        lines_df.select("wiki", "dump_name", F.lit("n_lines").alias("measure")),
        tables[REJECTS_TABLE].read().select("wiki", "dump_name", reject_measure),
        *(
            tables[name].read().select("wiki", F.lit(name), F.lit("n_usable"))
            for name in LAYOUTS
        ),
    ]
    measures = ["n_lines", "n_bad_lines", "n_usable", "n_rejected"]
    # An empty partition value is read back as null.
    return (
        reduce(DataFrame.union, measure_dfs)
        .fillna({"wiki": ""})
        .groupBy("wiki", "dump_name")
        .agg(*(F.count_if(F.col("measure") == name).alias(name) for name in measures))
    )
