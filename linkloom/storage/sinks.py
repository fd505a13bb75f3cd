"""Writers for the jobs' output formats. Each text writer returns the number of lines written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkloom.functions.text import to_single_line
from linkloom.functions.times import period_number
from linkloom.sources.revision_tsv import FALSE_TEXT, NULL_TEXT, TRUE_TEXT


def write_lines(df: DataFrame, line: Column, path: str) -> int:
    """Write one UTF-8 line per row to a new folder."""
    observation = Observation()
    df.select(line.alias("line")).observe(
        observation, F.count("*").alias("n")
    ).write.text(path)
    return observation.get["n"]


def write_pairs(pairs: DataFrame, path: str, sep: str = "\t") -> int:
    """Write a two-column DataFrame, such as edges or labels, as ``first<sep>second`` lines."""
    if len(pairs.columns) != 2:
        raise ValueError(f"expected two columns, got {pairs.columns}")
    fields = [
        to_single_line(F.col(name)) if dtype == "string" else name
        for name, dtype in pairs.dtypes
    ]
    return write_lines(pairs, F.concat_ws(sep, *fields), path)


def write_revision_tsv(revisions: DataFrame, path: str) -> int:
    """Write revisions as eight tab-separated fields.

    The format has no quoting, so tabs and line breaks in text are replaced with spaces. This
    prevents a comment from shifting columns or splitting a line.
    """
    fields = [
        F.col("user_id"),
        to_single_line(F.col("user_name")),
        F.col("page_id"),
        to_single_line(F.col("page_title")),
        F.when(F.col("minor"), TRUE_TEXT).when(~F.col("minor"), FALSE_TEXT),
        to_single_line(F.col("comment")),
        F.col("bytes"),
        period_number("ts", seconds=1),
    ]
    string_fields = [
        F.coalesce(field.cast("string"), F.lit(NULL_TEXT)) for field in fields
    ]
    return write_lines(revisions, F.concat_ws("\t", *string_fields), path)


def write_json_lines(df: DataFrame, path: str) -> int:
    """Write each row as one JSON object."""
    return write_lines(df, F.to_json(F.struct("*")), path)


def write_histories(histories: DataFrame, path: str) -> int:
    """Write one JSON object per editor, such as ``{"userId":7,"pageIds":[30,10]}``."""
    return write_json_lines(
        histories.selectExpr("user_id AS userId", "page_ids AS pageIds"), path
    )


def write_sitelinks(sitelinks: DataFrame, path: str) -> int:
    """Write one flat JSON object per entity, mapping site to title."""
    return write_lines(sitelinks, F.to_json("sitelinks"), path)


def write_vectors(vectors: DataFrame, path: str) -> int:
    """Write an (id, vector) DataFrame as space-separated lines: the id, then the components."""
    id_col, vector_col = vectors.columns
    return write_lines(
        vectors, F.concat_ws(" ", id_col, F.col(vector_col).cast("array<string>")), path
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new folder and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
