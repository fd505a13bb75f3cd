"""Shared helpers for text readers: reading lines and separating valid rows from rejected ones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.frames import with_columns_evaluated_once
from linkloom.core.partitions import estimate_input_bytes, is_large, spread
from linkloom.core.scratch import materialize_with_count, materialize_with_metrics

log = logging.getLogger(__name__)

# Raw text input: a file path or glob, or a DataFrame of text such as ``(line_id, line)``.
Source = str | DataFrame

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Approximate cost of decompressing and parsing one gzip byte, relative to joining one byte.
_GZIP_COST = 64


@dataclass(frozen=True)
class ParseResult:
    """A reader's output. Rejected rows in ``records`` have a ``reason`` and their ``raw`` text."""

    records: DataFrame
    n_rejected: int | None = None

    @classmethod
    def classify(
        cls,
        source: DataFrame,
        columns: Sequence[Column | str],
        reason: Column,
        raw: Column,
    ) -> ParseResult:
        """Select ``columns`` and mark rows with a non-null ``reason`` as rejected."""
        validated = with_columns_evaluated_once(source, reason=reason)
        raw_text = F.when(F.col("reason").isNotNull(), raw).alias("raw")
        return cls(validated.select(*columns, "reason", raw_text))

    @property
    def rows(self) -> DataFrame:
        """The valid, typed rows."""
        return self.records.filter("reason IS NULL").drop("reason", "raw")

    @property
    def rejects(self) -> DataFrame:
        """The rejected input as ``(reason, raw)``."""
        return self.records.filter("reason IS NOT NULL").select("reason", "raw")

    def narrowed(self, condition: Column, columns: Sequence[str] = ()) -> ParseResult:
        """Filter the valid rows and optionally select ``columns``, keeping all rejects."""
        filtered = self.records.filter(F.col("reason").isNotNull() | condition)
        return ParseResult(
            filtered.select(*(columns or self.rows.columns), "reason", "raw"),
            self.n_rejected,
        )

    def staged(self) -> ParseResult:
        """Materialize to Parquet so that the input is parsed only once, and count the rejects."""
        records, metrics = materialize_with_metrics(self.records, n=F.count("reason"))
        return ParseResult(records, metrics["n"])

    def summarized(
        self, summarize: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, ParseResult]:
        """Materialize a single-pass summary of the valid rows, counting rejects in that pass."""
        observation = Observation()
        observed = ParseResult(
            self.records.observe(observation, F.count("reason").alias("n"))
        )
        result, n_rows = materialize_with_count(summarize(observed.rows))
        # Spark may prune a subplan that produced no rows, along with its observed metrics.
        has_metrics = n_rows and any(result.first())
        return result, ParseResult(
            self.records, observation.get["n"] if has_metrics else self.rejects.count()
        )

    def quarantine(self, path: str) -> None:
        """Write the rejects to a new Parquet folder, unless their count is known to be zero."""
        if self.n_rejected != 0:
            self.rejects.write.parquet(path)
            log.info("rejected input is in %s", path)


def read_records(
    spark: SparkSession,
    path: str,
    separator: str,
    transform_split: Callable[[DataFrame], DataFrame] = lambda records: records,
    keys: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Read ``separator``-delimited records as ``(line_id, line)`` from the files matching ``path``.

    ``line_id`` sorts in file order. Plain and bzip2 files are read in parallel splits, but a gzip
    file is read by a single task. If it is at least twice the input size per core, its rows are
    repartitioned by ``keys``, since parsing is far slower than decompression. No other text is
    shuffled. ``transform_split`` runs before any shuffle, while the records are still in order.
    """
    # Expand globs up front: Spark logs a stack trace for a glob before it reads the matches.
    paths = [files.escape_glob(match) for match in files.expand_glob(spark, path)] or [
        path
    ]
    text = spark.read.option("lineSep", separator).text(paths)
    has_gzip = any(name.endswith(".gz") for name in text.inputFiles())
    if not (has_gzip and is_large(text, _GZIP_COST)):
        return transform_split(_with_line_ids(text))
    bytes_per_core = estimate_input_bytes(text) // spark.sparkContext.defaultParallelism
    # Spark pushes this filter down to the file listing, so each file is still read only once.
    is_large_gzip = f"endswith(_metadata.file_name, '.gz') AND _metadata.file_size >= {2 * bytes_per_core}"
    regular, large_gzip = (
        transform_split(_with_line_ids(text.filter(predicate)))
        for predicate in (f"NOT ({is_large_gzip})", is_large_gzip)
    )
    return regular.union(spread(large_gzip, *keys))


def _with_line_ids(text: DataFrame) -> DataFrame:
    position = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return text.select(position.alias("line_id"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read text files as ``(line_id, line)``. Lines end in LF or CRLF; a lone CR is kept as text.

    A DataFrame source is returned unchanged.
    """
    if isinstance(source, DataFrame):
        return source
    without_cr = F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    return with_columns_evaluated_once(
        read_records(spark, source, "\n"), line=without_cr
    )


def with_json_object(
    lines: DataFrame, fields: str, trailing_comma: bool = False
) -> DataFrame:
    """Add ``object``: ``fields`` parsed from ``line``, or null unless it is one JSON object."""
    return _with_single_json_value(
        lines, f"struct<{fields}, end_of_line: variant>", trailing_comma
    )


def with_json_members(lines: DataFrame) -> DataFrame:
    """Like :func:`with_json_object`, but parse all members into a map of variant values."""
    return _with_single_json_value(lines, "map<string, variant>", trailing_comma=False)


def _with_single_json_value(
    lines: DataFrame, value_type: str, trailing_comma: bool
) -> DataFrame:
    # Spark's parser ignores anything after the first value. To detect trailing text, wrap the line
    # in an array followed by a sentinel, and accept it only if the parser reaches the sentinel.
    has_comma = (
        r"endswith(line, ',') OR line RLIKE r',\s*\z'" if trailing_comma else "false"
    )
    separator = F.expr(f"if({has_comma}, '', ',')")
    wrapped = F.concat(
        F.lit('{"values":['), "line", separator, F.lit('{"end_of_line":true}]}')
    )
    schema = f"values array<{value_type}>, corrupt string"
    parsed = with_columns_evaluated_once(
        lines, json=F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    is_valid = F.expr(
        "json.corrupt IS NULL AND size(json.values) = 2"
        " AND get(json.values, 1).end_of_line IS NOT NULL"
    )
    return parsed.withColumn("object", F.when(is_valid, F.get("json.values", 0))).drop(
        "json"
    )
