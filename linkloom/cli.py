"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkloom.core import files
from linkloom.core.scratch import cleanup_scratch
from linkloom.core.session import get_or_create_session
from linkloom.jobs import (
    article_vectors,
    editor_histories,
    graph_tools,
    incremental,
    language_mapping,
)
from linkloom.jobs.article_graph import build_article_graph
from linkloom.jobs.backlog import rank_backlogs
from linkloom.jobs.dataset import build_dataset
from linkloom.jobs.recommender import evaluate_recommender
from linkloom.jobs.suggestions import suggest_articles
from linkloom.plans import (
    dumps,
    editors,
    file_jobs,
    graph,
    histories,
    languages,
    links,
    models,
    projects,
    streams,
)
from linkloom.plans.catalog import OUTPUT_DIR_SETTING
from linkloom.streaming.runner import STREAMS, run_stream

_MAX_REPORT_ROWS = 1000
_QUERY_MODULES = [
    file_jobs,
    dumps,
    links,
    projects,
    languages,
    editors,
    graph,
    histories,
    models,
    streams,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in its own Spark session and clean up its scratch tables."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    spark = get_or_create_session(f"linkloom {args.command}", args.master)
    try:
        run(spark, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"linkloom {args.command}: {error}\n")
    finally:
        cleanup_scratch(spark)
        spark.stop()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by ``args`` and print the result if it is a report."""
    options = {
        name: value
        for name, value in vars(args).items()
        if name not in ("command", "master", "job", "is_report")
    }
    result = args.job(spark, **options)
    if args.is_report:
        result.orderBy(result.columns[0]).show(_MAX_REPORT_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Omitted options use the job's own defaults."""
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Turn wiki dumps into data sets."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, is_report: bool = False
    ) -> argparse.ArgumentParser:
        subparser = _add_subcommand(subparsers, name, job)
        subparser.set_defaults(job=job, is_report=is_report)
        return subparser

    _add_dump_commands(add_command)
    _add_editor_commands(add_command)
    _add_graph_commands(add_command)
    _add_model_commands(add_command)
    _add_update_commands(add_command)
    _add_query_command(add_command)
    return parser


def _add_dump_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    graph_cmd = add_command("article-graph", build_article_graph)
    _add_graph_dump_options(graph_cmd)
    _add_output_option(graph_cmd)
    graph_cmd.add_argument(
        "--with-classification", action="store_true", help="also write labels"
    )
    graph_cmd.add_argument("--categories", help="categorylinks SQL dump")
    graph_cmd.add_argument("--categories-output", help="new folder for the labels")
    _add_fold_option(graph_cmd)

    sitelinks_cmd = add_command("extract-sitelinks", language_mapping.extract_sitelinks)
    sitelinks_cmd.add_argument(
        "--dump", required=True, help="plain or bzip2 JSON entity dump"
    )
    _add_output_option(sitelinks_cmd)

    map_cmd = add_command("map-languages", language_mapping.map_editions)
    map_cmd.add_argument(
        "--from", dest="from_site", required=True, help="site, such as enwiki"
    )
    map_cmd.add_argument("--to", dest="to_site", required=True, help="site to map to")
    map_cmd.add_argument(
        "--from-pages", required=True, help="page SQL dump of the first site"
    )
    map_cmd.add_argument(
        "--to-pages", required=True, help="page SQL dump of the second site"
    )
    map_cmd.add_argument(
        "--sitelinks", "--wikidata", required=True, help="output of extract-sitelinks"
    )
    map_cmd.add_argument(
        "--from-entities", action="store_true", help="--sitelinks is a raw dump"
    )
    _add_output_option(map_cmd)
    map_cmd.add_argument("--debug", action="store_true", help="log previews and counts")
    map_cmd.add_argument(
        "--keep-digits",
        dest="drop_digits",
        action="store_false",
        help="map numbered titles too",
    )
    _add_fold_option(map_cmd)

    dataset_cmd = add_command("build-dataset", build_dataset, is_report=True)
    dataset_cmd.add_argument(
        "--site", required=True, help="the wiki's site name, such as enwiki"
    )
    _add_graph_dump_options(dataset_cmd)
    dataset_cmd.add_argument(
        "--categories", required=True, help="categorylinks SQL dump"
    )
    dataset_cmd.add_argument(
        "--history", required=True, help="XML history dumps; may be a glob"
    )
    dataset_cmd.add_argument("--entities", required=True, help="JSON entity dump")
    dataset_cmd.add_argument(
        "--other-site", required=True, help="site to map article ids to"
    )
    dataset_cmd.add_argument(
        "--other-pages", required=True, help="page SQL dump of that site"
    )
    dataset_cmd.add_argument(
        "--output", required=True, help="folder to build in, or to resume"
    )
    _add_max_rate_option(dataset_cmd)
    _add_revision_limit_options(dataset_cmd)


def _add_editor_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    extract_cmd = add_command("extract-revisions", editor_histories.extract_revisions)
    extract_cmd.add_argument(
        "--source", required=True, help="XML history dumps; may be a glob"
    )
    _add_output_option(extract_cmd)

    histories_cmd = add_command("editor-histories", editor_histories.build_histories)
    _add_revision_file_options(histories_cmd)
    _add_output_option(histories_cmd)
    histories_cmd.add_argument(
        "--unique", action="store_true", help="drop editors with many repeats"
    )
    histories_cmd.add_argument(
        "--max-editions", type=int, help="most articles of a human editor"
    )

    stats_cmd = add_command(
        "editor-statistics", editor_histories.editor_statistics, is_report=True
    )
    _add_revision_file_options(stats_cmd)
    _add_rejects_option(stats_cmd)

    xml_cmd = add_command("xml-to-histories", editor_histories.histories_from_xml)
    xml_cmd.add_argument(
        "--source", required=True, help="XML history dumps; may be a glob"
    )
    xml_cmd.add_argument(
        "--output", required=True, help="folder to build in, or to resume"
    )
    _add_revision_limit_options(xml_cmd)

    recommend_cmd = add_command("recommend", evaluate_recommender)
    recommend_cmd.add_argument(
        "--input", dest="histories", required=True, help="history JSON lines"
    )
    recommend_cmd.add_argument("--dim", type=int, help="dimensions of the vectors")
    recommend_cmd.add_argument(
        "--iter", dest="iterations", type=int, help="training iterations"
    )
    recommend_cmd.add_argument(
        "--seed", type=int, help="seed of the split and the model"
    )
    recommend_cmd.add_argument(
        "--users-output", help="new folder for the editor vectors"
    )
    recommend_cmd.add_argument(
        "--pages-output", help="new folder for the article vectors"
    )
    _add_rejects_option(recommend_cmd)

    suggest_cmd = add_command("suggest-articles", suggest_articles)
    _add_graph_dump_options(suggest_cmd)
    suggest_cmd.add_argument(
        "--history", required=True, help="XML history dumps; may be a glob"
    )
    suggest_cmd.add_argument(
        "--output", required=True, help="folder to build in, or to update"
    )


def _add_graph_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    count_cmd = add_command("count-graph", graph_tools.count_graph, is_report=True)
    _add_edge_list_option(count_cmd)
    _add_rejects_option(count_cmd)

    clean_cmd = add_command("clean-graph", _clean_or_analyze)
    clean_cmd.add_argument(
        "mode", nargs="?", choices=["clean", "analyze"], default="clean"
    )
    _add_edge_list_option(clean_cmd)
    _add_output_option(clean_cmd, required=False)
    _add_max_rate_option(clean_cmd)

    compact_cmd = add_command("compact-graph", graph_tools.compact_graph)
    _add_edge_list_option(compact_cmd)
    _add_output_option(compact_cmd)
    _add_max_rate_option(compact_cmd)

    sample_cmd = add_command("sample-graph", graph_tools.sample_graph)
    _add_edge_list_option(sample_cmd)
    _add_output_option(sample_cmd, required=False)
    sample_cmd.add_argument("--n-samples", type=int, help="draws per vertex")
    sample_cmd.add_argument(
        "--hops", type=int, help="how many links away a draw may lie"
    )
    sample_cmd.add_argument("--seed", type=int, help="seed of the draws")

    communities_cmd = add_command("find-communities", graph_tools.group_articles)
    _add_edge_list_option(communities_cmd)
    _add_output_option(communities_cmd)
    _add_max_rate_option(communities_cmd)
    communities_cmd.add_argument(
        "--min-gain", type=float, help="modularity that is worth another pass"
    )
    communities_cmd.add_argument("--seed", type=int, help="seed of the order of moves")


def _add_model_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    backlogs_cmd = add_command("rank-backlogs", rank_backlogs)
    backlogs_cmd.add_argument("--histories", required=True, help="history JSON lines")
    backlogs_cmd.add_argument("--edges", required=True, help="edge list files")
    _add_output_option(backlogs_cmd)
    backlogs_cmd.add_argument("--k", type=int, help="length of each list")

    embed_texts_cmd = add_command("embed-texts", article_vectors.learn_text_vectors)
    embed_texts_cmd.add_argument(
        "--input", dest="documents", required=True, help="Parquet table of texts"
    )
    _add_output_option(embed_texts_cmd)
    embed_texts_cmd.add_argument("--dim", type=int, help="dimensions of the vectors")
    embed_texts_cmd.add_argument(
        "--min-texts", type=int, help="fewest texts of a word that is predicted"
    )

    embed_graph_cmd = add_command("embed-graph", article_vectors.learn_graph_model)
    embed_graph_cmd.add_argument("--dim", type=int, help="dimensions of the vectors")
    place_cmd = add_command("place-articles", article_vectors.extend_graph_model)
    place_cmd.add_argument(
        "--labels", help="labels from article-graph, to judge the placement"
    )
    for subparser in embed_graph_cmd, place_cmd:
        _add_edge_list_option(subparser)
        subparser.add_argument(
            "--model", required=True, help="folder of the saved vectors"
        )
        _add_rejects_option(subparser)


def _add_update_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    merge_cmd = add_command("merge-histories", incremental.merge_revision_file)
    _add_revision_file_options(merge_cmd)
    _add_rejects_option(merge_cmd)
    merge_cmd.add_argument(
        "--table", required=True, help="folder of the stored histories"
    )

    refresh_cmd = add_command(
        "refresh-graph", incremental.refresh_from_edge_list, is_report=True
    )
    _add_edge_list_option(refresh_cmd)
    _add_rejects_option(refresh_cmd)
    refresh_cmd.add_argument(
        "--table", required=True, help="folder of the stored graph"
    )

    stream_cmd = add_command("stream", run_stream)
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_cmd.add_argument(
        "--state", required=True, help="folder of the tables and the checkpoint"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="most files in one batch"
    )
    stream_cmd.add_argument(
        "--every", help='keep running, with a batch every "10 minutes", say'
    )
    stream_cmd.add_argument(
        "--pages", help="Parquet page table, for projects and degrees"
    )
    stream_cmd.add_argument("--categories", help="Parquet category table, for projects")
    stream_cmd.add_argument("--redirects", help="Parquet redirect table, for degrees")


def _add_query_command(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    subparsers = add_command("query", _run_query).add_subparsers(
        metavar="NAME", required=True
    )
    for module in _QUERY_MODULES:
        for name, query in vars(module).items():
            if (
                inspect.isfunction(query)
                and inspect.getmodule(query) is module
                and name[0] != "_"
            ):
                subparser = _add_subcommand(subparsers, name, query)
                subparser.set_defaults(query=query)
                subparser.add_argument(
                    "--tables", required=True, help="folder of Parquet tables"
                )
                _add_output_option(subparser, required=False)


def _run_query(
    spark: SparkSession, *, query: Callable, tables: str, output: str | None = None
) -> None:
    """Run a named query on a directory of tables and preview the result.

    If an output is given, write the result there as Parquet, alongside the query's other files.
    """
    files.require_inputs(spark, tables=tables)
    if output is None:
        query(spark, tables).show(truncate=60)
        return
    files.require_new_outputs(spark, output=output)
    spark.conf.set(OUTPUT_DIR_SETTING, output)
    try:
        query(spark, tables).write.parquet(files.join_path(output, "result"))
    finally:
        spark.conf.unset(OUTPUT_DIR_SETTING)


def _clean_or_analyze(spark: SparkSession, *, mode: str, edges: str, **options) -> None:
    """Remove orphan, dead-end and list-like pages, or report the highest out/in-degree ratios."""
    if mode == "analyze":
        graph_tools.analyze_graph(spark, edges=edges).show(_MAX_REPORT_ROWS)
    else:
        graph_tools.clean_edge_list(spark, edges=edges, **options)


def _add_subcommand(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    """Add a subcommand that uses the docstring of ``func`` as its help text."""
    description = (inspect.getdoc(func) or "").replace("``", "")
    summary = description.partition("\n")[0].replace("%", "%%")
    return subparsers.add_parser(
        name, help=summary, description=description, argument_default=argparse.SUPPRESS
    )


def _add_output_option(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--output", required=required, help="new folder for the result")


def _add_rejects_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rejects", help="new folder for the malformed lines")


def _add_fold_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--fold", action="store_true", help="ignore ' ( ) , when matching titles"
    )


def _add_max_rate_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-rate", type=int, help="most outgoing links per incoming link"
    )


def _add_edge_list_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", dest="edges", required=True, help="edge list files")


def _add_graph_dump_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--pages", required=True, help="page SQL dump")
    parser.add_argument("--redirects", required=True, help="redirect SQL dump")
    parser.add_argument("--pagelinks", required=True, help="pagelinks SQL dump")


def _add_revision_limit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--min-date", help="take edits after this ISO date or time, in UTC"
    )
    parser.add_argument(
        "--min-bytes", type=int, help="smallest page size after an edit"
    )


def _add_revision_file_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--revisions", required=True, help="tab-separated revision files"
    )
    _add_revision_limit_options(parser)
    parser.add_argument("--minor", action="store_true", help="take only minor edits")
