"""End-to-end tests for batch jobs: CLI options, output files, validation errors and restarts."""

import json
import logging
import re
from pathlib import Path

import pytest

from linkloom import cli, schemas
from linkloom.core.frames import create_local_df
from linkloom.jobs import dataset, editor_histories, suggestions
from linkloom.jobs.incremental import StoredGraph, StoredHistories
from linkloom.jobs.staging import REJECTS_TABLE, stage_dumps, get_staged_table
from linkloom.jobs.suggestions import get_suggestions_table
from linkloom.operators.links import resolve_links
from linkloom.plans import file_jobs, file_jobs_sql
from linkloom.plans.dumps_sql import SITELINKS
from linkloom.storage.compact_graph import CompactGraph
from linkloom.streaming.editors import EditorHistories
from tests import brute_force
from tests.support import (
    LARGE_INPUT_CONFIG,
    at,
    read_column,
    edge_table,
    make_revision,
    rows,
    run_sql,
    settings,
    write_lines,
    read_output_lines,
)

# A synthetic wiki, with one deliberately truncated line in its link dump.
FILES = {
    "page.sql": [
        "INSERT INTO p VALUES (1,0,'A','',0,0),(2,0,'B_b','',0,0);",
        "INSERT INTO p VALUES (3,0,'R','',0,1),(4,1,'A','',0,0);",
    ],
    "redirect.sql": ["INSERT INTO r VALUES (3,0,'A');"],
    "links.sql": [
        "INSERT INTO l VALUES (1,0,'B_b',0),(2,0,'R',0),(9,0,'A',0);",
        "INSERT INTO l VAL",
    ],
    "categories.sql": ["INSERT INTO c VALUES (4,'WikiProject_X_articles');"],
    "other.sql": ["INSERT INTO p VALUES (7,0,'Б','',0,0);"],
    "entities.json": [
        "[",
        '{"id":"Q","sitelinks":{"enwiki":{"title":"B b"},"ukwiki":{"title":"Б"}}}',
        "]",
    ],
    "history.xml": [
        f"<page><title>T</title><ns>0</ns><id>{page}</id><revision>"
        f"<timestamp>2015-0{month}-09T00:00:00Z</timestamp><text bytes='100'/>"
        "<contributor><username>Pat</username><id>5</id></contributor></revision></page>"
        for page, month in ((1, 3), (2, 1))
    ],
    "edges.txt": ["1 2", "2 1", "2 1", "9 1", "oops"],
}
GRAPH_DUMP_ARGS = "--pages @page.sql --redirects @redirect.sql --pagelinks @links.sql"
BUILD_COMMAND = (
    f"build-dataset --site enwiki {GRAPH_DUMP_ARGS} --categories @categories.sql --output @out "
    "--history @history.xml --entities @entities.json --other-site ukwiki --other-pages @other.sql"
)


@pytest.fixture
def run(spark, tmp_path, caplog):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    caplog.set_level(logging.INFO, "linkloom")
    for name, lines in FILES.items():
        write_lines(tmp_path / name, lines)

    def run_command(line):
        argv = [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
        cli.run(spark, cli.build_parser().parse_args(argv))

    return run_command


def test_graph_job_writes_edges_labels_and_rejects(spark, run, tmp_path):
    run(
        f"article-graph {GRAPH_DUMP_ARGS} --output @out --with-classification "
        "--categories @categories.sql --categories-output @labels"
    )
    assert read_output_lines(tmp_path / "out") == ["1\t2", "2\t1", "9\t1"]
    assert read_output_lines(tmp_path / "labels") == ["1\tWikiProject_X_articles"]
    rejects = spark.read.parquet(str(tmp_path / "out" / "_rejects" / "pagelinks"))
    assert rows(rejects) == [("bad_line", "INSERT INTO l VAL")]


@pytest.mark.parametrize(
    "line, error",
    [
        (f"article-graph {GRAPH_DUMP_ARGS}", SystemExit),
        (
            f"article-graph {GRAPH_DUMP_ARGS} --output @out --with-classification",
            ValueError,
        ),
        (f"article-graph {GRAPH_DUMP_ARGS} --output @edges.txt", FileExistsError),
        ("extract-revisions --source @none*.xml --output @out", FileNotFoundError),
        ("recommend --input @edges.txt --users-output @out", ValueError),
        ("stream degrees --inbox @edges.txt --state @out", ValueError),
        (BUILD_COMMAND.replace("ukwiki", "uk"), ValueError),
        (BUILD_COMMAND.replace("other.sql", "absent.sql"), FileNotFoundError),
    ],
)
def test_jobs_fail_fast_on_invalid_arguments(run, tmp_path, line, error):
    with pytest.raises(error):
        run(line)
    assert not (tmp_path / "out").exists()


def test_language_mapping_in_debug_mode(run, tmp_path, caplog):
    run("extract-sitelinks --dump @entities.json --output @flat")
    run(
        "map-languages --from ukwiki --to enwiki --from-pages @other.sql --to-pages @page.sql "
        "--sitelinks @flat --output @out --debug"
    )
    assert read_output_lines(tmp_path / "out") == ["7 2"]
    assert "Б\tB_b" in caplog.text and "written_pairs\t1" in caplog.text


@pytest.mark.parametrize(
    "options, pages, report",
    [
        ("", [[1]], "1 revisions qualify; 0 heavy"),
        ("--min-date 2015-01-01 --max-editions 1", [], "2 revisions qualify; 1 heavy"),
        ("--min-date 2015-01-01 --unique", [], "2 revisions qualify; 0 heavy"),
        ("--minor --min-bytes 1", [[3]], "1 revisions qualify"),
    ],
)
def test_history_job_options(run, tmp_path, caplog, options, pages, report):
    lines = [
        "5\tPat\t1\tT\tFalse\tNone\t50\t1500000000",
        "5\tPat\t2\tT\tFalse\tNone\t50\t1421000000",
        "5\tPat\t3\tT\tTrue\tNone\t1\t1500000000",
    ]
    write_lines(tmp_path / "revisions.tsv", lines)
    run(f"editor-histories --revisions @revisions.tsv --output @out {options}")
    assert [
        json.loads(line)["pageIds"] for line in read_output_lines(tmp_path / "out")
    ] == pages
    assert report in caplog.text


def test_clean_graph_logs_counts_and_analyze_writes_no_output(
    run, tmp_path, caplog, capsys
):
    run("clean-graph --input @edges.txt --max-rate 1")
    assert "1 vertices and 0 edges kept" in caplog.text and "1 malformed" in caplog.text
    run("clean-graph analyze --input @edges.txt --output @out")
    assert "out_rate" in capsys.readouterr().out and not (tmp_path / "out").exists()


def test_named_query_writes_result_and_output_files(spark, run, small_dir, tmp_path):
    run(f"query labeled_clean_graph --tables {small_dir} --output @out")
    vertices = spark.read.parquet(str(tmp_path / "out" / "result"))
    assert rows(spark.read.parquet(str(tmp_path / "out" / "vertices"))) == rows(
        vertices
    )
    n_edges = len(read_output_lines(tmp_path / "out" / "edges"))
    assert rows(vertices.selectExpr("sum(out_degree)")) == [(n_edges,)]


def test_docs_list_every_named_query(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["query", "--help"])
    names = re.findall(r"(?m)^    (\w+)", capsys.readouterr().out)
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert names == re.findall(r"(?m)^\| `(\w+)` \|", query_docs.partition("\n## ")[2])


def test_stream_command_resumes_from_checkpoint(spark, run, tmp_path):
    for page in (20, 10):
        batch_df = create_local_df(
            spark, [make_revision(1, page, -page)], schemas.REVISIONS
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        run("stream histories --inbox @inbox --state @state")
    stored = EditorHistories(spark, str(tmp_path / "state"))
    assert rows(stored.result().select("page_ids")) == [([20, 10],)]


def test_stored_tables_are_updated_from_files(spark, run, tmp_path, capsys):
    write_lines(
        tmp_path / "revisions.tsv", ["1\tPat\t5\tT\tFalse\tNone\t9\t1500000000"]
    )
    run("merge-histories --revisions @revisions.tsv --table @histories --min-bytes 9")
    stored = StoredHistories(spark, str(tmp_path / "histories"))
    assert rows(stored.histories().select("page_ids")) == [([5],)]
    run("refresh-graph --input @edges.txt --table @graph")
    assert "|insert|3" in capsys.readouterr().out


def test_interrupted_build_resumes_and_skips_completed_stages(
    run, tmp_path, monkeypatch
):
    def fail_after_partial_write(spark, output, **options):
        Path(output).mkdir()
        write_lines(Path(output, "part-0"), ["6\t6"])
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(dataset, "clean_edge_list", fail_after_partial_write)
        patch.setattr(editor_histories, "build_histories", fail_after_partial_write)
        with pytest.raises(InterruptedError):
            run(BUILD_COMMAND)
    monkeypatch.setattr(dataset, "build_article_graph", fail_after_partial_write)
    monkeypatch.setattr(editor_histories, "extract_revisions", fail_after_partial_write)
    run(BUILD_COMMAND)
    assert {
        name: read_output_lines(tmp_path / "out" / name) for name in dataset.DATASETS
    } == {
        "edges": ["1\t2", "2\t1", "9\t1"],
        "clean_edges": ["1\t2", "2\t1"],
        "labels": ["1\tWikiProject_X_articles"],
        "sitelinks": ['{"enwiki":"B b","ukwiki":"Б"}'],
        "language_pairs": ["2 7"],
        "revisions": [
            "5\tPat\t1\tT\tFalse\tNone\t100\t1425859200",
            "5\tPat\t2\tT\tFalse\tNone\t100\t1420761600",
        ],
        "histories": ['{"userId":5,"pageIds":[2,1]}'],
    }


def test_build_row_counts_match_individual_jobs(spark, odd_dir):
    revisions = brute_force.xml_revisions(
        read_column(odd_dir, "history_xml", "page_xml")
    )
    assert dict(rows(file_jobs.dataset_build_job(spark, odd_dir))) == {
        "edges": len(run_sql(odd_dir, file_jobs_sql.ARTICLE_GRAPH)),
        "clean_edges": len(run_sql(odd_dir, file_jobs_sql.CLEAN_ARTICLE_GRAPH)),
        "labels": len(run_sql(odd_dir, file_jobs_sql.ARTICLE_CLASSIFICATION)),
        "sitelinks": len({row[0] for row in run_sql(odd_dir, SITELINKS)}),
        "language_pairs": len(run_sql(odd_dir, file_jobs_sql.LANGUAGE_MAPPING)),
        "revisions": len(revisions),
        "histories": len(brute_force.histories(revisions, at("2015-01-01"), 100)),
    }


def test_histories_from_xml(spark, odd_dir):
    revisions = brute_force.xml_revisions(
        read_column(odd_dir, "history_xml", "page_xml")
    )
    histories = brute_force.histories(revisions, at("2015-01-01"), 100)
    expected = [
        (user, *entry)
        for user in sorted(histories)
        for entry in enumerate(histories[user], 1)
    ]
    assert rows(file_jobs.xml_to_histories_job(spark, odd_dir)) == expected


def test_histories_rerun_fails_when_glob_matches_new_dump(run, tmp_path):
    run("xml-to-histories --source @history*.xml --output @out")
    write_lines(tmp_path / "history2.xml", FILES["history.xml"])
    with pytest.raises(FileExistsError, match="other inputs"):
        run("xml-to-histories --source @history*.xml --output @out")


@pytest.mark.parametrize(
    "line, n_rejects",
    [
        ("count-graph --input @edges.txt", 1),
        ("count-graph --input @page.sql", 2),
        ("editor-statistics --revisions @edges.txt", 5),
        ("refresh-graph --input @edges.txt --table @graph", 1),
    ],
)
def test_jobs_without_output_path_count_and_write_rejects(
    spark, run, tmp_path, caplog, line, n_rejects
):
    run(f"{line} --rejects @rejects")
    assert f"{n_rejects} malformed" in caplog.text
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == n_rejects


def test_compact_graph_assigns_ids_to_isolated_vertices(spark, run, tmp_path):
    write_lines(
        tmp_path / "e.txt", [f"{2**40} -1", f"-1 {2**40}", f"-1 {2**40}", "7 5", "5 8"]
    )
    run("compact-graph --input @e.txt --output @out")
    graph = CompactGraph.load(spark, str(tmp_path / "out"))
    assert rows(graph.vertices) == [(0, -1, 0), (1, 5, 2), (2, 2**40, 2)]
    assert rows(graph.edges) == [(0, 0, 2), (1, 0, 2), (2, 2, 0)]


def test_suggestions_are_overwritten_and_only_changed_stages_rerun(
    spark, run, tmp_path
):
    for edited_page_id, expected in (
        (1, [(5, 1, 2, "B_b", "graph")]),
        (77, [(5, 1, 1, "A", "popular"), (5, 2, 2, "B_b", "popular")]),
    ):
        write_lines(
            tmp_path / "h.xml",
            [FILES["history.xml"][0].replace(">1<", f">{edited_page_id}<")],
        )
        run(f"suggest-articles {GRAPH_DUMP_ARGS} --history @h.xml --output @out")
        assert (
            rows(get_suggestions_table(spark, str(tmp_path / "out")).read()) == expected
        )
    versions = {
        name: len(list(tmp_path.glob(f"out/{name}/*"))) for name in ("model", "editors")
    }
    assert versions == {"model": 1, "editors": 2}


def test_suggestion_scores_are_not_materialized_for_title_join(
    spark, run, tmp_path, monkeypatch, stored_tables
):
    original_skew_join = suggestions.skew_join

    def join_with_large_input_config(*args):
        with settings(spark, LARGE_INPUT_CONFIG):
            return original_skew_join(*args)

    monkeypatch.setattr(suggestions, "skew_join", join_with_large_input_config)
    write_lines(tmp_path / "h.xml", FILES["history.xml"][:1])
    run(f"suggest-articles {GRAPH_DUMP_ARGS} --history @h.xml --output @out")
    assert stored_tables[-1].columns == ["user_id", "pos", "page_id", "source"]
    stored = get_suggestions_table(spark, str(tmp_path / "out")).read()
    assert rows(stored) == [(5, 1, 2, "B_b", "graph")]


def test_graph_refresh_retargets_links_when_page_becomes_redirect(spark, tmp_path):
    links = create_local_df(
        spark, [(1, 0, "B", 0), (1, 0, "C", 0), (3, 0, "B", 0)], schemas.PAGE_LINKS
    )
    redirects = create_local_df(spark, [(2, 0, "C")], schemas.REDIRECTS)
    old_pages, new_pages = (
        create_local_df(
            spark, [(2, 0, "B", is_redirect), (3, 0, "C", False)], schemas.PAGES
        )
        for is_redirect in (False, True)
    )
    graph = StoredGraph(spark, str(tmp_path))
    graph.load(resolve_links(links, old_pages, redirects))
    assert rows(graph.refresh(resolve_links(links, new_pages, redirects))) == [
        (1, 2, 1, 0, "delete"),
        (1, 3, 1, 2, "update"),
        (3, 2, 1, 0, "delete"),
        (3, 3, 0, 1, "insert"),
    ]


def test_restaging_overwrites_tables(spark, tmp_path):
    for wiki in ("enwiki", "nlwiki"):
        lines = [(wiki, "redirect", "INSERT INTO r VALUES (3,0,'A'),(4);")]
        stage_dumps(
            create_local_df(spark, lines, "wiki string, dump_name string, line string"),
            str(tmp_path),
        )
    assert rows(get_staged_table(spark, str(tmp_path), "redirect").read()) == [
        (3, 0, "A", "nlwiki")
    ]
    rejects = get_staged_table(spark, str(tmp_path), REJECTS_TABLE).read()
    assert rows(rejects) == [("redirect", "short_tuple", "4", "nlwiki")]


def test_history_merge_is_idempotent(spark, tmp_path):
    stored = StoredHistories(spark, str(tmp_path), max_pages=3)
    first_batch = [
        make_revision(1, 10),
        make_revision(1, 20),
        make_revision(2, 1),
        make_revision(2, 2),
        make_revision(2, 3),
    ]
    stored.merge(create_local_df(spark, first_batch, schemas.REVISIONS))
    second_batch = [
        make_revision(1, 10),
        make_revision(1, 20, 5),
        make_revision(1, 30, 9),
        make_revision(2, 4, 9),
    ]
    for _ in range(2):
        stored.merge(create_local_df(spark, second_batch, schemas.REVISIONS))
        changes = stored.changes_since(0).select("pos", "page_id", "status")
        assert rows(changes) == [
            (1, 10, "unchanged"),
            (2, 20, "updated"),
            (3, 30, "inserted"),
        ]


def test_graph_refresh_inserts_updates_and_deletes(spark, tmp_path):
    graph = StoredGraph(spark, str(tmp_path))
    graph.load(edge_table(spark, [(1, 1), (1, 2), (1, 3)]))
    changes = graph.refresh(edge_table(spark, [(1, 1), (1, 2), (1, 2), (1, 4)]))
    assert rows(changes) == [
        (1, 2, 1, 2, "update"),
        (1, 3, 1, 0, "delete"),
        (1, 4, 0, 1, "insert"),
    ]
    graph.apply(changes)
    assert rows(graph.table.read()) == [(1, 1, 1), (1, 2, 2), (1, 4, 1)]
