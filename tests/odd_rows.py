"""Edge-case rows for every table. All rows, including the malformed lines, are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, make_revision

LARGE_ID_BASE = 2**62
_TOUCHED = at("2018-01-01")


def _page(id_offset, title, ns=0, is_redirect=False):
    return LARGE_ID_BASE + id_offset, ns, title, is_redirect, _TOUCHED


def _entity(entity_id, revision_id, **titles):
    sitelinks = {site: {"site": site, "title": title} for site, title in titles.items()}
    return (
        json.dumps({"id": entity_id, "sitelinks": sitelinks, "lastrevid": revision_id})
        + ","
    )


def _history(user_id, page_ids):
    return json.dumps({"userId": user_id, "pageIds": list(page_ids)})


def _page_xml(page_id, revision_xml, header="<title>Odd</title><ns>0</ns>"):
    return f"<page>{header}<id>{page_id}</id><revision>{revision_xml}</revision></page>"


def _with_ids(records):
    return [
        (
            LARGE_ID_BASE + id_offset,
            *(record if isinstance(record, tuple) else [record]),
        )
        for id_offset, record in enumerate(records)
    ]


_CONTRIBUTOR_XML = "<contributor><username> Pat </username><id>0</id></contributor>"

EDGE_CASE_ROWS = {
    "wiki_pages": [
        _page(1, ""),
        _page(2, "", ns=1),
        _page(3, "(,)"),
        _page(4, "Odd one"),
        _page(5, "Odd_one"),
        _page(6, "Odd_(one)", is_redirect=True),
        _page(7, "Odd_one", ns=1, is_redirect=True),
        _page(8, "Loop_a", is_redirect=True),
        _page(9, "Loop_b", is_redirect=True),
        _page(10, "Into_loop", is_redirect=True),
        _page(11, "To_nothing", is_redirect=True),
    ],
    "sister_pages": [
        _page(1, "Чуден"),
        _page(2, "Друг"),
        _page(3, "Стар", is_redirect=True),
    ],
    "page_redirects": [
        (LARGE_ID_BASE + 5, 0, "Loop_a"),
        (LARGE_ID_BASE + 6, 0, "Odd_one"),
        (LARGE_ID_BASE + 8, 0, "Loop_b"),
        (LARGE_ID_BASE + 9, 0, "Loop_a"),
        (LARGE_ID_BASE + 10, 0, "Loop_a"),
        (LARGE_ID_BASE + 11, 0, ""),
    ],
    "page_links": [
        (source, 0, title, 0)
        for source in (-1, LARGE_ID_BASE + 4, LARGE_ID_BASE + 5)
        for title in (
            "",
            "(,)",
            "Odd one",
            "Odd_one",
            "Odd_(one)",
            "Into_loop",
            "ｚ",
            "𝐳",
        )
    ],
    "category_links": [
        (LARGE_ID_BASE + 2, "WikiProject_Empty_articles"),
        *[(LARGE_ID_BASE + 7, "WikiProjectarticles")] * 2,
        (LARGE_ID_BASE + 7, "WikiProject_ｚ_articles"),
        (LARGE_ID_BASE + 7, "WikiProject_𝐳_articles"),
        (LARGE_ID_BASE + 7, "WikiProject_Padded_articles "),
    ],
    "revisions": [
        *(
            make_revision(LARGE_ID_BASE, page, seconds=page // 2)
            for page in range(1000)
        ),
        *(
            make_revision(LARGE_ID_BASE + 1, page, seconds=-page * 9000)
            for page in range(1001)
        ),
        *(
            make_revision(LARGE_ID_BASE + 2, page, ts=at("2017-12-31", page * 100))
            for page in range(1003)
        ),
        make_revision(-5, LARGE_ID_BASE, ts=at("2015-02-01")),
        make_revision(-5, LARGE_ID_BASE + 5, ts=at("2015-02-01", 0.5), bytes=50),
        make_revision(-5, 2, bytes=49),
        make_revision(-5, 2, user_name="aBOTt"),
        make_revision(-5, 3, user_name="Вот"),
        make_revision(-5, 4, user_name=None),
        make_revision(-5, 5, ts=None),
        make_revision(-5, 6, bytes=None),
        make_revision(-5, 7, ts=at("1969-12-31T23:59:59.5")),
        *(
            make_revision(-6, 1, seconds)
            for seconds in (0, 3600, 3600, 7201, 14401, 10801)
        ),
        *[make_revision(None, 1, comment="tab\there\r\n")] * 2,
    ],
    "sql_dump_lines": _with_ids(
        [
            (
                "enwiki",
                "page",
                r"INSERT INTO p VALUES (-1,0,'a\\n\n\'),(\Z\q','',0,2),('-2',1,'NULL',1,1,-1);",
            ),
            (
                "enwiki",
                "page",
                "INSERT INTO p VALUES (9223372036854775808,0,'x','',0,0),( 3,0,'y','',0,0);",
            ),
            (
                "enwiki",
                "page",
                "INSERT INTO p VALUES (4,2147483648,'',0,0,0),(5,0,NULL,0,0,0),(-6,0,'',0,0,0);",
            ),
            ("enwiki", "page", "INSERT INTO p VALUES (-7,0,'x VALUES \ry','',0,0);"),
            (
                "enwiki",
                "pagelinks",
                "INSERT INTO l VALUES (1,0,'x VALUES \ry',0),(1,0,'',0),(1,0);",
            ),
            ("enwiki", "pagelinks", "INSERT INTO l VALUES (1,0,'a',0),;"),
            ("enwiki", "pagelinks", "INSERT INTO l VALUES (1,,'a',0);"),
            ("enwiki", "pagelinks", "INSERT INTO l VALUES (1,0,'a',0); "),
            ("enwiki", "pagelinks", "INSERT INTO l VALUES (1,0,'a''b',0);"),
            ("enwiki", "pagelinks", "INSERT INTO l VALUES "),
            (
                "enwiki",
                "pagelinks",
                r"INSERT l VALUES ('\-\1',0,'a',0),('\0',0,'a',0),('\\1',0,0,0);",
            ),
            ("enwiki", "pagelinks", "INSERT"),
            ("frwiki", "langlinks", "INSERT INTO l VALUES (1,'en'),(2,'de');"),
            ("frwiki", "redirect", "-- nothing"),
        ]
    ),
    "history_xml": _with_ids(
        [
            _page_xml(
                LARGE_ID_BASE,
                f"{_CONTRIBUTOR_XML}<comment> a &amp;\t&#13;\nb </comment><text bytes='x'/>",
            ),
            _page_xml(
                1,
                f"<timestamp>now</timestamp>{_CONTRIBUTOR_XML}<minor></minor><comment> </comment>",
            ),
            _page_xml(
                2,
                f"<timestamp>2016-02-30T00:00:00Z</timestamp>{_CONTRIBUTOR_XML}<comment/>",
            ),
            _page_xml(
                3, f"<timestamp>2016-02-03T04:05:06</timestamp>{_CONTRIBUTOR_XML}"
            ),
            _page_xml(
                4,
                _CONTRIBUTOR_XML,
                header="<title>A</title><ns>0</ns><redirect title='None'/>",
            ),
            _page_xml(5, f"{_CONTRIBUTOR_XML}<comment><![CDATA[a<b]]></comment>"),
            _page_xml(6, f"{_CONTRIBUTOR_XML}<comment>a & b</comment>"),
            _page_xml(
                6, f'{_CONTRIBUTOR_XML}<comment deleted="deleted">withheld</comment>'
            ),
            _page_xml(7, _CONTRIBUTOR_XML) + "junk",
            _page_xml(8, _CONTRIBUTOR_XML)[:-1],
            _page_xml(9, "<contributor/>"),
            _page_xml("ten", _CONTRIBUTOR_XML),
        ]
    ),
    "entity_lines": _with_ids(
        [
            " "
            + _entity("Odd1", 2, nlwiki="Odd one", bgwiki="Чуден", dewiki="x²")
            + " \t",
            _entity("Odd1", 1, nlwiki="Odd one", bgwiki="Друг", dewiki="x𝟗", frwiki=""),
            _entity("Odd2", "7", nlwiki="Odd one", bgwiki="Стар", nlwikiquote="Odd"),
            _entity("Odd2", None, nlwiki=5, bgwiki="Чуден", dewiki=None),
            _entity("Odd3", 5),
            _entity("Odd3", 4, nlwiki="Gone", bgwiki="٣"),
            _entity(4, 1, nlwiki="Number", bgwiki="Друг"),
            _entity("Odd5", 1, nlwiki="Two commas") + ",",
            _entity("Odd6", 1, nlwiki="First") + _entity("Odd7", 1, nlwiki="Second"),
            _entity("Odd8", 1, nlwiki="Followed")[:-1] + "]",
            '{"id":"Odd9","sitelinks":{"nlwiki":"flat","bgwiki":{"title":"Друг"}}}',
            "{'id':'Odd10','sitelinks':{'nlwiki':{'title':'Quoted'}}}",
            "null",
            "",
        ]
    ),
    "revision_lines": _with_ids(
        [
            '-1\tNone\t1\tNone\tFalse\t"open\r\\\t50\t1500000000',
            f"{LARGE_ID_BASE}\t\t2\t\tFalse\t\t50\t253402300799",
            "1\tA\t1\tT\tFalse\tc\t50\t253402300800",
            "1\tA\t1\tT\tFalse\tc\t50\t9223372036854775807",
            "1\tA\tNone\tT\tFalse\tc\t50\t0",
            "1\tA\t1\tT\tfalse\tc\t50\t0",
            " 1\tA\t1\tT\tTrue\tc\t50\t0",
            "\tA\t1\tT\tTrue\tc\t50\t0",
            "None\tA\t1\tT\tTrue\tNone\tNone\t-1",
        ]
    ),
    "edge_lines": _with_ids(
        [
            "+7 -7",
            "\t-7 \t 007 more",
            "9223372036854775807 -9223372036854775808",
            "-9223372036854775808 9223372036854775807",
            "9223372036854775808 1",
            f"{LARGE_ID_BASE} {LARGE_ID_BASE}",
            "١ ٢",
            "1 2x",
            "  # 1 2",
        ]
    ),
    "history_lines": _with_ids(
        [
            _history(LARGE_ID_BASE, [LARGE_ID_BASE, None, -7, LARGE_ID_BASE]),
            _history(LARGE_ID_BASE, [7, -7]),
            _history(-1, [7]),
            _history(-2, [None]),
            _history(-3, range(5000, 6001)),
            *(_history(user, range(5000, 5012)) for user in (-4, -5, -6)),
            _history(-7, range(5004, 5016)),
            _history(-8, range(5005, 5017)),
            _history("9", [1]),
            _history(9.5, [1]),
            _history(-9, [1, "2"]),
            _history(-9, [1, ""]),
            _history(-9, [1, 2.5]),
            _history(-9, [1, [2]]),
            _history(-9, [1, 2**63]),
            _history(-9, [1]) + ",",
            _history(-9, [1]) + "x",
            f"[{_history(-9, [1])}]",
        ]
    ),
}


def copy_with_edge_case_rows(source_dir, target_dir):
    for name, extra_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in extra_rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, extra_table]), target_dir / f"{name}.parquet"
        )
