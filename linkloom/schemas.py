"""Explicit schemas for the DataFrames shared between jobs. Schema inference is never used."""

ARTICLE_NS = 0
TALK_NS = 1

PAGES = "page_id bigint, ns int, title string, is_redirect boolean"
PAGE_LINKS = "src bigint, target_ns int, target_title string, src_ns int"
REDIRECTS = "page_id bigint, target_ns int, target_title string"
CATEGORY_LINKS = "page_id bigint, category string"
REVISIONS = (
    "user_id bigint, user_name string, page_id bigint, page_title string, "
    "minor boolean, comment string, bytes bigint, ts timestamp"
)
SITELINKS = "entity_id string, sitelinks map<string,string>"
EDGES = "src bigint, dst bigint"
HISTORIES = "user_id bigint, page_ids array<bigint>"
INTERACTIONS = "user_id bigint, page_id bigint"
LINES = "line_id bigint, line string"
