"""Map articles between two language editions and transfer links and labels across the mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.partitions import spread
from linkloom.core.ranking import top_k_per_group
from linkloom.core.scratch import materialize
from linkloom.core.skew import HotKeys, materialize_if_expensive, skew_join
from linkloom.functions.titles import has_digit, normalize_title
from linkloom.operators.links import key_by_title, select_pages
from linkloom.operators.projects import collect_label_lists

# Site name suffix that identifies a language edition.
SITE_SUFFIX = "wiki"


def validate_sites(*sites: str) -> None:
    """Raise ``ValueError`` if a site name does not identify a language edition."""
    for site in sites:
        if not site or not site.endswith(SITE_SUFFIX):
            raise ValueError(f"site name {site!r} must end in {SITE_SUFFIX!r}")


def normalize_titles(df: DataFrame, *columns: str, fold: bool = False) -> DataFrame:
    """Normalize title ``columns`` to the page table format. Nulls become empty strings."""
    return df.withColumns(
        {name: normalize_title(F.coalesce(name, F.lit("")), fold) for name in columns}
    )


def drop_digit_titles(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a digit in any of the title ``columns`` (dates, years and numbered lists)."""
    for name in columns:
        df = df.filter(~has_digit(F.col(name)))
    return df


def title_pairs(
    sitelinks: DataFrame,
    left_site: str,
    right_site: str,
    drop_digits: bool = True,
    fold: bool = False,
) -> DataFrame:
    """Return ``(entity_id, left_title, right_title)`` for entity rows with titles on both sites."""
    validate_sites(left_site, right_site)
    titles = sitelinks.select(
        "entity_id",
        F.try_element_at("sitelinks", F.lit(left_site)).alias("left_title"),
        F.try_element_at("sitelinks", F.lit(right_site)).alias("right_title"),
    )
    pairs = normalize_titles(titles, "left_title", "right_title", fold=fold).filter(
        "left_title != '' AND right_title != ''"
    )
    return (
        drop_digit_titles(pairs, "left_title", "right_title") if drop_digits else pairs
    )


def map_languages(
    pairs: DataFrame, left_pages: DataFrame, right_pages: DataFrame, fold: bool = False
) -> DataFrame:
    """Return ``(left_id, right_id)`` for each title pair that matches an article on both sides.

    Redirects are not followed, and pairs are not deduplicated.
    """
    mapped = pairs = materialize_if_expensive(pairs.select("left_title", "right_title"))
    for side, pages in (("left", left_pages), ("right", right_pages)):
        articles = key_by_title(
            select_pages(pages, is_redirect=False), "title", "page_id", fold=fold
        )
        title_col, id_col = f"{side}_title", f"{side}_id"
        mapped = HotKeys(pairs, title_col).join(
            mapped, articles.toDF(title_col, id_col)
        )
    return mapped.select("left_id", "right_id")


def flag_one_to_one(mapping: DataFrame) -> DataFrame:
    """Add a ``one_to_one`` flag to distinct id pairs, true if neither id is in another pair."""
    flagged = mapping
    for side in ("left", "right"):
        id_counts = mapping.groupBy(f"{side}_id").agg(F.count("*").alias(f"n_{side}"))
        duplicate_ids = id_counts.filter(f"n_{side} > 1")
        flagged = HotKeys(mapping, f"{side}_id").join(flagged, duplicate_ids, "left")
    return flagged.selectExpr(
        "left_id", "right_id", "n_left IS NULL AND n_right IS NULL AS one_to_one"
    )


def find_unmatched_titles(
    pairs: DataFrame, right_pages: DataFrame, fold: bool = False
) -> DataFrame:
    """Return the rows of ``pairs`` whose right title matches no article."""
    articles = key_by_title(
        select_pages(right_pages, is_redirect=False), "title", fold=fold
    )
    unmatched = skew_join(
        pairs, articles.toDF("right_title"), "right_title", "left_anti"
    )
    return unmatched.select(pairs.columns)


def explain_unmatched_titles(pairs: DataFrame, right_pages: DataFrame) -> DataFrame:
    """Classify each unmatched right title as a redirect or missing.

    Returns ``(left_title, right_title, reason, n_lines)``.
    """
    titles = (
        select_pages(right_pages)
        .groupBy(F.col("title").alias("right_title"))
        .agg(F.bool_and("is_redirect").alias("is_redirect"))
    )
    reason = F.when(F.col("is_redirect"), "redirect").otherwise("missing")
    return (
        skew_join(pairs, titles, "right_title", "left")
        .filter("is_redirect IS NOT false")
        .groupBy("left_title", "right_title", reason.alias("reason"))
        .agg(F.count("*").alias("n_lines"))
    )


def translate_link_graph(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return ``(src, dst, n_edges)`` with both endpoints mapped to right-edition page ids."""
    translated = edges = materialize_if_expensive(edges)
    for endpoint in ("src", "dst"):
        id_lookup = mapping.selectExpr(
            f"left_id AS {endpoint}", f"right_id AS new_{endpoint}"
        )
        translated = HotKeys(edges, endpoint).join(translated, id_lookup)
    return translated.groupBy(
        F.col("new_src").alias("src"), F.col("new_dst").alias("dst")
    ).agg(F.count("*").alias("n_edges"))


def transfer_labels(
    labels: DataFrame, mapping: DataFrame, right_pages: DataFrame
) -> DataFrame:
    """Give each right-edition article the labels of its left-edition counterparts.

    Returns ``(page_id, n_counterparts, labels)``.
    """
    inherited = skew_join(
        mapping, labels.withColumnRenamed("page_id", "left_id"), "left_id"
    )
    counterpart_counts = mapping.groupBy(F.col("right_id").alias("page_id")).count()
    return (
        select_pages(right_pages, is_redirect=False)
        .join(counterpart_counts, "page_id", "left")
        .join(
            collect_label_lists(inherited.withColumnRenamed("right_id", "page_id")),
            "page_id",
            "left",
        )
        .selectExpr(
            "page_id",
            "coalesce(count, 0) AS n_counterparts",
            "coalesce(labels, array()) AS labels",
        )
    )


def find_translation_gaps(
    pages: DataFrame,
    edges: DataFrame,
    labels: DataFrame,
    mapping: DataFrame,
    top: int = 20,
) -> DataFrame:
    """Rank each project's untranslated articles by the number of pages that link to them.

    Returns ``(category, pos, page_id, n_sources)`` for the ``top`` articles per project.
    """
    source_counts = (
        edges.filter("src != dst")
        .groupBy(F.col("dst").alias("page_id"))
        .agg(F.count_distinct("src").alias("n_sources"))
    )
    translated = mapping.selectExpr("left_id AS page_id").distinct()
    untranslated = (
        select_pages(pages, is_redirect=False)
        .join(translated, "page_id", "left_anti")
        .join(source_counts, "page_id", "left")
        .selectExpr("page_id", "coalesce(n_sources, 0) AS n_sources")
    )
    ranked = top_k_per_group(
        skew_join(labels, untranslated, "page_id"),
        "category",
        [F.desc("n_sources"), "page_id"],
        top,
    )
    return ranked.select("category", "pos", "page_id", "n_sources")


def site_pair_coverage(sitelinks: DataFrame) -> DataFrame:
    """Count the entities shared by each pair of language editions.

    Returns ``(site_a, site_b, n_entities, n_usable)``. An entity is usable if, in at least one of
    its versions, neither title contains a digit. Pairs are generated from distinct site
    combinations rather than from entities, and each task partially aggregates the
    edition-by-edition matrix before the shuffle.
    """
    editions = F.filter(
        F.map_entries("sitelinks"),
        lambda link: link["key"].endswith(SITE_SUFFIX) & (link["value"] != ""),
    )
    coverage = F.transform(
        editions,
        lambda link: F.struct(
            link["key"].alias("site"), (~has_digit(link["value"])).alias("usable")
        ),
    )
    versions = materialize(
        sitelinks.filter(F.size("sitelinks") > 1)
        .select("entity_id", F.sort_array(coverage).alias("sites"))
        .distinct()
    )
    # Only entities with differing versions can be double-counted, so only they keep their id.
    multi_version_entities = versions.groupBy("entity_id").count().filter("count > 1")
    combinations = (
        skew_join(versions, multi_version_entities, "entity_id", "left")
        .groupBy("sites", F.expr("if(count > 1, entity_id, NULL) AS changing_id"))
        .agg(F.count("*").alias("n"))
    )
    pair_counts = (
        spread(combinations, "sites", "changing_id")
        .select("*", F.posexplode("sites").alias("index", "a"))
        .selectExpr(
            "changing_id",
            "n",
            "a",
            "explode(slice(sites, index + 2, size(sites))) AS b",
        )
        .groupBy(
            F.col("a.site").alias("site_a"),
            F.col("b.site").alias("site_b"),
            "changing_id",
        )
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(if(a.usable AND b.usable, n, 0)) AS usable"),
        )
    )
    return pair_counts.groupBy("site_a", "site_b").agg(
        F.expr("sum(if(changing_id IS NULL, n, 1)) AS n_entities"),
        F.expr("sum(if(changing_id IS NULL, usable, least(usable, 1))) AS n_usable"),
    )
