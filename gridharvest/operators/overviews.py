"""Extend the manifest with rows for reports that it doesn't list yet.

An overview is a short summary with page references into its report: "Freshwater, see p. 12". A topic's pages
are the ones referenced on the overview pages that contain one of the topic's keywords.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from gridharvest.functions.expressions import once, quoted
from gridharvest.functions.pages import UNKNOWN_PAGES, format_page_list, page_references
from gridharvest.operators.manifest import fill_null_fields
from gridharvest.operators.scaling import attach, with_global_row_number
from gridharvest.operators.topics import Topics
from gridharvest.sources.tables import MANIFEST_FIELDS, PAGE_KEY

DEFAULT_YEAR = "2023"
# Values of the `origin` column in the extended manifest.
LISTED = "listed"
DERIVED = "derived"
PLACEHOLDER = "placeholder"


def find_unlisted_reports(
    manifest: DataFrame, report_files: DataFrame, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Return the year's reports that have no manifest row for that year; `overview` is null unless that file exists."""
    matches_year = col("year") == year
    overviews = report_files.selectExpr("doc AS overview_doc", "doc AS overview")
    return (
        report_files.filter(matches_year)
        .filter("kind = 'report'")
        .join(
            manifest.filter(matches_year).selectExpr("pdf_path AS doc"),
            "doc",
            "left_anti",
        )
        .join(overviews, "overview_doc", "left")
        .selectExpr("doc", "year", "overview")
    )


def find_topic_mentions(pages: DataFrame, topics: Topics) -> DataFrame:
    """Return each page's `refs` with the `table_name` of each matching topic. May contain duplicates; supports streaming."""
    return topics.keyword_hits(
        pages.selectExpr(*PAGE_KEY, "text", once(refs=page_references("text")))
    ).drop("keyword")


def find_overview_mentions(
    reports: DataFrame, page_text: DataFrame, topics: Topics
) -> DataFrame:
    """Run `find_topic_mentions` on the overviews from `find_unlisted_reports`, keying the result by `overview`."""
    overview_pages = page_text.join(
        reports.selectExpr("overview AS doc"), "doc", "left_semi"
    )
    return find_topic_mentions(overview_pages, topics).withColumnRenamed(
        "doc", "overview"
    )


def propose_manifest_rows(
    reports: DataFrame, mentions: DataFrame, topics: Topics
) -> DataFrame:
    """Return an unnumbered manifest row for each report from `find_unlisted_reports` and each topic."""
    # A page reference has at most four digits, which bounds the size of the collected sets.
    refs_by_topic = (
        mentions.selectExpr("overview", "table_name", "explode(refs) AS ref")
        .groupBy("overview", "table_name")
        .agg(collect_set("ref").alias("refs"))
    )
    return (
        attach(
            topics.for_each(reports), refs_by_topic, ["overview", "table_name"], "left"
        )
        .selectExpr("*", "doc AS pdf_path", f"{format_page_list('refs')} AS pages")
        .selectExpr(
            *MANIFEST_FIELDS,
            f"IF(overview IS NULL, {quoted(PLACEHOLDER, DERIVED)}) AS origin",
        )
    )


def append_rows(manifest: DataFrame, proposed_rows: DataFrame) -> DataFrame:
    """Append the proposed rows to the manifest, continuing `manifest_pos` in document and topic order."""
    (max_pos,) = manifest.selectExpr("coalesce(max(manifest_pos), 0)").first()
    new_rows = with_global_row_number(
        proposed_rows, ["pdf_path", "table_name"], "manifest_pos", first=max_pos + 1
    )
    return (
        fill_null_fields(manifest)
        .withColumn("origin", lit(LISTED))
        .unionByName(new_rows)
    )


def find_manual_review_items(
    reports: DataFrame, mentions: DataFrame, proposed_rows: DataFrame
) -> DataFrame:
    """Return items for manual review: missing overviews, keywords without a page reference, topics without pages."""
    missing_overviews = reports.filter("overview IS NULL").selectExpr(
        "doc", "'OVERVIEW_MISSING' AS code", "'' AS table_name", "0L AS overview_page"
    )
    missing_references = reports.join(
        mentions.filter("size(refs) = 0").drop("refs").distinct(), "overview"
    ).selectExpr(
        "doc",
        "'KEYWORD_WITHOUT_REFERENCE' AS code",
        "table_name",
        "page_no AS overview_page",
    )
    missing_pages = proposed_rows.filter(
        f"origin = {quoted(DERIVED)} AND pages = {quoted(UNKNOWN_PAGES)}"
    ).selectExpr(
        "pdf_path AS doc",
        "'PAGES_UNKNOWN' AS code",
        "table_name",
        "0L AS overview_page",
    )
    return missing_overviews.unionByName(missing_references).unionByName(missing_pages)
