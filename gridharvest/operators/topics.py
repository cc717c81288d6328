"""Match pages to topics by keyword and find each topic's distinctive words."""

import json
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    desc,
    from_json,
    lit,
    row_number,
    sort_array,
)
from pyspark.sql.types import ArrayType

from gridharvest.functions.expressions import aliased_columns, once
from gridharvest.functions.keywords import find_keywords
from gridharvest.functions.text import distinct_words, fill_nulls_with_empty
from gridharvest.operators.manifest import filter_listed_pages
from gridharvest.operators.scaling import json_if_small
from gridharvest.sources.tables import PAGE_KEY

# A topic catalog within these limits (roughly 100,000 keywords) is inlined in the query plan.
INLINE_TOPICS = 20_000
INLINE_TOPIC_BYTES = 4 << 20

# Additive smoothing for a word's page count in other topics, so a rare word can't score highly on just a few pages.
_SMOOTHING_PAGES = 10
_NUM_SHARDS = 256


class Topics:
    """Match text against a catalog of topics and their keywords.

    The keywords are compiled into one trie in the query plan, so each page is matched in a single map-side pass
    regardless of keyword count. A catalog too large to inline is joined instead, in chunks of about `inline_rows` topics.
    """

    def __init__(self, topic_spec: DataFrame, inline_rows: int = INLINE_TOPICS):
        self._inline_rows = inline_rows
        keywords_expr = "filter(array_distinct(coalesce(keywords, array())), keyword -> keyword != '') AS keywords"
        self._topics = topic_spec.selectExpr(
            "table_name",
            "pillar",
            "category",
            *fill_nulls_with_empty("notes"),
            keywords_expr,
        )

    def for_each(self, documents: DataFrame) -> DataFrame:
        """Cross join each row with every topic's `table_name`, `pillar`, `category` and `notes`."""
        return (
            self._with_topics(documents, "doc")
            .selectExpr("* EXCEPT (topics)", "inline(topics)")
            .drop("keywords")
        )

    def keyword_hits(self, pages: DataFrame) -> DataFrame:
        """Return one row per keyword found in `text` as a substring, replacing `text` with `table_name` and `keyword`.

        Also supports streaming DataFrames.
        """
        if self._as_json is None:
            return self._hits_one_by_one(pages)
        keywords = {
            keyword
            for topic in json.loads(self._as_json)
            for keyword in topic["keywords"]
        }
        passthrough_cols = pages.drop("text").columns
        # `explode_outer` stops Spark from inferring a non-empty filter, which would search each text a second time.
        matches = pages.selectExpr(
            *passthrough_cols,
            f"explode_outer({find_keywords('lower(text)', keywords)}) AS keyword",
        )
        keyword_topics = broadcast(
            self._topics.selectExpr("table_name", "explode(keywords) AS keyword")
        )
        return matches.join(keyword_topics, "keyword").select(
            *passthrough_cols, "table_name", "keyword"
        )

    def _hits_one_by_one(self, pages: DataFrame) -> DataFrame:
        lowercased_pages = pages.selectExpr("* EXCEPT (text)", once(text="lower(text)"))
        return (
            self._with_topics(lowercased_pages, "text")
            .selectExpr("* EXCEPT (topics)", "explode(topics) AS topic")
            .selectExpr(
                "* EXCEPT (topic)",
                "topic.table_name",
                "explode(topic.keywords) AS keyword",
            )
            .filter("contains(text, keyword)")
            .drop("text")
        )

    @cached_property
    def _as_json(self) -> str | None:
        return json_if_small(self._topics, self._inline_rows, INLINE_TOPIC_BYTES)

    def _with_topics(self, rows: DataFrame, shard_col: str) -> DataFrame:
        """Add a `topics` array column, repeating each row once per catalog chunk."""
        if self._as_json is not None:
            return rows.withColumn(
                "topics", from_json(lit(self._as_json), ArrayType(self._topics.schema))
            )
        chunk_id = (
            f"pmod(hash(table_name), {self._topics.count() // self._inline_rows + 1})"
        )
        chunks = self._topics.groupBy(*aliased_columns(part=chunk_id)).agg(
            *aliased_columns(topics="collect_list(struct(*))")
        )
        replicated_chunks = chunks.selectExpr(
            "topics", f"explode(sequence(0, {_NUM_SHARDS - 1})) AS shard"
        ).hint("shuffle_hash")
        return (
            rows.selectExpr("*", f"pmod(hash({shard_col}), {_NUM_SHARDS}) AS shard")
            .join(replicated_chunks, "shard")
            .drop("shard")
        )


def match_page_topics(page_text: DataFrame, topics: Topics) -> DataFrame:
    """Return one row per page and matching topic, with the matched `keywords`."""
    hits = topics.keyword_hits(page_text.select(*PAGE_KEY, "text"))
    return hits.groupBy(*PAGE_KEY, "table_name").agg(
        sort_array(collect_set("keyword")).alias("keywords")
    )


def join_listed_topics(
    pages: DataFrame, manifest: DataFrame, topic_spec: DataFrame
) -> DataFrame:
    """Return the distinct `pages` rows listed in the manifest, with their known `topics`. Other rows are not shuffled."""
    valid_manifest = manifest.join(topic_spec, "table_name", "left_semi")
    return (
        filter_listed_pages(pages, valid_manifest)
        .groupBy(*pages.columns)
        .agg(collect_set("table_name").alias("topics"))
    )


def find_distinctive_words(
    page_text: DataFrame,
    manifest: DataFrame,
    topic_spec: DataFrame,
    per_topic: int = 10,
) -> DataFrame:
    """Return each topic's top words that are frequent on its listed pages and rare on those of other topics."""
    pages = join_listed_topics(
        page_text.select(*PAGE_KEY, "text"), manifest, topic_spec
    )
    # An extra null topic acts as a rollup, counting each word's pages across all topics in the same pass.
    page_counts = (
        pages.selectExpr(
            "topics", f"explode({distinct_words('text', '[a-z]{4,}')}) AS word"
        )
        .selectExpr("word", "explode(array_append(topics, NULL)) AS table_name")
        .groupBy("word", "table_name")
        .agg(*aliased_columns(pages_in="count(*)"))
    )
    rank_window = Window.partitionBy("table_name").orderBy(desc("score"), "word")
    return (
        page_counts.selectExpr(
            "*", "max(pages_in) OVER (PARTITION BY word) - pages_in AS pages_out"
        )
        .filter("table_name IS NOT NULL AND pages_in >= 2")
        .selectExpr("*", f"pages_in / (pages_out + {_SMOOTHING_PAGES}) AS score")
        .withColumn("word_rank", row_number().over(rank_window))
        .filter(f"word_rank <= {per_topic}")
        .join(topic_spec, "table_name")
        .selectExpr(
            "table_name",
            "word_rank",
            "word",
            "pages_in",
            "pages_out",
            "score",
            "array_contains(keywords, word) IS TRUE AS is_keyword",
        )
    )
