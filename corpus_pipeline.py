"""Pipeline from raw documents to token IDs: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the input directory containing `labels` and `benchmark`.
All stages except the last preserve the input columns, regardless of their names. Null text is treated as empty, and
empty input produces empty output. Every stage processes long texts in full, so a task may need up to 60 times the
size of a text in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gridharvest.llm import bpe
from gridharvest.llm.decontamination import find_contamination
from gridharvest.llm.near_duplicates import remove_near_duplicates
from gridharvest.llm.queries import DECISION_THRESHOLD, read_corpus_table
from gridharvest.llm.repeated_passages import remove_repeats
from gridharvest.llm.toxicity import score_toxicity, train_toxicity
from gridharvest.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on `labels`. If there are no labels, keep all rows."""
    model = train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _unpack_columns(
        score_toxicity(_pack_columns(docs), model).filter(
            col("score") < DECISION_THRESHOLD
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest ID. Rows with a null `doc_id` are dropped."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that repeat 100 earlier bytes, at character boundaries, and drop documents this leaves empty.

    If an `n_chars` column exists, it is recomputed for modified texts. Other rows pass through unchanged.
    """
    deduplicated = remove_repeats(_pack_columns(docs), whole_characters=True)
    return _unpack_columns(
        deduplicated.filter("size(removed) = 0 OR length(kept) > 0"),
        docs,
        text="if(size(removed) > 0, string(kept), text)",
        n_chars="if(size(removed) > 0, length(string(kept)), others.n_chars)",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Rows with a null `doc_id` are kept.

    The contaminated IDs are materialized so that Spark knows their size and, when they are small enough, can
    broadcast them instead of shuffling the text.
    """
    hits = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return docs.join(
        stored(hits.filter("size(hit_words) > 0").select("doc_id")), "doc_id", "anti"
    ).to(docs.schema)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `token_ids` and `round_trip` (whether decoding restores the text)."""
    return bpe.encode_and_decode(
        docs.select("doc_id", "text"), bpe.Tokenizer.from_file()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = coalesce(text, '') AS round_trip",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name=name)
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct to avoid name collisions with an operator's output columns."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _unpack_columns(
    packed: DataFrame, docs: DataFrame, text: str = "text", **overrides: str
) -> DataFrame:
    override_cols = {
        name: expr(expression)
        for name, expression in {"text": text, **overrides}.items()
    }
    return packed.select(
        [
            override_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )
