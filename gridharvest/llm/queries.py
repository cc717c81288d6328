"""Queries that run each corpus operator on a full input table, given a Spark session and an input folder."""

from math import log10

from pyspark.sql import DataFrame, SparkSession

from gridharvest.llm import bpe, warc
from gridharvest.llm.blocks import DocumentBlocks
from gridharvest.llm.clustering import cluster_vectors
from gridharvest.llm.decontamination import find_contamination
from gridharvest.llm.filter_audit import audit_filters, compute_document_metrics
from gridharvest.llm.language_id import identify_languages, train_language_model
from gridharvest.llm.licenses import scan_licenses, train_license_model
from gridharvest.llm.minhash import MinHash
from gridharvest.llm.near_duplicates import find_near_duplicate_groups
from gridharvest.llm.ppm import compute_code_lengths, train_ppm
from gridharvest.llm.quality import score_quality, train_quality
from gridharvest.llm.repeated_passages import remove_repeats
from gridharvest.llm.tasks import TEXT_BYTES, prepare_session, checkpoint_and_cleanup
from gridharvest.llm.top_k import quantise_embeddings, search_top_k
from gridharvest.llm.toxicity import score_toxicity, train_toxicity
from gridharvest.llm.unigrams import score_unigrams, train_unigrams
from gridharvest.sources.tables import table_path
from gridharvest.workspace import new_temp_path

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables: `documents`, `labels`, `benchmark`, `embeddings` or `pages`."""
    return prepare_session(spark).read.parquet(table_path(folder, table_name))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), MinHash(threshold=0.85)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(
        docs, bpe.Tokenizer.from_file(), packed=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    vectors = quantise_embeddings(read_corpus_table(spark, folder, "embeddings"))
    return search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the documents from training."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(2, of=4)
    forest = train_quality(docs, labels.filter(f"NOT {held_out}"))
    return _select_predictions(
        score_quality(docs.select("doc_id", "text"), forest), held_out
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and a unigram baseline, with one of 7 folds held out."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=7)
    train_df = docs.filter(f"NOT {held_out}")
    blocks = DocumentBlocks(docs, block_bytes=16 << 20)
    unigrams = train_unigrams(train_df)
    scores = score_unigrams(blocks, unigrams).join(
        compute_code_lengths(blocks, train_ppm(train_df)), "doc_id"
    )
    return scores.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{unigrams.tokens}L AS train_tokens",
        "log10_probability AS base_score",
        f"bits * {-log10(2)}D AS score",
        "bits / n_symbols AS bits_per_symbol",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence family that each document declares, if any."""
    return scan_licenses(
        read_corpus_table(spark, folder, "documents"), train_license_model(spark)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the documents from training."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(1, of=3)
    model = train_toxicity(docs, labels.filter(f"NOT {held_out}"))
    return _select_predictions(
        score_toxicity(docs.select("doc_id", "text"), model), held_out
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and return the size and digest of each record's resolved payload."""
    index = warc.write_archives(
        read_corpus_table(spark, folder, "pages"),
        output or new_temp_path(spark, "warc"),
    )
    metrics = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    join_key = "coalesce(refers_to_record, record_id) AS holder"
    records = checkpoint_and_cleanup(
        warc.read_records(index).selectExpr(
            "page_id", "record_type", join_key, *metrics
        )
    )
    responses = records.filter(f"record_type = '{warc.RESPONSE}'").withColumnRenamed(
        "page_id", "response"
    )
    resolved = records.select("page_id", "record_type", "holder").join(
        responses.drop("record_type"), "holder"
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "nullif(response, page_id) AS refers_to",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report what is removed from each document."""
    return remove_repeats(read_corpus_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        f"bigint(length({TEXT_BYTES})) AS n_bytes",
        f"bigint(length({TEXT_BYTES}) - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=4)
    scored_df = identify_languages(
        docs.select("doc_id", "text"),
        train_language_model(docs.filter(f"NOT {held_out}")),
    )
    return scored_df.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score", "rejected"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what each of five document filters removes under all 120 filter orderings."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return audit_filters(compute_document_metrics(docs), labels)


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each quantised embedding to one of 40 clusters using five iterations of k-means."""
    vectors = quantise_embeddings(read_corpus_table(spark, folder, "embeddings"))
    return cluster_vectors(vectors, dimensions=64, k=40, rounds=5, seed=2)


def _is_in_fold(fold: int, of: int) -> str:
    return f"(crc32(binary(string(doc_id))) % {of} = {fold})"


def _select_predictions(scored_df: DataFrame, held_out: str) -> DataFrame:
    prediction_expr = f"int(score >= {DECISION_THRESHOLD}D)"
    return scored_df.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", f"{prediction_expr} AS predicted"
    )
