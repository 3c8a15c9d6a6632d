"""Predefined queries that run each operator with its production settings on the full tables of a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import in_fold, load, load_documents
from tickloom.llm.decontamination import detect_contamination
from tickloom.llm.language_id import identify_languages, train_language_classifier
from tickloom.llm.language_model import score_documents, train_language_model
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.packing import PIECE_COLUMNS, pack_documents
from tickloom.llm.repeats import find_repeats
from tickloom.llm.simhash import find_near_duplicate_groups
from tickloom.llm.toxicity import score_toxicity, train_toxicity_model


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_documents(load(spark, data_dir, "documents")).select(*PIECE_COLUMNS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes in each document's repeated passages, and a digest of the remaining bytes."""
    return find_repeats(load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus, and with a unigram baseline."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from classifier training."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        docs, train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matched items and the minimum edit distance."""
    return detect_contamination(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "array_join(matches.item_id, ',') AS items",
        "aggregate(matches.passages, 0L, (total, passages) -> total + passages) AS n_passages",
        "array_min(matches.edits) AS fewest_edits",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, holding out a fifth of the labels from training."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        "evidence",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and positions of matches of the four base phrases."""
    scan_results = scan_licenses(load_documents(spark, data_dir))
    return scan_results.withColumn(
        "base", F.expr("filter(detections, detection -> detection.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
