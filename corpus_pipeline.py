"""Pipeline that turns raw documents into packed training sequences.

The stages filter by language, remove near duplicates, remove repeated passages, drop documents contaminated with
benchmark text, and pack the rest. Each stage writes its output to a Parquet table that the next stage reads, so
losing an executor only requires rerunning its tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import load, load_documents
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.language_id import filter_languages, train_language_classifier
from tickloom.llm.packing import pack_documents
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.sources.scratch import store, workspace

# About fifty short words. Repeated passages of at least this length are removed.
MIN_REPEAT_BYTES = 250


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters (including null texts) or whose language is ambiguous.

    The classifier is trained on the input's ``lang`` column. A null ``lang`` does not cause a row to be dropped.
    """
    return filter_languages(docs, train_language_classifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the lowest id, nulls last."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated passages of at least ``MIN_REPEAT_BYTES`` bytes and drop documents left empty."""
    return remove_repeats(docs, MIN_REPEAT_BYTES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 2,048-token sequences, returning one row per piece. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Filters preserve extra columns; empty input yields no rows."""
    docs = load_documents(spark, sf_dir)
    with workspace(spark, "corpus") as checkpoint:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = (store if stage_number == len(STAGES) else checkpoint)(
                stage(spark, docs, sf_dir)
            )
    return docs
