"""Document fingerprinting with bottom-k (MinHash) sketches, using only built-in Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles (Broder, "On the
resemblance and containment of documents", 1997). It is a uniform sample of the shingles, and sketches can be merged
to get the sketch of a union. Estimates have a relative error of about ``1 / sqrt(k)``, and are exact for fewer than
``k`` shingles. Sketches must use the same ``k`` and shingle length to be compared or merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# To mitigate skew, merging first splits each group into this many buckets and keeps the k smallest hashes in each.
_MERGE_BUCKETS = 1024


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of the full text, lowercased and tokenized on whitespace.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text yields an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "A sketch needs k of at least 2 and at least one word per shingle"
        )

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda pos: F.xxhash64(
                *(F.get(words, pos + i) for i in range(shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(
            F.array().cast("array<long>")
        )

    # Bind the words to a lambda argument so the text is tokenized once rather than once per shingle.
    hashes = F.transform(
        F.array(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)), hash_shingles
    )[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sketches have a similarity of 1."""
    n_shared = F.size(
        F.array_intersect(merge(left, right, k), F.array_intersect(left, right))
    )
    return F.coalesce(
        F.try_divide(n_shared, F.least(F.size(F.array_union(left, right)), F.lit(k))),
        F.lit(1.0),
    )


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference``; 1 if ``query`` is empty.

    Only hashes in the range covered by the ``reference`` sketch are comparable. The result is null if there are none.
    """
    comparable_hashes = F.filter(
        query, lambda value: F.coalesce(value <= F.get(reference, k - 1), F.lit(True))
    )
    fraction = F.try_divide(
        F.size(F.array_intersect(query, reference)), F.size(comparable_hashes)
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(fraction)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count as ``k - 1`` over the fraction of the hash space up to the ``k``-th hash."""
    covered_fraction = (
        F.get(hashes, k - 1).cast("decimal(20, 0)") + F.expr(f"{2**63 + 1}BD")
    ).cast("double") / 2.0**64
    return F.coalesce((k - 1) / covered_fraction, F.size(hashes).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and ``n_shingles`` (the estimated distinct shingle count) for each input row.

    Rows are processed independently, so null ids and duplicates are preserved, and an empty input returns no rows.
    Null and empty texts yield an empty sketch. Texts are not truncated.
    """
    sketches = docs.select(
        "doc_id", sketch(F.col("text"), k, shingle_words).alias("sketch")
    )
    return sketches.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def merge_sketches(
    sketches: DataFrame, group_col: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column into one ``sketch`` and ``n_shingles`` per ``group_col`` value, including null.

    Input rows may be the documents of a source or the sections of a document. If sections overlap by the shingle
    length minus one word, the merged sketch equals the sketch of the full text.
    """
    hashes = sketches.select(
        F.col(group_col).alias("owner"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    for partition_by in (f"owner, pmod(hash, {_MERGE_BUCKETS})", "owner"):
        row_number = F.expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY hash NULLS LAST)"
        )
        hashes = (
            hashes.withColumn("place", row_number)
            .filter(F.col("place") <= k)
            .drop("place")
        )
    merged = hashes.groupBy("owner").agg(
        *alias_columns(sketch="sort_array(collect_list(hash))")
    )
    return merged.select(
        F.col("owner").alias(group_col),
        "sketch",
        estimate_distinct_shingles(F.col("sketch"), k).alias("n_shingles"),
    )
