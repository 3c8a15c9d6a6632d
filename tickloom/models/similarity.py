"""Approximate nearest-neighbour search over symbols by cosine similarity of minute returns, without a cross join.

The same four steps run at any scale (based on Charikar, "Similarity estimation techniques from rounding algorithms"):

1. Hash each symbol's history to a fixed-length SimHash signature: the signs of random projections. More similar
   symbols have a smaller Hamming distance.
2. Sort the symbols several times, each time by a different sample of bits, and split each ordering into small blocks.
   Similar symbols tend to share a block, and block sizes stay balanced regardless of how the symbols cluster.
3. Compare signatures within each block and keep a shortlist of candidates for each symbol.
4. Rank the shortlisted pairs by their exact cosine similarity over the full histories.

The number of orderings grows with the square root of the number of symbols. This keeps recall constant at any market
size for neighbours with a similarity of at least 0.6; recall for less similar neighbours drops as the market grows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.operators.peers import PAIR_KEY, pack_returns, join_pair_returns
from tickloom.operators.ranking import get_top_n_per_group, with_global_row_number
from tickloom.operators.returns import compute_return_norms
from tickloom.sources.scratch import materialize

# The slot count is prime so that the same time of day maps to different slots on different dates.
SKETCH_WIDTH = 16381

SIGNATURE_WORDS = 64
SORT_BITS = 32


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the nearest-neighbour search.

    Attributes:
        neighbours: Number of neighbours to return per symbol.
        shortlist: Number of candidate pairs scored exactly per requested neighbour.
        block_size: Minimum number of symbols per block, provided there are enough symbols.
        effort: Number of orderings divided by the square root of the number of blocks per ordering.
    """

    neighbours: int = 5
    shortlist: int = 4
    block_size: int = 12
    effort: float = 16


def find_nearest_symbols(
    returns: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the nearest neighbours of each symbol with enough returns, with their exact cosine similarities."""
    returns = materialize(returns)
    signatures = materialize(compute_signatures(returns))
    shortlist_size = config.neighbours * config.shortlist
    top_candidates = get_top_n_per_group(
        generate_candidate_pairs(signatures, config),
        ["symbol_a"],
        ["distance", "symbol_b"],
        shortlist_size,
    )
    shortlist = materialize(top_candidates.select(*PAIR_KEY))
    norms = signatures.select("symbol", "length")
    # Union with the shortlist so that pairs with no overlapping minutes get a similarity of zero.
    similarities = (
        join_pair_returns(pack_returns(returns), shortlist)
        .unionByName(shortlist, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(*alias_columns(product="coalesce(sum(return_a * return_b), 0)"))
        .join(norms.toDF("symbol_b", "length_b"), "symbol_b")
        .join(norms.toDF("symbol_a", "length_a"), "symbol_a")
        .selectExpr(
            "symbol_a AS symbol",
            "symbol_b AS neighbour",
            "product / (length_a * length_b) AS similarity",
        )
    )
    ranked = get_top_n_per_group(
        similarities,
        ["symbol"],
        [F.desc("similarity"), "neighbour"],
        config.neighbours,
        "rank_no",
    )
    return ranked.select("symbol", "rank_no", "neighbour", "similarity")


def compute_signatures(returns: DataFrame) -> DataFrame:
    """Compute the norm (``length``) of each symbol's return vector and the ``signature`` of its count sketch."""

    @F.pandas_udf("array<long>")
    def compute_simhash(slots: pd.Series, values: pd.Series) -> pd.Series:
        # A circular convolution with one random vector computes all projections at once.
        fft_size = 1 << SKETCH_WIDTH.bit_length()
        random_spectrum = np.fft.rfft(np.random.default_rng(0).normal(size=fft_size))
        projections = (
            np.fft.irfft(np.fft.rfft(np.bincount(s, v, fft_size)) * random_spectrum)
            for s, v in zip(slots, values)
        )
        return pd.Series(
            np.packbits(projection[: 64 * SIGNATURE_WORDS] > 0).view(np.int64)
            for projection in projections
        )

    return (
        returns.groupBy("symbol", F.expr(f"int(pmod(minute, {SKETCH_WIDTH})) AS slot"))
        .agg(
            *alias_columns(
                value="sum(IF(xxhash64(minute) < 0, -log_return, log_return))"
            )
        )
        .groupBy("symbol")
        .agg(*alias_columns(sketch="collect_list(struct(slot, value))"))
        .join(compute_return_norms(returns), "symbol")
        .select(
            "symbol",
            "length",
            compute_simhash("sketch.slot", "sketch.value").alias("signature"),
        )
    )


def generate_candidate_pairs(signatures: DataFrame, config: SearchConfig) -> DataFrame:
    """Return symbol pairs that share a block, in both directions, with the Hamming ``distance`` of their signatures."""
    num_symbols = max(signatures.count(), 1)
    num_blocks = max(num_symbols // max(config.block_size, config.neighbours + 1), 1)
    num_orderings = math.ceil(config.effort * math.sqrt(num_blocks))
    bit_sql = f"getbit(signature[pmod(hash(order_no, step), {SIGNATURE_WORDS})], pmod(hash(step, order_no, 0), 64))"
    sort_keys = signatures.selectExpr(
        "symbol", f"explode(sequence(1, {num_orderings})) AS order_no", "signature"
    ).selectExpr(
        "symbol",
        "order_no",
        f"aggregate(sequence(1, {SORT_BITS}), 0L, (key, step) -> 2 * key + {bit_sql}) AS key",
    )
    block_assignments = with_global_row_number(
        sort_keys, ["order_no", "key", F.hash("symbol", "order_no"), "symbol"], "place"
    ).selectExpr(
        "symbol",
        "order_no",
        f"(place - 1) % {num_symbols} * {num_blocks} div {num_symbols} AS block",
    )
    hamming_distance_sql = "aggregate(zip_with(bits_a, bits_b, (a, b) -> bit_count(a ^ b)), 0, (sum, bits) -> sum + bits)"
    return (
        block_assignments.withColumnRenamed("symbol", "symbol_a")
        .join(
            block_assignments.withColumnRenamed("symbol", "symbol_b"),
            ["order_no", "block"],
        )
        .where("symbol_a < symbol_b")
        .select(*PAIR_KEY)
        .distinct()
        .join(
            signatures.selectExpr("symbol AS symbol_a", "signature AS bits_a"),
            "symbol_a",
        )
        .join(
            signatures.selectExpr("symbol AS symbol_b", "signature AS bits_b"),
            "symbol_b",
        )
        .selectExpr(*PAIR_KEY, f"{hamming_distance_sql} AS distance")
        .selectExpr(
            "stack(2, symbol_a, symbol_b, symbol_b, symbol_a) AS (symbol_a, symbol_b)",
            "distance",
        )
    )
