"""Watchlist and peer analytics. Two symbols are *peers* if they appear on the same watchlist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import MINUTE, period_index, utc_date
from tickloom.functions.symbols import ticker_to_symbol
from tickloom.operators.anomalies import is_price_move
from tickloom.operators.graphs import connected_components, page_rank
from tickloom.operators.joins import lookup_side, salted_join
from tickloom.operators.returns import MIN_RETURNS
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import materialize

# Time series are joined in chunks of this many minutes, each shuffled as a single array or bitmap.
CHUNK_MINUTES = 64

PAIR_KEY = ("symbol_a", "symbol_b")


def get_watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols on each watchlist."""
    entries_df = watchlists.filter("ticker IS NOT NULL")
    return entries_df.select(
        "list_id", ticker_to_symbol("ticker").alias("symbol")
    ).distinct()


def build_daily_digests(watchlists: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Summarize the anomalies of each watchlist's symbols by date."""
    daily_anomalies_df = anomalies.groupBy(
        "symbol", utc_date("window_start").alias("trade_date")
    ).agg(*alias_columns(anomalies="count(*)", earliest="min(window_start)"))
    return (
        salted_join(
            get_watched_symbols(watchlists),
            daily_anomalies_df,
            ["symbol"],
            spread_by="list_id",
        )
        .groupBy("list_id", "trade_date")
        .agg(
            *alias_columns(
                anomaly_count="sum(anomalies)",
                symbols_flagged="count(*)",
                top_symbol="min(struct(-anomalies, symbol)).symbol",
                first_anomaly="min(earliest)",
            )
        )
    )


def generate_peer_pairs(watchlists: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the peer pairs (``symbol_a < symbol_b``) among distinct ``symbols`` with their ``shared_lists`` count.

    Only symbols that share a watchlist are paired. Salting distributes a large watchlist's pairs across tasks.
    """
    members_df = get_watched_symbols(watchlists).join(
        symbols.select("symbol"), "symbol"
    )
    left_df = members_df.withColumnRenamed("symbol", "symbol_a")
    right_df = members_df.withColumnRenamed("symbol", "symbol_b")
    return (
        salted_join(left_df, right_df, ["list_id"], spread_by="symbol_a")
        .filter("symbol_a < symbol_b")
        .groupBy(*PAIR_KEY)
        .agg(*alias_columns(shared_lists="count(*)"))
    )


def pack_returns(returns: DataFrame) -> DataFrame:
    """Pack each symbol's returns into one array per time chunk (``stretch``), with nulls for missing minutes."""
    return (
        returns.groupBy("symbol", F.expr(f"floor(minute / {CHUNK_MINUTES}) AS stretch"))
        .agg(
            F.expr(
                f"map_from_entries(collect_list((pmod(minute, {CHUNK_MINUTES}), log_return))) known"
            )
        )
        .selectExpr(
            "symbol",
            "stretch",
            "size(known) AS return_count",
            f"transform(sequence(0L, {CHUNK_MINUTES - 1}), slot -> known[slot]) AS returns",
        )
    )


def join_pair_returns(packed_returns: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``return_a`` and ``return_b`` to ``pairs``, with one row per minute in which both symbols have a return.

    Returns are joined as packed chunks and exploded only after the last shuffle, directly into the downstream
    aggregation. Salting by chunk distributes a hot symbol's pairs across tasks.
    """
    returns_a_df = packed_returns.selectExpr(
        "symbol AS symbol_a", "stretch", "returns AS returns_a"
    )
    returns_b_df = packed_returns.selectExpr(
        "symbol AS symbol_b", "stretch", "returns AS returns_b"
    )
    return (
        salted_join(returns_a_df, pairs, ["symbol_a"], spread_by="stretch")
        .join(returns_b_df, ["symbol_b", "stretch"])
        .selectExpr(
            *pairs.columns, "returns_b", "posexplode(returns_a) AS (slot, return_a)"
        )
        .selectExpr(*pairs.columns, "return_a", "returns_b[slot] AS return_b")
        .filter("return_a IS NOT NULL AND return_b IS NOT NULL")
    )


def compute_peer_correlations(watchlists: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the return correlation of each peer pair with enough common minutes; null if either is constant."""
    packed_df = materialize(pack_returns(returns))
    eligible_df = (
        packed_df.groupBy("symbol")
        .agg(*alias_columns(n="sum(return_count)"))
        .filter(f"n >= {MIN_RETURNS}")
    )
    both_vary = "max(return_a) > min(return_a) AND max(return_b) > min(return_b)"
    pearson_sql = "try_divide(covar_pop(return_a, return_b), sqrt(var_pop(return_a) * var_pop(return_b)))"
    return (
        join_pair_returns(packed_df, generate_peer_pairs(watchlists, eligible_df))
        .groupBy(*PAIR_KEY, "shared_lists")
        .agg(
            *alias_columns(
                common_minutes="count(*)",
                correlation=f"IF({both_vary}, {pearson_sql}, NULL)",
            )
        )
        .filter(f"common_minutes >= {MIN_RETURNS}")
    )


def comovement_groups(
    symbols: DataFrame, correlations: DataFrame, threshold: float = 0.4
) -> DataFrame:
    """Group distinct ``symbols`` into connected components, using correlations of at least ``threshold`` as edges."""
    edges_df = materialize(
        correlations.filter(F.col("correlation") >= threshold).selectExpr(
            "stack(2, symbol_a, symbol_b, symbol_b, symbol_a) AS (node, neighbour)"
        )
    )
    # A symbol with no edges forms its own component.
    members_df = (
        symbols.selectExpr("symbol AS node")
        .join(connected_components(edges_df), "node", "left")
        .join(edges_df.groupBy("node").count(), "node", "left")
        .selectExpr(
            "node AS symbol",
            "coalesce(component, node) AS component",
            "coalesce(count, 0) AS links",
        )
        .transform(materialize)
    )
    groups_df = members_df.groupBy("component").agg(
        *alias_columns(group_symbol="min(symbol)", group_size="count(*)")
    )
    return members_df.join(lookup_side(groups_df), "component").selectExpr(
        "symbol", "group_symbol", "group_size", "links"
    )


def rank_anomaly_leaders(
    watchlists: DataFrame,
    bars: DataFrame,
    settings: Settings = DEFAULTS,
    max_delay: int = 2,
) -> DataFrame:
    """Rank symbols by PageRank, weighted by how often peers' price anomalies lag theirs by 1 to ``max_delay`` minutes."""
    # Build two bitmaps per symbol and chunk: anomalous minutes (`moves`) and the `max_delay` minutes after each (`wake`).
    mask_sql = f"shiftleft(1L, int(pmod(minute + delay, {CHUNK_MINUTES})))"
    bitmaps_df = materialize(
        bars.filter(is_price_move(settings))
        .select("symbol", period_index("window_start", MINUTE).alias("minute"))
        .selectExpr("*", f"explode(sequence(0, {max_delay})) AS delay")
        .groupBy(
            "symbol", F.expr(f"floor((minute + delay) / {CHUNK_MINUTES}) AS stretch")
        )
        .agg(
            *alias_columns(
                moves=f"bit_or(IF(delay = 0, {mask_sql}, 0))",
                wake=f"bit_or(IF(delay > 0, {mask_sql}, 0))",
            )
        )
    )
    anomalous_symbols_df = bitmaps_df.select("symbol").distinct()
    directed_pairs_df = generate_peer_pairs(
        watchlists, anomalous_symbols_df
    ).selectExpr("stack(2, symbol_a, symbol_b, symbol_b, symbol_a) AS (source, target)")
    followers_df = bitmaps_df.selectExpr("symbol AS source", "stretch", "moves")
    edges_df = (
        salted_join(followers_df, directed_pairs_df, ["source"], spread_by="stretch")
        .join(
            bitmaps_df.selectExpr("symbol AS target", "stretch", "wake"),
            ["target", "stretch"],
        )
        .filter("moves & wake != 0")
        .groupBy("source", "target")
        .agg(*alias_columns(weight="sum(bit_count(moves & wake))"))
    )
    return page_rank(anomalous_symbols_df.toDF("node"), edges_df).selectExpr(
        "node AS symbol", "in_degree AS followers", "score"
    )
