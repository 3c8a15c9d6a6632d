"""Market-wide and cross-stock analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import market, peers
from tickloom.operators.price_checks import compute_exchange_price_gaps
from tickloom.operators.returns import filter_by_exchange, stock_returns
from tickloom.plans import shared_sql as sql
from tickloom.sources.tables import load


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers, losers and most active listings for each date."""
    return market.rank_top_movers(load(spark, data_dir, "minute_bars"))


DAILY_TOP_MOVERS_SQL = f"""
WITH days AS (
    SELECT window_start::DATE AS trade_date, symbol, exchange, arg_min(open_price, window_start) AS opened,
           (arg_max(close_price, window_start) - opened) / opened * 100 AS change_pct,
           sum(total_volume)::BIGINT AS total_volume, sum(tick_count)::BIGINT AS tick_count
    FROM minute_bars GROUP BY trade_date, symbol, exchange),
entries AS (
    SELECT *, 'gainers' AS board, {sql.round_sql("change_pct", 4)} AS merit FROM days WHERE change_pct > 0
    UNION ALL SELECT *, 'losers', {sql.round_sql("-change_pct", 4)} FROM days WHERE change_pct < 0
    UNION ALL SELECT *, 'most_active', tick_count FROM days)
SELECT trade_date, board, (row_number() OVER best_first)::INT AS rank_no,
       symbol, exchange, change_pct, total_volume, tick_count
FROM entries WINDOW best_first AS (PARTITION BY trade_date, board ORDER BY merit DESC, {sql.LISTING_ORDER})
QUALIFY rank_no <= 10
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining stocks per exchange and minute, and flag market-wide shocks."""
    return market.compute_market_breadth(load(spark, data_dir, "minute_bars"))


MARKET_BREADTH_SQL = """
SELECT exchange, window_start, advancing, declining, unchanged,
       (sum(advancing - declining) OVER so_far)::BIGINT AS advance_decline_line, price_anomalies,
       price_anomalies >= 3 AND 4 * price_anomalies >= bars AS is_market_wide
FROM (SELECT exchange, window_start, count(*) AS bars, count(*) FILTER (price_change > 0) AS advancing,
             count(*) FILTER (price_change < 0) AS declining, count(*) FILTER (price_change = 0) AS unchanged,
             count(*) FILTER (abs(price_change_pct) >= 1) AS price_anomalies
      FROM minute_bars GROUP BY ALL)
WINDOW so_far AS (PARTITION BY exchange, window_start::DATE ORDER BY window_start)
"""


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's volume and tick count into fifteen-minute time-of-day buckets."""
    return market.compute_volume_profiles(load(spark, data_dir, "minute_bars"))


INTRADAY_VOLUME_PROFILE_SQL = """
SELECT symbol, (hour(window_start) * 4 + minute(window_start) // 15)::INT AS slot,
       sum(total_volume)::BIGINT AS total_volume, sum(tick_count)::BIGINT AS tick_count,
       median(total_volume) AS median_bar_volume,
       sum(total_volume) / nullif(sum(sum(total_volume)) OVER (PARTITION BY symbol), 0) AS volume_share
FROM minute_bars GROUP BY symbol, slot
"""


def cross_exchange_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price gaps between each BSE tick and the preceding NSE tick, per symbol and date."""
    return compute_exchange_price_gaps(load(spark, data_dir, "silver_ticks"))


CROSS_EXCHANGE_PRICE_GAPS_SQL = f"""
WITH gaps AS (
    SELECT bse.symbol, bse.event_time::DATE AS trade_date,
           CASE WHEN bse.event_time - nse.event_time <= INTERVAL 60 SECOND
                THEN abs(bse.price - nse.price) / nse.price * 100 END AS gap
    FROM (SELECT * FROM silver_ticks WHERE exchange = 'BSE') bse
    ASOF LEFT JOIN (SELECT * FROM silver_ticks WHERE exchange = 'NSE') nse
      ON bse.symbol = nse.symbol AND bse.event_time > nse.event_time)
SELECT symbol, trade_date, count(*) AS bse_ticks, count(gap) AS matched_ticks, avg(gap) AS mean_gap_pct,
       max(gap) AS max_gap_pct, count(*) FILTER ({sql.round_sql("gap", 4)} >= 0.5) AS wide_gaps
FROM gaps GROUP BY symbol, trade_date
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the rest of the market from one-minute returns."""
    return market.compute_betas(stock_returns(load(spark, data_dir, "minute_bars")))


MARKET_BETA_SQL = f"""
WITH paired AS (
    SELECT symbol, r, avg(r) OVER (PARTITION BY window_start ROWS BETWEEN UNBOUNDED PRECEDING
                                   AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rest
    FROM {sql.RETURNS} WHERE exchange = 'NSE' QUALIFY rest IS NOT NULL)
SELECT symbol, count(*) AS return_count,
       CASE WHEN max(rest) > min(rest) THEN if(max(r) > min(r), regr_slope(r, rest), 0) END AS beta,
       CASE WHEN max(rest) > min(rest) AND max(r) > min(r) THEN corr(r, rest) END AS correlation
FROM paired GROUP BY symbol HAVING count(*) >= 20
"""


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of one-minute returns for stocks that share a watchlist."""
    returns = stock_returns(load(spark, data_dir, "minute_bars"))
    return peers.compute_peer_correlations(load(spark, data_dir, "watchlists"), returns)


WATCHLIST_CORRELATIONS_SQL = f"""
WITH returns AS (SELECT * FROM {sql.RETURNS} WHERE exchange = 'NSE'),
peers AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_lists
    FROM {sql.WATCHED_SYMBOLS} a JOIN {sql.WATCHED_SYMBOLS} b ON a.list_id = b.list_id AND a.symbol < b.symbol GROUP BY ALL)
SELECT symbol_a, symbol_b, shared_lists, count(*) AS common_minutes,
       CASE WHEN max(a.r) > min(a.r) AND max(b.r) > min(b.r) THEN corr(a.r, b.r) END AS correlation
FROM peers JOIN returns a ON a.symbol = symbol_a
JOIN returns b ON b.symbol = symbol_b AND b.window_start = a.window_start
GROUP BY symbol_a, symbol_b, shared_lists HAVING count(*) >= 20
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-moving stocks into connected components of the watchlist correlation graph."""
    symbols = (
        filter_by_exchange(load(spark, data_dir, "minute_bars"))
        .select("symbol")
        .distinct()
    )
    return peers.comovement_groups(symbols, watchlist_correlations(spark, data_dir))


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS node, unnest([symbol_b, symbol_a]) AS neighbour
    FROM ({WATCHLIST_CORRELATIONS_SQL}) WHERE correlation >= 0.4),
reached AS (
    SELECT DISTINCT symbol, symbol AS node FROM minute_bars WHERE exchange = 'NSE'
    UNION SELECT symbol, neighbour FROM reached JOIN links USING (node))
SELECT symbol, min(node) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.node = symbol) AS links
FROM reached GROUP BY symbol
"""


def anomaly_leader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stocks with PageRank by how often their price anomalies precede those of watchlist peers."""
    return peers.rank_anomaly_leaders(
        load(spark, data_dir, "watchlists"), load(spark, data_dir, "minute_bars")
    )


ANOMALY_LEADER_RANK_SQL = f"""
WITH RECURSIVE moves AS (SELECT DISTINCT symbol, window_start FROM minute_bars WHERE abs(price_change_pct) >= 1),
nodes AS MATERIALIZED (SELECT symbol, count(*) OVER () AS n FROM moves GROUP BY symbol),
edges AS MATERIALIZED (
    SELECT later.symbol AS source, first.symbol AS target, count(DISTINCT later.window_start) AS weight
    FROM moves later JOIN moves first
      ON later.window_start BETWEEN first.window_start + INTERVAL 1 MINUTE
                                AND first.window_start + INTERVAL 2 MINUTE
    WHERE later.symbol != first.symbol AND (later.symbol, first.symbol) IN (
        SELECT (a.symbol, b.symbol) FROM {sql.WATCHED_SYMBOLS} a JOIN {sql.WATCHED_SYMBOLS} b USING (list_id))
    GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share FROM edges
    UNION ALL
    SELECT symbol, unnest((SELECT list(symbol) FROM nodes)), 1 / n
    FROM nodes WHERE symbol NOT IN (SELECT source FROM edges)
    UNION ALL SELECT symbol, symbol, 0 FROM nodes),
scores AS (
    SELECT symbol, n, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT target, n, step + 1, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON source = symbol WHERE step < 20 GROUP BY target, n, step)
SELECT symbol, (SELECT count(*) FROM edges WHERE target = symbol) AS followers, score
FROM scores WHERE step = 20
"""
