"""Small synthetic market dataset covering edge cases that daytime trading sessions never produce.

Trading spans midnight and the boundaries of the 28-day blocks that histories are partitioned into. It includes
a hot-key symbol, a constant-price symbol, a zero-volume symbol, and timestamps exactly on rule thresholds.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, bar, tick
from tickloom.schemas import MARKET_TABLE_SCHEMAS, TICK_SCHEMA

BLOCK_BOUNDARY = datetime(2024, 1, 18, tzinfo=UTC)
MINUTE = timedelta(minutes=1)

# Probability that each (symbol, exchange) listing trades in a given minute.
LISTINGS = {
    ("HOT", "NSE"): 1.0,
    ("HOT", "BSE"): 0.9,
    ("HOT", None): 0.8,
    ("HOT", ""): 0.2,
    ("hot", "NSE"): 0.9,
    ("All", "NSE"): 0.9,
    ("", "NSE"): 0.8,
    ("Ａ\U0001f4c8", "NSE"): 0.8,
    ("FLAT", "NSE"): 1.0,
    ("IDLE", "NSE"): 0.6,
    ("RARE", None): 0.05,
}


def write_market_data(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each market table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in MARKET_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_market(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    silver = _generate_silver_ticks(rng)
    bronze = _generate_bronze_ticks(rng, silver)
    return {
        "watchlists": _generate_watchlists(rng),
        "vendor_quotes": _generate_quotes(rng, silver),
        "tick_messages": _generate_messages(rng, bronze),
        "bronze_ticks": bronze,
        "silver_ticks": silver,
        "minute_bars": _bars(rng),
    }


def _bars(rng: random.Random) -> list[dict]:
    midnights = [BLOCK_BOUNDARY + timedelta(days=days) for days in (-84, -28, -27, 0)]
    minutes = [
        midnight + offset * MINUTE
        for midnight in midnights
        for offset in range(-45, 45)
    ]
    market_returns = [rng.gauss(0, 0.005) for _ in minutes]
    bars = []
    for (symbol, exchange), trade_probability in LISTINGS.items():
        price, beta = 100.0, rng.choice([0, 1, 1])
        for minute, market_return in zip(minutes, market_returns):
            bar_return = (
                0 if symbol == "FLAT" else beta * market_return + rng.gauss(0, 0.005)
            )
            open_price = price
            price = round(price * (1 + bar_return) * 4) / 4
            volume = (
                0
                if symbol == "IDLE"
                else rng.choice([0, 100, 300, int(50 * rng.paretovariate(1))])
            )
            if rng.random() < trade_probability:
                bars.append(
                    bar(
                        minute,
                        volume,
                        open_price,
                        price,
                        symbol,
                        exchange,
                        rng.randint(1, 4),
                    )
                )
    return bars


def _generate_silver_ticks(rng: random.Random) -> list[dict]:
    ticks = []
    for symbol in ("HOT", "hot", "All", "", "FLAT", "IDLE"):
        gap_seconds = [0.000001, 1, 3, 10, 10, 10, 10.000001, 60] + [
            300,
            300.000001,
            420,
        ] * (symbol != "HOT")
        event_time = BLOCK_BOUNDARY - 40 * MINUTE
        while event_time < BLOCK_BOUNDARY + 50 * MINUTE:
            price = (
                50.0
                if symbol == "FLAT"
                else rng.choice([99, 99.5, 100, 100, 100.05, 101, 105, 150])
            )
            volume = 0 if symbol == "IDLE" else rng.choice([0, 7, 100, 2**33])
            ticks.append(
                tick(
                    event_time,
                    price,
                    volume,
                    symbol,
                    rng.choice(["NSE", "NSE", "BSE", None]),
                )
            )
            event_time += timedelta(seconds=rng.choice(gap_seconds))
    rng.shuffle(ticks)
    return ticks


def _generate_bronze_ticks(rng: random.Random, silver: list[dict]) -> list[dict]:
    mutations = [{name: None} for name in TICK_SCHEMA.names]
    mutations += [
        {"price": price} for price in (0.0, -1.0, float("nan"), float("inf"), 77.0)
    ]
    mutations += [
        {"volume": -1},
        {"exchange": "BSE"},
        {"event_id": ""},
        {"source": "other"},
        {},
    ]
    duplicates = [
        row | rng.choice(mutations)
        for row in [*rng.sample(silver, 150), *[silver[0]] * 300]
    ]
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-30, 0, 0, 0, 5, 120, 600, 610, 4000, 90000)
    ]
    rows = []
    for row in silver + duplicates:
        ingested_at = (row["event_time"] or BLOCK_BOUNDARY) + rng.choice(delays)
        rows.append(
            row
            | {
                "ingested_at": ingested_at.replace(
                    second=ingested_at.second // 10 * 10, microsecond=0
                )
            }
        )
    arrival_numbers = rng.sample(range(2**40), len(rows))
    return [
        row | {"arrival_no": arrival_no}
        for row, arrival_no in zip(rows, arrival_numbers)
    ]


def _generate_messages(rng: random.Random, bronze: list[dict]) -> list[dict]:
    offsets = {0: -200, 1: 2**26 - 100, 2: 2**33}
    messages = []
    for row in bronze:
        event_time = row["event_time"]
        raw_time = event_time and rng.choice(
            [event_time.isoformat()] * 8 + [int(event_time.timestamp()), "soon"]
        )
        payload = json.dumps(
            {name: row[name] for name in TICK_SCHEMA.names} | {"event_time": raw_time}
        ).encode()
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 5, 64, 200])
        message = {
            "key": None if row["symbol"] is None else row["symbol"].encode(),
            # Some payloads are corrupted on purpose.
            "value": rng.choice(
                [payload] * 60 + [None, b"", payload[:50], b"\xff" + payload, b"[1]"]
            ),
            "partition_no": partition,
            "offset_no": offsets[partition],
            "received_at": min(row["ingested_at"], BLOCK_BOUNDARY + 600 * MINUTE),
        }
        messages += [message] * rng.choice([1] * 9 + [3])
    return messages


def _generate_quotes(rng: random.Random, silver: list[dict]) -> list[dict]:
    symbol_minutes = sorted(
        {
            (row["symbol"], row["event_time"].replace(second=0, microsecond=0))
            for row in silver
        }
    )
    quotes = []
    for symbol, minute in symbol_minutes:
        ticker = symbol + rng.choice([".NS"] * 6 + [".NS.NS", ".ns", ".BO"])
        for delay in rng.sample([0, 30, 60, 600, 660, 86400], rng.randint(1, 4)):
            quote = {
                "ticker": ticker,
                "bar_time": minute,
                "close": rng.choice([100.0] * 6 + [99.0, 0.0, None, float("nan")]),
                "volume": rng.choice(
                    [5.0] * 8 + [-2.5, 2.0**63, None, float("nan"), float("-inf")]
                ),
                "fetched_at": minute + timedelta(seconds=delay),
            }
            quotes += [quote] * rng.choice([1, 1, 2])
    return quotes


def _generate_watchlists(rng: random.Random) -> list[dict]:
    tickers = sorted(
        {symbol + suffix for symbol, _ in LISTINGS for suffix in ("", ".NS", ".NS.NS")}
    )
    return [
        {"list_id": 2**35 + i, "ticker": ticker}
        for i in range(12)
        for ticker in rng.choices([*tickers, None, "UNKNOWN.NS"], k=4)
        + ["HOT.NS"] * (i % 3)
    ]
