"""Ticker-to-symbol conversion and symbol normalization."""

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The two exchanges, and the quote vendor's suffix for tickers on the primary exchange.
PRIMARY_EXCHANGE = "NSE"
SECONDARY_EXCHANGE = "BSE"
TICKER_SUFFIX = ".NS"

_PADDING = " \t\r\n"


def ticker_to_symbol(ticker: str, suffix: str = TICKER_SUFFIX) -> Column:
    """Remove every literal occurrence of ``suffix`` from a vendor ticker."""
    return F.replace(ticker, F.lit(suffix), F.lit(""))


def normalize_symbol(symbol: str, suffix: str = TICKER_SUFFIX) -> Column:
    """Return the canonical form of a symbol.

    Applies NFKC normalization, trims whitespace, uppercases a-z and strips one trailing ``suffix``. Spark has
    no Unicode normalization, so that step runs in a pandas UDF: apply this to distinct symbols, not to ticks.
    """

    @F.pandas_udf("string")
    def nfkc(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFKC")

    letters = "abcdefghijklmnopqrstuvwxyz"
    uppercased = F.translate(
        F.btrim(nfkc(symbol), F.lit(_PADDING)), letters, letters.upper()
    )
    return F.regexp_replace(uppercased, re.escape(suffix) + r"\z", "")
