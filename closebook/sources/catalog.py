"""Default instrument catalog for users without their own instruments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.schemas import COMMODITY, INDEX, TABLES

# Major stock indices tracked by default, as (country, display name, ticker).
INDICES = (
    ("USA", "S&P 500", "^GSPC"),
    ("UK", "FTSE 100", "^FTSE"),
    ("Germany", "DAX", "^GDAXI"),
    ("Japan", "Nikkei 225", "^N225"),
    ("China", "Hang Seng", "^HSI"),
    ("France", "CAC 40", "^FCHI"),
    ("Italy", "FTSE MIB", "FTSEMIB.MI"),
    ("Canada", "S&P/TSX Comp.", "^GSPTSE"),
    ("Australia", "ASX 200", "^AXJO"),
    ("South Korea", "KOSPI Composite Index", "^KS11"),
    ("India", "Nifty 50", "^NSEI"),
    ("Brazil", "Bovespa", "^BVSP"),
    ("Mexico", "IPC Mexico", "^MXX"),
    ("Indonesia", "IDX Composite", "^JKSE"),
    ("South Africa", "Satrixx 40 ETF", "STX40.JO"),
)

# Commodity futures tracked by default, as (display name, ticker).
COMMODITIES = (
    ("Gold", "GC=F"),
    ("Silver", "SI=F"),
    ("Platinum", "PL=F"),
    ("Crude Oil (WTI)", "CL=F"),
    ("Brent Crude", "BZ=F"),
    ("Natural Gas", "NG=F"),
    ("Copper", "HG=F"),
)


def starter_catalog(spark: SparkSession) -> DataFrame:
    """Return the default instruments in the ``instruments`` schema, with a null ``exchange_id``."""
    rows = [(ticker, name, country, INDEX, None) for country, name, ticker in INDICES]
    rows += [(ticker, name, None, COMMODITY, None) for name, ticker in COMMODITIES]
    return spark.createDataFrame(rows, TABLES["instruments"])
