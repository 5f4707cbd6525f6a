"""Symbol universe from raw exchange listings.

Each raw listing value is normalised (Unicode white space stripped,
upper-cased, '.' to '-'); the rules then see the normalised value. A symbol
survives when it is not a warrant/right/preferred/bankrupt code (longer than
four characters ending in W, R, P or Q) and is a plain ticker (1 to 6 of A-Z,
0-9, '-'). The universe is the distinct set of survivors across listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.symbols import excluded_suffix, normalize_symbol, plain_ticker

LISTINGS = ["sp500", "nasdaq", "dow", "other"]


def normalize_listing(entries: DataFrame, raw: str = "raw_symbol") -> DataFrame:
    """Adds symbol, excluded_suffix, plain and kept; both flags false on NULL."""
    sym = normalize_symbol(raw)
    df = entries.withColumn("symbol", sym)
    notnull = F.col("symbol").isNotNull()
    return df.withColumns({
        "excluded_suffix": F.coalesce(excluded_suffix("symbol"), F.lit(False)) & notnull,
        "plain": F.coalesce(plain_ticker("symbol"), F.lit(False)) & notnull,
    }).withColumn("kept", notnull & ~F.col("excluded_suffix") & F.col("plain"))


def clean_universe(entries: DataFrame, raw: str = "raw_symbol") -> DataFrame:
    """One row per distinct surviving symbol, whatever listing or spelling."""
    n = normalize_listing(entries.select(raw), raw)
    return n.where("kept").select("symbol").distinct()


def universe_by_listing(entries: DataFrame) -> DataFrame:
    """Per universe symbol: which of the four listings carry it, and how many."""
    n = normalize_listing(entries).where("kept")
    flags = [F.max(F.col("listing") == name).alias(f"in_{name}") for name in LISTINGS]
    g = n.groupBy("symbol").agg(*flags)
    count = sum(F.col(f"in_{name}").cast("int") for name in LISTINGS)
    return g.select("symbol", count.cast("int").alias("n_listings"),
                    *[f"in_{name}" for name in LISTINGS])


def rejected_symbols(entries: DataFrame) -> DataFrame:
    """Rejected normalised values with the first failing rule and their frequency."""
    n = normalize_listing(entries)
    reason = (F.when(F.col("symbol").isNull(), "null")
               .when(F.col("excluded_suffix"), "suffix")
               .when(~F.col("plain"), "not_plain"))
    r = n.where(~F.col("kept")).withColumn("reason", reason)
    return r.groupBy("symbol", "reason").agg(F.count(F.lit(1)).alias("n_entries"))


def coverage(universe: DataFrame, candles: DataFrame) -> DataFrame:
    """Universe symbols against the candles on hand (exact symbol match).

    Per-symbol candle stats are an aggregate first, so the full outer join
    sees one row per symbol on each side.
    """
    stats = candles.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"),
                                          F.min("ts").alias("first_ts"),
                                          F.max("ts").alias("last_ts"))
    u = universe.select("symbol", F.lit(True).alias("in_universe"))
    j = u.join(stats, "symbol", "full_outer")
    return j.select("symbol", F.coalesce("in_universe", F.lit(False)).alias("in_universe"),
                    F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"),
                    "first_ts", "last_ts")
