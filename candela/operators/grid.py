"""Regular sessions on a gap-free minute grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.clock import RTH_FIRST_MINUTE, RTH_LAST_MINUTE, local_minute_of_day, utc_date

PRICES = ["open", "high", "low", "close"]


def minute_grid(rth: DataFrame) -> DataFrame:
    """One row per minute of every session in which a symbol has a regular-hours candle.

    Of several candles in a minute the latest stays, as stored. A minute without one has volume 0
    and the latest known close as all four prices, carried over from earlier days if need
    be; they are NULL before the first close.

    Each candle writes the empty minutes up to the next one, and a day's first candle those
    before it. So no grid is joined, and no task holds more than one symbol's day.
    """
    kept = (rth.groupBy("symbol", F.date_trunc("minute", "ts").alias("_minute"))
            .agg(F.max(F.struct("ts", *PRICES, "volume")).alias("_c"))
            # A session lies within one UTC day.
            .select("symbol", "_minute", utc_date("_minute").alias("_day"), *[f"_c.{c}" for c in (*PRICES, "volume")]))
    last_close = F.max(F.when(F.col("close").isNotNull(), F.struct("_minute", "close")))["close"]
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (kept.groupBy("symbol", "_day").agg(last_close.alias("_close"))
            .select("symbol", "_day", F.last("_close", ignorenulls=True).over(earlier).alias("_carried")))
    minute = F.expr("INTERVAL 1 MINUTE")
    day = Window.partitionBy("symbol", "_day").orderBy("_minute")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minute_of_day = local_minute_of_day("_minute")
    first = F.col("_minute") - F.make_dt_interval(mins=minute_of_day - RTH_FIRST_MINUTE)
    last = F.col("_minute") + F.make_dt_interval(mins=F.lit(RTH_LAST_MINUTE) - minute_of_day)
    placed = kept.join(days, ["symbol", "_day"]).withColumns({
        "_known": F.coalesce(F.last("close", ignorenulls=True).over(so_far), F.col("_carried")),
        "_until": F.coalesce(F.lead("_minute").over(day) - minute, last),
        "_from": F.when(F.row_number().over(day) == 1, first).otherwise(F.col("_minute"))})

    def row(ts):
        own = ts == F.col("_minute")
        price = F.when(ts < F.col("_minute"), F.col("_carried")).otherwise(F.col("_known"))
        return F.struct(ts.alias("ts"), *[F.when(own, F.col(c)).otherwise(price).alias(c) for c in PRICES],
                        F.when(own, F.col("volume")).otherwise(0.0).alias("volume"), (~own).alias("is_filled"))

    minutes = F.sequence("_from", "_until", minute)
    return placed.select("symbol", F.explode(minutes).alias("_ts"), "_minute", "_carried", "_known", *PRICES,
                         "volume").select("symbol", row(F.col("_ts")).alias("_r")).select("symbol", "_r.*")
