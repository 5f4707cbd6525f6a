"""Candle tables landed as CSV files with a header row.

Columns are read as text (no inference pass) and typed by the loaders:

* :func:`load_strict` takes the first of ``Datetime, datetime, Date, date,
  timestamp`` -- then the first column -- whose every non-empty value parses
  as an ISO instant, and fails when none does.
* :func:`load_lenient` takes the first present of ``Datetime, datetime,
  Date, date, index`` (else the first column); values that do not parse
  become NULL and their rows stay.

Both rename the chosen column to ``ts`` (UTC), lower-case the OHLCV names
and cast prices and volume to DOUBLE. Names are matched exactly in Python
first, since Spark resolves ``Date`` and ``date`` alike.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.numeric import finite_or_null
from candela.functions.text import instant_fails, is_blank, parse_instant

STRICT_CANDIDATES = ["Datetime", "datetime", "Date", "date", "timestamp"]
LENIENT_CANDIDATES = ["Datetime", "datetime", "Date", "date", "index"]
OHLCV = ["open", "high", "low", "close", "volume"]


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(path, header): the first line of every file under ``path``."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"))
    # Within a task lines are numbered in reading order, and one task reads a file's beginning.
    return lines.where("_start = 0").groupBy("path").agg(F.min_by("value", "_at").alias("header"))


def read_csv_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """Every column as text, plus the source file's name in ``file_name``.

    Files may order their columns differently or lack some: there is one scan for
    each distinct header, and the scans are united by column name, whatever its
    case. A missing column is NULL. ``options`` go to the CSV reader.
    """
    reader = spark.read.options(header=True, inferSchema=False, enforceSchema=False, **options)
    alike: dict[str, list[str]] = {}
    for r in file_headers(spark, path).orderBy("header", "path").collect():  # one row for each file
        alike.setdefault(r.header, []).append(unquote(r.path))
    if not alike:
        raise FileNotFoundError(f"no CSV files under {path}")
    scans = [reader.csv(files).withColumn("file_name", F.col("_metadata.file_path")) for files in alike.values()]
    return union_candles(*scans)


def _ordered(df: DataFrame, candidates: list[str]) -> list[str]:
    names = [c for c in candidates if c in df.columns]
    first = df.columns[0]
    return names + ([first] if first not in names else [])


def _with_time(df: DataFrame, column: str) -> DataFrame:
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(parse_instant(F.col(f"`{column}`")).alias("ts"), *others)


def strict_time_column(df: DataFrame, candidates=STRICT_CANDIDATES) -> str:
    """The first candidate holding values that all parse; ValueError if none.

    One aggregate pass counts values and failures of every candidate.
    """
    cols = _ordered(df, candidates)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(~is_blank(F.col(f"`{c}`"))).alias(f"p{i}"),
                 F.count_if(instant_fails(F.col(f"`{c}`"))).alias(f"f{i}")]
    r = df.agg(*aggs).first()
    for i, c in enumerate(cols):
        if r[f"p{i}"] > 0 and r[f"f{i}"] == 0:
            return c
    raise ValueError(f"no valid time column among {cols}")


def lenient_time_column(df: DataFrame, candidates=LENIENT_CANDIDATES) -> str:
    present = [c for c in candidates if c in df.columns]
    return present[0] if present else df.columns[0]


def cast_ohlcv(df: DataFrame) -> DataFrame:
    """Lower-case the OHLCV names and cast them to DOUBLE.

    The cast is ANSI: a value that is not a number fails the job rather than
    turning into NULL. NaN and infinities become NULL.
    """
    renamed = df
    for c in df.columns:
        if c.lower() in OHLCV and c != c.lower():
            renamed = renamed.withColumnRenamed(c, c.lower())
    return renamed.withColumns({c: finite_or_null(F.col(c).cast("double"))
                                for c in OHLCV if c in renamed.columns})


def load_strict(df: DataFrame) -> DataFrame:
    return cast_ohlcv(_with_time(df, strict_time_column(df)))


def load_lenient(df: DataFrame) -> DataFrame:
    return cast_ohlcv(_with_time(df, lenient_time_column(df)))


def tag_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Add a constant ``symbol`` column to one symbol's bars."""
    return df.withColumn("symbol", F.lit(symbol))


def union_candles(*tables: DataFrame) -> DataFrame:
    """Stack candle tables by column name, keeping duplicates; missing columns are NULL."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
