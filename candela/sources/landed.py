"""Landed bar CSV lines: choose each file's time column, parse, quarantine.

Landed files do not agree on where the bar time is: most write ``datetime``
with a New York offset, others ``date`` as UTC text, some carry junk. The
choice is made per file from one aggregate over its lines (a small table,
one row per file) that is joined back to the lines.

* strict: the first candidate (``datetime``, then ``date``) that holds a
  non-empty value and whose every non-empty value parses; a file with none is
  rejected whole.
* lenient: ``datetime`` if the file holds any non-empty value there, else
  ``date``; values that do not parse become NULL and the line stays.

A line is bad when a numeric field holds text that is neither a number nor a
missing marker (empty, NaN, infinity); bad lines are quarantined by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.text import instant_fails, is_blank, number_is_bad, parse_instant, parse_number
from candela.sources.tables import read_table

TIME_CANDIDATES = ["datetime", "date"]
NUMERIC_FIELDS = ["open", "high", "low", "close", "volume"]
OUTPUT = ["line_id", "file_name", "line_no", "ts", "symbol", *NUMERIC_FIELDS]


def read_bar_text(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_text")


def bad_columns(lines: DataFrame) -> DataFrame:
    """Adds ``bad_columns``: names of unreadable numeric fields, in field order."""
    flags = F.array(*[F.when(number_is_bad(c), F.lit(c)) for c in NUMERIC_FIELDS])
    return lines.withColumn("bad_columns", F.filter(flags, lambda x: x.isNotNull()))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """line_id, file_name, line_no, bad_columns for lines with a bad field."""
    b = bad_columns(lines)
    return (b.where(F.size("bad_columns") > 0)
             .select("line_id", "file_name", "line_no", "bad_columns"))


def file_time_columns(lines: DataFrame) -> DataFrame:
    """Per file: n_lines, strict_column, lenient_column, n_unparsed."""
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    for c in TIME_CANDIDATES:
        aggs += [F.count_if(~is_blank(c)).alias(f"_{c}_present"),
                 F.count_if(instant_fails(c)).alias(f"_{c}_failed")]
    per_file = lines.groupBy("file_name").agg(*aggs)
    strict = None
    lenient = None
    for c in reversed(TIME_CANDIDATES):
        present = F.col(f"_{c}_present") > 0
        clean = present & (F.col(f"_{c}_failed") == 0)
        strict = F.when(clean, F.lit(c)).otherwise(strict if strict is not None else F.lit(None))
        lenient = F.when(present, F.lit(c)).otherwise(lenient if lenient is not None else F.lit(None))
    per_file = per_file.withColumns({"strict_column": strict.cast("string"),
                                     "lenient_column": lenient.cast("string")})
    unparsed = F.coalesce(*[F.when(F.col("lenient_column") == c, F.col(f"_{c}_failed"))
                            for c in TIME_CANDIDATES], F.lit(0))
    return per_file.select("file_name", "n_lines", "strict_column", "lenient_column",
                           unparsed.cast("long").alias("n_unparsed"))


def _load(lines: DataFrame, choice: str, accepted_only: bool) -> DataFrame:
    files = file_time_columns(lines).select("file_name", F.col(choice).alias("_col"))
    if accepted_only:
        files = files.where(F.col("_col").isNotNull())
    j = lines.join(files, "file_name", "inner")
    source = F.coalesce(*[F.when(F.col("_col") == c, F.col(c)) for c in TIME_CANDIDATES])
    j = bad_columns(j).where(F.size("bad_columns") == 0)
    return j.select("line_id", "file_name", "line_no", parse_instant(source).alias("ts"),
                    "symbol", *[parse_number(c).alias(c) for c in NUMERIC_FIELDS])


def load_strict(lines: DataFrame) -> DataFrame:
    """Good lines of accepted files, timed by the file's strict column."""
    return _load(lines, "strict_column", accepted_only=True)


def load_lenient(lines: DataFrame) -> DataFrame:
    """Good lines of every file, timed by the file's lenient column."""
    return _load(lines, "lenient_column", accepted_only=False)


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files the strict loader rejects: no candidate column parses completely."""
    return file_time_columns(lines).where(F.col("strict_column").isNull())
