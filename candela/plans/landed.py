"""Jobs over landed bar CSV lines: loaders, quarantine and time-column report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import job_dir, use_utc
from candela.sources import landed
from candela.sources.csv_candles import read_csv_text


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return landed.read_bar_text(spark, root)


def bar_text_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return landed.quarantine_lines(_lines(spark, root))


def landed_file_time_column(spark: SparkSession, root: str) -> DataFrame:
    return landed.file_time_columns(_lines(spark, root))


def load_landed_bars_strict(spark: SparkSession, root: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Strict load; rejected files and bad lines go to quarantine tables.

    Raises ValueError when no file is accepted.
    """
    return strict_bars(_lines(spark, root), quarantine_dir)


def strict_bars(lines: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Strict load of landed lines, from whatever source they come."""
    q = quarantine_dir or job_dir(lines.sparkSession, "quarantine")
    files = landed.file_time_columns(lines)
    files.where(F.col("strict_column").isNull()).select("file_name", "n_lines") \
         .write.mode("errorifexists").parquet(f"{q}/rejected_files")
    landed.quarantine_lines(lines).write.mode("errorifexists").parquet(f"{q}/bad_lines")
    if files.where(F.col("strict_column").isNotNull()).isEmpty():
        raise ValueError("no landed file has a time column that parses completely")
    return landed.load_strict(lines)


def load_landed_bars_lenient(spark: SparkSession, root: str,
                             quarantine_dir: str | None = None) -> DataFrame:
    """Lenient load; bad lines go to a quarantine table."""
    lines = _lines(spark, root)
    q = quarantine_dir or job_dir(spark, "quarantine")
    landed.quarantine_lines(lines).write.mode("errorifexists").parquet(f"{q}/bad_lines")
    return landed.load_lenient(lines)


def csv_bars(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """Strict load of CSV files (line_id, line_no, datetime, date, ...) whose headers may differ.

    Columns are matched by name. Each file lies in a folder ``file_name=...`` that keeps its landed name.
    """
    use_utc(spark)
    lines = read_csv_text(spark, path, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False)
    decoded = lambda c: F.url_decode(F.regexp_replace(c, "[+]", "%2B"))
    # The folder's name is escaped once as a partition value and once in the file's address.
    landed_name = decoded(decoded(F.regexp_extract("file_name", "/file_name=([^/]*)/", 1)))
    for c in landed.TIME_CANDIDATES:
        if c not in lines.columns:
            lines = lines.withColumn(c, F.lit(None).cast("string"))
    return strict_bars(lines.withColumns({"file_name": landed_name, "line_id": F.col("line_id").cast("long"),
                                          "line_no": F.col("line_no").cast("int")}), quarantine_dir)


LOADERS = {"strict": load_landed_bars_strict, "lenient": load_landed_bars_lenient}


def load_bars_in_time_order(spark: SparkSession, root: str, loader: str = "strict") -> DataFrame:
    """All landed lines as one table in time order, missing times last."""
    return LOADERS[loader](spark, root).orderBy(F.col("ts").asc_nulls_last())


# ---------------------------------------------------------------- reference SQL

_ISO = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_NUM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_MISS = r"^(nan|[+-]?inf(inity)?)$"


_ZONED = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def _parsed(c: str) -> str:
    """ISO text to an instant; zone-less text is read as UTC whatever the session zone."""
    zoned = f"CASE WHEN regexp_matches({c}, '{_ZONED}') THEN {c} ELSE {c} || '+00' END"
    return f"CASE WHEN regexp_matches({c}, '{_ISO}') THEN try_cast({zoned} AS TIMESTAMPTZ) END"


def _fails(c: str) -> str:
    return f"(coalesce({c}, '') <> '' AND {_parsed(c)} IS NULL)"


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_trim(c)} = '' OR regexp_matches(lower({_trim(c)}), '{_MISS}'))"


def _bad(c: str) -> str:
    return f"(NOT {_missing(c)} AND NOT regexp_matches({_trim(c)}, '{_NUM}'))"


def _num(c: str) -> str:
    return f"CASE WHEN NOT {_missing(c)} AND NOT {_bad(c)} THEN CAST({_trim(c)} AS DOUBLE) END AS {c}"


_FIELDS = ["open", "high", "low", "close", "volume"]

BAR_TEXT_QUARANTINE_SQL = f"""SELECT line_id, file_name, line_no,
  list_filter([{", ".join(f"CASE WHEN {_bad(c)} THEN '{c}' END" for c in _FIELDS)}],
              lambda x: x IS NOT NULL) AS bad_columns
FROM bar_text WHERE {" OR ".join(_bad(c) for c in _FIELDS)}"""

_FILES_CTE = f"""files AS (
  SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (WHERE coalesce(datetime, '') <> '') AS dt_present,
    count(*) FILTER (WHERE {_fails("datetime")}) AS dt_failed,
    count(*) FILTER (WHERE coalesce(date, '') <> '') AS d_present,
    count(*) FILTER (WHERE {_fails("date")}) AS d_failed
  FROM bar_text GROUP BY file_name
),
choice AS (
  SELECT file_name, n_lines,
    CASE WHEN dt_present > 0 AND dt_failed = 0 THEN 'datetime'
         WHEN d_present > 0 AND d_failed = 0 THEN 'date' END AS strict_column,
    CASE WHEN dt_present > 0 THEN 'datetime' WHEN d_present > 0 THEN 'date' END AS lenient_column,
    CASE WHEN dt_present > 0 THEN dt_failed WHEN d_present > 0 THEN d_failed ELSE 0 END AS n_unparsed
  FROM files
)"""

LANDED_FILE_TIME_COLUMN_SQL = f"""WITH {_FILES_CTE}
SELECT file_name, n_lines, strict_column, lenient_column, CAST(n_unparsed AS BIGINT) AS n_unparsed
FROM choice"""


def _load_sql(column: str) -> str:
    good = " AND ".join(f"NOT {_bad(c)}" for c in _FIELDS)
    accepted = "AND strict_column IS NOT NULL" if column == "strict_column" else ""
    return f"""WITH {_FILES_CTE}
SELECT line_id, file_name, line_no,
  CASE WHEN {column} = 'datetime' THEN {_parsed("datetime")}
       WHEN {column} = 'date' THEN {_parsed("date")} END AS ts,
  symbol, {", ".join(_num(f) for f in _FIELDS)}
FROM bar_text JOIN choice USING (file_name)
WHERE {good} {accepted}"""


LOAD_LANDED_BARS_STRICT_SQL = _load_sql("strict_column")
LOAD_LANDED_BARS_LENIENT_SQL = _load_sql("lenient_column")
