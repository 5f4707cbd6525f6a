"""Exchange clock: US regular trading hours judged in New York wall time.

All functions assume the session time zone is UTC (see
:func:`candela.session.use_utc`); bar times are UTC instants.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_TZ = "America/New_York"
# Regular session: 09:30 to 16:00 New York time, both minutes included.
RTH_FIRST_MINUTE = 9 * 60 + 30
RTH_LAST_MINUTE = 16 * 60


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts="ts", tz: str = EXCHANGE_TZ) -> Column:
    """Wall-clock time in ``tz`` (daylight saving applied) as TIMESTAMP_NTZ."""
    return F.from_utc_timestamp(as_col(ts), tz).cast("timestamp_ntz")


def local_weekday(ts="ts", tz: str = EXCHANGE_TZ) -> Column:
    """0 for Monday .. 6 for Sunday, in ``tz``."""
    return F.weekday(local_time(ts, tz))


def local_minute_of_day(ts="ts", tz: str = EXCHANGE_TZ) -> Column:
    lt = local_time(ts, tz)
    return F.hour(lt) * 60 + F.minute(lt)


def local_date(ts="ts", tz: str = EXCHANGE_TZ) -> Column:
    return F.to_date(local_time(ts, tz))


def utc_date(ts="ts") -> Column:
    """Calendar day of a UTC instant (session time zone UTC)."""
    return F.to_date(as_col(ts))


def is_regular_hours(ts="ts", tz: str = EXCHANGE_TZ,
                     first_minute: int = RTH_FIRST_MINUTE,
                     last_minute: int = RTH_LAST_MINUTE) -> Column:
    """Monday to Friday and minute of day in [first_minute, last_minute].

    Seconds and exchange holidays are ignored, so 16:00:59 is still inside.
    """
    minute = local_minute_of_day(ts, tz)
    return (local_weekday(ts, tz) <= 4) & minute.between(first_minute, last_minute)
