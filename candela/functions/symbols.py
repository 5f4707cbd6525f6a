"""Symbol clean-up rules for raw exchange listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last letters that mark warrants, rights, preferred shares and bankrupt issues.
EXCLUDED_SUFFIXES = ["W", "R", "P", "Q"]
# Longest symbol that may still end in one of those letters.
SUFFIX_MIN_LENGTH = 4
# A plain ticker: 1 to 6 of A-Z, 0-9 or hyphen (for share classes like BRK-B).
PLAIN_TICKER_PATTERN = r"\A[A-Z0-9-]{1,6}\z"
# Unicode white space that a strip removes (tabs, newlines, no-break spaces...).
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def normalize_symbol(col) -> Column:
    """Strip surrounding Unicode white space, upper-case, '.' to '-'."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.translate(F.upper(stripped), ".", "-")


def excluded_suffix(col) -> Column:
    """Longer than four characters and ending in W, R, P or Q."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) > SUFFIX_MIN_LENGTH) & F.substring(c, -1, 1).isin(EXCLUDED_SUFFIXES)


def plain_ticker(col) -> Column:
    """1 to 6 characters, each A-Z, 0-9 or '-'."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(PLAIN_TICKER_PATTERN)
