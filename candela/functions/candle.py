"""Shape of a single bar relative to its price."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.functions.numeric import ratio


def hl_range(high="high", low="low", close="close") -> Column:
    """(high - low) / close; NULL on a NULL input or a zero close."""
    return ratio(F.col(high) - F.col(low), F.col(close))


def body(open_="open", close="close") -> Column:
    """Signed body (close - open) / open."""
    return ratio(F.col(close) - F.col(open_), F.col(open_))


def _all_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def upper_wick(open_="open", high="high", close="close") -> Column:
    """(high - max(open, close)) / close; NULL when any input is NULL.

    ``greatest`` skips NULLs, hence the explicit guard.
    """
    top = F.greatest(F.col(open_), F.col(close))
    return F.when(_all_present(open_, high, close),
                  ratio(F.col(high) - top, F.col(close)))


def lower_wick(open_="open", low="low", close="close") -> Column:
    """(min(open, close) - low) / close; NULL when any input is NULL."""
    bottom = F.least(F.col(open_), F.col(close))
    return F.when(_all_present(open_, low, close),
                  ratio(bottom - F.col(low), F.col(close)))
