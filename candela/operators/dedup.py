"""Keep the latest version of each key.

Landed tables repeat keys: bars are re-fetched with revised values, scores are
logged again, files land twice. The latest version is chosen by an ordering
tuple such as (fetched_at, bar_id). The reduction is an aggregate of
``max(struct(order..., values...))``: it is associative and commutative, so
Spark combines copies map-side before the shuffle, a hot key never needs its
rows in one buffer, and merging batches in any order gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "_latest"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` columns must be non-null; rows that tie on them must be exact
    copies (for example rows sharing a landed row id). Output columns are the
    keys, then ``order``, then ``values`` (default: every other column).
    """
    keys, order = list(keys), list(order)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    carried = order + [c for c in values if c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in carried])).alias(_PACKED)
    return (df.groupBy(*keys).agg(packed)
              .select(*[F.col(k) for k in keys],
                      *[F.col(f"{_PACKED}.{c}").alias(c) for c in carried]))
