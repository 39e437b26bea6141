"""Join helpers with explicit size checks.

A side is broadcast only after proving it has at most ``max_rows`` rows
(a ``limit(max_rows + 1).count()`` that stops early); beyond that the join is
left to a shuffle join, where AQE may still pick a broadcast from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows allowed in a broadcast: a few MB at most for narrow tables.
DEFAULT_BROADCAST_ROWS = 100_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` provably holds at most ``max_rows`` rows,
    else ``df`` unchanged (joined by shuffle)."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def full_outer_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                         left_prefix: str = "l_", right_prefix: str = "r_") -> DataFrame:
    """Full outer join on ``keys`` with NULL equal to NULL, repeated keys
    multiplying, written as inner join + left-only rows + right-only rows.

    The result equals ``join(..., "full")``; the three parts are joins that
    adaptive execution can split when one key holds a large share of the rows
    (it cannot split a full outer join), and each side's shuffle is shared by
    its parts.  Columns come back prefixed by side."""
    lp = left.select(*[F.col(c).alias(left_prefix + c) for c in left.columns])
    rp = right.select(*[F.col(c).alias(right_prefix + c) for c in right.columns])
    cond = [F.col(left_prefix + k).eqNullSafe(F.col(right_prefix + k)) for k in keys]
    matched = lp.join(rp, cond, "inner")
    left_only = lp.join(rp, cond, "left_anti")
    right_only = rp.join(lp, cond, "left_anti")
    return matched.unionByName(left_only, allowMissingColumns=True).unionByName(right_only, allowMissingColumns=True)
