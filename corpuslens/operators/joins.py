"""Joins against lookup tables (word lists, dictionaries, class names).

Lookup tables are joined without an unconditional broadcast hint.  Spark's
planner broadcasts a side only when its size estimate (from the files it is
read from) is below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-checks with the measured size of shuffled stages; past the bound
the join stays a sort-merge join.  The small word lists therefore ship to
every task and the token table is never shuffled for them, while a lookup
table that grew large falls back to a shuffle join instead of exhausting
executor memory.  Explicit ``broadcast()`` hints are used only for tables
whose size is bounded by construction (for example one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to a lookup table; the columns of ``big`` keep their order
    and lookup columns follow."""
    joined = big.join(small, on, how)
    added = [c for c in joined.columns if c not in big.columns]
    return joined.select(*big.columns, *added)
