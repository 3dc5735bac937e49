"""Upserts of page extracts: the newest extraction of every key wins.

The merge rule (latest ``extracted_at``, ties to the larger ``page_uid``) is
commutative, associative and idempotent, so batches may be applied in any
order, late rows never overwrite newer versions and re-applying a batch after
a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.sources.pages import PAGE_COLUMNS, PAGE_KEY, latest_per_key


def upsert_latest(current: DataFrame, updates: DataFrame, key: list[str] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """``current`` with ``updates`` merged in: per key the newest row survives.

    New keys are inserted and nothing is deleted.  Update rows with a null
    key column are ignored.
    """
    key = key or PAGE_KEY
    columns = columns or PAGE_COLUMNS
    valid = updates
    for k in key:
        valid = valid.where(F.col(k).isNotNull())
    both = current.select(*columns).unionByName(valid.select(*columns))
    return latest_per_key(both, key)
