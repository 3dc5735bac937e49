"""Intermediate tables: written to the shared folder, deleted once they are no longer read."""

from __future__ import annotations

import os

from corpuslens.session import checkpoint_base, materialize, release, temporary_tables


def folders(spark):
    base = os.path.join(checkpoint_base(spark), "corpuslens")
    return set(os.listdir(base)) if os.path.isdir(base) else set()


def test_intermediate_tables_go_when_their_block_ends(spark):
    before = folders(spark)
    with temporary_tables():
        table = materialize(spark.range(5), "numbers")
        with temporary_tables():
            inner = materialize(table, "numbers")
            assert inner.count() == 5
        assert len(folders(spark) - before) == 1 and table.count() == 5
    assert folders(spark) == before


def test_a_released_table_is_deleted_once(spark):
    before = folders(spark)
    with temporary_tables():
        table = materialize(spark.range(5), "numbers")
        release(table)
        assert folders(spark) == before
