"""Arrow batches made from rows inside tasks."""

from __future__ import annotations

import pyarrow as pa


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``rows``, each a tuple in the order of ``schema``."""
    columns = zip(*rows) if rows else ((),) * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
