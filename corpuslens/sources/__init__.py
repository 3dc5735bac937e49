"""Input tables: declared schemas, current page versions, normalised word lists."""
