"""Reference SQL (DuckDB dialect) for the stream jobs' final tables."""

from corpuslens.functions.text import WORD_PATTERN_RE2
from corpuslens.plans.pages_sql import INGEST_PAGES_SQL

_PATTERN = WORD_PATTERN_RE2.replace("'", "''")

STREAM_PAGE_UPSERT_SQL = INGEST_PAGES_SQL

RESUME_PAGE_INGEST_SQL = INGEST_PAGES_SQL

STREAM_WORD_COUNTS_SQL = f"""
WITH d AS (SELECT * FROM report_pages QUALIFY row_number() OVER (PARTITION BY page_uid) = 1),
tok AS (SELECT unnest(regexp_extract_all(lower(text), '{_PATTERN}')) AS word FROM d)
SELECT word, count(*) AS n FROM tok GROUP BY word
"""
