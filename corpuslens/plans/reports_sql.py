"""Reference SQL (DuckDB dialect) for the per-report theme reports."""

from corpuslens.plans import report_words_sql

_BASE = report_words_sql._BASE

THEME_REPORT_SQL = _BASE + """
SELECT doc, category, word, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT doc, category, word, count(*) AS n,
         rank() OVER (PARTITION BY doc, category ORDER BY count(*) DESC) AS rnk
  FROM tagged WHERE category <> 'Andet' GROUP BY doc, category, word) WHERE rnk <= 8
"""

STRATEGY_THEME_REPORT_SQL = _BASE + """
SELECT doc, word, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT doc, word, count(*) AS n,
         rank() OVER (PARTITION BY doc ORDER BY count(*) DESC) AS rnk
  FROM clean WHERE length(word) >= 3 GROUP BY doc, word) WHERE rnk <= 25
"""
