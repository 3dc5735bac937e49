"""Reference SQL (DuckDB dialect) for the word-list and lexicon jobs."""

_WS = " \t\n\r\f\v" + chr(160)

_NORMALIZED = f"""
WITH norm AS (
  SELECT list_name, lower(trim(word, '{_WS}')) AS word FROM stop_words WHERE word IS NOT NULL
)
"""

READ_WORD_LIST_SQL = _NORMALIZED + "SELECT DISTINCT list_name, word FROM norm WHERE word <> ''"

MERGE_WORD_LISTS_SQL = _NORMALIZED + """
SELECT DISTINCT word FROM norm WHERE word <> '' AND list_name IN ('da', 'custom')
"""

THEME_DICTIONARY_SQL = """
SELECT dictionary, word, arg_min(category, priority) AS category, min(priority) AS priority
FROM theme_words GROUP BY dictionary, word
"""

SCORE_POLARITY_SQL = """
SELECT DISTINCT word, sentiment,
       CAST(CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END AS INTEGER) AS score
FROM polarity_words WHERE sentiment IS NOT NULL
"""

POLARITY_COUNTS_SQL = """
SELECT sentiment, count(*) AS n FROM polarity_words WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

LEXICON_POLARITY_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'positive')
         - count(*) FILTER (WHERE sentiment = 'negative') AS net
FROM polarity_words
"""
