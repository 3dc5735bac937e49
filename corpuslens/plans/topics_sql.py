"""Reference SQL (DuckDB dialect) for the topic jobs with an exact answer."""

from corpuslens.functions.text import WORD_PATTERN_RE2

_PATTERN = WORD_PATTERN_RE2.replace("'", "''")

_BASE = f"""
WITH cur AS (
  SELECT * FROM report_pages WHERE page IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc, page
                             ORDER BY extracted_at DESC, page_uid DESC) = 1
),
arr AS (
  SELECT doc, page, lang, regexp_extract_all(lower(text), '{_PATTERN}') AS w FROM cur
),
tok AS (SELECT doc, page, lang, unnest(w) AS word FROM arr),
stop AS (
  SELECT DISTINCT lower(trim(word, ' \t\n\r\f\v' || chr(160))) AS word
  FROM stop_words WHERE word IS NOT NULL AND list_name = 'en'
),
clean AS (
  SELECT * FROM tok
  WHERE word NOT IN (SELECT word FROM stop) AND NOT regexp_matches(word, '\\p{{Nd}}')
),
dtc AS (SELECT doc, page, word, count(*) AS n FROM clean GROUP BY doc, page, word),
lab AS (
  SELECT word, CASE lang WHEN 'da' THEN 1 WHEN 'en' THEN 2 END AS topic FROM clean
  WHERE lang IN ('da', 'en')
),
pw AS (
  SELECT word AS term, count(*) FILTER (WHERE topic = 1) AS n1,
         count(*) FILTER (WHERE topic = 2) AS n2 FROM lab GROUP BY word
),
tot AS (SELECT count(*) AS v, sum(n1) AS s1, sum(n2) AS s2 FROM pw),
wide AS (
  SELECT term, (n1 + 1) / (s1 + v) AS topic1, (n2 + 1) / (s2 + v) AS topic2 FROM pw, tot
),
beta AS (
  SELECT 1 AS topic, term, topic1 AS beta FROM wide
  UNION ALL SELECT 2, term, topic2 FROM wide
)
"""

DOCUMENT_TERM_COUNTS_SQL = _BASE + "SELECT doc, page, word, n FROM dtc"

DOCUMENT_TERM_MATRIX_SQL = _BASE + """
, vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY sum(n) DESC, word) - 1 AS INTEGER) AS term_id
  FROM dtc GROUP BY word
)
SELECT d.doc, d.page, v.term_id, d.word, d.n FROM dtc d JOIN vocab v USING (word)
"""

PIVOT_TOPICS_SQL = _BASE + "SELECT term, topic1, topic2 FROM wide"

TOP_TOPIC_TERMS_SQL = _BASE + """
SELECT topic, term, beta, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY topic ORDER BY beta DESC) AS rnk FROM beta)
WHERE rnk <= 10
"""

TOPIC_CONTRAST_SQL = _BASE + """
, lr AS (
  SELECT term, topic1, topic2, log2(topic2 / topic1) AS log_ratio FROM wide
  WHERE topic1 > 0.001 OR topic2 > 0.001
)
SELECT term, topic1, topic2, log_ratio, direction FROM (
  SELECT *, log_ratio > 0 AS direction,
         rank() OVER (PARTITION BY log_ratio > 0 ORDER BY abs(log_ratio) DESC) AS rnk FROM lr)
WHERE rnk <= 30
"""
