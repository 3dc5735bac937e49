"""Reference SQL (DuckDB dialect) stating what the page jobs return."""

from corpuslens.functions.text import WORD_PATTERN_RE2

_WS = " \t\n\r\f\v" + chr(160)
_PATTERN = WORD_PATTERN_RE2.replace("'", "''")

_BASE = """
WITH cur AS (
  SELECT * FROM report_pages WHERE page IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc, page
                             ORDER BY extracted_at DESC, page_uid DESC) = 1
)
"""

_CURRENT = "SELECT doc, page, page_uid, text, lang, extracted_at FROM cur"

FIND_PAGES_SQL = _BASE + "SELECT doc, page FROM cur WHERE contains(text, 'INDHOLD')"

FIRST_CONTENTS_PAGE_SQL = _BASE + """
SELECT doc, page, text FROM cur WHERE contains(text, 'INDHOLD')
QUALIFY row_number() OVER (PARTITION BY doc ORDER BY page) = 1
"""

SPLIT_LINES_SQL = _BASE + f"""
, pieces AS (
  SELECT doc, page, string_split(text, chr(10)) AS p FROM cur WHERE text IS NOT NULL
), lines AS (
  SELECT doc, page, CAST(generate_subscripts(p, 1) AS INTEGER) AS line_no,
         trim(unnest(p), '{_WS}') AS line FROM pieces
)
SELECT doc, page, line_no, line FROM lines WHERE line <> ''
"""

FILL_DOWN_LANG_SQL = _BASE + """
SELECT doc, page,
       last_value(lang IGNORE NULLS) OVER (PARTITION BY doc ORDER BY page
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lang
FROM cur
"""

NUMBER_PAGES_SQL = _BASE + """
SELECT doc, page, CAST(row_number() OVER (PARTITION BY doc ORDER BY page) AS INTEGER) AS ordinal
FROM cur
"""

PAGE_ORDINALS_SQL = _BASE + """
SELECT doc, page, row_number() OVER (ORDER BY doc, page) AS ordinal FROM cur
"""

_SECTIONS = _BASE + f"""
, contents AS (
  SELECT doc, list_filter(list_transform(string_split(text, chr(10)), lambda x: trim(x, '{_WS}')),
                          lambda x: x <> '' AND x <> 'INDHOLD') AS titles
  FROM cur WHERE contains(text, 'INDHOLD')
  QUALIFY row_number() OVER (PARTITION BY doc ORDER BY page) = 1
), docs AS (
  SELECT c.doc, c.page, c.text FROM cur c WHERE c.doc IN (SELECT doc FROM contents)
), markers AS (
  SELECT doc, page, row_number() OVER (PARTITION BY doc ORDER BY page) AS k
  FROM docs WHERE regexp_matches(text, 'INDHOLD\\s+KAPITEL')
), owner AS (
  SELECT d.doc, d.page,
         (SELECT max(m.k) FROM markers m WHERE m.doc = d.doc AND m.page <= d.page) AS k
  FROM docs d
), labelled AS (
  SELECT o.doc, o.page, CASE WHEN o.k <= len(c.titles) THEN c.titles[o.k] END AS section
  FROM owner o JOIN contents c USING (doc)
)
"""

LABEL_SECTIONS_SQL = _SECTIONS + "SELECT doc, page, section FROM labelled"

INGEST_PAGES_SQL = _BASE + _CURRENT

MERGE_PAGE_UPDATES_SQL = _BASE + _CURRENT

SECTION_TOP_WORDS_SQL = _SECTIONS + f"""
, tok AS (
  SELECT l.doc, l.section, unnest(regexp_extract_all(lower(c.text), '{_PATTERN}')) AS word
  FROM labelled l JOIN cur c USING (doc, page) WHERE l.section IS NOT NULL
)
SELECT doc, section, word, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT doc, section, word, count(*) AS n,
         rank() OVER (PARTITION BY doc, section ORDER BY count(*) DESC) AS rnk
  FROM tok GROUP BY doc, section, word) WHERE rnk <= 10
"""

SECTION_ANCHOR_FOLLOWERS_SQL = _SECTIONS + f"""
, arr AS (
  SELECT l.doc, l.section, regexp_extract_all(lower(c.text), '{_PATTERN}') AS w
  FROM labelled l JOIN cur c USING (doc, page) WHERE l.section IS NOT NULL
), idx AS (
  SELECT doc, section, w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2
), sp AS (
  SELECT doc, section,
         string_split_regex(w[i] || ' ' || w[i + 1], '[^\\p{{L}}\\p{{Nd}}]+') AS parts
  FROM idx
)
SELECT doc, section, parts[1] AS w1, parts[2] AS w2, count(*) AS n FROM sp
WHERE parts[1] IN (SELECT word FROM keyword_lists WHERE list_name = 'anchors_da')
GROUP BY doc, section, parts[1], parts[2]
"""

SECTION_POLARITY_SQL = _SECTIONS + f"""
, lex AS (SELECT DISTINCT word, sentiment FROM polarity_words WHERE sentiment IS NOT NULL),
tok AS (
  SELECT l.doc, l.section, unnest(regexp_extract_all(lower(c.text), '{_PATTERN}')) AS word
  FROM labelled l JOIN cur c USING (doc, page) WHERE l.section IS NOT NULL
), hits AS (
  SELECT t.doc, t.section,
         count(*) FILTER (WHERE l.sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE l.sentiment = 'negative') AS negative
  FROM tok t JOIN lex l USING (word) GROUP BY t.doc, t.section
), secs AS (SELECT DISTINCT doc, section FROM labelled WHERE section IS NOT NULL)
SELECT s.doc, s.section, coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative,
       coalesce(positive, 0) - coalesce(negative, 0) AS net
FROM secs s LEFT JOIN hits h USING (doc, section)
"""

SECTION_WORD_CONTRAST_SQL = _SECTIONS + f"""
, stop AS (
  SELECT DISTINCT lower(trim(word, '{_WS}')) AS word FROM stop_words WHERE word IS NOT NULL
), tok AS (
  SELECT l.doc, l.section, unnest(regexp_extract_all(lower(c.text), '{_PATTERN}')) AS word
  FROM labelled l JOIN cur c USING (doc, page) WHERE l.section IS NOT NULL
), counts AS (
  SELECT doc, section, word, count(*) AS n FROM tok
  WHERE word NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
    AND regexp_full_match(word, '[a-z0-9æøå]+')
  GROUP BY doc, section, word
), word_totals AS (
  SELECT doc, word, sum(n) AS n_doc FROM counts GROUP BY doc, word
), section_totals AS (
  SELECT doc, section, sum(n) AS total_in FROM counts GROUP BY doc, section
), doc_totals AS (
  SELECT doc, sum(n_doc) AS total_doc, count(*) AS v FROM word_totals GROUP BY doc
), scored AS (
  SELECT c.doc, c.section, c.word, c.n, w.n_doc - c.n AS n_rest,
         (c.n + 1) / (w.n_doc - c.n + 1) AS ratio,
         log2((c.n + 1) / (s.total_in + d.v))
           - log2((w.n_doc - c.n + 1) / (d.total_doc - s.total_in + d.v)) AS log_ratio
  FROM counts c JOIN word_totals w USING (doc, word)
  JOIN section_totals s USING (doc, section) JOIN doc_totals d USING (doc)
)
SELECT doc, section, word, n, CAST(n_rest AS BIGINT) AS n_rest, log_ratio, CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY doc, section ORDER BY ratio DESC) AS rnk FROM scored)
WHERE rnk <= 10
"""

SECTION_TF_IDF_SQL = _SECTIONS + f"""
, stop AS (
  SELECT DISTINCT lower(trim(word, '{_WS}')) AS word FROM stop_words WHERE word IS NOT NULL
), tok AS (
  SELECT l.doc, l.section, unnest(regexp_extract_all(lower(c.text), '{_PATTERN}')) AS word
  FROM labelled l JOIN cur c USING (doc, page) WHERE l.section IS NOT NULL
), counts AS (
  SELECT doc, section, word, count(*) AS n FROM tok
  WHERE word NOT IN (SELECT word FROM stop) AND regexp_full_match(word, '[a-z0-9æøå]+')
  GROUP BY doc, section, word
), scored AS (
  SELECT c.*, n / sum(n) OVER (PARTITION BY doc, section)
           * ln(s.sections / count(*) OVER (PARTITION BY doc, word)) AS tf_idf
  FROM counts c JOIN (SELECT doc, count(DISTINCT section) AS sections FROM counts GROUP BY doc) s USING (doc)
)
SELECT doc, section, word, n, tf_idf, CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY doc, section ORDER BY round(tf_idf, 12) DESC) AS rnk
      FROM scored WHERE tf_idf > 0)
WHERE rnk <= 10
"""

EXTRACTION_AUDIT_SQL = """
WITH rows AS (
  SELECT DISTINCT ON (page_uid) * FROM report_pages
), per_page AS (
  SELECT doc, page, count(*) AS n, count(DISTINCT text) + max(CAST(text IS NULL AS INTEGER)) AS texts,
         arg_max(coalesce(regexp_matches(text, '[\\p{L}\\p{Nd}]'), false), (extracted_at, page_uid)) AS readable
  FROM rows GROUP BY doc, page
)
SELECT doc, CAST(sum(n) AS BIGINT) AS extractions, CAST(coalesce(sum(n) FILTER (page IS NULL), 0) AS BIGINT) AS unplaced,
       count(page) AS pages, max(page) AS last_page,
       coalesce(max(page), 0) - count(page) AS missing,
       count(*) FILTER (page IS NOT NULL AND NOT readable) AS unreadable,
       count(*) FILTER (page IS NOT NULL AND texts > 1) AS revised
FROM per_page GROUP BY doc
"""

SECTION_BIGRAM_GRAPH_SQL = _SECTIONS + f"""
, arr AS (
  SELECT l.doc, l.section, regexp_extract_all(lower(c.text), '{_PATTERN}') AS w
  FROM labelled l JOIN cur c USING (doc, page) WHERE l.section IS NOT NULL
), idx AS (
  SELECT doc, section, w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2
)
SELECT doc, section, w[i] AS src, w[i + 1] AS dst, count(*) AS n FROM idx
GROUP BY doc, section, w[i], w[i + 1] HAVING count(*) > 1
"""

PAGES_AS_OF_SQL = """
WITH versions AS (
  SELECT DISTINCT ON (doc, page, extracted_at) * FROM report_pages
  WHERE page IS NOT NULL ORDER BY doc, page, extracted_at, page_uid DESC
)
SELECT doc, page, page_uid, text, lang, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY doc, page ORDER BY extracted_at) AS valid_to
FROM versions
"""
