"""Reference SQL (DuckDB dialect) stating what the novel jobs return."""

from corpuslens.functions.text import WORD_PATTERN_RE2

_PATTERN = WORD_PATTERN_RE2.replace("'", "''")

_BASE = f"""
WITH lines AS (
  SELECT * FROM book_lines QUALIFY row_number() OVER (PARTITION BY line_uid) = 1
),
arr AS (
  SELECT line_uid, book, regexp_extract_all(lower(text), '{_PATTERN}') AS w FROM lines
),
idx AS (
  SELECT line_uid, book, w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2
),
pairs AS (
  SELECT line_uid, book, CAST(i AS INTEGER) AS pos, w[i] AS w1, w[i + 1] AS w2 FROM idx
),
sp AS (
  SELECT line_uid, book, pos, string_split_regex(w1 || ' ' || w2, '[^\\p{{L}}\\p{{Nd}}]+') AS parts
  FROM pairs
),
spairs AS (
  SELECT line_uid, book, pos, parts[1] AS w1, parts[2] AS w2 FROM sp
),
anchors AS (SELECT DISTINCT word FROM keyword_lists WHERE list_name = 'anchors_en'),
fc AS (
  SELECT w1, w2, count(*) AS n FROM spairs WHERE w1 IN (SELECT word FROM anchors)
  GROUP BY w1, w2
),
stop AS (
  SELECT DISTINCT lower(trim(word, ' \t\n\r\f\v' || chr(160))) AS word
  FROM stop_words WHERE word IS NOT NULL
)
""".replace("{{", "{").replace("}}", "}")

BIGRAMS_SQL = _BASE + "SELECT line_uid, pos, w1, w2 FROM pairs"

SPLIT_BIGRAMS_SQL = _BASE + "SELECT line_uid, pos, w1, w2 FROM spairs"

BIGRAM_COUNTS_SQL = _BASE + "SELECT book, w1, w2, count(*) AS n FROM pairs GROUP BY book, w1, w2"

FOLLOWER_COUNTS_SQL = _BASE + "SELECT w1, w2, n FROM fc"

FOLLOWER_SPREAD_SQL = _BASE + "SELECT w2, count(DISTINCT w1) AS n_anchors FROM fc GROUP BY w2"

SHARED_FOLLOWERS_SQL = _BASE + """
, c AS (SELECT w1, w2, count(*) AS n FROM spairs WHERE w1 IN ('he', 'she') GROUP BY w1, w2)
SELECT a.w2, a.n AS n_he, b.n AS n_she
FROM c a JOIN c b ON a.w2 = b.w2 AND a.w1 = 'he' AND b.w1 = 'she'
"""

SHARED_ANCHOR_FOLLOWERS_SQL = _BASE + """
SELECT w1, w2, n FROM fc
WHERE w2 IN (SELECT w2 FROM fc GROUP BY w2
             HAVING count(DISTINCT w1) = (SELECT count(*) FROM anchors))
  AND n > 10
"""

ANCHOR_FOLLOWERS_SQL = _BASE + "SELECT w1, w2, n FROM fc WHERE n > 10"

EXCLUSIVE_FOLLOWERS_SQL = _BASE + """
, bc AS (
  SELECT w1, w2, count(*) AS n FROM spairs
  WHERE book = 'Den lange vinter' AND w1 IN (SELECT word FROM anchors) GROUP BY w1, w2
), ex AS (
  SELECT * FROM bc WHERE w2 IN (SELECT w2 FROM bc GROUP BY w2 HAVING count(*) = 1)
    AND w2 <> 's'
)
SELECT w1, w2, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY w1 ORDER BY n DESC) AS rnk FROM ex) WHERE rnk <= 10
"""

REMOVE_STOP_FOLLOWERS_SQL = _BASE + """
SELECT w1, w2, count(*) AS n FROM spairs
WHERE w1 IN (SELECT word FROM anchors) AND w2 NOT IN (SELECT word FROM stop)
GROUP BY w1, w2
"""

WORD_GRAPH_EDGES_SQL = _BASE + """
SELECT w1 AS src, w2 AS dst, count(*) AS n FROM pairs GROUP BY w1, w2 HAVING count(*) > 10
"""

WORD_GRAPH_VERTICES_SQL = _BASE + """
, e AS (SELECT w1, w2 FROM pairs GROUP BY w1, w2 HAVING count(*) > 10)
SELECT w1 AS word FROM e UNION SELECT w2 FROM e
"""

DANISH_ANCHOR_FOLLOWERS_SQL = _BASE + """
SELECT w1, w2, count(*) AS n FROM spairs
WHERE w1 IN (SELECT word FROM keyword_lists WHERE list_name = 'anchors_da')
GROUP BY w1, w2 HAVING count(*) > 10
"""

# Distinct lines labelled with their chapter: the k-th CHAPTER n heading line of a
# book starts chapter k; lines before the first heading have no chapter.
_CHAPTERS = """
WITH lines AS (
  SELECT * FROM book_lines QUALIFY row_number() OVER (PARTITION BY line_uid) = 1
), marks AS (
  SELECT book, line, regexp_extract(text, 'CHAPTER [0-9]+', 0) AS heading,
         CAST(row_number() OVER (PARTITION BY book ORDER BY line) AS INTEGER) AS chapter
  FROM lines WHERE regexp_matches(text, '^[ \\t]*CHAPTER [0-9]+[ \\t]*$')
), owner AS (
  SELECT l.book, l.line, l.text,
         (SELECT max(m.line) FROM marks m WHERE m.book = l.book AND m.line <= l.line) AS mline
  FROM lines l
), labelled AS (
  SELECT o.book, o.text, m.chapter, m.heading
  FROM owner o JOIN marks m ON m.book = o.book AND m.line = o.mline
)
"""

NOVEL_SENTIMENT_BY_CHAPTER_SQL = _CHAPTERS + f"""
, lex AS (SELECT DISTINCT word, sentiment FROM polarity_words WHERE sentiment IS NOT NULL),
tok AS (
  SELECT book, chapter, heading, unnest(regexp_extract_all(lower(text), '{_PATTERN}')) AS word
  FROM labelled
), hits AS (
  SELECT t.book, t.chapter, t.heading,
         count(*) FILTER (WHERE l.sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE l.sentiment = 'negative') AS negative
  FROM tok t JOIN lex l USING (word) GROUP BY t.book, t.chapter, t.heading
)
SELECT m.book, m.chapter, m.heading, coalesce(positive, 0) AS positive,
       coalesce(negative, 0) AS negative, coalesce(positive, 0) - coalesce(negative, 0) AS net
FROM marks m LEFT JOIN hits h USING (book, chapter, heading)
"""

CHAPTER_TOP_WORDS_SQL = _CHAPTERS + f"""
, stop AS (
  SELECT DISTINCT lower(trim(word, ' \t\n\r\f\v' || chr(160))) AS word
  FROM stop_words WHERE word IS NOT NULL
), tok AS (
  SELECT book, chapter, heading, unnest(regexp_extract_all(lower(text), '{_PATTERN}')) AS word
  FROM labelled
)
SELECT book, chapter, heading, word, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT book, chapter, heading, word, count(*) AS n,
         rank() OVER (PARTITION BY book, chapter, heading ORDER BY count(*) DESC) AS rnk
  FROM tok WHERE word NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
  GROUP BY book, chapter, heading, word) WHERE rnk <= 10
"""

CHAPTER_ANCHOR_FOLLOWERS_SQL = _CHAPTERS + f"""
, arr AS (
  SELECT book, chapter, heading, regexp_extract_all(lower(text), '{_PATTERN}') AS w FROM labelled
), idx AS (
  SELECT book, chapter, heading, w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2
), sp AS (
  SELECT book, chapter, heading,
         string_split_regex(w[i] || ' ' || w[i + 1], '[^\\p{{L}}\\p{{Nd}}]+') AS parts
  FROM idx
)
SELECT book, chapter, heading, parts[1] AS w1, parts[2] AS w2, count(*) AS n FROM sp
WHERE parts[1] IN (SELECT word FROM keyword_lists WHERE list_name = 'anchors_en')
GROUP BY book, chapter, heading, parts[1], parts[2]
"""

CHAPTER_WORD_CONTRAST_SQL = _CHAPTERS + f"""
, stop AS (
  SELECT DISTINCT lower(trim(word, ' \t\n\r\f\v' || chr(160))) AS word
  FROM stop_words WHERE word IS NOT NULL
), tok AS (
  SELECT book, chapter, heading, unnest(regexp_extract_all(lower(text), '{_PATTERN}')) AS word
  FROM labelled
), counts AS (
  SELECT book, chapter, heading, word, count(*) AS n FROM tok
  WHERE word NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
  GROUP BY book, chapter, heading, word
), word_totals AS (
  SELECT book, word, sum(n) AS n_book FROM counts GROUP BY book, word
), chapter_totals AS (
  SELECT book, chapter, heading, sum(n) AS total_in FROM counts GROUP BY book, chapter, heading
), book_totals AS (
  SELECT book, sum(n_book) AS total_book, count(*) AS v FROM word_totals GROUP BY book
), scored AS (
  SELECT c.book, c.chapter, c.heading, c.word, c.n, w.n_book - c.n AS n_rest,
         (c.n + 1) / (w.n_book - c.n + 1) AS ratio,
         log2((c.n + 1) / (t.total_in + b.v))
           - log2((w.n_book - c.n + 1) / (b.total_book - t.total_in + b.v)) AS log_ratio
  FROM counts c JOIN word_totals w USING (book, word)
  JOIN chapter_totals t USING (book, chapter, heading) JOIN book_totals b USING (book)
)
SELECT book, chapter, heading, word, n, CAST(n_rest AS BIGINT) AS n_rest, log_ratio,
       CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY book, chapter, heading ORDER BY ratio DESC) AS rnk
      FROM scored)
WHERE rnk <= 10
"""

FREQUENT_PHRASES_SQL = _BASE + """
, starts AS (SELECT w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2),
runs AS (SELECT w, i, unnest(range(i + 1, len(w) + 1)) AS j FROM starts),
f AS (
  SELECT array_to_string(w[i:j], ' ') AS phrase, CAST(any_value(j - i + 1) AS INTEGER) AS words, count(*) AS n
  FROM runs GROUP BY 1 HAVING count(*) > 10
)
SELECT phrase, words, n FROM f
WHERE NOT EXISTS (SELECT 1 FROM f AS g WHERE g.n = f.n AND g.words > f.words
                  AND contains(' ' || g.phrase || ' ', ' ' || f.phrase || ' '))
"""
