"""Reference SQL (DuckDB dialect) stating what the report-word jobs return.

Each constant is a complete query over views named after the input tables.
The tests run them in DuckDB and compare with the Spark jobs row for row.
"""

from corpuslens.functions.text import WORD_PATTERN_RE2

_PATTERN = WORD_PATTERN_RE2.replace("'", "''")

# Current pages, their tokens, the stop list and the cleaned tokens.
_BASE = f"""
WITH cur AS (
  SELECT * FROM report_pages WHERE page IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc, page
                             ORDER BY extracted_at DESC, page_uid DESC) = 1
),
arr AS (
  SELECT doc, page, lang, regexp_extract_all(lower(text), '{_PATTERN}') AS w FROM cur
),
tok AS (
  SELECT doc, page, lang, unnest(w) AS word, generate_subscripts(w, 1) AS pos FROM arr
),
stop AS (
  SELECT DISTINCT lower(trim(word, ' \t\n\r\f\v' || chr(160))) AS word
  FROM stop_words WHERE word IS NOT NULL
),
clean AS (
  SELECT * FROM tok
  WHERE word NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
    AND regexp_full_match(word, '[a-z0-9æøå]+')
),
theme AS (
  SELECT word, arg_min(category, priority) AS category
  FROM theme_words WHERE dictionary = 'klub' GROUP BY word
),
tagged AS (
  SELECT c.*, coalesce(t.category, 'Andet') AS category
  FROM clean c LEFT JOIN theme t USING (word)
)
"""

TOKENIZE_SQL = _BASE + "SELECT doc, page, CAST(pos AS INTEGER) AS pos, word FROM tok"

WORD_COUNTS_SQL = _BASE + "SELECT word, count(*) AS n FROM tok GROUP BY word"

REMOVE_STOPWORDS_SQL = _BASE + """
SELECT doc, page, CAST(pos AS INTEGER) AS pos, word FROM tok
WHERE word NOT IN (SELECT word FROM stop)
"""

KEEP_ALPHABET_SQL = _BASE + """
SELECT word, count(*) AS n, regexp_full_match(word, '[a-z0-9æøå]+') AS passes
FROM tok GROUP BY word
"""

DROP_DIGIT_TOKENS_SQL = _BASE + """
SELECT word, count(*) AS n FROM tok
WHERE word NOT IN (SELECT word FROM stop) AND NOT regexp_matches(word, '\\p{Nd}')
GROUP BY word
"""

MIN_TOKEN_LENGTH_SQL = _BASE + """
SELECT word, count(*) AS n FROM clean WHERE length(word) >= 3 GROUP BY word
"""

TOP_WORDS_SQL = _BASE + """
SELECT word, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT word, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM clean GROUP BY word) WHERE rnk <= 20
"""

TOP_WORDS_BY_LANGUAGE_SQL = _BASE + """
SELECT lang, word, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT lang, word, count(*) AS n,
         rank() OVER (PARTITION BY lang ORDER BY count(*) DESC) AS rnk
  FROM clean WHERE lang IS NOT NULL GROUP BY lang, word) WHERE rnk <= 20
"""

DISPLAY_ORDER_SQL = _BASE + """
SELECT word, n, CAST(row_number() OVER (ORDER BY n, word) AS INTEGER) AS display_order FROM (
  SELECT word, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM clean GROUP BY word) WHERE rnk <= 20
"""

WORD_CLOUD_WEIGHTS_SQL = _BASE + """
, cloud_stop AS (
  SELECT DISTINCT lower(trim(word, ' \t\n\r\f\v' || chr(160))) AS word
  FROM stop_words WHERE word IS NOT NULL AND list_name IN ('da', 'custom')
), f AS (
  SELECT word, count(*) AS freq FROM tok
  WHERE word NOT IN (SELECT word FROM cloud_stop) GROUP BY word HAVING count(*) >= 2
), r AS (
  SELECT word, freq, rank() OVER (ORDER BY freq DESC) AS rnk FROM f
)
SELECT word, freq, CAST(rnk AS INTEGER) AS rank,
       freq / max(freq) OVER () AS weight
FROM r WHERE rnk <= 100
"""

CATEGORIZE_SQL = _BASE + "SELECT DISTINCT word, category FROM tagged"

CATEGORY_COUNTS_SQL = _BASE + """
SELECT category, count(*) AS n FROM tagged WHERE category <> 'Andet' GROUP BY category
"""

CATEGORY_WORD_COUNTS_SQL = _BASE + """
SELECT category, word, count(*) AS n FROM tagged WHERE category <> 'Andet'
GROUP BY category, word
"""

TOP_WORDS_BY_THEME_SQL = _BASE + """
SELECT category, word, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT category, word, count(*) AS n,
         rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS rnk
  FROM tagged WHERE category <> 'Andet' GROUP BY category, word) WHERE rnk <= 8
"""

DISPLAY_ORDER_WITHIN_SQL = _BASE + """
SELECT category, word, n,
       CAST(row_number() OVER (PARTITION BY category ORDER BY n, word) AS INTEGER)
         AS display_order
FROM (
  SELECT category, word, count(*) AS n,
         rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS rnk
  FROM tagged WHERE category <> 'Andet' GROUP BY category, word) WHERE rnk <= 8
"""

THEME_SHARE_BY_DOCUMENT_SQL = _BASE + """
SELECT doc, category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY doc) AS share
FROM tagged GROUP BY doc, category
"""

KEYWORD_COUNTS_SQL = _BASE + """
SELECT word, count(*) AS n FROM tok
WHERE word IN (SELECT word FROM keyword_lists WHERE list_name = 'handling')
GROUP BY word
"""

KEYWORD_COUNTS_BY_DOCUMENT_SQL = _BASE + """
SELECT doc, word, count(*) AS n FROM tok
WHERE word IN (SELECT word FROM keyword_lists WHERE list_name = 'handling')
GROUP BY doc, word
"""

DOCUMENT_SENTIMENT_SQL = _BASE + """
, lex AS (SELECT DISTINCT word, sentiment FROM polarity_words WHERE sentiment IS NOT NULL),
hits AS (
  SELECT t.doc,
         count(*) FILTER (WHERE l.sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE l.sentiment = 'negative') AS negative
  FROM tok t JOIN lex l USING (word) GROUP BY t.doc
)
SELECT d.doc, coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative,
       coalesce(positive, 0) - coalesce(negative, 0) AS net
FROM (SELECT DISTINCT doc FROM cur) d LEFT JOIN hits USING (doc)
"""

REPORT_POLARITY_BY_PAGE_SQL = _BASE + """
, lex AS (SELECT DISTINCT word, sentiment FROM polarity_words WHERE sentiment IS NOT NULL),
hits AS (
  SELECT t.doc, t.page,
         count(*) FILTER (WHERE l.sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE l.sentiment = 'negative') AS negative
  FROM tok t JOIN lex l USING (word) GROUP BY t.doc, t.page
), per_page AS (
  SELECT c.doc, c.page, coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative,
         coalesce(positive, 0) - coalesce(negative, 0) AS net
  FROM cur c LEFT JOIN hits USING (doc, page)
)
SELECT doc, page, positive, negative, net,
       CAST(sum(net) OVER (PARTITION BY doc ORDER BY page
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_net
FROM per_page
"""

REPORT_TF_IDF_SQL = _BASE + """
, counts AS (SELECT doc, word, count(*) AS n FROM clean GROUP BY doc, word),
totals AS (SELECT doc, sum(n) AS total FROM counts GROUP BY doc),
spread AS (SELECT word, count(*) AS docs FROM counts GROUP BY word),
scored AS (
  SELECT c.doc, c.word, c.n, c.n / t.total AS tf,
         ln(CAST((SELECT count(DISTINCT doc) FROM counts) AS DOUBLE) / s.docs) AS idf
  FROM counts c JOIN totals t USING (doc) JOIN spread s USING (word)
)
SELECT doc, word, n, tf, idf, tf_idf, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, tf * idf AS tf_idf, rank() OVER (PARTITION BY doc ORDER BY tf * idf DESC) AS rnk
  FROM scored) WHERE rnk <= 10
"""

KEYWORD_IN_CONTEXT_SQL = _BASE + """
, idx AS (SELECT doc, page, w, unnest(range(1, len(w) + 1)) AS i FROM arr WHERE len(w) >= 1),
hits AS (
  SELECT * FROM idx
  WHERE w[i] IN (SELECT word FROM keyword_lists WHERE list_name = 'handling' AND word IS NOT NULL)
)
SELECT doc, page, CAST(i AS INTEGER) AS pos, w[i] AS keyword,
       array_to_string(w[greatest(i - 3, 1):i - 1], ' ') AS before,
       array_to_string(w[i + 1:i + 3], ' ') AS after
FROM hits
"""

THEME_TREND_BY_PAGE_SQL = _BASE + """
, cats AS (
  SELECT DISTINCT category FROM theme_words
  WHERE dictionary = 'klub' AND category IS NOT NULL AND category <> 'Andet'
), page_words AS (
  SELECT p.doc, p.page, count(c.word) AS words
  FROM (SELECT doc, page FROM cur) p LEFT JOIN clean c USING (doc, page)
  GROUP BY p.doc, p.page
), page_theme AS (
  SELECT doc, page, category, count(*) AS n FROM tagged GROUP BY doc, page, category
), grid AS (
  SELECT pw.doc, pw.page, c.category, coalesce(pt.n, 0) AS n, pw.words
  FROM page_words pw CROSS JOIN cats c
  LEFT JOIN page_theme pt ON pt.doc = pw.doc AND pt.page = pw.page AND pt.category = c.category
), run AS (
  SELECT *, sum(n) OVER w AS running_n, sum(words) OVER w AS running_words FROM grid
  WINDOW w AS (PARTITION BY doc, category ORDER BY page
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT doc, page, category, CAST(n AS BIGINT) AS n, CAST(words AS BIGINT) AS words,
       CASE WHEN words > 0 THEN n / words END AS share,
       CAST(running_n AS BIGINT) AS running_n, CAST(running_words AS BIGINT) AS running_words,
       CASE WHEN running_words > 0 THEN running_n / running_words END AS running_share
FROM run
"""

REPORT_BIGRAM_TF_IDF_SQL = _BASE + """
, idx AS (SELECT doc, w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2),
kept AS (
  SELECT doc, w[i] || ' ' || w[i + 1] AS word FROM idx
  WHERE w[i] NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
    AND w[i + 1] NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
),
counts AS (SELECT doc, word, count(*) AS n FROM kept GROUP BY doc, word),
totals AS (SELECT doc, sum(n) AS total FROM counts GROUP BY doc),
spread AS (SELECT word, count(*) AS docs FROM counts GROUP BY word),
scored AS (
  SELECT c.doc, c.word, c.n, c.n / t.total AS tf,
         ln(CAST((SELECT count(DISTINCT doc) FROM counts) AS DOUBLE) / s.docs) AS idf
  FROM counts c JOIN totals t USING (doc) JOIN spread s USING (word)
)
SELECT doc, word AS bigram, n, tf, idf, tf_idf, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, tf * idf AS tf_idf, rank() OVER (PARTITION BY doc ORDER BY tf * idf DESC) AS rnk
  FROM scored) WHERE rnk <= 10
"""

# All pairs of reports; ties are told apart at 1e-9 of the value.
SIMILAR_REPORTS_SQL = _BASE + """
, counts AS (SELECT doc, word, count(*) AS n FROM clean GROUP BY doc, word),
spread AS (SELECT word, count(*) AS docs FROM counts GROUP BY word),
weights AS (
  SELECT doc, word, n * ln(CAST((SELECT count(DISTINCT doc) FROM counts) AS DOUBLE) / docs) AS w
  FROM counts JOIN spread USING (word)
),
lengths AS (SELECT doc, sqrt(sum(w * w)) AS len FROM weights GROUP BY doc),
pairs AS (
  SELECT a.doc, b.doc AS other, sum(a.w * b.w) / any_value(x.len * y.len) AS similarity
  FROM weights a JOIN weights b ON a.word = b.word AND a.doc <> b.doc
  JOIN lengths x ON x.doc = a.doc JOIN lengths y ON y.doc = b.doc
  WHERE a.w > 0 GROUP BY a.doc, b.doc
),
ranked AS (
  SELECT a.doc, a.other, a.similarity, CAST(1 + count(b.other) AS INTEGER) AS rank
  FROM pairs a LEFT JOIN pairs b ON a.doc = b.doc AND b.similarity * (1 - 1e-9) > a.similarity
  GROUP BY ALL
)
SELECT doc, other, similarity, rank FROM ranked WHERE rank <= 5
"""

THEME_WORD_CANDIDATES_SQL = _BASE + """
, on_page AS (
  SELECT doc, page, category, count(*) AS n FROM tagged WHERE category <> 'Andet' GROUP BY ALL
),
leaders AS (
  SELECT doc, page, category AS leader FROM on_page
  QUALIFY row_number() OVER (PARTITION BY doc, page ORDER BY n DESC, category) = 1
),
used AS (SELECT * FROM tagged LEFT JOIN leaders USING (doc, page)),
themes AS (SELECT leader, count(*) AS c FROM used WHERE leader IS NOT NULL GROUP BY leader),
counts AS (
  SELECT t.leader, u.word, count(*) FILTER (WHERE u.leader = t.leader) AS a,
         count(*) FILTER (WHERE u.leader IS DISTINCT FROM t.leader) AS b,
         t.c, (SELECT count(*) FROM used) - t.c AS d
  FROM used u CROSS JOIN themes t WHERE u.category = 'Andet' GROUP BY t.leader, u.word, t.c
),
expected AS (SELECT *, c * (a + b) / (c + d) AS e, d * (a + b) / (c + d) AS f FROM counts),
scored AS (
  SELECT leader AS category, word, a AS n, 2 * (a * ln(a / e) + CASE WHEN b > 0 THEN b * ln(b / f) ELSE 0 END) AS score
  FROM expected WHERE a > e
),
ranked AS (
  SELECT s.category, s.word, s.n, s.score, CAST(1 + count(t.word) AS INTEGER) AS rank
  FROM scored s LEFT JOIN scored t ON s.category = t.category AND t.score * (1 - 1e-9) > s.score GROUP BY ALL
)
SELECT category, word, n, score, rank FROM ranked WHERE rank <= 20
"""

SEARCH_PAGES_SQL = _BASE + """
, len AS (SELECT doc, page, count(*) AS l FROM tok GROUP BY doc, page),
total AS (SELECT count(*) AS pages, avg(l) AS mean FROM len),
q AS (
  SELECT dictionary, category, word FROM theme_words
  QUALIFY row_number() OVER (PARTITION BY dictionary, word ORDER BY priority, category) = 1
),
tf AS (SELECT doc, page, word, count(*) AS n FROM tok WHERE word IN (SELECT word FROM q) GROUP BY doc, page, word),
df AS (SELECT word, count(*) AS p FROM tf GROUP BY word),
scored AS (
  SELECT dictionary, category, doc, page,
         sum(ln(1 + (pages - p + 0.5) / (p + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * l / mean))) AS score
  FROM tf JOIN df USING (word) JOIN q USING (word) JOIN len USING (doc, page) CROSS JOIN total
  GROUP BY dictionary, category, doc, page
)
SELECT dictionary, category, doc, page, score,
       CAST(rank() OVER (PARTITION BY dictionary, category ORDER BY round(score, 9) DESC) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10
"""
