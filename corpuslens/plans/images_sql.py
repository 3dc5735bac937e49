"""Reference SQL (DuckDB dialect) for the score and tensor jobs."""

_USABLE = """
WITH usable AS (
  SELECT *, CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS prediction
  FROM model_scores
  WHERE probability IS NOT NULL AND len(probability) = 10
    AND label IN (SELECT label FROM class_names)
)
"""

_TENSORS = """
WITH t AS (SELECT * FROM image_tensors QUALIFY row_number() OVER (PARTITION BY image_id) = 1),
formed AS (SELECT * FROM t WHERE len(pixels) = height * width * channels),
valid AS (SELECT * FROM formed WHERE label IN (SELECT label FROM class_names))
"""

ARGMAX_CLASS_SQL = """
SELECT image_id, CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS prediction
FROM model_scores WHERE probability IS NOT NULL
"""

CLASS_PROBABILITIES_SQL = """
WITH e AS (
  SELECT image_id, CAST(generate_subscripts(probability, 1) - 1 AS INTEGER) AS label,
         unnest(probability) AS probability
  FROM model_scores WHERE probability IS NOT NULL
)
SELECT e.image_id, e.label, c.class_name, e.probability
FROM e LEFT JOIN class_names c USING (label)
"""

CONFUSION_MATRIX_SQL = _USABLE + """
, grid AS (
  SELECT m.model, a.label, b.label AS prediction
  FROM (SELECT DISTINCT model FROM usable) m, class_names a, class_names b
)
SELECT g.model, g.label, g.prediction, count(u.image_id) AS n
FROM grid g LEFT JOIN usable u
  ON u.model = g.model AND u.label = g.label AND u.prediction = g.prediction
GROUP BY g.model, g.label, g.prediction
"""

EVALUATE_CLASSIFIER_SQL = _USABLE + """
SELECT model, count(*) AS n,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(least(greatest(probability[label + 1], 1e-7), 1 - 1e-7))) AS loss
FROM usable GROUP BY model
"""

LABEL_CATALOG_SQL = """
WITH t AS (SELECT * FROM image_tensors WHERE split = 'test'
           QUALIFY row_number() OVER (PARTITION BY image_id) = 1)
SELECT t.image_id, t.label, c.class_name FROM t LEFT JOIN class_names c USING (label)
"""

VALIDATE_IMAGE_TENSORS_SQL = """
WITH t AS (SELECT * FROM image_tensors QUALIFY row_number() OVER (PARTITION BY image_id) = 1),
p AS (
  SELECT image_id,
         CASE WHEN len(pixels) <> height * width * channels THEN 'shape'
              WHEN label IS NULL THEN 'no_label'
              WHEN label NOT IN (SELECT label FROM class_names) THEN 'unknown_label' END AS problem
  FROM t
)
SELECT image_id, problem FROM p WHERE problem IS NOT NULL
"""

SCALE_PIXELS_SQL = _TENSORS + """
SELECT image_id, height, width, channels,
       list_transform(pixels, lambda x: CAST(x / 255 AS FLOAT)) AS pixels
FROM formed
"""

RESIZE_IMAGES_SQL = _TENSORS + """
SELECT image_id, 16 AS height, 16 AS width, channels,
       list_transform(range(0, 256 * channels), lambda k:
         pixels[1 + ((((2 * (k // (16 * channels)) + 1) * height) // 32) * width
                     + ((2 * ((k // channels) % 16) + 1) * width) // 32) * channels
                + k % channels]) AS pixels
FROM formed
"""

HOLDOUT_SPLIT_SQL = _TENSORS + """
, tr AS (SELECT image_id, row_number() OVER (ORDER BY image_id) AS r, count(*) OVER () AS n
         FROM valid WHERE split = 'train')
SELECT image_id, CASE WHEN r <= floor(0.8 * n) THEN 'fit' ELSE 'validation' END AS role FROM tr
"""

ATTACH_LABELS_SQL = """
WITH l AS (SELECT DISTINCT path, label FROM image_labels),
one AS (SELECT path, min(label) AS label FROM l GROUP BY path HAVING count(*) = 1)
SELECT f.path, one.label FROM image_files f JOIN one USING (path)
"""

SCORE_CURVES_SQL = _USABLE + """
, each_class AS (
  SELECT model, label AS truth, unnest(probability) AS threshold,
         CAST(generate_subscripts(probability, 1) - 1 AS INTEGER) AS label
  FROM usable WHERE len(list_filter(probability, lambda p: p IS NULL)) = 0
),
points AS (
  SELECT model, label, threshold, count(*) FILTER (truth = label) AS p, count(*) FILTER (truth <> label) AS q
  FROM each_class GROUP BY model, label, threshold
),
curve AS (
  SELECT *, sum(p) OVER down AS tp, sum(q) OVER down AS fp
  FROM points WINDOW down AS (PARTITION BY model, label ORDER BY threshold DESC)
),
areas AS (
  SELECT model, label, sum(q * (tp - p / 2)) / nullif(CAST(sum(p) AS DOUBLE) * sum(q), 0) AS area
  FROM curve GROUP BY model, label
)
SELECT model, label, threshold, CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives, area
FROM curve JOIN areas USING (model, label)
"""
