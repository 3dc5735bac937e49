"""Finds secrets in texts: known forms by pattern, others by how random they look.

Two character Markov models tell a random string (a key, a digest) from an
ordinary identifier: one is trained on labelled random strings, the other on
labelled ordinary ones.  A run of characters is a secret if the log of the
likelihood ratio between the two is high enough.  Everything is a Spark
expression; the trained model is one array of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Known forms: the pattern, the group that holds the secret and its least length.
FORMS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),  # a run is found whole, so shorter ones need no match
}
RUN = r"[A-Za-z0-9+/_=-]{16,}"  # what the models judge
RANDOM = "random"               # the kind of a secret that only the models find
FIRST, LETTERS = ord("+"), ord("z") - ord("+") + 1  # the characters of a run, by code
SAMPLES = 20_000                # distinct runs that the models learn from
LEAST_RATIO = 10.0              # natural log of the likelihood ratio of a secret

SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string>>"


def _found(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Spans of leftmost, non-overlapping matches, in code points, whose ``group`` has ``least`` characters."""
    none = F.array().cast(SPANS)

    def step(state: Column, part: Column) -> Column:
        # each match follows the text between it and the one before
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["match"].alias("value"))
        kept = F.char_length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span).cast(SPANS)))
                        .otherwise(state["spans"]).alias("spans"))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), group).alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda state: state["spans"])).otherwise(none)


def _pairs(run: Column) -> Column:
    """Number of each pair of neighbouring characters."""
    codes = F.transform(F.regexp_extract_all(run, F.lit("."), 0), lambda c: F.ascii(c) - FIRST)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * LETTERS + b)


def labelled_samples(docs: DataFrame, text: str = "text", size: int = SAMPLES) -> DataFrame:
    """Labelled strings made from the texts: ``value`` and ``is_random``.

    Ordinary strings are at most ``size`` distinct runs outside the known forms,
    chosen by their hash, as written and in capitals.  Random ones are digests
    of these runs, as small and capital hexadecimal digits and as base 64.
    """
    plain = F.regexp_replace(F.regexp_replace(text, FORMS["assign"][0], " "), f"{FORMS['access'][0]}|{FORMS['hex'][0]}", " ")
    runs = (docs.select(F.explode(F.regexp_extract_all(plain, F.lit(RUN), 0)).alias("value")).distinct()
            .orderBy(F.xxhash64("value"), "value").limit(size))
    digest = F.sha2("value", 256)
    variants = {False: [F.col("value"), F.upper("value")], True: [digest, F.upper(digest), F.base64(F.unhex(digest))]}
    rows = F.array(*(F.struct(value.alias("value"), F.lit(label).alias("is_random"))
                     for label, values in variants.items() for value in values))
    return runs.select(F.inline(rows))


def fit_secret_model(samples: DataFrame) -> DataFrame:
    """One row with ``ratios``: for each pair of characters, by how much the second is likelier in a random string.

    ``samples`` has strings ``value`` of the characters of a run and
    ``is_random``.  Pairs never seen count half; without samples all ratios are 0.
    """
    seen = (samples.where(F.col("value").rlike(f"^{RUN}$")).select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
            .groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")))
    grid = samples.sparkSession.range(LETTERS * LETTERS).withColumnRenamed("id", "pair")
    first = Window.partitionBy(F.floor(F.col("pair") / LETTERS))

    def log_chance(name: str) -> Column:
        n = F.coalesce(name, F.lit(0)) + 0.5
        return F.log(n / F.sum(n).over(first))

    ratios = grid.join(seen, "pair", "left").select("pair", (log_chance("random") - log_chance("ordinary")).alias("ratio"))
    return ratios.agg(F.transform(F.array_sort(F.collect_list(F.struct("pair", "ratio"))), lambda r: r["ratio"]).alias("ratios"))


def find_secrets(docs: DataFrame, model: DataFrame, key: str = "doc_id", text: str = "text",
                 least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The secrets of every whole text.

    Returns one row per input row: ``key`` and ``spans``, sorted by start, each
    with ``start`` and ``end`` (code points, the end is the first one after it),
    ``kind`` and ``value``.  Kinds are those of ``FORMS`` and ``RANDOM``: runs
    that touch no span of a known form and that the ``model`` takes for random.
    A null or empty text has no spans.  Repeated rows and null keys are kept,
    other columns are ignored, and an empty table gives no rows.
    """
    body = F.col("text")
    known = F.concat(*(_found(body, *form, rank, kind) for rank, (kind, form) in enumerate(FORMS.items())))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = rows.select("key", known.alias("known"), _found(body, RUN, 0, 16, len(FORMS), RANDOM).alias("runs"),
                        model.scalar().alias("ratios"))

    def looks_random(run: Column) -> Column:
        touched = F.exists("known", lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
        ratio = F.aggregate(_pairs(run["value"]), F.lit(0.0), lambda total, pair: total + F.get("ratios", pair))
        return ~touched & (ratio >= least_ratio)

    return found.select(F.col("key").alias(key), F.array_sort(F.concat("known", F.filter("runs", looks_random))).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
