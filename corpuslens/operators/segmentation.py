"""Sections of documents that do not name any: borders lie where the vocabulary changes.

A section costs what it takes to write down its words with the section's own
smoothed word frequencies, plus a fixed price per section.  The borders with the
least total cost come from dynamic programming over the pages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.ordering import fill_down, group_ordinal
from corpuslens.session import materialize

WINDOW = 1024  # pages or joined pages that one task divides at a time
WORDS_AT_ONCE = 4096


def cheapest_sections(unit: np.ndarray, word: np.ndarray, n: np.ndarray, total: int, distinct: int) -> list[int]:
    """First units of the sections that cost least together.

    Unit ``unit[i]`` (0, 1, ... without gaps) holds ``word[i]`` ``n[i]`` times.  A
    section of m words costs ``ln total`` plus, per word that it holds f times,
    ``f * ln((m + distinct) / (f + 1))``.
    """
    units = int(unit.max()) + 1
    order = np.lexsort((word, unit, word // WORDS_AT_ONCE))
    unit, word, n = unit[order], word[order], n[order]
    # known[s, t]: what unit t adds to the sum of f * ln(f + 1) of a section from s on
    known = np.zeros((units, units))
    cuts = np.flatnonzero(np.diff(unit) | np.diff(word // WORDS_AT_ONCE)) + 1
    seen, block = None, None
    for first, end in zip([0, *cuts], [*cuts, len(unit)]):
        if word[first] // WORDS_AT_ONCE != block:
            block, seen = word[first] // WORDS_AT_ONCE, np.zeros((units, WORDS_AT_ONCE))
        t, columns = unit[first], word[first:end] % WORDS_AT_ONCE
        before = seen[:t + 1, columns]
        after = before + n[first:end]
        known[:t + 1, t] += (after * np.log1p(after) - before * np.log1p(before)).sum(axis=1)
        seen[:t + 1, columns] = after
    known = known.cumsum(axis=1)

    ends = np.concatenate([[0], np.bincount(unit, weights=n, minlength=units).cumsum()])
    cost, origin = np.zeros(units + 1), np.zeros(units, dtype=int)
    for t in range(units):
        words = ends[t + 1] - ends[:t + 1]
        through = cost[:t + 1] + np.log(total) + words * np.log(words + distinct) - known[:t + 1, t]
        origin[t] = through.argmin()
        cost[t + 1] = through[origin[t]]
    starts, t = [], units
    while t > 0:
        t = int(origin[t - 1])
        starts.append(t)
    return starts[::-1]


def _divide(rows: pd.DataFrame) -> pd.DataFrame:
    """The section starts of one window; its own first unit counts only where the document begins."""
    pages, unit = np.unique(rows["start"].to_numpy(), return_inverse=True)
    starts = cheapest_sections(unit, pd.factorize(rows["word"], sort=True)[0], rows["n"].to_numpy(),
                               int(rows["total"].iloc[0]), int(rows["distinct"].iloc[0]))
    if rows["window"].iloc[0] > 0:
        starts = starts[1:]
    return pd.DataFrame({"doc": rows["doc"].iloc[0], "start": pages[starts]})


def window_words(units: DataFrame, placed: DataFrame, lengths: DataFrame, sizes: DataFrame, step: int) -> DataFrame:
    """The words of every window, two steps long, dealt out by window: else Spark may put them where the few
    rows of ``placed`` are, all in one task."""
    part = F.floor((F.col("position") - 1) / step)
    last = F.greatest(F.lit(0), F.ceil(F.col("units") / step) - 2)
    windows = F.sequence(F.greatest(F.lit(0), part - 1), F.least(part, last))
    return (units.join(placed, ["doc", "start"]).join(lengths, "doc").join(sizes, "doc")
            .select("doc", "start", "word", "n", "total", "distinct", F.explode(windows).alias("window"))
            .repartition("doc", "window"))


def section_starts(counts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc, start``: the first page with words of every section, from counts ``doc, page, word, n``.

    Documents of at most ``window`` pages get the cheapest sections of all.  A longer
    one is divided in windows that overlap by half, so that no task holds all of
    it; then the sections found are divided again as if they were pages, which
    joins those that a window's edge had parted, until no border falls away.
    """
    units = materialize(counts.select("doc", F.col("page").alias("start"), "word", "n"), "page-words")
    sizes = materialize(units.groupBy("doc").agg(F.sum("n").alias("total"), F.count_distinct("word").alias("distinct")), "document-sizes")
    step, found = window // 2, None
    while True:
        placed = materialize(group_ordinal(units.select("doc", "start").distinct(), ["doc"], "start", out="position"), "page-places")
        lengths = placed.groupBy("doc").agg(F.max("position").alias("units"))
        rows = window_words(units, placed, lengths, sizes, step)
        starts = materialize(rows.groupBy("doc", "window").applyInPandas(_divide, "doc string, start int").distinct(),
                             "section-starts")
        fewer = (starts.groupBy("doc").agg(F.count("*").alias("left")).join(lengths, "doc")
                 .where((F.col("units") > window) & (F.col("left") < F.col("units"))).select("doc"))
        again = materialize(fewer, "long-documents")
        done = starts.join(again, "doc", "left_anti")
        found = done if found is None else found.unionByName(done)
        if again.isEmpty():
            return found
        marks = starts.withColumn("mark", F.col("start"))
        joined = fill_down(placed.join(again, "doc", "left_semi").join(marks, ["doc", "start"], "left"),
                           ["doc"], "start", "mark", "section")
        units = materialize(units.join(joined.select("doc", "start", "section"), ["doc", "start"])
                            .groupBy("doc", F.col("section").alias("start"), "word").agg(F.sum("n").alias("n")), "section-words")


def segment_pages(pages: DataFrame, counts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc, section, first_page, last_page`` of every document with words.

    ``pages`` has every ``doc, page`` once, ``counts`` the words of those pages that
    have any.  Pages without words belong to the section before them, at the
    start of a document to its first one.  No words give no rows.
    """
    starts = materialize(section_starts(counts, window), "sections")
    firsts = starts.groupBy("doc").agg(F.min("start").alias("first"))
    marked = pages.join(starts.select("doc", F.col("start").alias("page"), F.col("start").alias("mark")), ["doc", "page"], "left")
    spans = (fill_down(marked, ["doc"], "page", "mark", "start").join(firsts, "doc")
             .groupBy("doc", F.coalesce("start", "first").alias("start"))
             .agg(F.min("page").alias("first_page"), F.max("page").alias("last_page")))
    return group_ordinal(spans, ["doc"], "first_page", out="section").select("doc", "section", "first_page", "last_page")
