"""Deletion of runs of lines that occur earlier in the corpus, with DataFrame functions only.

Every line starts and ends a shortest window of consecutive lines with enough
characters. The smallest line hash of a window is its fingerprint: two equal
runs of lines are certain to share fingerprints, wherever they stand. Windows
meet under their fingerprint and count as repeated when all their lines agree.
As windows reach forwards and backwards from each line, those of a repeated run
cover it to both of its ends, and every run but the first in the corpus goes.

Footers and notices are often one short line between lines that no other text
has. A line that says enough by itself is therefore a window of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import scratch_path


def _reach(sizes: Column, at: Column, step: int, min_chars: int) -> Column:
    """Lines from ``at`` on, in one direction, that together have ``min_chars`` characters; NULL if too few."""
    if step > 0:
        near = F.slice(sizes, at, F.lit(min_chars))
    else:
        first = F.greatest(at - min_chars + 1, F.lit(1))
        near = F.reverse(F.slice(sizes, first, at - first + 1))
    start = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("lines"))
    walked = F.aggregate(near, start, lambda s, x: F.when(s.chars >= min_chars, s).otherwise(
        F.struct((s.chars + x).alias("chars"), (s.lines + 1).alias("lines"))))
    several = F.when(walked.chars >= min_chars, walked.lines)
    return F.when(F.element_at(sizes, at) >= min_chars, F.lit(1)).otherwise(several)


def _window(first: Column, last: Column) -> Column:
    """The numbers of a window's first and last line as one number."""
    return F.shiftleft(first.cast("bigint"), 32) + last


def _first(window: Column) -> Column:
    return F.shiftright(window, 32).cast("int")


def _last(window: Column) -> Column:
    return (window - F.shiftleft(F.shiftright(window, 32), 32)).cast("int")


def repeated_runs(docs: DataFrame, min_chars: int, min_line_chars: int) -> DataFrame:
    """(key, first, last): maximal runs of lines to delete, numbered from 1.

    ``docs`` has ``key`` (equal for rows that are the same in id and text),
    ``doc`` (what decides which text is earlier) and ``text``."""
    lines = F.split("text", "\n")
    hashed = docs.select(
        "key", "doc", F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"),
        # An empty line counts as one character, which bounds the lines of a window.
        F.transform(lines, lambda x: F.least(F.greatest(F.length(x), F.lit(1)), F.lit(min_chars))).alias("sizes"),
        # Indentation says nothing, so it does not count here.
        F.transform(lines, lambda x: F.length(F.btrim(x, F.lit(" \t\r"))) >= min_line_chars).alias("alone"))
    numbers = F.sequence(F.lit(1), F.size("sizes"))
    # Windows are single numbers here, so that those of a very long text are told apart by their hashes.
    ahead = F.transform(numbers, lambda i: _window(i, i + _reach(F.col("sizes"), i, 1, min_chars) - 1))
    back = F.transform(numbers, lambda i: _window(i - _reach(F.col("sizes"), i, -1, min_chars) + 1, i))
    # Lines that are windows of their own need no others: a window of nothing else repeats only if each of them does.
    several = F.filter(F.array_distinct(F.concat(ahead, back)), lambda w: F.exists(
        F.slice("alone", _first(w), _last(w) - _first(w) + 1), lambda x: ~x))
    single = F.transform(F.filter(numbers, lambda i: F.element_at("alone", i)), lambda i: _window(i, i))
    window = F.struct(_first(F.col("n")).alias("first"), _last(F.col("n")).alias("last")).alias("w")
    windows = hashed.select("key", "doc", "hashes", F.explode(F.concat(several, single)).alias("n")).select(
        "key", "doc", "hashes", window)
    inside = F.slice("hashes", F.col("w.first"), F.col("w.last") - F.col("w.first") + 1)
    prints = windows.select("key", F.struct("doc", "key", F.col("w.first").alias("first")).alias("place"),
                            F.col("w.first").alias("first"), F.col("w.last").alias("last"),
                            F.array_min(inside).alias("fingerprint"), F.xxhash64(inside).alias("run"))
    stored = scratch_path(docs.sparkSession, "line-windows")
    prints.write.parquet(stored)
    prints = docs.sparkSession.read.parquet(stored)
    earliest = (prints.groupBy("fingerprint", "run").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
                      .where(F.col("earliest") < F.col("latest")).drop("latest"))
    later = (prints.join(earliest, ["fingerprint", "run"]).where(F.col("place") > F.col("earliest"))
                   .select("key", "first", "last").distinct())
    so_far = Window.partitionBy("key").orderBy("first", "last")
    reached = F.max("last").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    opens = later.withColumn("opens", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    return (opens.withColumn("run", F.sum("opens").over(so_far)).groupBy("key", "run")
                 .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def dedupe_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 120,
                 min_line_chars: int = 25) -> DataFrame:
    """``docs`` without the lines of runs that occur earlier.

    A run is at least ``min_chars`` characters of consecutive whole lines, or one
    line with ``min_line_chars`` characters between its outer blanks. It is
    earlier in a row with a smaller ``doc_id``, or further up in the same text.
    The columns stay; the ``text`` column holds the lines that are left, and
    ``n_lines`` and ``n_removed`` (replaced if present) are added. A NULL text
    has no lines and stays NULL. Rows equal in id and text are one document:
    neither is earlier than the other. A NULL id comes before all others.
    """
    key = F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    runs = repeated_runs(docs.select(key.alias("key"), F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").alias("text")),
                         min_chars, min_line_chars)
    by_doc = runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("__runs"))
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.select(*[F.col(f"`{c}`") for c in own], key.alias("__key")).join(
        by_doc.withColumnRenamed("key", "__key").hint("shuffle_hash"), "__key", "left")
    lines = F.split(F.col(f"`{text}`"), "\n")
    runs_ = F.col("__runs")
    # What stays lies between the end of one run and the start of the next.
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs_)), lambda i: F.slice(
        lines, F.when(i > 0, F.get(runs_, i - 1)["last"]).otherwise(0) + 1,
        F.coalesce(F.get(runs_, i)["first"], F.size(lines) + 1) - 1
        - F.when(i > 0, F.get(runs_, i - 1)["last"]).otherwise(0))))
    removed = F.aggregate(runs_, F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    left = F.when(runs_.isNull(), F.col(f"`{text}`")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[left.alias(c) if c == text else F.col(f"`{c}`") for c in own],
                         F.greatest(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
                         F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"))
