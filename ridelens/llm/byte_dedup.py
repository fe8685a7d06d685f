"""Removal of long byte strings that occur more than once in a corpus.

The work follows suffix sorting by difference cover. A cover is a set of sampled
positions such that any two equal strings have sampled positions at the same
distance from their starts. Here the sample is chosen by content (the smallest
of the first grams), which keeps about one position in ninety. Sampled suffixes
are named by triples, and triples of names again, until a name stands for a
whole string. Strings that start elsewhere are merged in by the sampled position
that follows them, and only where neighbours in a group of equal samples differ.
Sorting their names then puts equal strings side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.sequences import anchored_runs, byte_names, chunks, key_filter, likely, repeated_keys, spaced, triples, whole_groups
from ridelens.session import scratch_path

LENGTH = 200  # bytes of a string that must not occur twice
GRAM = 27
WIDTH = LENGTH - GRAM + 1
# Different contexts of one anchor that a task compares; the strings of busier anchors are counted one by one.
MOST_CONTEXTS = 10_000

_RUNS = "anchor bigint, context bigint, doc bigint, tag int, first int, starts int"


def _names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the stretches of 27 and of 200 bytes from each position on."""
    grams = triples(triples(triples(byte_names(data), 1), 3), 9)
    # Three stretches of 81 bytes cover 200.
    return grams, spaced(triples(grams, 27), 0, 60, LENGTH - 81)


def _sampled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of string starts that share a sampled position, with a name for all bytes that they cover."""
    for batch in batches:
        doc, tag = (np.asarray(batch.column(i)) for i in (0, 1))
        for number, data, ends in chunks(batch.column(2)):
            grams, strings = _names(data)
            owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            fits = np.arange(len(strings)) + LENGTH <= ends[owner[:len(strings)]]
            first, starts, anchor = anchored_runs(grams, fits, WIDTH)
            text = owner[first]
            context = strings[first] ^ (strings[first + starts - 1] * np.uint64(0x9E3779B97F4A7C15)) + starts.astype(np.uint64)
            begin = first - np.concatenate([[0], ends[:-1]])[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[anchor].view(np.int64)), pa.array(context.view(np.int64)), pa.array(doc[number + text]),
                 pa.array(tag[number + text]), pa.array(begin.astype(np.int32)), pa.array(starts.astype(np.int32))],
                ["anchor", "context", "doc", "tag", "first", "starts"])


def _repeated_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last start of a string that occurs in another context, for contexts that occur once.

    All contexts of an anchor are in one partition, sorted by anchor, and equal
    strings have equal anchors: those of a few anchors are compared at a time.
    Contexts that occur more than once are there once, to compare with."""
    for group in whole_groups(batches, "anchor"):
        yield from _repeated_in_group(group)


def _repeated_in_group(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, number, distance, rows = [], [], [], []
    seen = 0
    for batch in batches:
        rows.append(batch.select(["doc", "tag", "first", "once"]))
        starts = np.asarray(batch["starts"]).astype(np.int64)
        for at, data, ends in chunks(batch["bytes"]):
            own = starts[at:at + len(ends)]
            step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            places = np.repeat(np.concatenate([[0], ends[:-1]]), own) + step
            names.append(_names(data)[1][places])
            number.append(np.repeat(np.arange(seen + at, seen + at + len(own), dtype=np.int32), own))
            distance.append(step.astype(np.int16))
        seen += batch.num_rows
    if not seen:
        return
    names, number, distance = map(np.concatenate, (names, number, distance))
    order = np.argsort(names, kind="stable")
    equal = names[order[1:]] == names[order[:-1]]
    again = np.zeros(len(names), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    table = pa.Table.from_batches(rows)
    number, distance = number[again], distance[again]
    low, high = np.full(seen, 1 << 14), np.full(seen, -1)
    np.minimum.at(low, number, distance)
    np.maximum.at(high, number, distance)
    found = np.flatnonzero((high >= 0) & np.asarray(table["once"]))
    first = np.asarray(table["first"])[found].astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(table["doc"])[found]), pa.array(np.asarray(table["tag"])[found]),
         pa.array(first + low[found]), pa.array(first + high[found] + LENGTH)], ["doc", "tag", "start", "end"])


def _each_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every string of the given contexts."""
    for batch in batches:
        starts = np.asarray(batch["starts"]).astype(np.int64)
        for at, data, ends in chunks(batch["bytes"]):
            own = starts[at:at + len(ends)]
            row = np.repeat(np.arange(at, at + len(ends)), own)
            step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            names = _names(data)[1][np.repeat(np.concatenate([[0], ends[:-1]]), own) + step]
            rows = batch.select(["doc", "tag", "first", "once"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), rows["doc"], rows["tag"], pa.array(np.asarray(rows["first"]) + step), rows["once"]],
                ["name", "doc", "tag", "start", "once"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, tag, start, end): byte spans covered by strings of ``LENGTH`` bytes that start anywhere else, too.

    ``docs`` has ``doc`` and ``tag``, which name a text together, and ``text``. Spans may overlap."""
    spark = docs.sparkSession

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    runs = stored(docs.select("doc", "tag", "text").mapInArrow(_sampled_runs, _RUNS), "string-runs")
    repeated, marks = repeated_keys(runs, "anchor")
    shared = stored(runs.where(likely(F.col("anchor"), marks)).join(repeated, "anchor", "left_semi"), "shared-runs")
    contexts = stored(shared.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "tag", "first", "starts")).alias("place")), "contexts")
    whole = (shared.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
                   .select("doc", "tag", F.col("first").cast("bigint").alias("start"),
                           (F.col("first") + F.col("starts") + LENGTH - 1).cast("bigint").alias("end")))
    # An anchor whose contexts all agree, or are all unique to it, needs no closer look.
    mixed = contexts.groupBy("anchor").agg(F.count("*").alias("several"), F.min("n").alias("least")).where(
        "several > 1 and least = 1").select("anchor", "several")
    wanted = contexts.join(mixed, "anchor").select("anchor", "several", "place.*", (F.col("n") == 1).alias("once"))

    def pieces(chosen: DataFrame) -> DataFrame:
        """The bytes of some contexts, cut out of their texts."""
        by_text = stored(chosen.groupBy("doc", "tag").agg(
            F.collect_list(F.struct("anchor", "first", "starts", "once")).alias("runs")), "wanted-strings")
        near = docs.where(likely(F.col("doc"), key_filter(by_text, "doc")))  # spares the other texts the shuffle
        texts = near.select("doc", "tag", F.encode("text", "UTF-8").alias("all")).join(by_text.hint("shuffle_hash"), ["doc", "tag"])
        return texts.select("doc", "tag", "all", F.explode("runs").alias("r")).select(
            "doc", "tag", "r.*", F.substring("all", F.col("r.first") + 1, F.col("r.starts") + LENGTH - 1).alias("bytes"))

    spans = "doc bigint, tag int, start bigint, end bigint"
    busy = F.col("several") > MOST_CONTEXTS
    compared = pieces(wanted.where(~busy)).repartition("anchor").sortWithinPartitions("anchor")
    found = whole.unionByName(compared.mapInArrow(_repeated_starts, spans))
    if wanted.where(busy).isEmpty():
        return found
    each = stored(pieces(wanted.where(busy)).mapInArrow(
        _each_start, "name bigint, doc bigint, tag int, start bigint, once boolean"), "string-names")
    again = each.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return found.unionByName(each.where("once").join(again, "name", "left_semi").select(
        "doc", "tag", "start", (F.col("start") + LENGTH).alias("end")))


def _cut(text: bytes, spans: list[dict] | None) -> tuple[list[tuple[int, int]], bytes]:
    """Maximal spans, and what is left of the text without them."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return runs, b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cut = [_cut((text or "").encode(), own) for text, own in zip(texts.to_pylist(), spans.to_pylist())]
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.StructArray.from_arrays(
        [pa.array([[{"start": a, "end": b} for a, b in runs] for runs, _ in cut], pa.list_(run)),
         pa.array([kept for _, kept in cut], pa.binary())], ["removed", "kept"])


def text_key(doc_id: Column, text: Column) -> tuple[Column, Column]:
    """Two small numbers that name a text: its id (NULL comes first) and a hash for repeated ids."""
    return (F.coalesce(doc_id.cast("bigint"), F.lit(-(1 << 63))).alias("doc"),
            F.hash(text).alias("tag"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, removed, kept) per row: spans of bytes that went, and the bytes that stay.

    A byte goes when a string of ``LENGTH`` bytes around it also starts anywhere
    else, in the same text or another, overlaps included. What is left of a text
    may therefore be cut inside a character, so it is binary. A NULL text is
    empty. Strings never reach from one text into another. Rows that repeat an
    id and its text are copies of each other."""
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    keyed = source.select("doc_id", "text", *text_key(F.col("doc_id"), F.col("text")))
    spans = repeated_spans(keyed).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = keyed.join(spans.hint("shuffle_hash"), ["doc", "tag"], "left")
    without = F.arrow_udf(_without, "struct<removed array<struct<start bigint, end bigint>>, kept binary>")
    return (joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          without("text", "spans").alias("cut"))
                  .select("doc_id", "n_bytes", "cut.removed", "cut.kept"))
