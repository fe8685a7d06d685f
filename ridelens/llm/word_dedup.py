"""Removal of passages that occur earlier in a corpus, found with full-text indexes.

Stretches of text that may hold a repeated passage are dealt to shards by an
anchor: a few words that equal passages have at the same place. A passage and
its copies therefore meet in one shard. Each shard indexes its different
stretches in an FM-index over a wavelet tree, and all windows of the shard are
searched backwards at once, word by word, until only their own place is left.
A window whose matches include an earlier place goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.byte_dedup import text_key
from ridelens.llm.fm_index import FmIndex
from ridelens.llm.sequences import anchored_runs, chunks, key_filter, likely, may_repeat, repeated_keys, spaced, triples, whole_groups, words
from ridelens.session import scratch_path

WINDOW = 20  # words of a passage
GRAM = 6
WIDTH = WINDOW - GRAM + 1
# Different stretches of one anchor that a shard indexes; the windows of busier anchors are grouped one by one.
MOST_CONTEXTS = 10_000

_RUNS = ("anchor bigint, context bigint, doc bigint, tag int, first int, starts int, from_byte int, n_bytes int")


def _anchored(column: pa.Array):
    """Per chunk of texts: runs of window starts that share an anchor, and what describes them."""
    for number, data, ends in chunks(column):
        names, start, end, text = words(data, ends)
        thirds = triples(names, 1)
        grams = names[:0] if len(thirds) < 4 else thirds[:-3] * np.uint64(0x9E3779B97F4A7C15) ^ thirds[3:]
        # Three stretches of nine words cover a window.
        windows = spaced(triples(thirds, 3), 0, 6, WINDOW - 9)
        fits = text[:len(windows)] == text[WINDOW - 1:] if len(windows) else np.zeros(0, bool)
        first, starts, anchor = anchored_runs(grams, fits, WIDTH)
        yield number, (grams[anchor].view(np.int64), windows, first, starts, start, end, text, ends)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, (anchor, *_) in _anchored(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(anchor)], ["anchor"])


def _runs(marks: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tag = (np.asarray(batch.column(i)) for i in (0, 1))
            for number, (anchor, windows, first, starts, start, end, text, ends) in _anchored(batch.column(2)):
                again = may_repeat(anchor, marks.value)
                anchor, first, starts = anchor[again], first[again], starts[again]
                context = windows[first] ^ (windows[first + starts - 1] * np.uint64(0x9E3779B97F4A7C15)) + starts.astype(np.uint64)
                own = text[first]
                opening = np.searchsorted(text, np.arange(len(ends)))  # first word of each text
                from_byte = start[first] - np.concatenate([[0], ends[:-1]])[own]
                n_bytes = end[first + starts + WINDOW - 2] - start[first]
                numbers = [first - opening[own], starts, from_byte, n_bytes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(context.view(np.int64)), pa.array(doc[number + own]), pa.array(tag[number + own]),
                     *(pa.array(x.astype(np.int32)) for x in numbers)], [c.split(" ")[0] for c in _RUNS.split(", ")])

    return find


def earlier_matches(names: np.ndarray, ends: np.ndarray, starts: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at a lower place.

    ``names`` are the words of several stretches that end at ``ends``; windows
    begin at the positions ``starts``, and ``place`` orders all positions."""
    symbols = np.unique(names, return_inverse=True)[1] + 1
    index = FmIndex(symbols, ends)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.size)
    alive = np.arange(len(starts))
    for back in range(WINDOW - 1, -1, -1):
        low, high = index.extend(symbols[starts[alive] + back], low, high)
        several = high - low > 1  # more than the window itself
        alive, low, high = alive[several], low[several], high[several]
    found = np.zeros(len(starts), bool)
    if len(alive):
        # Ranges of windows are equal or apart, so one pass finds the lowest place of each.
        ranges, which = np.unique(low, return_inverse=True)
        last = np.zeros(len(ranges), np.int64)
        last[which] = high
        places = np.append(place[index.places], 0)
        lowest = np.minimum.reduceat(places, np.column_stack([ranges, last]).ravel())[::2]
        found[alive] = lowest[which] < place[starts[alive]]
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of words in the stretches of a shard that occur earlier in another of its stretches.

    Rows are sorted by anchor; a shard has those of a few anchors, so its index stays small."""
    for shard in whole_groups(batches, "anchor"):
        yield from _search_shard(shard)


def _search_shard(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, starts, ends, rows = [], [], [], []
    total = 0
    for batch in batches:
        rows.append(batch.select(["doc", "tag", "first", "starts"]))
        for _, data, limits in chunks(batch["bytes"]):
            found, _, _, text = words(data, limits)
            names.append(found)
            ends.append(total + np.searchsorted(text, np.arange(len(limits)), "right"))
            total += len(found)
    if not total:
        return
    table = pa.Table.from_batches(rows)
    doc, tag, first, n = (np.asarray(table[c]) for c in ("doc", "tag", "first", "starts"))
    names, ends = np.concatenate(names), np.concatenate(ends)
    begin = np.concatenate([[0], ends[:-1]])
    piece = np.repeat(np.arange(len(ends)), ends - begin)
    at = first[piece] + np.arange(total) - begin[piece]
    order = np.lexsort((at, tag[piece], doc[piece]))
    here = np.column_stack([doc[piece], tag[piece], at])[order]
    place = np.empty(total, np.int64)  # the same word of a text has one place, in whatever stretches it is
    place[order] = np.cumsum(np.append(False, (here[1:] != here[:-1]).any(axis=1)))
    distance = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    owner = np.repeat(np.arange(len(n)), n)
    earlier = earlier_matches(names, ends, begin[owner] + distance, place)
    owner, distance = owner[earlier], distance[earlier]
    low, high = np.full(len(n), WINDOW), np.full(len(n), -1)
    np.minimum.at(low, owner, distance)
    np.maximum.at(high, owner, distance)
    hit = np.flatnonzero(high >= 0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[hit]), pa.array(tag[hit]), pa.array(first[hit] + low[hit]), pa.array(first[hit] + high[hit] + WINDOW)],
        ["doc", "tag", "start", "end"])


def _each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every window of the given stretches."""
    for batch in batches:
        starts = np.asarray(batch["starts"]).astype(np.int64)
        for at, data, ends in chunks(batch["bytes"]):
            own = starts[at:at + len(ends)]
            found, _, _, text = words(data, ends)
            windows = spaced(triples(triples(found, 1), 3), 0, 6, WINDOW - 9)
            row = np.repeat(np.arange(at, at + len(ends)), own)
            step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            names = windows[np.repeat(np.searchsorted(text, np.arange(len(ends))), own) + step]
            rows = batch.select(["doc", "tag", "first"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), rows["doc"], rows["tag"], pa.array(np.asarray(rows["first"]) + step)],
                ["name", "doc", "tag", "start"])


def earlier_spans(docs: DataFrame) -> DataFrame:
    """(doc, tag, start, end): spans of words covered by windows that start earlier, too. Spans may overlap.

    ``docs`` has ``doc`` and ``tag``, which name a text together, and ``text``."""
    spark = docs.sparkSession

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    repeated, marks = repeated_keys(docs.select("text").mapInArrow(_anchors, "anchor bigint"), "anchor")
    runs = docs.select("doc", "tag", "text").mapInArrow(_runs(marks), _RUNS)
    shared = stored(runs.join(repeated, "anchor", "left_semi"), "shared-passages")
    place = F.struct("doc", "tag", "first", "starts", "from_byte", "n_bytes")
    contexts = stored(shared.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(place).alias("place")), "passages")
    # Of equal stretches all but the first go whole; the first is searched for in the others of its anchor.
    copies = (shared.join(contexts.where("n > 1").select("anchor", "context", F.struct("place.doc", "place.tag", "place.first").alias("earliest")),
                          ["anchor", "context"])
                    .where(F.struct("doc", "tag", "first") > F.col("earliest"))
                    .select("doc", "tag", F.col("first").cast("bigint").alias("start"),
                            (F.col("first") + F.col("starts") + WINDOW - 1).cast("bigint").alias("end")))
    mixed = contexts.groupBy("anchor").agg(F.count("*").alias("several")).where("several > 1")
    wanted = contexts.join(mixed, "anchor").select("anchor", "several", "place.*")

    def pieces(chosen: DataFrame) -> DataFrame:
        """The bytes of some stretches, cut out of their texts."""
        by_text = stored(chosen.groupBy("doc", "tag").agg(
            F.collect_list(F.struct("anchor", "first", "starts", "from_byte", "n_bytes")).alias("runs")), "wanted-passages")
        near = docs.where(likely(F.col("doc"), key_filter(by_text, "doc")))  # spares the other texts the shuffle
        texts = near.select("doc", "tag", F.encode("text", "UTF-8").alias("all")).join(by_text.hint("shuffle_hash"), ["doc", "tag"])
        return texts.select("doc", "tag", "all", F.explode("runs").alias("r")).select(
            "doc", "tag", "r.anchor", "r.first", "r.starts", F.substring("all", F.col("r.from_byte") + 1, F.col("r.n_bytes")).alias("bytes"))

    busy = F.col("several") > MOST_CONTEXTS
    searched = pieces(wanted.where(~busy)).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _search, "doc bigint, tag int, start bigint, end bigint")
    found = copies.unionByName(searched)
    if wanted.where(busy).isEmpty():
        return found
    each = stored(pieces(wanted.where(busy)).mapInArrow(_each_window, "name bigint, doc bigint, tag int, start bigint"), "window-names")
    here = F.struct("doc", "tag", "start")
    first = each.groupBy("name").agg(F.min(here).alias("earliest"), F.max(here).alias("latest")).where(
        F.col("earliest") < F.col("latest")).drop("latest")
    return found.unionByName(each.join(first, "name").where(here > F.col("earliest")).select(
        "doc", "tag", "start", (F.col("start") + WINDOW).alias("end")))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    totals, removed, kept = [], [], []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        parts = (text or "").encode().split()  # bytes are split at the same six characters
        totals.append(len(parts))
        for span in own or ():
            parts[span["start"]:span["end"]] = [None] * (span["end"] - span["start"])
        left = [p for p in parts if p is not None]
        removed.append(len(parts) - len(left))
        kept.append(b" ".join(left).decode())
    return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                      ["n_words", "n_removed", "kept"])


def remove_earlier_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per row; ``kept`` joins the words that stay by single spaces.

    A word goes when ``WINDOW`` consecutive words around it also start earlier:
    in a text with a smaller id, or further up in the same text, overlaps
    included. A NULL text has no words; a NULL id comes before all others. Rows
    that repeat an id and its text are one text: neither is earlier."""
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    keyed = source.select("doc_id", "text", *text_key(F.col("doc_id"), F.col("text")))
    spans = earlier_spans(keyed).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    without = F.arrow_udf(_without, "struct<n_words bigint, n_removed bigint, kept string>")
    joined = keyed.join(spans.hint("shuffle_hash"), ["doc", "tag"], "left")
    return joined.select("doc_id", without("text", "spans").alias("cut")).select("doc_id", "cut.*")
