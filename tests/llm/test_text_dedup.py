"""Removal of repeated text, against plain versions that look at every window."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm import byte_dedup, word_dedup
from ridelens.llm.byte_dedup import remove_repeats
from ridelens.llm.fm_index import FmIndex
from ridelens.llm.line_dedup import dedupe_lines
from ridelens.llm.word_dedup import remove_earlier_passages


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, runs of one letter, and odd rows."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdefghé", k=r.randint(1, 9))) for _ in range(400)]
    passage = " ".join(r.choices(words, k=70))
    texts = [" ".join(r.choices(words, k=r.randint(1, 160))) for _ in range(40)]
    texts += [texts[0], texts[1], texts[1][:300] + "x" + texts[1][300:], texts[2] + "\n" + passage, passage + " " + texts[3],
              texts[4][:200] + passage + texts[4][200:], passage, passage[3:260], passage[40:240]]
    texts += ["a" * 199, "a" * 200, "a" * 201, "a" * 900, "a b " * 60, "ab" * 300 + passage, "no no\t" * 45]
    texts += [None, "", " \n\t ", "one", "é" * 150, "\n".join(["same line"] * 40), None, ""]
    out = list(enumerate(texts))
    r.shuffle(out)
    return out


def _bytes_left(rows):
    seen = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for _, t in data:
        for p in range(len(t) - 199):
            seen[t[p:p + 200]] = seen.get(t[p:p + 200], 0) + 1
    for i, t in data:
        gone = bytearray(len(t))
        for p in range(len(t) - 199):
            if seen[t[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        runs = sum(1 for p in range(len(t)) if gone[p] and not (p and gone[p - 1]))
        yield i, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("most", [10_000, 2])
def test_repeated_strings_go_from_every_text(spark, rows, monkeypatch, most):
    monkeypatch.setattr(byte_dedup, "MOST_CONTEXTS", most)
    got = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(got) == len(rows)
    for i, size, removed, runs, kept in _bytes_left(rows):
        row = got[i]
        spans = [(s["start"], s["end"]) for s in row["removed"]]
        assert (row["n_bytes"], sum(b - a for a, b in spans), len(spans), bytes(row["kept"])) == (size, removed, runs, kept)


@pytest.mark.parametrize("most", [10_000, 2])
def test_passages_stay_where_they_come_first(spark, rows, monkeypatch, most):
    monkeypatch.setattr(word_dedup, "MOST_CONTEXTS", most)
    got = {r["doc_id"]: r for r in remove_earlier_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    seen = set()
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            window = tuple(words[p:p + 20])
            if window in seen:
                gone[p:p + 20] = [True] * 20
            seen.add(window)
        left = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(words), sum(gone), left)


def test_line_runs_stay_where_they_come_first(spark):
    r = random.Random(3)
    lines = ["".join(r.choices("abc ", k=r.choice((0, 3, 30, 90, 200)))) for _ in range(60)]
    texts = ["\n".join(r.choices(lines, k=r.randint(1, 12))) for _ in range(50)] + [None, "", "\n\n", lines[0]]
    texts += ["\n".join(lines[5:20]), "new\n" + "\n".join(lines[7:18]) + "\nend", "z\n" * 300]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, n_lines int")
    got = {row["doc_id"]: row for row in dedupe_lines(docs, min_chars=120).collect()}
    first, windows = {}, []
    for i, text in enumerate(texts):
        own = text.split("\n") if text is not None else []
        for a in range(len(own)):
            for step in (1, -1):
                total, b = 0, a
                while 0 <= b < len(own) and total < 120:
                    total += min(max(len(own[b]), 1), 120)
                    b += step
                if total >= 120:
                    low, high = min(a, b - step), max(a, b - step)
                    windows.append((tuple(own[low:high + 1]), i, low, high))
                    first[windows[-1][0]] = min(first.get(windows[-1][0], (i, low)), (i, low))
            if len(own[a].strip()) >= 25:
                windows.append(((own[a],), i, a, a))
                first[(own[a],)] = min(first.get((own[a],), (i, a)), (i, a))
    gone = {(i, n) for key, i, low, high in windows if first[key] < (i, low) for n in range(low, high + 1)}
    for i, text in enumerate(texts):
        if text is None:
            assert (got[i]["text"], got[i]["n_lines"], got[i]["n_removed"]) == (None, 0, 0)
            continue
        own = text.split("\n")
        left = [line for n, line in enumerate(own) if (i, n) not in gone]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_removed"]) == ("\n".join(left), len(own), len(own) - len(left))


def test_a_short_footer_stays_only_where_it_comes_first(spark):
    footer = "All rights reserved by the authors."
    rows = [(i, f"{hashlib.md5(bytes([i])).hexdigest() * 5}\n{footer}\n{' ' * 30}}}\nend {i}") for i in range(6)]
    got = {r["doc_id"]: r for r in dedupe_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, text in rows:
        assert (got[i]["text"], got[i]["n_removed"]) == ((text.replace(footer + "\n", ""), 1) if i else (text, 0))


@pytest.mark.parametrize("remove", [remove_repeats, remove_earlier_passages, dedupe_lines])
def test_odd_tables(spark, remove):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove(empty).collect() == []
    text = " ".join(hashlib.md5(bytes([i])).hexdigest() for i in range(30))
    rows = [(None, text, "x", 1), (3, text, "y", 2), (3, text, "y", 2), (4, None, None, None)]
    clashing = spark.createDataFrame(rows, "doc_id bigint, text string, kept string, tag int")
    assert remove(clashing).count() == 4


@pytest.mark.parametrize("find", [word_dedup._search, byte_dedup._repeated_starts])
def test_memory_of_a_comparison_does_not_grow_with_its_partition(find):
    def batches(anchors):
        """Made-up stretches: two of each anchor share all but their first word."""
        for a in range(0, anchors, 500):
            own = np.repeat(np.arange(a, a + 500), 2)
            words = [" ".join(hashlib.md5(b"%d %d" % (i, k)).hexdigest()[:9] for k in range(30)) for i in range(a, a + 500)]
            texts = [t for w in words for t in ("first " + w, "other " + w)]
            n = len(own)
            yield pa.RecordBatch.from_pydict({
                "doc": np.arange(2 * a, 2 * a + n), "tag": np.zeros(n, np.int32), "anchor": own, "first": np.zeros(n, np.int32),
                "starts": np.full(n, 12, np.int32), "once": np.ones(n, bool), "bytes": pa.array([t.encode() for t in texts], pa.binary())})

    def peak(anchors):
        tracemalloc.start()
        found = sum(b.num_rows for b in find(batches(anchors)))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found, most

    small, large = peak(6_000), peak(24_000)
    assert large[0] == 4 * small[0] > 0
    assert large[1] < 1.5 * small[1]


def test_fm_index_finds_all_places():
    r = np.random.default_rng(1)
    for _ in range(40):
        n = int(r.integers(1, 60))
        symbols, ends = r.integers(1, 4, n), np.unique(np.append(r.integers(1, n + 1, 3), n))
        index, pieces = FmIndex(symbols, ends), np.split(symbols, ends[:-1])
        for size in (1, 2, 3):
            wanted = r.integers(1, symbols.max() + 1, size)
            low, high = np.array([0]), np.array([index.size])
            for symbol in wanted[::-1]:
                low, high = index.extend(np.array([symbol]), low, high)
            places = [start + i for start, piece in zip([0, *ends], pieces)
                      for i in range(len(piece) - size + 1) if (piece[i:i + size] == wanted).all()]
            assert sorted(index.places[low[0]:high[0]].tolist()) == places


def test_texts_with_very_many_lines(spark):
    own = [f"{i} is line {i * 7}" for i in range(40_000)]
    again = "\n".join(own[20_000:20_050])
    docs = spark.createDataFrame([(1, "\n".join(own)), (2, f"start\n{again}\nend")], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_lines"], r["n_removed"], len(r["text"])) for r in dedupe_lines(docs).collect()}
    assert found == {1: (40_000, 0, len("\n".join(own))), 2: (52, 50, len("start\nend"))}
