"""Packing, links between tokenizers and hard negatives, against plain versions."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm import jobs
from ridelens.llm.hard_negatives import exact_products, mine_hard_negatives, primes_for, residues
from ridelens.llm.packing import hilbert_keys, pack_documents, sequences
from ridelens.llm.tokenizer_links import group_numbers, link_tokenizers
from ridelens.llm.vocabularies import read_file

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE = os.path.join(FOLDER, jobs.BYTE_FILE)
PIECE_FILE = os.path.join(FOLDER, jobs.PIECE_FILE)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = ["plain", "naïve", "日本語", "don't", "x1y2", "  ", "\n", "🙂", "ride", "Zürich", "3.14", "—", "q" * 30, "\t"]
    made = ["".join(r.choice(words) + r.choice(("", " ")) for _ in range(r.randint(1, 400))) for _ in range(60)]
    return [None, "", " ", "a", "▁a", "a<|endoftext|>b", "<s> x </s>", "word " * 5000, made[0], made[0], *made]


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
        keys = hilbert_keys(grid, bits)
        assert sorted(keys.tolist()) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_last_sequences_are_powers_of_two():
    found = list(sequences([("a", 0, np.arange(13), 13), ("b", 0, np.arange(10), 10)], 8))
    assert [sum(len(p[2]) for p in s) for s in found] == [8, 8, 4, 2, 1]


def test_packed_pieces_make_up_all_documents(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "again and again", 1)],
                                 "doc_id bigint, text string, start int")
    pieces = pack_documents(docs.repartition(3), read_file(BYTE_FILE)).collect()
    reference = Tokenizer.from_file(BYTE_FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["doc_tokens"], p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        by_sequence[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    for i, text in enumerate(texts):
        want = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        got = []
        for tokens, start, ids in sorted(x for x in by_doc[i] if x[0] == len(want)):
            assert start == len(got)
            got += ids
        assert got == want
    assert {tokens for tokens, _, _ in by_doc[3]} == {2, 4} and sum(len(ids) for _, _, ids in by_doc[None]) == 3
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 1024 and at & (at - 1) == 0


def test_packing_keeps_topics_together(spark):
    """Sequences hold fewer topics than in the order of the table."""
    r = random.Random(1)
    topics = [[f"{a}{b}" for b in ("ora", "ilk", "umb", "ent", "ask", "ore")] for a in ("pl", "gr", "st", "br", "ch", "sn")]
    rows = [(i, " ".join(r.choices(topics[i % 6], k=60))) for i in range(600)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), read_file(BYTE_FILE))
    per = pieces.groupBy("sequence_id").agg(F.count_distinct(F.col("doc_id") % 6).alias("n")).agg(F.avg("n")).first()[0]
    assert per < 3


def test_groups_end_where_both_sides_end():
    r = np.random.default_rng(2)
    for size, steps in ((1, 4), (50, 4), (900, 256), (3000, 16)):
        a, b = (np.union1d(r.choice(size, r.integers(0, size), replace=False) + 1, [size]) for _ in range(2))
        shared = np.intersect1d(a, b)
        got = group_numbers(a, b, steps)
        for ends, groups in zip((a, b), got):
            assert (groups == np.searchsorted(shared, ends)).all()


def test_linked_tokenizers(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int")
    found = link_tokenizers(docs.repartition(3), read_file(BYTE_FILE), read_file(PIECE_FILE), with_groups=True).collect()
    tokenizer, pieces = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    tokenizer.encode_special_tokens = True

    def groups(text):
        whole = (" " + (text or "")).encode()
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text or ""))]
        if not text or b"".join(x for _, x in b) != whole:
            return []
        byte = {chr(x): x for x in (*range(33, 127), *range(161, 173), *range(174, 256))}
        rest = (x for x in range(256) if x not in byte.values())
        byte |= {chr(256 + n): x for n, x in enumerate(list(rest))}
        a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
        ends = []
        for side in (a, b):
            at, places = 0, []
            for _, x in side:
                at += len(x)
                places.append(at)
            ends.append(places)
        out, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            ni, nj = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            out.append(([x for x, _ in a[i:ni]], [x for x, _ in b[j:nj]]))
            i, j = ni, nj
        return out

    every = {i: groups(t) for i, t in enumerate(texts)}
    linked = {i: [(a, b) for x, y in g for a in x for b in y] for i, g in every.items()}
    count = Counter(pair for pairs in linked.values() for pair in set(pairs))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    assert len(found) == len(texts) and sum(map(len, every.values())) > 5000
    assert not every[4]  # the sign for a space comes back as a space
    for row in found:
        own, pairs = every[row["doc_id"]], linked[row["doc_id"]]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert row["groups"] == text and row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if own else "")
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own))
        assert (row["n_groups"], row["n_links"]) == (len(own), len(pairs))
        assert row["count_sum"] == sum(count[p] for p in pairs)
        assert row["n_best"] == sum(count[p] == best[p[0]] for p in pairs)


def test_products_are_exact():
    r = np.random.default_rng(3)
    for size, largest in ((1, 3), (64, 256), (200, 70_000), (130, 200_000_000)):
        a, b = r.integers(-largest, largest, (9, size)), r.integers(-largest, largest, (7, size))
        a[0] = b[0] = -largest
        primes = primes_for(float(size) * largest * largest)
        assert (exact_products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def _plain_negatives(rows, anchors):
    out = []
    score = lambda x, y: sum(a * b for a, b in zip(x, y))
    for anchor in anchors:
        label, vector = rows[anchor]
        ranked = sorted((-score(vector, v), i, own) for i, (own, v) in rows.items() if i != anchor and len(v) == len(vector))
        for p, positive, _ in [x for x in ranked if x[2] == label][:5]:
            near = [(-s, i) for s, i, own in ranked if own != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(anchor, positive, n, i, -p, s) for n, (s, i) in enumerate(near[:5], 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    r = np.random.default_rng(8)
    centres = r.standard_normal((6, 12))
    rows = [(i, int(r.integers(0, 4)), (centres[i % 6] + 0.4 * r.standard_normal(12)).round(2).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(60)]  # ties
    good = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    odd = [(None, 1, rows[0][2]), (900, None, rows[0][2]), (910, 1, None), (920, 1, [float("nan")] * 12), (930, 1, [None] * 12),
           (940, 1, [float("inf")] * 12), (950, 1, [1.0, 2.0]), (960, 2, [1.0, 1.9]), (951, 1, [1.0, 2.1]), rows[0]]
    good |= {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in odd[6:9]}
    table = spark.createDataFrame([(*x, 1) for x in rows + odd], "vec_id bigint, label int, embedding array<double>, rank int")
    want = _plain_negatives(good, [i for i in good if i % 10 == 0])
    assert len(want) > 500
    for block, tile in ((16_384, 1024), (50, 7)):
        monkeypatch.setattr("ridelens.llm.hard_negatives.BLOCK_ROWS", block)
        monkeypatch.setattr("ridelens.llm.hard_negatives.TILE_ANCHORS", tile)
        got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
        assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, got.collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, read_file(BYTE_FILE)).collect() == []
    assert link_tokenizers(docs, read_file(BYTE_FILE), read_file(PIECE_FILE)).collect() == []
    vectors = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect() == []
