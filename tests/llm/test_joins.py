"""Similarity joins, against comparisons of all pairs."""

import random

import numpy as np
import pytest

from ridelens.llm import ngram_join
from ridelens.llm.embedding_dups import link_embeddings
from ridelens.llm.ngram_join import join_similar


def _components(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("most", [10_000, 2])
def test_similar_texts_are_linked(spark, monkeypatch, most):
    monkeypatch.setattr(ngram_join, "MOST_SHARING", most)
    r = random.Random(9)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(300)]
    texts = []
    for _ in range(12):
        own = r.choices(words, k=r.randint(3, 150))
        for _ in range(r.randint(1, 9)):
            copy = list(own)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy) + r.choice(("", " \n", " end")))
    texts += [None, "", "  ", "one", "ONE", "one two", "one two ", texts[0].upper(), texts[0]]
    for n, percent in ((3, 90), (5, 80)):
        docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, size int")
        got = {row["doc_id"]: row for row in join_similar(docs, n, percent).collect()}
        sets = {}
        for i, text in enumerate(texts):
            own = (text or "").lower().split()
            sets[i] = {tuple(own[k:k + n]) for k in range(max(1, len(own) - n + 1))} if own else set()
        linked = [(i, j) for i in sets for j in sets if i < j and sets[i]
                  and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        whole = _components(sets, linked)
        assert len(linked) > 20
        for i, own in sets.items():
            links = sum(i in pair for pair in linked)
            assert (got[i]["n_shingles"], got[i]["n_links"], got[i]["component_id"]) == (len(own), links, whole[i])


def test_texts_that_share_single_passages_form_no_group(spark, monkeypatch):
    r = random.Random(2)
    passages = {(i, j): " ".join("".join(r.choices("abcdefgh", k=7)) for _ in range(20)) for i in range(20) for j in range(i)}
    texts = [" ".join(passages[max(i, j), min(i, j)] for j in range(20) if j != i) for i in range(20)]  # made up
    compared = []

    def spy(rows, group, *rest):
        if group == ["component"]:
            compared.append(rows.count())
        return link_rows(rows, group, *rest)

    link_rows = ngram_join.link_rows
    monkeypatch.setattr(ngram_join, "link_rows", spy)
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id bigint, text string")
    assert {r["doc_id"]: r["n_links"] for r in join_similar(docs, 3, 90).collect()} == {i: int(i in (0, 20)) for i in range(21)}
    assert compared == [2]


def test_similar_texts_of_odd_tables(spark):
    assert join_similar(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    rows = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")], "doc_id bigint, text string")
    assert sorted(r["n_links"] for r in join_similar(rows).collect()) == [2, 2, 2]


def test_close_vectors_are_linked(spark):
    r = np.random.default_rng(4)
    centres = r.standard_normal((15, 24))
    rows = [(i, (centres[i % 15] + r.standard_normal(24) * r.choice((0.02, 0.2, 0.35))).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, rows[0][1], rows[0][2]) for i in range(5)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(410, rows[0][1], None), (411, [1.0, 0.0], 0), (412, [1.0, 0.01], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {row["vec_id"]: row for row in link_embeddings(table).collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 400 or i in (411, 412)}
    labels = {i: label for i, _, label in rows}
    linked = [(i, j) for i in good for j in good if i < j and labels[i] == labels[j] and len(good[i]) == len(good[j])
              and good[i] @ good[j] >= 0.93]
    whole = _components([i for i, _, _ in rows], linked)
    assert len(linked) > 100 and len(got) == len(rows)
    for i in labels:
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (
            sum(i in pair for pair in linked), whole[i], whole[i] == i)


def test_no_vectors(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).collect() == []
