"""Tokens, languages, secrets, archives, benchmark passages and the whole pipeline."""

import io
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ridelens.llm import byte_bpe, decontamination, language_id, secret_scan, warc
from ridelens.session import scratch_path
from tests.conftest import SMALL

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.RANK_FILE)


def test_tokens_equal_those_of_a_known_encoder(spark):
    rank_file = byte_bpe.read_rank_file(RANKS)
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.ByteBpe(rank_file).ranks,
                              special_tokens={})
    r = random.Random(2)
    texts = ["", None, "<|endoftext|>", "don't I'll 're's", "a" * 3000, "ab" * 999 + "a", " \n\n  x\t ", "12,5 %  été  !"]
    texts += ["".join(r.choices("ab cé'sl\nあ\U0001f600 1", k=r.randint(1, 300))) for _ in range(300)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    ids = table.select("n", byte_bpe.encode_text(spark, rank_file, F.col("text")).alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decode_ids(spark, rank_file, F.col("ids"))).collect():
        text = texts[row["n"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()


def test_tokens_stay_right_while_rare_pieces_are_forgotten(monkeypatch):
    rank_file = byte_bpe.read_rank_file(RANKS)
    texts = [" ".join(f"common{i % 7} piece{i * 31 + n} w{n % 5}xyz" for n in range(40)) for i in range(60)] + [""]
    want = list(byte_bpe.ByteBpe(rank_file).encode(texts))
    for name, small in (("REMEMBERED_PIECES", 50), ("LEARNED_AT_ONCE", 20), ("SPLIT_CHARACTERS", 300)):
        monkeypatch.setattr(byte_bpe, name, small)
    codec = byte_bpe.ByteBpe(rank_file)
    assert [ids for i in range(0, len(texts), 9) for ids in codec.encode(texts[i:i + 9])] == want
    assert len(codec._ids) == len(codec._numbers) == len(codec._uses) <= 50


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 4 == 0
    model = language_id.fit(docs.where(~held_out))
    found = language_id.predict(docs.where(held_out).withColumn("score", F.lit("old")), model, F.col("text")).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) >= 0.95
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert [tuple(r)[1:] for r in language_id.predict(odd, model, F.col("text")).collect()] == [("und", 0.0)] * 3
    assert language_id.fit(docs.where("false")) is None
    assert {r["lang_pred"] for r in language_id.predict(docs, None, F.col("text")).collect()} == {"und"}


def test_secrets_by_owner(spark):
    # All credentials here are made up for the test.
    copied, own = "q7Zt9Lk2Xw8Rb4Nv6Mc1", "H5jT3sQ8pW2yE7uK9dF4"
    texts = [("password = hunter22 and token:abc", "a"), (f"x {copied} y", "a"), (f"{copied}", "b"), (f"é {own}.", "b"),
             ("api_key='" + "0f" * 12 + "' AKIA" + "A1" * 8, "c"), ("secret=token:abcdefgh", "c"), (None, None), ("", "a")]
    rows = [(i, t, o) for i, (t, o) in enumerate(texts)]
    found = {r["doc_id"]: r["findings"] for r in
             secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    patterns = (("assign", r"""(?:[pP]assword|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24))
    for i, text, _ in rows:
        want = sorted((m.start(), k, kind, m.end()) for k, (kind, p, n) in enumerate(patterns)
                      for m in re.finditer(p, text or "") if len(m[1]) >= n)
        assert [(s["start"], s["kind"], s["end"]) for s in found[i] if s["kind"] != "owned"] == [(a, k, b) for a, _, k, b in want]
    assert [s["kind"] for s in found[3]] == ["owned"] and found[3][0]["live"]
    assert found[1] == found[2] == []


def test_copies_of_a_text_are_no_further_owners(spark):
    # All credentials here are made up for the test.
    live, example = "q7Zt9Lk2Xw8Rb4Nv6Mc1", "H5jT3sQ8pW2yE7uK9dF4"
    rows = [(1, f"x {live}", "a"), (2, f"x {live}", "b"), (2, f"x {live}", "b")]
    rows += [(10 + i, f"{i} {example}", "a") for i in range(secret_scan.MOST_REPOS + 1)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "doc_id bigint, text string, source string, live int")
    found = {r["doc_id"]: [s["kind"] for s in r["findings"]] for r in secret_scan.scan_secrets(table).collect()}
    assert found == {1: ["owned"], 2: ["owned"]} | {10 + i: [] for i in range(secret_scan.MOST_REPOS + 1)}
    assert secret_scan.scan_secrets(table.where("false")).collect() == []


def test_archives_hold_equal_payloads_once(spark):
    long, short = "<p>é" + "long " * 300, "<p>short"
    rows = [(1, "http://a", long), (2, "http://b\n", long), (7, None, long), (3, "c", short), (4, "c", short), (5, "d", None)]
    folder, listed = scratch_path(spark, "archives"), scratch_path(spark, "archive-list")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder).write.parquet(listed)
    got = {r["page_id"]: r for r in warc.read_archives(spark.read.parquet(listed), folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", 7), 2: ("revisit", 7), 7: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert all(got[i]["payload_bytes"] == len((html or "").encode()) for i, _, html in rows)
    assert bytes(got[7]["payload"]) == long.encode() and got[1]["payload_digest"] == got[7]["payload_digest"]


def test_broken_archives_are_refused():
    record = warc.format_record(1, "http://a", b"text", "00" * 20, None, False, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(record)
    with pytest.raises(ValueError, match="block"):
        warc.parse_record(record[:-5] + b"\r\n\r\n")
    with pytest.raises(ValueError, match="dictionary"):
        list(warc.read_archive(io.BytesIO(b"WARC/1.1\r\n")))


def test_benchmark_passages_are_found_even_reworded(spark):
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(3000)]
    items = [(i, " ".join(r.choices(words, k=r.choice((15, 40, 150))))) for i in range(30)]

    def fill(k):
        return " ".join(r.choices(words[:200], k=k))

    docs = [(i, f"{fill(r.randint(0, 300))} {text} {fill(90)}") for i, text in items]
    for i, text in items[:10]:
        own = text.split()
        for k in range(0, len(own), 5):
            own[k] = fill(1)
        docs.append((100 + i, f"{fill(70)} {' '.join(own).upper()} {fill(40)}"))
    docs += [(200 + i, fill(200)) for i in range(30)] + [(300, None), (301, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame([*items, (None, "x"), (99, None)], "item_id bigint, text string"))
    got = {row["doc_id"]: {x["item_id"] for x in row["leaks"]} for row in found.collect()}
    assert all(i in got[i] for i, _ in items)
    assert sum(i in got[100 + i] for i in range(10)) >= 9
    assert not any(got[i] for i in got if i >= 200)
    none = decontamination.find_leaks(spark.createDataFrame(docs[:2], "doc_id bigint, text string"),
                                      spark.createDataFrame([], "item_id bigint, text string"))
    assert [row["leaks"] for row in none.collect()] == [[], []]


def test_latent_space_finds_passages_without_their_rarest_words(spark):
    r = random.Random(12)
    words = ["".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(2000)]
    share = [1 / (n + 20) for n in range(len(words))]  # as in prose, few words make up most of a text

    def fill(k):
        return r.choices(words, share, k=k)

    items, docs = [], [(1000 + i, " ".join(fill(200))) for i in range(200)]
    for i in range(60):
        own = fill(45)
        rarest = sorted({w for w in own}, key=words.index)[-12:]
        gone = set(r.sample(rarest, 7))
        items.append((i, " ".join(own)))
        docs.append((i, " ".join([*fill(60), *(fill(1)[0] if w in gone else w for w in own), *fill(60)])))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string"))
    got = {row["doc_id"]: {x["item_id"] for x in row["leaks"]} for row in found.collect()}
    assert sum(i in got[i] for i, _ in items) >= 54
    assert not any(got[i] for i in got if i >= 1000)


def test_copies_are_found_among_far_more_passages_than_axes(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(6000)]
    items = [(i, " ".join(r.choices(words, k=r.choice((6, 12, 40))))) for i in range(40 * decontamination.RANK)]
    copied = items[::16]
    docs = [(i, f"{' '.join(r.choices(words, k=90))} {text} {' '.join(r.choices(words, k=90))}") for i, text in copied]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string"))
    assert {row["doc_id"]: [x["item_id"] for x in row["leaks"]] for row in found.collect()} == {i: [i] for i, _ in copied}


def test_near_duplicates_are_told_apart_when_they_share_an_id(spark):
    r = random.Random(6)
    a, b, c = (" ".join(str(r.random()) for _ in range(60)) for _ in range(3))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " end"), (4, b), (5, None), (6, "one"), (6, "one")]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), SMALL)
    got = sorted((row["doc_id"], (row["text"] or "")[:20]) for row in kept.collect())
    assert got == [(1, a[:20]), (2, b[:20]), (3, c[:20]), (5, ""), (6, "one")]


def test_pipeline_keeps_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    kept = docs.withColumn("score", F.lit(1)).withColumn("row", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, kept, SMALL).write.parquet(path)
        before, kept = kept, spark.read.parquet(path)
        assert kept.columns == before.columns
        assert 0.85 * before.count() <= kept.count() <= before.count()
    result = corpus_pipeline.STAGES[-1][1](spark, kept, SMALL)
    assert result.where("decodes and n_tokens > 0").count() == kept.count()


def test_many_short_texts_are_taken_in_small_chunks():
    parts = [part for _, part in language_id._chunks(["a"] * 5000)]
    assert sum(map(len, parts)) == 5000 and max(map(len, parts)) * language_id.FEATURES <= language_id.CHUNK_CHARS
