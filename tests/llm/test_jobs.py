"""The jobs over a data folder, digests included, against plain versions of what they promise."""

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from ridelens.llm import byte_bpe, jobs


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _write(spark, **tables):
    folder = tempfile.mkdtemp(prefix="ridelens-corpus-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def documents():
    """Made-up texts that share passages, with credentials made up for the test."""
    r = random.Random(21)
    words = ["".join(r.choices("abcdeé", k=r.randint(2, 7))) for _ in range(400)]

    def fill(k):
        return " ".join(r.choices(words, k=k))

    shared = [fill(r.choice((18, 25, 60, 90))) for _ in range(6)]
    secrets = ["password = hunter22x", "api_key: 'Zm9vYmFyYmF6'", "AKIA" + "B2" * 9, "0123456789abcdef" * 2, "token=ab"]
    texts = []
    for _ in range(50):
        parts = [fill(r.randint(0, 60)) for _ in range(3)]
        for k in range(2):
            parts.insert(k + 1, r.choice(shared + secrets))
        texts.append(r.choice((" ", "\n", "  ")).join(parts))
    texts += [texts[0], texts[0] + " end", None, "", " ", shared[3] + " " + shared[3], "a" * 450, "x y z", "x y z"]
    return dict(enumerate(texts, 1))


@pytest.fixture(scope="module")
def folder(spark, documents):
    rows = [(i, t, "ab"[i % 2], "s", len(t or ""), 0) for i, t in documents.items()]
    return _write(spark, documents=(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words int"))


def test_bytes_that_repeat_are_removed(spark, folder, documents):
    data = {i: (t or "").encode() for i, t in documents.items()}
    count = Counter(x[k:k + 200] for x in data.values() for k in range(len(x) - 199))
    got = {r["doc_id"]: r for r in jobs.documents_without_repeats(spark, folder).collect()}
    assert got.keys() == data.keys()
    for i, x in data.items():
        gone = np.zeros(len(x) + 1, bool)
        for k in range(len(x) - 199):
            if count[x[k:k + 200]] > 1:
                gone[k:k + 200] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(x, gone) if not g)
        row = got[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (len(x), len(x) - len(kept), spans, _sha(kept))
    assert sum(r["n_removed"] for r in got.values()) > 5000


def test_later_passages_are_removed(spark, folder, documents):
    seen, got = set(), {r["doc_id"]: r for r in jobs.documents_without_earlier_passages(spark, folder).collect()}
    removed = 0
    for i, text in documents.items():
        own = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for k in range(len(own) - 19):
            window = tuple(own[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        removed += len(gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(own), len(gone), _sha(kept.encode()))
    assert removed > 1000


def test_base_spans_of_secrets(spark, folder, documents):
    patterns = (("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))
    got = {r["doc_id"]: r for r in jobs.scanned_secrets(spark, folder).collect()}
    for i, text in documents.items():
        found = sorted((m.start(), order, kind, m.end()) for order, (kind, pattern, group, size) in enumerate(patterns)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= size)
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        n = Counter(kind for _, _, kind, _ in found)
        row = got[i]
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (n["assign"], n["access"], n["hex"])
        assert row["base_sha256"] == _sha(spans.encode()) and set(filter(None, spans.split(","))) <= set(row["spans"].split(","))
    assert sum(r["n_assign"] for r in got.values()) > 10


def test_token_digests(spark, folder, documents):
    rank_file = byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.ByteBpe(rank_file).ranks, special_tokens={})
    got = {r["doc_id"]: r for r in jobs.tokenized_documents(spark, folder).collect()}
    for i, text in documents.items():
        ids = np.array(known.encode_ordinary(text or ""), "<u4")
        assert tuple(got[i]) == (i, len(ids), _sha(ids.tobytes()), _sha((text or "").encode()))


def test_similar_documents(spark, folder, documents):
    sets = {}
    for i, text in documents.items():
        own = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + 3]) for k in range(max(1, len(own) - 2))} if own else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and component[j] < component[i]:
                    component[i], changed = component[j], True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jobs.similar_documents(spark, folder).collect()}
    assert got == {i: (len(own), component[i]) for i, own in sets.items()}
    assert sum(i != c for i, (_, c) in got.items()) >= 3


def test_languages_are_told_for_every_document(spark, folder, documents):
    for row in jobs.predicted_languages(spark, folder).collect():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        letters = any(map(str.isalpha, documents[row["doc_id"]] or ""))
        assert row["lang_pred"] in (("a", "b") if letters else ("und",)) and 0 <= row["score"] <= 1


def test_archived_pages(spark):
    long = ["<p>" + f"page {i} é " * 120 for i in range(3)]
    pages = {i: long[i % 3] if i % 2 else f"short {i % 4}" for i in range(40)} | {50: None, 51: "", 52: "x" * 999, 53: "x" * 999, 54: "y" * 1000, 55: "y" * 1000}
    folder = _write(spark, pages=([(i, f"http://example.org/{i}", h) for i, h in pages.items()], "page_id bigint, url string, html string"))
    got = {r["page_id"]: r for r in jobs.archived_pages(spark, folder).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        first = max(j for j, other in pages.items() if (other or "") == (html or ""))
        revisits = len(data) >= 1000 and first != i
        assert tuple(got[i])[:5] == (i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisits else "response", first if revisits else None)
    assert len(got) == len(pages)


def test_folders_with_empty_tables(spark):
    folder = _write(spark, documents=([], "doc_id bigint, text string, lang string, source string"),
                    pages=([], "page_id bigint, url string, html string"), benchmark=([(1, "a b c")], "item_id bigint, text string"),
                    embeddings=([], "vec_id bigint, embedding array<float>, label int"))
    for job in (jobs.documents_without_repeats, jobs.scanned_secrets, jobs.documents_without_earlier_passages, jobs.deduplicated_lines,
                jobs.archived_pages, jobs.similar_documents, jobs.leaked_benchmark_items, jobs.tokenized_documents,
                jobs.predicted_languages, jobs.linked_embeddings, jobs.mined_negatives, jobs.linked_tokenizers, jobs.packed_documents):
        assert job(spark, folder).collect() == [], job.__name__
