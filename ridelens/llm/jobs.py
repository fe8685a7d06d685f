"""Jobs over a data folder: each applies one operator of this package to its whole table.

Every function takes (spark, base_dir). Most return one row per input row, with
digests of what the operator made, so that large results compare cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import (byte_bpe, byte_dedup, decontamination, embedding_dups, hard_negatives, language_id, line_dedup,
                          ngram_join, packing, secret_scan, tokenizer_links, vocabularies, warc, word_dedup)
from ridelens.session import scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(name: str) -> bytes:
    return vocabularies.read_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text decoded from them."""
    rank_file = byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = _table(spark, base_dir, "documents").select(
        "doc_id", byte_bpe.encode_text(spark, rank_file, F.col("text")).alias("ids"))
    both = ids.withColumn("decoded", byte_bpe.decode_ids(spark, rank_file, F.col("ids")))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language per document, learned from four fifths of the labelled documents.

    ``held_out`` marks the documents that training never sees."""
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"))
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model, F.col("text")).drop("text")


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, label by label."""
    return embedding_dups.link_embeddings(_table(spark, base_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the runs of lines that occur earlier, and how many lines went."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.dedupe_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def scanned_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials per document: counts by kind, the spans, and how many look live or widely copied."""
    found = secret_scan.scan_secrets(_table(spark, base_dir, "documents"))
    spans = F.col("findings")

    def joined(which):
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter(spans, lambda s: s.kind != "owned")), 256).alias("base_sha256"),
                        joined(spans).alias("spans"),
                        F.size(F.filter(spans, lambda s: s.live)).cast("bigint").alias("n_live"),
                        F.size(F.filter(spans, lambda s: ~s.live)).cast("bigint").alias("n_widely_copied"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages into web archives, read these back, and describe each record."""
    folder = scratch_path(spark, "archives")
    written = scratch_path(spark, "archive-list")
    warc.write_archives(_table(spark, base_dir, "pages"), folder).write.parquet(written)
    archives = spark.read.parquet(written)
    # One archive to a task: the list itself is a few lines.
    spread = archives.repartition(max(archives.count(), 1), "archive")
    return warc.read_archives(spread, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without its byte strings that occur more than once."""
    cut = byte_dedup.remove_repeats(_table(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_earlier_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without its passages that occur earlier."""
    cut = word_dedup.remove_earlier_passages(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to nine tenths."""
    found = ngram_join.join_similar(_table(spark, base_dir, "documents"), n=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item: a row per pair."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, against all embeddings.

    One label in seven is moved on by one, so that labels hold some unlike vectors."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def linked_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in each document."""
    found = tokenizer_links.link_tokenizers(_table(spark, base_dir, "documents"), _tokenizer(BYTE_FILE), _tokenizer(PIECE_FILE))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, base_dir, "documents"), _tokenizer(BYTE_FILE))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
