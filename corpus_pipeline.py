"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, base_dir). It gets what the stage
before it kept and returns the documents that go on, with the columns that they
came with; the last one returns tokens. ``run`` stores the result of each stage
in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import byte_bpe, decontamination, language_id, line_dedup, ngram_join
from ridelens.llm.jobs import RANK_FILE
from ridelens.session import scratch_path

# A text is rejected when even its likeliest language is less likely than this.
LEAST_LANGUAGE_SCORE = 0.4


def identified_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told. Without any labelled document, all of them go on."""
    model = language_id.fit(docs)
    if model is None:
        return docs
    found = language_id.predict(docs.select(F.struct("*").alias("row"), "text"), model, F.col("text"))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def deduplicated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier; those that nothing is left of go.

    ``n_chars`` follows the shortened text."""
    cut = line_dedup.dedupe_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    left = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("text"), "n_chars": size}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Texts that share an id are told apart by their hash."""
    found = ngram_join.join_similar(docs)
    path = scratch_path(spark, "duplicates")
    same = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("tag") == F.col("component_tag"))
    found.groupBy("doc_id", "tag").agg(F.every(same).alias("stays"), F.count("*").alias("n")).where(
        "not stays or n > 1").write.parquet(path)
    known = spark.read.parquet(path)
    copies = known.where("not stays").select(F.col("doc_id").alias("copy_id"), F.col("tag").alias("copy_tag"))
    is_copy = docs["doc_id"].eqNullSafe(copies["copy_id"]) & (F.hash(docs["text"]) == copies["copy_tag"])
    kept = docs.join(copies.hint("shuffle_hash"), is_copy, "left_anti")
    # Rows may also repeat an id together with its text.
    return kept if known.where("n > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = decontamination.find_leaks(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.where(F.size("leaks") == 0).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), their number, and
    whether they decode to the same text again."""
    rank_file = byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = docs.select("doc_id", "text", byte_bpe.encode_text(spark, rank_file, F.col("text")).alias("token_ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode_ids(spark, rank_file, F.col("token_ids")))
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("decodes"))


STAGES = [
    ("language_id", identified_languages),
    ("line_dedup", deduplicated_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
