"""Credentials in texts, told apart by who holds them, with DataFrame functions only.

Three patterns find assignments, access keys and long hexadecimal strings. Any
other long token of mixed letters and digits is a candidate, too. Counting the
repositories and owners of every candidate over the whole corpus separates
examples that everybody copies from values that only one owner has: those look
live, and such candidates are reported beside the pattern matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import scratch_path

# Kind, pattern, group that holds the value, characters that the value must have.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("owned", r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
)
KINDS = [kind for kind, *_ in PATTERNS]
# A value held by more owners, or in more repositories, is an example, not a live credential.
MOST_OWNERS = 1
MOST_REPOS = 10


def find_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows (row, doc_id), and every match (row, holder, kind, start, end, value).

    ``holder`` has the hash of the text, the owner and the repository.
    ``docs`` has ``doc_id``, ``repo``, ``owner`` and ``text``."""
    text = F.col("text")
    columns = []
    for kind, pattern, group, size in PATTERNS:
        # Short runs of these digits are everywhere; asking for the full length at once skips them.
        searched = r"[0-9a-f]{24,}" if kind == "hex" else pattern
        whole = F.regexp_extract_all(text, F.lit(searched), F.lit(0))
        values = F.regexp_extract_all(text, F.lit(searched), F.lit(group)) if group else whole
        between = F.transform(F.split(text, searched, -1), lambda x: F.length(x))
        matches = F.arrays_zip(F.transform(whole, lambda x: F.length(x)).alias("size"), between.alias("gap"),
                               values.alias("value"))
        columns.append(F.when(F.size(whole) > 0, matches).alias(kind))
    holder = F.struct(F.xxhash64(text).alias("content"), "owner", "repo").alias("holder")
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", holder, *columns)
    # Stored once, so that the row numbers hold for all that follows.
    stored = scratch_path(docs.sparkSession, "secret-matches")
    found.write.parquet(stored)
    found = docs.sparkSession.read.parquet(stored)
    parts = []
    for kind, _, _, size in PATTERNS:
        each = found.where(F.col(kind).isNotNull()).select("row", "holder", F.posexplode(kind).alias("n", "m"))
        before = Window.partitionBy("row").orderBy("n")
        end = F.sum(F.coalesce(F.col("m.gap"), F.lit(0)) + F.coalesce(F.col("m.size"), F.lit(0))).over(before)
        spans = each.select("row", "holder", F.lit(kind).alias("kind"), (end - F.col("m.size")).alias("start"),
                            end.alias("end"), F.col("m.value").alias("value"))
        parts.append(spans.where(F.length("value") >= size))
    spans = parts[0]
    for part in parts[1:]:
        spans = spans.unionByName(part)
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return found.select("row", "doc_id"), spans.where((F.col("kind") != "owned") | mixed)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repo: str = "doc_id",
                 owner: str = "source", most_owners: int = MOST_OWNERS, most_repos: int = MOST_REPOS) -> DataFrame:
    """Per row: ``findings``, its spans with kind, start, end, owners, repositories and ``live``.

    Offsets are code points, the end exclusive. Pattern matches are always
    reported; other long tokens only when no more than ``most_owners`` owners and
    ``most_repos`` repositories have them and no pattern match overlaps them. Equal
    texts count once, for the first of their owners, so a copy elsewhere doesn't make a
    credential an example. NULL owners count together as one. A NULL text has no findings. ``repo`` and ``owner`` name the columns
    that say where a text comes from."""
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{repo}`").cast("string").alias("repo"),
                         F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit("")).alias("owner"),
                         F.col(f"`{text}`").alias("text"))
    rows, spans = find_candidates(source)
    spans = spans.withColumn("hash", F.xxhash64("value"))
    # Counted in two steps, so that a value in a third of all texts is summed where it lies.
    held = (spans.groupBy("hash", "holder.content").agg(F.min("holder").alias("holder"))
                 .select("hash", "holder.owner", "holder.repo").distinct()
                 .groupBy("hash", "owner").agg(F.count("*").alias("repos"))
                 .groupBy("hash").agg(F.count("*").alias("n_owners"), F.sum("repos").alias("n_repos")))
    known = spans.join(held, "hash").withColumn(
        "live", (F.col("n_owners") <= most_owners) & (F.col("n_repos") <= most_repos))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("order")
    finding = F.struct("start", order, "kind", "end", "n_owners", "n_repos", "live")
    by_row = known.where((F.col("kind") != "owned") | F.col("live")).groupBy("row").agg(
        F.sort_array(F.collect_list(finding)).alias("all"))
    sure = F.filter("all", lambda s: s.kind != "owned")
    findings = F.filter("all", lambda s: (s.kind != "owned") | ~F.exists(
        F.col("sure"), lambda t: (t.start < s.end) & (s.start < t.end)))
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint,n_owners:bigint,n_repos:bigint,live:boolean>>")
    return (rows.join(by_row.withColumn("sure", sure).select("row", findings.alias("findings")), "row", "left")
                .select("doc_id", F.coalesce("findings", none).alias("findings")))
