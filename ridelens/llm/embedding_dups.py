"""Near-duplicate embeddings: an exact cosine join inside each label.

Vectors are rotated onto their principal axes, so that the leading coordinates
hold most of each product. Rows of one label are laid out in tiles along the
first axis, and two tiles meet only when their rows can be close enough. Inside
a pair of tiles, products are summed a few axes at a time; Cauchy-Schwarz bounds
what the remaining axes can add, and a pair is given up as soon as its cosine
cannot reach the threshold any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.links import link_rows
from ridelens.session import scratch_path

AXES_AT_ONCE = 16
# Room for rounding in the bounds; the final comparison has none.
SLACK = 1e-9


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Rotation per vector length, from second moments summed over all rows (column ``unit``)."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in _by_length(batch.column(0)):
                total[size] = total.get(size, 0) + x.T @ x
        for size, m in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(m.size, size)), pa.array(np.arange(m.size)),
                                              pa.array(m.ravel())], ["size", "cell", "value"])

    cells = (vectors.select("unit").mapInArrow(moments, "size bigint, cell bigint, value double")
                    .groupBy("size", "cell").agg(F.sum("value").alias("value")))
    found: dict[int, np.ndarray] = {}
    for size, cell, value in cells.collect():  # length squared, whatever the number of rows
        found.setdefault(size, np.zeros(size * size))[cell] = value
    return {size: np.linalg.eigh(m.reshape(size, size))[1][:, ::-1] for size, m in found.items()}


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, matrix) for each vector length in a list column."""
    sizes = np.asarray(vectors.value_lengths())
    flat, ends = np.asarray(vectors.flatten()), np.cumsum(sizes)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield int(size), rows, flat[(ends[rows] - size)[:, None] + np.arange(size)]


def _close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors whose product reaches the threshold."""
    size = a.shape[1]
    part = np.zeros((len(a), len(b)))
    i = j = products = None
    for at in range(0, size, AXES_AT_ONCE):
        to = min(at + AXES_AT_ONCE, size)
        rest_a, rest_b = (np.sqrt((x[:, to:] ** 2).sum(axis=1)) for x in (a, b))
        if i is None:
            part += a[:, at:to] @ b[:, at:to].T
            alive = part + rest_a[:, None] * rest_b >= threshold - SLACK
            if np.count_nonzero(alive) * 20 < alive.size or to == size:
                i, j = np.nonzero(alive)
                products = part[i, j]
        else:
            products = products + np.einsum("ij,ij->i", a[i, at:to], b[j, at:to])
            alive = products + rest_a[i] * rest_b[j] >= threshold - SLACK
            i, j, products = i[alive], j[alive], products[alive]
    near = products >= threshold
    return i[near], j[near]


def _close_rows(threshold: float):
    def find(left: pa.Table, right: pa.Table | None) -> tuple[np.ndarray, np.ndarray]:
        x, y = (np.frombuffer(b"".join(t["axes"].to_pylist()), np.float64).reshape(len(t), -1) for t in (left, left if right is None else right))
        i, j = _close_pairs(x, y, threshold)
        return (i, j) if right is not None else (i[i < j], j[i < j])

    return find


def link_embeddings(vectors: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id",
                    embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector: ``n_links`` (other vectors of its label with a cosine of at least
    ``threshold``), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether it is that smallest id).

    Equal vectors are compared once, however many there are. A vector that is
    NULL, empty or zero, or that holds a NULL, NaN or infinite component, has no
    links, nor has one without a label or an id. Vectors of different lengths
    are never linked. Rows that share an id share its component.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{vec_id}`").cast("bigint").alias("vec_id"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{embedding}`").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    scaled = F.transform("embedding", lambda x: x.cast("double") / F.col("largest"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    distinct = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                    .withColumn("largest", largest).where(F.col("largest") > 0)
                    .groupBy("label", "embedding", "largest")
                    .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    units = (distinct.withColumn("scaled", scaled).withColumn("length", length)
                     .select("label", "embedding", "rep", "copies",
                             F.transform("scaled", lambda x: x / F.col("length")).alias("unit")))
    stored = scratch_path(spark, "embeddings")
    units.write.parquet(stored)
    units = spark.read.parquet(stored)
    axes = spark.sparkContext.broadcast(_principal_axes(units))

    @F.arrow_udf("binary")
    def rotate(unit: pa.Array) -> pa.Array:
        out: list[bytes] = [b""] * len(unit)
        for size, at, x in _by_length(unit):
            for row, y in zip(at.tolist(), x @ axes.value[size]):
                out[row] = y.tobytes()
        return pa.array(out, pa.binary())

    @F.arrow_udf("double")
    def first_axis(unit: pa.Array) -> pa.Array:
        out = np.zeros(len(unit))
        for size, at, x in _by_length(unit):
            out[at] = x @ axes.value[size][:, 0]
        return pa.array(out)

    # Unit vectors with a cosine of t are sqrt(2 - 2t) apart, so no further on any one axis.
    width = math.sqrt(max(2 - 2 * threshold, 1e-6)) + 1e-6
    laid = units.select("label", F.size("unit").alias("size"), "rep", "copies", rotate("unit").alias("axes"),
                        F.floor(first_axis("unit") / width).alias("strip"))
    laid_path = scratch_path(spark, "embeddings")
    laid.write.parquet(laid_path)
    laid = spark.read.parquet(laid_path)
    classes = units.select("label", "embedding", "rep", "copies").join(
        link_rows(laid, ["label", "size"], _close_rows(threshold)), "rep", "left")
    out = rows.join(classes, ["label", "embedding"], "left")
    component, none = F.coalesce("component", "rep", "vec_id"), F.lit(0).cast("bigint")
    return out.select("vec_id", F.coalesce(F.col("links"), none).alias("other"), "copies", component.alias("component_id")).select(
        "vec_id", (F.col("other") + F.coalesce(F.col("copies") - 1, none)).alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
