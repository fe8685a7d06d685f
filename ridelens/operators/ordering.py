"""The row right before or after each row, for keys of any size.

A plain window would hold all rows of a key in one task, and a few corporate
accounts or busy routes make up much of the table. Rows are therefore compared
inside parts of a key first. Only the first and last row of each part meet again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, keys: list[str], part: str, order: list[str], value: Column, name: str,
                   after: bool = True) -> DataFrame:
    """``df`` with ``value`` of the next (or else previous) row of the same keys as column ``name``.

    Rows are in the order of ``order``, in which ``part`` must not fall. The
    column is NULL where there is no such row."""
    step = F.lead if after else F.lag
    inside = Window.partitionBy(*keys, part).orderBy(*order)
    near = df.withColumn("_value", value).withColumns({
        "_near": step(F.struct("_value")).over(inside),
        "_edge": F.lag(F.lit(1)).over(inside).isNull() | F.lead(F.lit(1)).over(inside).isNull()})
    # Edges of all parts of a key follow one another; every other row already has its neighbour.
    edges = Window.partitionBy(*keys, F.when(~F.col("_edge"), F.col(part))).orderBy(*order)
    found = F.coalesce("_near", step(F.struct("_value")).over(edges))
    return near.withColumn(name, found["_value"]).drop("_value", "_near", "_edge")
