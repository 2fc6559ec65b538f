"""How far the distribution of each column moves from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casefile.session import stored


def drift_by_period(rows: DataFrame, period: str, categories: Sequence[str],
                    numeric: Sequence[str]) -> DataFrame:
    """(``period``, feature, n, n_before, drift) for each value of the int column ``period`` but
    the first: its rows compared with all earlier ones.

    Drift is the largest gap between the two cumulative distributions for a number, and half the
    summed differences of shares for a category. Rows are counted per distinct value first, so
    everything after that grows with the distinct values, not with the rows.
    """
    values = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                       F.col(c).alias("category")) for c in categories]
    values += [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"),
                        F.lit(None).cast("string").alias("category")) for c in numeric]
    counts = stored(rows.select(F.col(period).alias("seen"), F.inline(F.array(*values))).groupBy(
        "seen", "feature", "number", "category").agg(F.count(F.lit(1)).alias("rows")), "values")
    last = counts.agg(F.max("seen")).first()[0]

    # Every count belongs to its own period, and to the past of all later ones.
    now = F.col("seen") == F.col(period)
    compared = counts.withColumn(period, F.explode(F.sequence("seen", F.lit(last).cast("int")))
                                 ).groupBy(period, "feature", "number", "category").agg(
        F.sum(F.when(now, F.col("rows")).otherwise(0)).alias("rows"),
        F.sum(F.when(now, 0).otherwise(F.col("rows"))).alias("rows_before"))
    whole = Window.partitionBy(period, "feature")
    upto = whole.orderBy("number")
    gaps = compared.select(
        period, "feature", "number", "rows", "rows_before",
        F.sum("rows").over(whole).alias("n"), F.sum("rows_before").over(whole).alias("n_before"),
        F.sum("rows").over(upto).alias("upto"), F.sum("rows_before").over(upto).alias("upto_before")
    ).filter("n > 0 and n_before > 0")

    def gap(own: str, before: str):
        return F.abs(F.col(own) / F.col("n") - F.col(before) / F.col("n_before"))

    return gaps.groupBy(period, "feature", "n", "n_before").agg(
        F.when(F.col("feature").isin(*categories), F.sum(gap("rows", "rows_before")) / 2)
        .otherwise(F.max(gap("upto", "upto_before"))).alias("drift"))
