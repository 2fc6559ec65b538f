"""Per-row decisions taken on a narrow table and carried back to the wide rows.

Texts are heavy, so operators decide on a few columns and move each text once.
A row is addressed by its id and a hash of all its columns; rows that agree in
both are exact repeats and interchangeable. That holds for null and repeated
ids too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casefile.session import scratch_path

KEY = ["__row_id", "__row_hash"]

# Rows of a narrow table (some 60 bytes a row) that may be broadcast.
BROADCAST_ROWS = 1_000_000


def small(table: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``table`` within the row bound; beyond it Spark joins by shuffle."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the session's shared folder and read back: later steps neither
    recompute it nor depend on the executors that made it."""
    path = scratch_path(table.sparkSession, name)
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def own_columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` by name; a dot in a name is part of it."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]


def row_key(docs: DataFrame, id_col: str) -> list[Column]:
    """The two key columns of every row of ``docs``. Maps cannot be hashed; their JSON is."""
    hashed = [F.to_json(F.struct(c)) if "map<" in field.dataType.simpleString() else c
              for c, field in zip(own_columns(docs), docs.schema)]
    return [F.coalesce(docs[id_col].cast("string"), F.lit("")).alias(KEY[0]),
            F.xxhash64(*hashed).alias(KEY[1])]


def carry_back(docs: DataFrame, id_col: str, decisions: DataFrame) -> DataFrame:
    """Every row of ``docs`` once for each row that ``decisions`` holds for its key, with the
    other columns of ``decisions`` appended (they replace columns of the same name).

    ``decisions`` has the key columns; a row without a decision goes. The texts are shuffled
    once, by key, and exact repeats are met there.
    """
    extra = [c for c in decisions.columns if c not in KEY]
    grouped = decisions.groupBy(*KEY).agg(
        F.collect_list(F.struct(F.lit(0).alias("__one"), *extra)).alias("__decided"))
    keyed = docs.select("*", *row_key(docs, id_col))
    first = F.row_number().over(Window.partitionBy(*KEY).orderBy(KEY[1]))
    once = keyed.withColumn("__copy", first).filter("__copy = 1")
    kept = [c for c in docs.columns if c.lower() not in {x.lower() for x in extra}]
    joined = once.join(grouped, KEY).select(*[F.col(f"`{c}`") for c in kept],
                                            F.explode("__decided").alias("__decided"))
    return joined.select(*[F.col(f"`{c}`") for c in kept],
                         *[F.col(f"__decided.{c}").alias(c) for c in extra])


def with_running_total(table: DataFrame, order: list[str], value: str) -> DataFrame:
    """Global order over ``table`` without a single-task window.

    Adds ``row_index`` (from 0) and ``before`` (sum of ``value`` over all earlier rows) in the
    order of the columns ``order``. Rows are range-partitioned and sorted, so a key that holds
    much of the table is cut like any other as long as ``order`` ends in a column that tells
    its rows apart; only one sum per partition is combined.
    """
    placed = stored(
        table.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("__row", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("__part", F.shiftright("__row", 33))
    sums = placed.groupBy("__part").agg(F.sum(value).alias("__sum"),
                                        F.count(F.lit(1)).alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "__part", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__sum_before"),
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__rows_before"))
    inside = Window.partitionBy("__part").orderBy("__row").rowsBetween(
        Window.unboundedPreceding, 0)
    # One row per partition of the range shuffle, so the broadcast stays small.
    return (placed.withColumn("__upto", F.sum(value).over(inside))
            .join(F.broadcast(offsets), "__part")
            .withColumn("before", F.col("__upto") - F.col(value) + F.col("__sum_before"))
            .withColumn("row_index", F.col("__row").bitwiseAND((1 << 33) - 1)
                        + F.col("__rows_before"))
            .drop("__part", "__row", "__upto", "__sum_before", "__rows_before"))
