"""Mixing sources to target weights along a training curriculum.

Every source has a weight schedule over training time from 0 to 1. Its integral is the words the
source has supplied by then, so the cumulative demand, inverted at a document's place in its
source's stream, gives the document's position in training. A source that is asked for more than
it has is read again from the start. The last document read may be taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefile.llm.rows import KEY, carry_back, own_columns, row_key, stored, with_running_total
from casefile.llm.tables import read
from casefile.llm.text import word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2

# Weight of a source at the end of training over its weight at the start, repeating by source
# like the weights: heavier sources lead early, lighter ones late.
DRIFT = (0.5, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size, target and drift for a table of (source, source_size).

    Sources in code point order, null last, get ``weights`` in turn and split ``share`` times all
    words by them. No target exceeds ``max_repeats`` times its source; the excess goes to the
    others by weight. With sources ordered by size over weight the capped ones come first, so
    running sums give the level at which the rest would share after each; the highest one that
    caps nobody else holds.
    """
    def in_turn(values: tuple, rank: Column) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (rank % len(values) + 1).cast("int"))

    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    capped = sizes.withColumn("rank", rank).select(
        "source", "source_size", in_turn(weights, F.col("rank")).alias("weight"),
        in_turn(DRIFT, F.col("rank")).alias("drift"),
        (F.col("source_size") * float(max_repeats)).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight").over(onward)
    levels = capped.withColumn("level", level).withColumn(
        "shared", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .over(Window.partitionBy()))
    return levels.select("source", "source_size", "drift", F.least(
        "cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target"))


def training_time(supplied: Column, drift: Column) -> Column:
    """When, from 0 to 1, a source has supplied this share of its target. Its weight moves
    linearly from 1 to ``drift``; the integral of that is a quadratic, solved here for time."""
    slope = drift - 1
    area = supplied * (1 + drift) / 2
    return 2 * area / (1 + F.sqrt(F.greatest(1 + 2 * slope * area, F.lit(0.0))))


def mix(docs: DataFrame, seed: int = 42) -> DataFrame:
    """One row per document: its key columns, id, size (words), source_size, target, taken (words
    used, repeats counted) and positions (training time and words of each reading).

    Documents follow each other in a seeded order that depends on their content alone, so reruns
    agree. Documents without words have size 0, are read as often as their neighbours and take
    nothing. Repeated rows are separate documents. Null is a source of its own.
    """
    sized = stored(docs.select(
        *row_key(docs, "doc_id"), docs["doc_id"].alias("id"), docs["source"].alias("source"),
        word_count(docs["text"]).alias("size")), "sizes")
    targets = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    spread = sized.withColumn("draw", F.xxhash64(F.lit(seed), *KEY))
    lined = with_running_total(spread, ["source", "draw", *KEY], "size")
    earlier = Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = targets.withColumn("first", F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
    # One row per source; Spark broadcasts it while it is small.
    placed = lined.join(offsets.withColumnRenamed("source", "of"),
                        lined["source"].eqNullSafe(F.col("of"))).withColumn(
        "start", F.col("before") - F.col("first"))
    budget = F.round("target").cast("long")

    def reading(number: Column) -> Column:
        begin = F.col("start") + number * F.col("source_size")
        words = F.greatest(F.least(F.col("size"), budget - begin), F.lit(0))
        return F.struct(
            training_time(F.least(begin / F.greatest(F.col("target"), F.lit(1.0)), F.lit(1.0)),
                          F.col("drift")).alias("time"),
            words.cast("long").alias("words"), (begin < budget).alias("read"))

    readings = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), reading),
                        lambda r: r["read"])
    return placed.withColumn("positions", readings).select(
        *KEY, "id", "size", "source_size", "target",
        F.aggregate("positions", F.lit(0).cast("long"), lambda s, r: s + r["words"])
        .alias("taken"), "positions")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, in order of first use in training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    first = F.get("positions", 0)["time"]
    return mix(docs).select("id", "size", "source_size", "target", "taken", first.alias(
        "first_time")).withColumnRenamed("id", "doc_id").orderBy(
        F.col("first_time").asc_nulls_last(), "doc_id")


def training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as the mix reads them: in training order, once per reading, and without those
    it never reads. A document is whole or absent, so the last reading of a source counts when
    at least half of the document is taken."""
    readings = mix(docs).select(*KEY, "size", F.explode("positions").alias("reading")).filter(
        "2 * reading.words >= size").select(*KEY, F.col("reading.time").alias("__time"))
    return carry_back(docs, "doc_id", readings).orderBy("__time").select(*own_columns(docs))
