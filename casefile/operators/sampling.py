"""Exact, seeded stratified sampling: train/test splits, subsamples and folds.

Membership depends only on the seed, a purpose string and the (id, label)
pairs: each row gets a rank within its class from ``xxhash64(seed, purpose,
id)`` (ties by id), never from partitioning or row order. Sizes follow exact
integer quotas.

Ranking without a window over a whole class: rows are spread over hash
buckets, bucket sizes per class (a table of classes x buckets rows, broadcast)
give exact offsets, and row numbers run only within a bucket.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
DEFAULT_FOLDS = 5

# Hash buckets that spread the per-class ranking; results do not depend on it.
DEFAULT_BUCKETS = 1024


def _hash(seed: int, purpose: str, key: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), F.col(key))


def class_rank(df: DataFrame, seed: int, purpose: str, key: str = "app_id",
               label: str = "label", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``class_rank``: 1-based rank of each row within its label class,
    ordered by the seeded hash of its key (ties by key). Keys must be unique.
    ``buckets`` (rounded up to a power of two) only spreads the work."""
    # Buckets are ranges of the hash (its top bits), so bucket order agrees
    # with hash order and the rank does not depend on the bucket count.
    bits = max(0, (int(buckets) - 1).bit_length())
    hashed = df.withColumn("_h", _hash(seed, purpose, key))
    hashed = hashed.withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("bigint"))
    sizes = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        label, "_b",
        F.coalesce(F.sum("_size").over(Window.partitionBy(label).orderBy("_b")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    # classes x buckets rows at most: a bounded table, safe to broadcast.
    ranked = hashed.join(F.broadcast(offsets), [label, "_b"])
    return ranked.withColumn("class_rank", F.col("_offset") + F.row_number().over(within)) \
        .drop("_h", "_b", "_offset")


def _as_fraction(share: float) -> Fraction:
    return Fraction(share).limit_denominator(1_000_000)


def class_quotas(df: DataFrame, take: Column, label: str = "label",
                 min_class_size: int = 1) -> DataFrame:
    """Per class: n_c, the total n, and ``quota`` = floor(n_c * t / n) plus one
    leftover place for the classes with the largest remainders (ties to the
    smaller label), where ``t`` is a column expression over ``n``.

    Fails the job when fewer than two classes are present or a class has fewer
    than ``min_class_size`` rows. The result has one row per class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()  # over the class table: one row per class
    staged = counts.select(
        label, "n_c",
        F.sum("n_c").over(everything).alias("n"),
        F.count(F.lit(1)).over(everything).alias("n_classes"))
    staged = staged.withColumn("t", take.cast("bigint"))
    staged = staged.select(
        "*",
        # Decimal: the product of two row counts can exceed a bigint.
        F.expr("(cast(n_c as decimal(19, 0)) * t) div n").alias("base"),
        F.expr("pmod(cast(n_c as decimal(19, 0)) * t, n)").alias("rem"))
    staged = staged.withColumn("left", F.col("t") - F.sum("base").over(everything))
    order = everything.orderBy(F.col("rem").desc(), F.col(label).asc())
    staged = staged.withColumn(
        "quota", F.col("base") + (F.row_number().over(order) <= F.col("left")).cast("bigint"))
    problem = (F.when(F.col("n_classes") < 2, F.lit("fewer than two label classes are present"))
               .when(F.col("n_c") < min_class_size,
                     F.concat(F.lit("label class "), F.col(label).cast("string"),
                              F.lit(f" has fewer than {min_class_size} rows"))))
    return staged.select(
        label, "n_c", "n",
        F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(F.col("quota"))
        .cast("bigint").alias("quota"))


def test_size(n: Column, test_share: float) -> Column:
    """ceil(test_share * n) computed exactly on integers."""
    share = _as_fraction(test_share)
    numerator = n * F.lit(share.numerator) + F.lit(share.denominator - 1)
    whole = numerator - F.pmod(numerator, F.lit(share.denominator))
    return F.try_divide(whole, F.lit(share.denominator)).cast("bigint")


def _fold_offsets(quotas: DataFrame, folds: int, label: str) -> DataFrame:
    """Where each class starts in the fold cycle, so folds stay balanced over
    both classes."""
    before = Window.partitionBy().orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    return quotas.withColumn("fold_start", F.pmod(F.coalesce(F.sum("quota").over(before),
                                                             F.lit(0)), F.lit(folds)))


def split_and_fold(df: DataFrame, seed: int = DEFAULT_SEED,
                   test_share: float = DEFAULT_TEST_SHARE, folds: int | None = DEFAULT_FOLDS,
                   key: str = "app_id", label: str = "label",
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``split`` ('train'/'test') and, for training rows, ``fold``.

    The test split holds ceil(test_share * n) rows; class c gets its training
    quota by the largest-remainder rule; training rows of each class cycle
    through folds 0..k-1 in rank order. A class with a single row fails the job.
    """
    quotas = class_quotas(df, F.col("n") - test_size(F.col("n"), test_share), label,
                          min_class_size=2)
    if folds:
        quotas = _fold_offsets(quotas, folds, label)
    ranked = class_rank(df, seed, "split", key, label, buckets)
    # one row per class: a bounded table, safe to broadcast.
    joined = ranked.join(F.broadcast(quotas.drop("n_c", "n")), label)
    train = F.col("class_rank") <= F.col("quota")
    out = joined.withColumn("split", F.when(train, "train").otherwise("test"))
    if folds:
        out = out.withColumn("fold", F.when(train, F.pmod(F.col("fold_start") + F.col("class_rank")
                                                          - 1, F.lit(folds))).cast("int"))
    return out.select(*df.columns, "split", *(["fold"] if folds else []))


def stratified_subsample(df: DataFrame, n: int | None, seed: int = DEFAULT_SEED,
                         folds: int | None = None, key: str = "app_id", label: str = "label",
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly ``n`` rows in class proportion (all rows when ``n`` is None or
    at least the row count); optionally adds stratified ``fold`` 0..k-1."""
    take = F.col("n") if n is None else F.least(F.col("n"), F.lit(int(n)))
    quotas = class_quotas(df, take, label)
    if folds:
        quotas = _fold_offsets(quotas, folds, label)
    ranked = class_rank(df, seed, "subsample", key, label, buckets)
    joined = ranked.join(F.broadcast(quotas.drop("n_c", "n")), label)
    out = joined.where(F.col("class_rank") <= F.col("quota"))
    if folds:
        out = out.withColumn("fold", F.pmod(F.col("fold_start") + F.col("class_rank") - 1,
                                            F.lit(folds)).cast("int"))
    return out.select(*df.columns, *(["fold"] if folds else []))


def approx_split(df: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE,
                 key: str = "app_id") -> DataFrame:
    """Each row independently to 'test' with probability ``test_share``, as a
    deterministic function of the seed and its key (no shuffle)."""
    u = F.pmod(_hash(seed, "approx_split", key), F.lit(1 << 53)) / float(1 << 53)
    return df.withColumn("split", F.when(u < F.lit(test_share), "test").otherwise("train"))


def positive_weight(train: DataFrame, label: str = "label") -> DataFrame:
    """One row: n_negative, n_positive and weight = negatives / positives.
    Fails the job when there is no positive row."""
    counts = train.agg(F.count_if(F.col(label) == 0).alias("n_negative"),
                       F.count_if(F.col(label) == 1).alias("n_positive"))
    return counts.select(
        "n_negative", "n_positive",
        F.when(F.col("n_positive") == 0,
               F.raise_error(F.lit("no positive training row: the class weight is undefined")))
        .otherwise(F.col("n_negative") / F.col("n_positive")).alias("weight"))
