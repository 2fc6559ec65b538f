"""Evaluation of scored rows: confusion counts, exact ROC AUC, average
precision, ROC curve points, curve area and a binned AUC.

Inputs are any DataFrame with ``label`` (0/1), ``score`` and group columns.
All metrics are computed per group in one distributed plan.

Exact ranking metrics need, for every distinct score of a group, the number
of positives and negatives scoring at or above it. A window over a whole
group would put the group (which may hold a third of all rows) into one
task. Instead the distinct scores of each group are cut into buckets at
approximate quantiles; bucket totals (a table of groups x buckets rows) give
exact offsets, and running sums only run inside a bucket. Bucket edges affect
balance only, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casefile.functions.columns import count_below, ratio_or_null, ratio_or_zero
from casefile.operators.joins import broadcast_if_small, null_safe_join

# Group columns of logged predictions: a test group has a null fold.
PREDICTION_GROUP = ("run_id", "model", "split", "fold")

# A row is predicted positive when its score is strictly above this.
DEFAULT_THRESHOLD = 0.5

# Number of score buckets per group used to spread running sums.
DEFAULT_BUCKETS = 256

# Upper bound on the number of bins of the approximate AUC.
MAX_BINS = 1000


def scored_rows(predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows with a score, and the predicted class (score > threshold)."""
    return (predictions.where(F.col("score").isNotNull())
            .withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int")))


def confusion_totals(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: n, tp, fp, fn, tn (class 1 is positive)."""
    label, pred = F.col("label"), F.col("prediction")
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    )


def threshold_metrics() -> dict[str, Column]:
    """accuracy, precision, recall and f1 over columns tp, fp, fn, tn of
    confusion totals; 0 on a zero denominator."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        "precision": ratio_or_zero(tp, tp + fp).alias("precision"),
        "recall": ratio_or_zero(tp, tp + fn).alias("recall"),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    }


def confusion_matrix(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Four rows per group, one per (label, predicted), with empty cells as 0."""
    totals = confusion_totals(scored, group)
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("predicted"),
                               F.col(name).alias("count"))
                      for lab, pred, name in ((0, 0, "tn"), (0, 1, "fp"),
                                              (1, 0, "fn"), (1, 1, "tp"))])
    return totals.select(*group, F.inline(cells))


def score_ladder(scored: DataFrame, group: Sequence[str],
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per group and distinct score with exact cumulative counts.

    Columns: group, score, pos, neg (rows at this score), tp, fp (rows at or
    above it), P, N (group totals), next_pos, next_neg (rows at the next lower
    score; null at the lowest), is_top, bucket and within-bucket position
    ``pos_in_bucket`` (1 = highest score of the bucket).
    """
    return ladder_from_counts(score_counts(scored, group), group, buckets)


def score_counts(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows labelled 1 (``pos``) and 0 (``neg``) per group and distinct score."""
    return scored.groupBy(*group, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def totals_from_counts(counts: DataFrame, group: Sequence[str],
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion totals per group from per-score counts."""
    above = F.col("score") > F.lit(threshold)
    return counts.groupBy(*group).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.coalesce(F.sum(F.when(above, F.col("pos"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(above, F.col("neg"))), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when(~above, F.col("pos"))), F.lit(0)).alias("fn"),
        F.coalesce(F.sum(F.when(~above, F.col("neg"))), F.lit(0)).alias("tn"),
    )


def evaluation_from_counts(counts: DataFrame, group: Sequence[str],
                           buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``evaluation_table`` computed from per-score counts."""
    group = list(group)
    totals = totals_from_counts(counts, group)
    threshold = totals.select(*group, "n", "tp", "fp", "fn", "tn",
                              *threshold_metrics().values())
    ranking = ranking_metrics(ladder_from_counts(counts, group, buckets), group)
    return null_safe_join(threshold, ranking, group, "left")


def in_buckets(counts: DataFrame, group: Sequence[str],
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``counts`` with ``bucket``: 0, 1, ... by ascending score, cut at approximate quantiles of
    the group's distinct scores."""
    cuts = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*group).agg(
        F.percentile_approx("score", cuts, max(1000, 10 * buckets)).alias("edges"))
    # One row per group; a group may hold a third of all scores, so broadcast
    # the edges whenever their size allows.
    edges = broadcast_if_small(edges, 64 + 8 * buckets)
    return null_safe_join(counts, edges, group).withColumn(
        "bucket", count_below(F.col("edges"), F.col("score"), buckets)).drop("edges")


def ladder_from_counts(counts: DataFrame, group: Sequence[str],
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``score_ladder`` from per-score counts (columns group, score, pos, neg)."""
    group = list(group)
    bucketed = in_buckets(counts, group, buckets)

    by_group = Window.partitionBy(*group)
    down = by_group.orderBy(F.col("bucket").desc())
    summary = bucketed.groupBy(*group, "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"),
        F.max_by(F.struct("pos", "neg"), "score").alias("b_top"),
    )
    summary = summary.select(
        *group, "bucket",
        (F.sum("b_pos").over(down.rowsBetween(Window.unboundedPreceding, -1))).alias("pos_above"),
        (F.sum("b_neg").over(down.rowsBetween(Window.unboundedPreceding, -1))).alias("neg_above"),
        F.lead("b_top").over(down).alias("below_top"),
        (F.row_number().over(down) == 1).alias("top_bucket"),
        F.sum("b_pos").over(by_group).alias("P"),
        F.sum("b_neg").over(by_group).alias("N"),
    )

    ladder = null_safe_join(bucketed, summary, [*group, "bucket"])
    within = Window.partitionBy(*group, "bucket").orderBy(F.col("score").desc())
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ladder.select(
        *group, "score", "pos", "neg", "bucket",
        (F.coalesce(F.col("pos_above"), F.lit(0)) + F.sum("pos").over(running)).alias("tp"),
        (F.coalesce(F.col("neg_above"), F.lit(0)) + F.sum("neg").over(running)).alias("fp"),
        "P", "N",
        F.coalesce(F.lead("pos").over(within), F.col("below_top.pos")).alias("next_pos"),
        F.coalesce(F.lead("neg").over(within), F.col("below_top.neg")).alias("next_neg"),
        (F.col("top_bucket") & (F.row_number().over(within) == 1)).alias("is_top"),
        F.row_number().over(within).alias("pos_in_bucket"),
    )


def ranking_metrics(ladder: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: exact ROC AUC (ties half) and average precision.

    roc_auc is null when a class is absent; average_precision is null without
    positives.
    """
    pos, neg, tp, fp = (F.col(c) for c in ("pos", "neg", "tp", "fp"))
    agg = ladder.groupBy(*group).agg(
        F.sum(neg * (tp - pos / 2.0)).alias("_pairs"),
        F.sum(pos * (tp / (tp + fp))).alias("_ap"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    )
    return agg.select(
        *group,
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_pairs") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
    )


def roc_curve(ladder: DataFrame, group: Sequence[str], thin: bool = True) -> DataFrame:
    """ROC points per group: the origin at threshold +Infinity, then one point
    per distinct score from high to low, optionally thinned to the corners
    (a score is kept when it is the highest or lowest, or its (pos, neg)
    differ from those of the next lower score)."""
    group = list(group)
    keep = F.lit(True)
    if thin:
        keep = (F.col("is_top") | F.col("next_pos").isNull()
                | (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg")))
    kept = ladder.where(keep)
    points = number_points(kept, group).select(
        *group, "point", F.col("score").alias("threshold"),
        ratio_or_null(F.col("fp"), F.col("N")).alias("fpr"),
        ratio_or_null(F.col("tp"), F.col("P")).alias("tpr"),
        "P", "N",
    )
    origin = (ladder.where(F.col("is_top"))
              .select(*group, F.lit(0).alias("point"),
                      F.lit(float("inf")).alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"), "P", "N"))
    return origin.unionByName(points).drop("P", "N")


def number_points(kept: DataFrame, group: Sequence[str]) -> DataFrame:
    """Adds ``point`` = 1, 2, ... in descending score order within each group
    to a subset of ladder rows, from per-bucket counts (no window over a
    whole group)."""
    group = list(group)
    per_bucket = kept.groupBy(*group, "bucket").agg(F.count(F.lit(1)).alias("k"))
    offsets = per_bucket.select(
        *group, "bucket",
        F.coalesce(F.sum("k").over(Window.partitionBy(*group).orderBy(F.col("bucket").desc())
                                   .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("k_above"))
    numbered = null_safe_join(kept, offsets, [*group, "bucket"])
    within = Window.partitionBy(*group, "bucket").orderBy(F.col("score").desc())
    return numbered.withColumn(
        "point", (F.col("k_above") + F.row_number().over(within)).cast("int")).drop("k_above")


def precision_recall_curve(ladder: DataFrame, group: Sequence[str]) -> DataFrame:
    """Precision-recall points per group, one per distinct score from high to
    low: recall = tp / P (null without positives), precision = tp / (tp + fp).
    Average precision is the sum of recall steps times precision."""
    points = number_points(ladder, group)
    return points.select(
        *group, "point", F.col("score").alias("threshold"),
        ratio_or_null(F.col("tp"), F.col("P")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))


def curve_area(points: DataFrame, group: Sequence[str]) -> DataFrame:
    """Trapezoid area under ROC points ordered by ``point``; null when any
    coordinate is null.

    Each point needs only its successor, found with a self-join on
    ``point + 1`` rather than a window over the whole group.
    """
    group = list(group)
    nxt = points.select(*group, (F.col("point") - 1).alias("point"),
                        F.col("fpr").alias("fpr_next"), F.col("tpr").alias("tpr_next"))
    pairs = null_safe_join(points, nxt, [*group, "point"], "left")
    return pairs.groupBy(*group).agg(
        F.when(F.count_if(F.col("fpr").isNull() | F.col("tpr").isNull()) == 0,
               F.coalesce(F.sum((F.col("fpr_next") - F.col("fpr"))
                                * (F.col("tpr") + F.col("tpr_next")) / 2.0), F.lit(0.0))
               ).alias("area"))


def binned_auc(scored: DataFrame, group: Sequence[str], max_bins: int = MAX_BINS) -> DataFrame:
    """Approximate ROC AUC from at most ``max_bins`` score bins per group.

    Groups with at most ``max_bins`` distinct scores use the scores as bins
    (exact); others cut at approximate quantiles of each class, half of the
    bins for either. So a bin holds few rows of a class besides those at its
    upper edge, however rare the class or heavy a tie, and the error stays
    near 2 / ``max_bins``. Scores within one bin count as tied. Null when a
    class is absent.
    """
    group = list(group)
    per_class = max_bins // 2
    cuts = [i / per_class for i in range(1, per_class)]
    edges = [F.coalesce(F.percentile_approx(F.when(F.col("label") == label, F.col("score")),
                                            cuts, 10 * max_bins), F.array().cast("array<double>"))
             for label in (0, 1)]
    stats = scored.groupBy(*group).agg(
        F.array_sort(F.array_distinct(F.concat(*edges))).alias("edges"))
    counts = scored.groupBy(*group, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))
    distinct = counts.groupBy(*group).agg(F.count(F.lit(1)).alias("n_distinct"))
    stats = broadcast_if_small(null_safe_join(stats, distinct, group), 64 + 8 * max_bins)
    binned = null_safe_join(counts, stats, group).withColumn(
        "bin", F.when(F.col("n_distinct") <= max_bins, F.col("score"))
        .otherwise(count_below(F.col("edges"), F.col("score"), max_bins).cast("double")))
    bins = binned.groupBy(*group, "bin").agg(F.sum("pos").alias("pos"),
                                             F.sum("neg").alias("neg"))
    desc = Window.partitionBy(*group).orderBy(F.col("bin").desc())
    ladder = bins.select(
        *group, "pos", "neg",
        F.sum("pos").over(desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("tp"),
        F.sum("pos").over(Window.partitionBy(*group)).alias("P"),
        F.sum("neg").over(Window.partitionBy(*group)).alias("N"))
    agg = ladder.groupBy(*group).agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_pairs"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(*group, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                     F.col("_pairs") / (F.col("P").cast("double") * F.col("N")))
                      .alias("roc_auc_approx"))


def evaluation_table(scored: DataFrame, group: Sequence[str],
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: n, accuracy, precision, recall, f1, exact roc_auc and
    average_precision, plus the confusion totals."""
    group = list(group)
    totals = confusion_totals(scored, group)
    threshold = totals.select(*group, "n", "tp", "fp", "fn", "tn",
                              *threshold_metrics().values())
    ranking = ranking_metrics(score_ladder(scored, group, buckets), group)
    return null_safe_join(threshold, ranking, group, "left")


def best_thresholds(ladder: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group, the score that gives the largest F1 when every row at or above it is predicted
    positive (``threshold``, the largest of equals) and that ``f1``."""
    f1 = 2 * F.col("tp") / (F.col("P") + F.col("tp") + F.col("fp"))
    return ladder.groupBy(*group).agg(F.max(F.struct(f1.alias("f1"), "score")).alias("best")).select(
        *group, F.col("best.score").alias("threshold"), "best.f1")
