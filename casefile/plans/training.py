"""Jobs that encode features, train classifiers and select models. Each takes
``(spark, data_dir)`` and returns a DataFrame.

Every job starts from the model-ready table (written once per job, which also
cuts the lineage back to the raw tables) and fits on its training rows only;
test rows are only ever scored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.operators import boosting, encoding, logistic, models, sampling, selection
from casefile.plans import artifacts, modeling
from casefile.session import scratch_path
from casefile.sources import readers
from casefile.sources.writers import write_csv_report, write_table

# Seeds of the two search variants: the modular pipeline and the script.
MODULAR, SCRIPT = "modular", "script"
SEARCH_SEEDS = {MODULAR: 42, SCRIPT: 115}
SEARCH_CANDIDATES = 30

LEADERBOARD_SCHEMA = ("model string, cv_auc_mean double, cv_auc_std double, seconds double, "
                      "minutes double, n_rows bigint")


def _model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_ready_split(spark, data_dir)


def train_test_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the stored model-ready table."""
    table = _model_ready(spark, data_dir)
    return table.where(F.col("split") == "train"), table.where(F.col("split") == "test")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse one-hot entries of every eligible application; vocabulary from training rows."""
    train, test = train_test_rows(spark, data_dir)
    return encoding.one_hot_entries(train.unionByName(test), train)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features standardised with training mean and population deviation."""
    train, test = train_test_rows(spark, data_dir)
    return encoding.standard_scale(train.unionByName(test), train)


def assemble_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero design-matrix entries: one-hot block, then standardised numerics."""
    train, test = train_test_rows(spark, data_dir)
    return encoding.design_entries(train.unionByName(test), train, scaled=True)


def assemble_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero design-matrix entries: one-hot block, then raw numerics."""
    train, test = train_test_rows(spark, data_dir)
    return encoding.design_entries(train.unionByName(test), train, scaled=False)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of L2 logistic regression (C = 1) on the scaled design:
    slot -1 is the intercept, slots 0.. follow the design matrix."""
    train, _ = train_test_rows(spark, data_dir)
    fitted = logistic.fit_logistic(train.drop("fold")).agg(F.first("weights").alias("w"))
    place = fitted.select(F.size("w").alias("n"), F.posexplode("w").alias("slot", "coefficient"))
    return place.select(F.when(F.col("slot") == F.col("n") - 1, -1).otherwise(F.col("slot"))
                        .cast("int").alias("slot"), "coefficient")


def train_forest(spark: SparkSession, data_dir: str,
                 depth: int = models.FOREST_DEPTH) -> DataFrame:
    """Random forest of 100 trees; held-out scores."""
    train, test = train_test_rows(spark, data_dir)
    pipe = Pipeline(stages=[encoding.design_pipeline(scaled=False), models.forest(depth=depth)])
    return models.scores(pipe.fit(train), test)


def _boosted_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = train_test_rows(spark, data_dir)
    return boosting.fit_model(train, models.GROWTH[name], seed=models.SEED).scores(test)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting, 100 trees of depth 3 at rate 0.1; held-out scores."""
    return _boosted_scores(spark, data_dir, models.BOOSTED)


def train_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting preset 'XGBoost': 100 trees of depth 6 at rate 0.3; held-out scores."""
    return _boosted_scores(spark, data_dir, models.BOOSTED_DEEP)


def train_boosted_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting preset 'LightGBM': 100 trees of up to 31 leaves at rate 0.1; held-out scores."""
    return _boosted_scores(spark, data_dir, models.BOOSTED_COMPACT)


def _positive_weight(train: DataFrame) -> float:
    return float(sampling.positive_weight(train).first()["weight"])


def train_boosted_weighted(spark: SparkSession, data_dir: str,
                           settings: models.BoostingSettings = models.BoostingSettings()
                           ) -> DataFrame:
    """Boosting with positives weighted by negatives/positives; held-out scores."""
    train, test = train_test_rows(spark, data_dir)
    return boosting.fit_model(train, settings.growth(), _positive_weight(train)).scores(test)


def cross_validate(spark: SparkSession, data_dir: str, model: str = models.LOGREG,
                   subsample: int | None = None, k: int = selection.DEFAULT_FOLDS,
                   seed: int = models.SEED) -> DataFrame:
    """k-fold cross-validated ROC AUC of one classifier on the training rows
    (or on a stratified subsample of them)."""
    train, _ = train_test_rows(spark, data_dir)
    if subsample is not None:
        train = sampling.stratified_subsample(train.drop("fold"), subsample, seed, folds=k)
    return selection.cross_validate(train, model, k, seed)


def compare_models(spark: SparkSession, data_dir: str, n: int | None = modeling.COMPARISON_ROWS,
                   k: int = selection.DEFAULT_FOLDS, seed: int = models.SEED,
                   names: tuple[str, ...] = models.MODEL_NAMES,
                   report_path: str | None = None) -> DataFrame:
    """Leaderboard of the five classifiers on a stratified subsample of the
    training rows, with five stratified folds of it; written as CSV with a
    header and returned."""
    train, _ = train_test_rows(spark, data_dir)
    sample = sampling.stratified_subsample(train.drop("fold"), n, seed, folds=k).cache()
    try:
        board = selection.compare_models(spark, sample, names, k, seed)
        path = write_csv_report(board, report_path or scratch_path(spark, "leaderboard"))
    finally:
        sample.unpersist()
    return spark.read.schema(LEADERBOARD_SCHEMA).option("header", True).csv(path) \
        .orderBy(F.col("cv_auc_mean").desc_nulls_last(), "model")


def sample_candidates(spark: SparkSession, data_dir: str, variant: str = MODULAR,
                      n: int = SEARCH_CANDIDATES, seed: int | None = None) -> DataFrame:
    """Distinct boosting settings drawn from the search space of a variant."""
    space = readers.load_search_space(spark, data_dir)
    return selection.draw_candidates(space, variant, n, SEARCH_SEEDS[variant]
                                     if seed is None else seed)


# Inputs whose changes invalidate a stored search.
SEARCH_INPUTS = ("office_actions", "rejections", "citations", "search_space")


def logged_fits(binned: boosting.Binned, fits: list[boosting.Fit], log: str) -> DataFrame:
    """Fitted models of ``fits``, kept in the folder ``log`` as they finish.

    Fits that the log has are not repeated, so a search that was stopped goes on where it ended.
    Models that grow apart are written in waves of similar cost, all others at once. Waves overlap:
    cores that have no model left in one go on with the next, so none waits for the longest model.
    """
    spark = binned.blocks.sparkSession
    read = spark.read.schema(boosting.FITTED).option("recursiveFileLookup", True)
    known = {r["number"] for r in read.parquet(log).select("number").distinct().collect()} \
        if artifacts.exists(spark, log) else set()
    missing = sorted((f for f in fits if f.number not in known),
                     key=lambda f: -f.growth.trees * (f.growth.depth or 31))
    waves = -(-len(missing) // (4 * spark.sparkContext.defaultParallelism)) if binned.apart else 1

    def write(wave: list[boosting.Fit]) -> None:
        boosting.fit_models(binned, wave).write.parquet(f"{log}/{uuid.uuid4().hex}")

    selection.run_concurrently([partial(write, missing[i::waves])
                                for i in range(min(waves, len(missing)))], waves)
    # A wave that was cut short while it was being written may have left some fits twice.
    return read.parquet(log).dropDuplicates(["number", "block"])


@dataclass
class Search:
    """Scores of every fit of a search, its candidates, and what its best model is fitted with."""

    scores: DataFrame
    candidates: list[tuple[int, models.BoostingSettings]]
    train: DataFrame
    positive_weight: float


def _search(spark: SparkSession, data_dir: str, variant: str, n: int, k: int) -> Search:
    """All fits of a search and their scores, stored and reused while the inputs are the same."""
    seed = SEARCH_SEEDS[variant]
    train, _ = train_test_rows(spark, data_dir)
    drawn = sample_candidates(spark, data_dir, variant, n, seed).orderBy("candidate").collect()
    candidates = [(r["candidate"], selection.settings_of(r)) for r in drawn]
    weight = _positive_weight(train)
    settings = {"variant": variant, "n": n, "k": k, "seed": seed}
    entry = artifacts.entry_path(spark, "search-scores", data_dir, SEARCH_INPUTS, settings)
    scores = artifacts.load_table(spark, entry)
    if scores is None:
        log = artifacts.entry_path(spark, "search-fits", data_dir, SEARCH_INPUTS, settings)
        if k != selection.DEFAULT_FOLDS:
            train = sampling.stratified_subsample(train.drop("fold"), None, seed, folds=k)
        fitted = logged_fits(boosting.bin_table(train), selection.candidate_fits(
            train, candidates, weight, k, seed), f"{log}/fits")
        scores = artifacts.save_table(spark, entry, selection.fit_scores(fitted, k))
    return Search(scores, candidates, train, weight)


def searched_model(spark: SparkSession, data_dir: str, n: int = SEARCH_CANDIDATES,
                   k: int = selection.DEFAULT_FOLDS, variant: str = MODULAR):
    """Search, then refit the best candidate on all training rows.

    Returns (search table, fitted model). The pair is stored and reused by
    later calls with the same inputs and settings.
    """
    path = artifacts.entry_path(spark, "search", data_dir, SEARCH_INPUTS,
                                {"variant": variant, "n": n, "k": k,
                                 "seed": SEARCH_SEEDS[variant]})
    stored = artifacts.load(spark, path)
    if stored is not None:
        return stored
    search = _search(spark, data_dir, variant, n, k)
    table = selection.search_table(search.scores, search.candidates)
    settings = dict(search.candidates)[selection.best_row(table)["candidate"]]
    model = boosting.fit_model(search.train, settings.growth(), search.positive_weight,
                               SEARCH_SEEDS[variant])
    return artifacts.save(spark, path, table, model)


def search_fit_budget(spark: SparkSession, data_dir: str, n: int = SEARCH_CANDIDATES,
                      k: int = selection.DEFAULT_FOLDS, log_path: str | None = None) -> DataFrame:
    """Every fit of the parameter search with its trees, times and metrics on fitted and held-out
    rows. The rows are also written as a log that the summaries of logged searches can read."""
    search = _search(spark, data_dir, MODULAR, n, k)
    params = spark.createDataFrame([(number, selection.params_json(settings))
                                    for number, settings in search.candidates],
                                   "candidate int, params string")
    scores = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score"))
                                for m in selection.SEARCH_METRICS]))
    table = search.scores.join(params, "candidate").select(
        "candidate", "params", "fold", "side", scores, "n_trees", "fit_seconds", "score_seconds",
        F.lit(search.train.count()).alias("n_rows"))
    log = table.drop("n_trees").select(
        F.unix_timestamp().alias("run_id"), F.lit("search").alias("stage"),
        F.lit(models.BOOSTED_DEEP).alias("model"), "*", F.current_timestamp().alias("logged_at"))
    write_table(log, log_path or scratch_path(spark, "search_log"))
    return table.select("candidate", "params", "fold", "side", "metric", "score", "n_trees",
                        "fit_seconds", "score_seconds", "n_rows")


def search_report(table: DataFrame, path: str, k: int = 50) -> str:
    """Write the best k candidates by mean held-out ROC AUC as CSV with header."""
    top = table.orderBy(F.col("mean_test_roc_auc").desc_nulls_last(), "candidate").limit(k)
    return write_csv_report(top, path)


def random_search(spark: SparkSession, data_dir: str, n: int = SEARCH_CANDIDATES,
                  k: int = selection.DEFAULT_FOLDS, variant: str = MODULAR,
                  report_path: str | None = None) -> DataFrame:
    """Randomised search of weighted boosting settings by k-fold CV; writes
    the top 50 candidates as CSV and refits the best one."""
    table, _ = searched_model(spark, data_dir, n, k, variant)
    search_report(table, report_path or scratch_path(spark, f"search_top50_{variant}"))
    return table


def random_search_script(spark: SparkSession, data_dir: str, n: int = SEARCH_CANDIDATES,
                         k: int = selection.DEFAULT_FOLDS) -> DataFrame:
    """The script variant of the search: its smaller grid and seed 115."""
    return random_search(spark, data_dir, n, k, SCRIPT)


def refit_best(spark: SparkSession, data_dir: str, n: int = SEARCH_CANDIDATES,
               k: int = selection.DEFAULT_FOLDS) -> DataFrame:
    """The search's best candidate refitted on all training rows (the fitted
    model is stored for scoring)."""
    table, _ = searched_model(spark, data_dir, n, k)
    best = selection.best_row(table)
    train, _ = train_test_rows(spark, data_dir)
    return spark.createDataFrame(
        [(best["candidate"], best["params"], best["mean_test_roc_auc"], train.count())],
        "candidate int, params string, best_cv_roc_auc double, n_train_rows bigint")


def score_rows(spark: SparkSession, data_dir: str, n: int = SEARCH_CANDIDATES,
               k: int = selection.DEFAULT_FOLDS) -> DataFrame:
    """Held-out applications scored by the refitted best model."""
    _, model = searched_model(spark, data_dir, n, k)
    _, test = train_test_rows(spark, data_dir)
    return model.scores(test)
