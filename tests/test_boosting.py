"""Boosted trees against a plain version, and the two ways of growing them against each other."""

import dataclasses
import os
import tempfile
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from casefile.operators import boosting, trees
from casefile.operators.trees import Block, Fit, Growth, Layout
from casefile.plans import artifacts, training

CATEGORIES, NUMERIC = ["c"], ["x", "y"]


def made_up(rows=300, seed=0):
    """Random bins of a category with 6 values and two numbers with 10 and 40 bins."""
    rng = np.random.default_rng(seed)
    layout = Layout(np.array([0, 6, 16, 56]), 1)
    own = np.stack([rng.integers(0, n, rows) for n in (6, 10, 40)], 1)
    chance = 1 / (1 + np.exp(2 - (own[:, 0] == 2) * 3 - own[:, 1] / 4))
    label = (rng.random(rows) < chance).astype(int)
    draw = rng.integers(0, 2 ** 63, rows).astype(np.uint64)
    return Block(own + layout.starts[:-1], label, rng.integers(0, 3, rows), draw), layout


def plain_trees(block, layout, growth, count, weight=1.0):
    """Log-odds after each tree, by trying every split of every node on the rows themselves."""
    margin, after = np.zeros(len(block.label)), []
    tests = [(b, int(layout.feature_of(np.array([b]))[0])) for b in range(layout.bins)]

    def grow(rows, depth, gradient, curvature):
        worth = lambda r: gradient[r].sum() ** 2 / (curvature[r].sum() + growth.l2)
        best = (1e-6, None)
        for b, feature in tests if depth < growth.depth else []:
            own = block.bins[rows, feature]
            left = own == b if feature < layout.categories else own <= b
            sides = rows[left], rows[~left]
            if min(curvature[s].sum() for s in sides) < growth.least_curvature:
                continue
            gain = worth(sides[0]) + worth(sides[1]) - worth(rows)
            if gain > best[0] + 1e-9:
                best = gain, sides
        if best[1] is None:
            return [(rows, -growth.rate * gradient[rows].sum() / (curvature[rows].sum() + growth.l2))]
        return [leaf for side in best[1] for leaf in grow(side, depth + 1, gradient, curvature)]

    for _ in range(count):
        chance, rows_weight = 1 / (1 + np.exp(-margin)), np.where(block.label == 1, weight, 1)
        for rows, value in grow(np.arange(len(margin)), 0, rows_weight * (chance - block.label),
                                rows_weight * chance * (1 - chance)):
            margin[rows] += value
        after.append(margin.copy())
    return after


@pytest.mark.parametrize("weight", [1.0, 4.0])
def test_every_tree_matches_a_plain_version(weight):
    block, layout = made_up()
    wanted = plain_trees(block, layout, Growth(depth=3), 4, weight)
    for count in range(1, 5):
        _, margin = trees.boost(block, layout, Fit(0, Growth(count, 3), None, weight))
        assert np.allclose(margin, wanted[count - 1], atol=1e-4)


def test_larger_gamma_prunes_more():
    block, layout = made_up(600)
    leaves = [int((trees.boost(block, layout, Fit(0, Growth(1, 6, gamma=g)))[0][0].bin
                   != trees.NO_SPLIT).sum()) for g in (0, 0.25, 0.5, 1, 2, 5, 500)]
    assert leaves == sorted(leaves, reverse=True) and leaves[0] > leaves[-2] > leaves[-1] == 0


def test_pruning_of_a_hand_worked_tree():
    # Eight rows at even odds: gradients are +-1/2, curvatures 1/4. Splitting at x <= 0 gains
    # (4/2)^2 / (1 + 1) twice; nothing is left to gain below.
    layout = Layout(np.array([0, 2]), 0)
    block = Block(np.array([[0]] * 4 + [[1]] * 4), np.array([1] * 4 + [0] * 4), np.zeros(8),
                  np.zeros(8, np.uint64))
    for gamma, splits in ((3.99, 1), (4.01, 0)):
        tree = trees.boost(block, layout, Fit(0, Growth(1, 3, 1.0, gamma)))[0][0]
        assert (tree.bin != trees.NO_SPLIT).sum() == splits
        assert tree.gain[0] == pytest.approx(4.0)
        assert tree.value[tree.place(block.bins, layout)] == pytest.approx(
            [1.0] * 4 + [-1.0] * 4 if splits else [0.0] * 8)


def test_best_first_growth_keeps_to_its_leaves():
    block, layout = made_up(3_000)
    growth = Growth(5, None, 0.1, l2=0, least_curvature=1e-3, least_rows=20, leaves=31)
    grown, _ = trees.boost(block, layout, Fit(0, growth))
    assert max((t.bin != trees.NO_SPLIT).sum() + 1 for t in grown) == 31
    for tree in grown:
        assert np.bincount(tree.place(block.bins, layout)).astype(float)[
            np.unique(tree.place(block.bins, layout))].min() >= 20
    # One leaf more is the old tree and its best open split.
    more = trees.boost(block, layout, Fit(0, dataclasses.replace(growth, trees=1, leaves=32)))[0][0]
    gains = more.gain[more.bin != trees.NO_SPLIT]
    assert sorted(gains)[1:] == pytest.approx(sorted(grown[0].gain[grown[0].bin != trees.NO_SPLIT]))


def test_deep_nodes_take_no_sums_of_categories_without_rows(monkeypatch):
    # 3,000 categories on 4,000 rows: at depth 7 a node has rows of few of them.
    rng, rows = np.random.default_rng(3), 4_000
    layout = Layout(np.array([0, 3_000, 3_020]), 1)
    own = np.stack([rng.integers(0, 3_000, rows) // rng.integers(1, 400, rows), rng.integers(0, 20, rows)], 1)
    block = Block(own + layout.starts[:-1], (rng.random(rows) < 0.2 + 0.5 * (own[:, 0] % 3 == 0)).astype(int),
                  np.zeros(rows, int), np.arange(rows).astype(np.uint64))
    cells, histograms = [], trees.Packed.histograms

    def counted(*args):
        cells.append(histograms(*args))
        return cells[-1]

    monkeypatch.setattr(trees.Packed, "histograms", counted)
    fit = Fit(0, Growth(2, 7, least_curvature=0.2))
    grown, margin = trees.boost(block, layout, fit)
    assert max(len(tree.bin) for tree in grown) > 60
    assert max(found[2].size for found in cells) <= 2 * rows
    # The same splits as from the sums of all bins of every node.
    for number, tree in enumerate(grown):
        before = np.full(rows, fit.base) + sum(t.value[t.place(block.bins, layout)] for t in grown[:number])
        used, gradient, curvature = trees.derivatives(block, before, fit, number)
        plain = trees.Tree(fit.growth)
        while len(plain.open):
            at = plain.number_open(plain.place(block.bins, layout))
            still = at >= 0
            plain.extend(trees.best_splits(histograms(
                trees.Packed(block.bins, layout), used[still], at[still], gradient[still],
                curvature[still], len(plain.open)), layout, fit.growth))
        plain.finish()
        assert (plain.bin == tree.bin).all() and (plain.value == tree.value).all()


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    rows = [(f"r{i}", rng.choice(["a", "b", "c", "nan"]), int(rng.integers(0, 9)),
             float(rng.integers(0, 3000)), int(rng.random() < 0.3), int(i % 3)) for i in range(240)]
    return spark.createDataFrame(rows, "app_id string, c string, x int, y double, label int, fold int")


def test_many_blocks_grow_the_same_trees(table, monkeypatch):
    fits = [Fit(0, Growth(3, 3), 0, 2.0, -0.5), Fit(7, Growth(2, None, 0.1, subsample=0.7, leaves=4))]
    monkeypatch.setattr(boosting, "TREES_PER_WRITE", 2)
    monkeypatch.setattr(boosting, "SCAN_CELLS", 150)
    found = []
    for block_rows in (1_000, 60):
        binned = boosting.bin_table(table, CATEGORIES, NUMERIC, block_rows)
        rows = boosting.fit_models(binned, fits).collect()
        assert len({r.block for r in rows}) == (1 if block_rows == 1_000 else 4)
        found.append({number: (
            sorted((m, y, f) for r in rows if r.number == number
                   for m, y, f in zip(r.margin, r.label, r.fold)),
            {(tuple(r.split), tuple(r.child), tuple(r.value)) for r in rows if r.number == number})
            for number in (0, 7)})
    assert found[0] == found[1]


def test_one_task_grows_a_model_on_a_few_blocks(table):
    # A Spark job for each tree level takes longer than the level, unless the table is large.
    fits = [Fit(0, Growth(3, 3), 0, 2.0, -0.5), Fit(7, Growth(2, 4, 0.1, subsample=0.7))]
    found = []
    for block_rows in (1_000, 100):
        binned = boosting.bin_table(table, CATEGORIES, NUMERIC, block_rows)
        rows = boosting.fit_models(binned, fits).collect()
        assert binned.blocks.count() == (1 if block_rows == 1_000 else 3)
        assert sorted(r.number for r in rows) == [0, 7]
        found.append({r.number: (r.split, r.value, sorted(zip(r.margin, r.label, r.fold)))
                      for r in rows})
    assert found[0] == found[1]


def test_blocks_are_spread_over_files(table):
    # Blocks in one file are scanned by one task while the other cores wait.
    blocks = boosting.bin_table(table, CATEGORIES, NUMERIC, 60).blocks
    assert blocks.select(F.input_file_name()).distinct().count() == blocks.count() == 4
    assert boosting.block_count(250_000, boosting.BLOCK_ROWS) == 1
    assert boosting.block_count(280_000, boosting.BLOCK_ROWS) >= 8


def test_a_model_is_a_table_that_expressions_score(spark, table):
    model = boosting.fit_model(table, Growth(7, 4), 3.0, categories=CATEGORIES, numeric=NUMERIC)
    binned = boosting.bin_table(table.drop("fold"), CATEGORIES, NUMERIC)
    fit = Fit(0, Growth(7, 4), None, 3.0, model.base)
    margins = sorted(boosting.fit_models(binned, [fit]).first().margin)
    assert sorted(r.margin for r in model.margins(table).collect()) == pytest.approx(margins)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    model.save(spark, path)
    assert boosting.BoostedModel.load(spark, path).scores(table).collect() == \
        model.scores(table).collect()
    staged = model.staged_scores(table, 3).collect()
    assert {r.trees for r in staged} == {3, 6}
    three = boosting.fit_model(table, Growth(3, 4), 3.0, categories=CATEGORIES, numeric=NUMERIC)
    assert {r.app_id: r.score for r in staged if r.trees == 3} == pytest.approx(
        {r.app_id: r.score for r in three.scores(table).collect()})
    # Unknown and missing categories go with all others.
    odd = table.limit(1).withColumn("c", F.lit("unseen")).unionByName(
        table.limit(1).withColumn("c", F.lit(None).cast("string")))
    assert len({r.score for r in model.scores(odd).collect()}) == 1


def test_a_stopped_search_goes_on(spark, table, monkeypatch):
    binned = boosting.bin_table(table, CATEGORIES, NUMERIC)
    fits = [Fit(i, Growth(2, 2), i % 3) for i in range(6)]
    log = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fits")
    whole = training.logged_fits(binned, fits, log + "-whole").select("number", "margin")
    asked = []
    fit_models = boosting.fit_models

    def counted(binned, fits):
        asked.extend(f.number for f in fits)
        return fit_models(binned, fits)

    training.logged_fits(binned, fits[:4], log)  # stopped after four fits
    monkeypatch.setattr(boosting, "fit_models", counted)
    found = training.logged_fits(binned, fits, log).select("number", "margin")
    assert sorted(asked) == [4, 5]
    assert sorted(found.collect()) == sorted(whole.collect())
    assert artifacts.exists(spark, log)


def test_waves_of_a_search_overlap(table, monkeypatch):
    # A wave ends with its longest model; other cores must not wait for it.
    binned = boosting.bin_table(table, CATEGORIES, NUMERIC)
    monkeypatch.setattr(type(table.sparkSession.sparkContext), "defaultParallelism", 1)
    fit_models, meet = boosting.fit_models, threading.Barrier(2, timeout=60)

    def both(*args):
        meet.wait()  # fails unless two waves are under way
        return fit_models(*args)

    monkeypatch.setattr(boosting, "fit_models", both)
    log = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fits")
    found = training.logged_fits(binned, [Fit(i, Growth(1, 1)) for i in range(8)], log)
    assert sorted(r.number for r in found.collect()) == list(range(8))


def test_rounding_keeps_order_and_small_whole_numbers(spark):
    values = [float(v) for v in range(-300, 2000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", boosting.rounded(F.col("v")).alias("r")).orderBy("v").collect()
    assert all(r.r == r.v for r in rows if abs(r.v) < 128)
    assert all(a.r <= b.r for a, b in zip(rows, rows[1:]))
    assert all(0 <= r.v - r.r <= abs(r.v) / 32 for r in rows)


def test_rows_are_scored_in_batches_like_by_expressions(spark):
    # Made-up rows with a category that no tree knows, nulls and a value that is not a number.
    rows = spark.createDataFrame([(i, c, x) for i, (c, x) in enumerate(
        (c, x) for c in ("a", "b", "new", None) for x in (-3.0, 1.0, 2.0, 500.0, float("nan"), None))],
        "app_id int, c string, x double")
    nodes = [(0, "b", None, 1, 0.0, 9), (None, None, None, None, 0.3, 4), (1, None, 1.0, 3, 0.0, 5),
             (None, None, None, None, -0.7, 2), (None, None, None, None, 0.1, 3),
             (None, None, None, None, 0.05, 9)]
    model = boosting.BoostedModel(-1.5, 2, [0, 5], nodes, ["c"], ["x"])
    scored = model.margins(rows)
    assert "ArrowEvalPython" in scored._jdf.queryExecution().toString()
    plain = F.aggregate(model.tree_values(), F.lit(-1.5), lambda a, v: a + v)
    assert scored.filter(F.col("margin") != plain).count() == 0
    assert {round(r.margin, 9) for r in scored.collect()} == {-1.15, -2.15, -1.35}
