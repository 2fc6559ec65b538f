"""Second-order gradient boosting on Spark, many models at a time.

All models of a search read one binned table: every category is one column, and numeric values
keep seven significant bits, a rule that learns nothing from the rows. So held-out rows of a fold
cannot influence it, whichever fold that is.

* A table of at most ``BLOCK_ROWS`` rows is one block, and one of up to ``TASK_BLOCKS`` times as many
  is packed by all cores into small blocks. Each model is a task of its own that grows all its trees.
* A larger table is many blocks too. All models grow together: one scan per tree level adds up the
  histograms of every open node of every model, and the driver holds only the trees.

Both ways give the same trees, because histogram sums are exact.
"""

from __future__ import annotations

import pickle
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casefile.operators import trees
from casefile.operators.encoding import category_indexer
from casefile.operators.features import ID, NUMERIC_FEATURES
from casefile.operators.trees import Block, Fit, Layout, Splits, Tree
from casefile.session import stored
from casefile.sources.schemas import CATEGORY_COLUMNS

BLOCK_ROWS = 250_000

# Blocks of a larger table are smaller, so that all cores share a scan.
SPREAD_ROWS = 25_000

# Histogram cells of one scan (24 bytes each); a level with more open nodes takes more scans.
SCAN_CELLS = 10_000_000

# Up to so many full blocks, a model grows in one task that reads them all: it holds about 100 bytes
# a row, and a tree level takes it less time than the start of a Spark job.
TASK_BLOCKS = 3

# Log-odds of all rows are written once in so many trees; later trees are added while scanning.
TREES_PER_WRITE = 10

SIGNIFICANT_BITS = 7

# A model's trees, all nodes in one list: ``root`` has the first node of every tree.
FITTED = ("number int, block long, fit_seconds double, score_seconds double, label array<int>, "
          "fold array<int>, margin array<double>, root array<int>, split array<int>, "
          "child array<int>, value array<double>, gain array<double>, rows array<long>")


def rounded(value: Column) -> Column:
    """``value`` rounded down to seven significant bits; whole numbers under 128 stay."""
    value = value.cast("double")
    size = F.floor(F.log2(F.greatest(F.abs(value), F.lit(1.0))))
    step = F.pow(F.lit(2.0), F.greatest(size - (SIGNIFICANT_BITS - 1), F.lit(0)))
    return F.floor(value / step) * step


def feature_value(name: str) -> Column:
    """A numeric feature as the trees see it; null lies below every number."""
    return F.coalesce(rounded(F.col(name)), F.lit(float("-inf")))


def block_count(rows: int, block_rows: int) -> int:
    """One block for up to ``block_rows`` rows, else as many as keep all cores busy."""
    return 1 if rows <= block_rows else -(-rows // min(block_rows, SPREAD_ROWS))


@dataclass
class Binned:
    """Blocks of a table with its layout and the values behind the bins."""

    blocks: DataFrame
    layout: Layout
    vocabularies: list[list[str]]
    values: list[list[float]]
    rows: int
    apart: bool  # whether each model grows in a task of its own


def bin_table(frame: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS,
              numeric: Sequence[str] = NUMERIC_FEATURES, block_rows: int = BLOCK_ROWS) -> Binned:
    """Bin ``frame`` (id, label, categories, numeric features and, for cross-validation, fold)."""
    indexer = category_indexer(categories).fit(frame)
    known = frame.agg(F.count(F.lit(1)).alias("rows"), *[
        F.sort_array(F.collect_set(feature_value(c))).alias(f"v{i}")
        for i, c in enumerate(numeric)]).first()
    vocabularies = [list(labels) for labels in indexer.labelsArray]
    values = [known[f"v{i}"] for i in range(len(numeric))]
    layout = Layout(np.cumsum([0, *(len(v) for v in vocabularies), *(len(v) for v in values)]),
                    len(categories))
    fold = F.col("fold") if "fold" in frame.columns else F.lit(None)
    count = block_count(known["rows"], block_rows)
    rows = indexer.transform(frame).select(
        F.pmod(F.xxhash64(F.lit("block"), ID), F.lit(count)).alias("block"),
        F.xxhash64(ID).alias("draw"), F.col("label").cast("int").alias("label"),
        F.coalesce(fold, F.lit(-1)).cast("int").alias("fold"),
        *[F.col(f"{c}__idx").cast("int").alias(f"c{i}") for i, c in enumerate(categories)],
        *[feature_value(c).alias(f"n{i}") for i, c in enumerate(numeric)])
    offsets, kind = layout.starts, np.min_scalar_type(layout.bins)

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("draw", kind="stable")
        columns = [part[f"c{i}"].to_numpy() for i in range(len(vocabularies))]
        columns += [np.searchsorted(known, part[f"n{i}"]) for i, known in enumerate(values)]
        block = Block(np.stack([c + offsets[i] for i, c in enumerate(columns)], 1).astype(kind),
                      part["label"].to_numpy(), part["fold"].to_numpy(),
                      part["draw"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"block": [int(part["block"].iloc[0])], "data": [pickle.dumps(block)]})

    packed = rows.groupBy("block").applyInPandas(pack, "block long, data binary")
    # A file for each part of the blocks: else small ones end up in one file, read by one task.
    parts = min(count, 4 * frame.sparkSession.sparkContext.defaultParallelism)
    blocks = stored(packed.repartitionById(parts, (F.col("block") % parts).cast("int")), "binned")
    return Binned(blocks, layout, vocabularies, values, known["rows"],
                  known["rows"] <= TASK_BLOCKS * block_rows)


def _result(fit: Fit, place: int, block: Block, margin: np.ndarray, grown: list[Tree], fit_seconds: float,
            score_seconds: float) -> dict:
    """One row of ``FITTED``."""
    roots = np.cumsum([0, *(len(t.bin) for t in grown)])[:-1]
    joined = {name: np.concatenate([getattr(t, name) for t in grown] or [np.zeros(0)])
              for name in ("bin", "value", "gain")}
    child = [np.where(t.bin == trees.NO_SPLIT, 0, t.child + root) for t, root in zip(grown, roots)]
    return {"number": fit.number, "block": place, "fit_seconds": fit_seconds, "score_seconds": score_seconds,
            "label": block.label, "fold": block.fold, "margin": margin, "root": roots,
            "split": joined["bin"].astype(int), "child": np.concatenate(child or [roots]),
            "value": joined["value"], "gain": joined["gain"],
            "rows": np.concatenate([t.sums[2] for t in grown] or [np.zeros(0)]).astype(int)}


def _joined(blocks: Sequence[Block]) -> Block:
    """One block of the rows of all ``blocks``."""
    return Block(*(np.concatenate([getattr(b, f.name) for b in blocks]) for f in fields(Block)))


def _apart(binned: Binned, fits: Sequence[Fit]) -> DataFrame:
    """Each model in a task of its own, which reads all rows."""
    layout, by_number = binned.layout, {fit.number: fit for fit in fits}
    numbers = list(by_number)

    def grow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, dict[int, Block]] = {}
        for frame in frames:
            for place, block, data in zip(frame["place"], frame["block"], frame["data"]):
                parts.setdefault(place, {})[block] = pickle.loads(data)
        for place, blocks in parts.items():
            block, fit = _joined([blocks[i] for i in sorted(blocks)]), by_number[numbers[place]]
            start = time.perf_counter()
            grown, margin = trees.boost(block, layout, fit)
            fitted = time.perf_counter()
            if fit.held_out is not None:
                rows = np.flatnonzero(block.fold == fit.held_out)
                for tree in grown:
                    margin[rows] += tree.value[tree.place(block.bins, layout, rows)]
            yield pd.DataFrame([_result(fit, 0, block, margin, grown, fitted - start,
                                        time.perf_counter() - fitted)])

    each = binned.blocks.select("block", "data", F.explode(
        F.sequence(F.lit(0), F.lit(len(numbers) - 1))).alias("place"))
    return each.repartitionById(len(numbers), "place").mapInPandas(grow, FITTED)


def _together(binned: Binned, fits: Sequence[Fit]) -> DataFrame:
    """All models on all blocks, one or a few scans per tree level."""
    layout = binned.layout
    by_number = {fit.number: fit for fit in fits}
    grown: dict[int, list[Tree]] = {number: [] for number in by_number}
    fresh: dict[int, list[Tree]] = {number: [] for number in by_number}
    state = binned.blocks.select("block", "data", F.lit(None).cast("binary").alias("margins"))
    start = time.perf_counter()

    def margins_of(data: bytes, margins: bytes | None, fresh: dict[int, list[Tree]]
                   ) -> tuple[Block, dict[int, np.ndarray]]:
        block = pickle.loads(data)
        known = pickle.loads(margins) if margins else {
            number: np.full(len(block.label), fit.base) for number, fit in by_number.items()}
        for number, added in fresh.items():
            for tree in added:
                known[number] = known[number] + tree.value[tree.place(block.bins, layout)]
        return block, known

    def scan(wanted: dict[int, tuple[Tree, np.ndarray]], tree: int) -> dict[int, pd.DataFrame]:
        """Best splits of the wanted open nodes of each model."""
        pending = fresh

        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, np.ndarray] = {}
            for frame in frames:
                for data, margins in zip(frame["data"], frame["margins"]):
                    block, margin = margins_of(data, margins, pending)
                    packed = trees.Packed(block.bins, layout)
                    for number, (growing, nodes) in wanted.items():
                        rows, gradient, curvature = trees.derivatives(
                            block, margin[number], by_number[number], tree)
                        at = np.full(len(growing.bin), -1)
                        at[nodes] = np.arange(len(nodes))
                        at = at[growing.place(block.bins, layout)[rows]]
                        rows, gradient, curvature, at = (
                            a[at >= 0] for a in (rows, gradient, curvature, at))
                        sums[number] = sums.get(number, 0) + packed.histograms(
                            rows, at, gradient, curvature, len(nodes))
            for number, found in sums.items():
                nodes = wanted[number][1]
                # Few rows of a part reach a deep node, so most of its bins are empty.
                filled = [np.flatnonzero(rows) for rows in found[2]]
                yield pd.DataFrame({"number": number, "node": nodes, "bins": [
                    bins.tobytes() for bins in filled], "sums": [
                    found[:, i, bins].tobytes() for i, bins in enumerate(filled)]})

        def choose(frame: pd.DataFrame) -> pd.DataFrame:
            sums = np.zeros((3, 1, layout.bins))
            for bins, own in zip(frame["bins"], frame["sums"]):
                sums[:, 0, np.frombuffer(bins, np.int64)] += np.frombuffer(own).reshape(3, -1)
            number = int(frame["number"].iloc[0])
            best = trees.best_splits(sums, layout, by_number[number].growth)
            return pd.DataFrame({
                "number": number, "node": frame["node"].iloc[:1].to_numpy(), "bin": best.bin,
                "gain": best.gain, "left": [best.left[:, 0]], "total": [best.total[:, 0]]})

        found = state.mapInPandas(add_up, "number int, node int, bins binary, sums binary").groupBy(
            "number", "node").applyInPandas(choose, "number int, node int, bin int, gain double, "
                                            "left array<double>, total array<double>").toPandas()
        return dict(iter(found.groupby("number")))

    for tree in range(max(fit.growth.trees for fit in fits)):
        growing = {n: Tree(fit.growth) for n, fit in by_number.items() if tree < fit.growth.trees}
        while any(len(t.open) for t in growing.values()):
            nodes = [(n, node) for n, t in growing.items() for node in t.open]
            found: dict[int, list[pd.DataFrame]] = {}
            at_once = max(1, SCAN_CELLS // layout.bins)
            for i in range(0, len(nodes), at_once):
                wanted: dict[int, list[int]] = {}
                for number, node in nodes[i:i + at_once]:
                    wanted.setdefault(number, []).append(node)
                for number, part in scan({n: (growing[n], np.array(w)) for n, w in wanted.items()},
                                         tree).items():
                    found.setdefault(number, []).append(part)
            for number, parts in found.items():
                best = pd.concat(parts).sort_values("node")
                growing[number].extend(Splits(best["bin"].to_numpy(), best["gain"].to_numpy(),
                                              np.stack(best["left"], 1), np.stack(best["total"], 1)))
        for number, done in growing.items():
            done.finish()
            grown[number].append(done)
            fresh[number].append(done)
        if (tree + 1) % TREES_PER_WRITE == 0:
            def add(frames: Iterator[pd.DataFrame], fresh: dict = fresh) -> Iterator[pd.DataFrame]:
                for frame in frames:
                    frame["margins"] = [pickle.dumps(margins_of(d, m, fresh)[1])
                                        for d, m in zip(frame["data"], frame["margins"])]
                    yield frame

            state = stored(state.mapInPandas(add, state.schema), "margins")
            fresh = {number: [] for number in by_number}
    seconds = (time.perf_counter() - start) / len(fits)

    def result(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for place, data, margins in zip(frame["block"], frame["data"], frame["margins"]):
                began = time.perf_counter()
                block, margin = margins_of(data, margins, fresh)
                for number, fit in by_number.items():
                    yield pd.DataFrame([_result(fit, place, block, margin[number], grown[number], seconds,
                                                (time.perf_counter() - began) / len(by_number))])

    return state.mapInPandas(result, FITTED)


def fit_models(binned: Binned, fits: Sequence[Fit]) -> DataFrame:
    """Fitted models: per model and block one row of ``FITTED``, with the log-odds of all rows."""
    return (_apart if binned.apart else _together)(binned, fits)


def scored_rows(fitted: DataFrame) -> DataFrame:
    """(number, fold, label, score, prediction) for every row under every model of ``fitted``."""
    rows = fitted.select("number", F.inline(F.arrays_zip("fold", "label", "margin")))
    score = 1 / (1 + F.exp(-F.col("margin")))
    return rows.select("number", "fold", "label", score.alias("score"),
                       (score > 0.5).cast("int").alias("prediction"))


@dataclass
class BoostedModel:
    """A fitted model as a table of nodes.

    ``nodes`` has one entry per node: (feature, category, at_most, child, value, rows). A row goes
    to ``child`` if it has the category or its rounded value is at most ``at_most``, else to the
    node after ``child``; a leaf has no feature.
    """

    base: float
    depth: int
    roots: list[int]
    nodes: list[tuple]
    categories: Sequence[str] = CATEGORY_COLUMNS
    numeric: Sequence[str] = NUMERIC_FEATURES

    NODE = "feature int, category string, at_most double, child int, value double, rows long"

    def tree_values(self) -> Column:
        """What each tree adds to the log-odds of a row.

        A node sends a row to its child if the feature lies between two bounds, which are equal
        for a category and open below for a number. A leaf is its own child.
        """
        known = [sorted({n[1] for n in self.nodes if n[0] == i})
                 for i in range(len(self.categories))]
        places = [{c: k for k, c in enumerate(names, 1)} for names in known]
        low, high = [], []
        for feature, category, at_most, *_ in self.nodes:
            place = places[feature][category] if category is not None else None
            low.append(float("-inf") if place is None else place)
            high.append(place or (float("inf") if at_most is None else at_most))
        constant = lambda items, kind: F.split(F.lit(",".join(map(str, items))), ",").cast(
            f"array<{kind}>")
        low, high = constant(low, "double"), constant(high, "double")
        feature = constant([n[0] or 0 for n in self.nodes], "int")
        child = constant([i if n[3] is None else n[3] for i, n in enumerate(self.nodes)], "int")
        value = constant([n[4] for n in self.nodes], "double")
        row = F.array(*[F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col(c)),
                                   F.lit(0)).cast("double") if names else F.lit(0.0)
                        for names, c in zip(known, self.categories)],
                      *[feature_value(c) for c in self.numeric])
        levels = F.sequence(F.lit(1), F.lit(max(1, self.depth)))

        def placed(own: Column) -> Column:
            def down(at: Column, _: Column) -> Column:
                return F.get(child, at) + (~F.get(own, F.get(feature, at)).between(
                    F.get(low, at), F.get(high, at))).cast("int")

            return F.transform(constant(self.roots, "int"), lambda root: F.get(
                value, F.aggregate(levels, root, down)))

        return F.transform(F.array(row), placed)[0]

    def margins(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``margin``, the log-odds of label 1.

        Trees take a batch of rows at a time, level by level: a step then costs a few nanoseconds
        a row, which an expression over single rows does not reach.
        """
        n_categories, base, roots = len(self.categories), float(self.base), self.roots
        known = [sorted({n[1] for n in self.nodes if n[0] == i}) for i in range(n_categories)]
        places = [{c: k for k, c in enumerate(names)} for names in known]
        leaf = np.array([n[0] is None for n in self.nodes], bool)
        feature = np.array([n[0] or 0 for n in self.nodes], np.int64)
        # A left child takes values between two bounds; a leaf is its own left child.
        low = np.array([-np.inf if n[1] is None else places[n[0]][n[1]] for n in self.nodes])
        high = np.array([np.inf if n[0] is None else n[2] if n[1] is None else places[n[0]][n[1]]
                         for n in self.nodes])
        child = np.array([i if n[3] is None else n[3] for i, n in enumerate(self.nodes)], np.int64)
        value = np.array([n[4] for n in self.nodes], float)

        def total(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for part in parts:
                own = np.stack([pd.Categorical(c, names).codes if names else np.full(len(c), -1)
                                for c, names in zip(part, known)]
                               + [c.to_numpy(float) for c in part[n_categories:]], 1).astype(float)
                start, margin = np.arange(len(own)) * own.shape[1], np.full(len(own), base)
                for root in roots:
                    node = np.full(len(own), root)
                    while not leaf[node].all():
                        found = own.ravel()[start + feature[node]]
                        node = child[node] + ~((found >= low[node]) & (found <= high[node]))
                    margin += value[node]
                yield pd.Series(margin)

        columns = [F.col(c) for c in self.categories] + [feature_value(c) for c in self.numeric]
        return rows.withColumn("margin", F.pandas_udf(total, "double")(*columns))

    def scores(self, rows: DataFrame, keep: Sequence[str] = (ID, "label")) -> DataFrame:
        """One pass over ``rows``: positive-class probability and predicted class."""
        score = 1 / (1 + F.exp(-F.col("margin")))
        return self.margins(rows).select(*keep, score.alias("score")).select(
            *keep, (F.col("score") > 0.5).cast("int").alias("prediction"), "score")

    def staged_scores(self, rows: DataFrame, every: int, keep: Sequence[str] = (ID, "label")
                      ) -> DataFrame:
        """Scores after each ``every`` trees (column ``trees``), all from one pass."""
        ends = list(range(every, len(self.roots) + 1, every))
        each = rows.select(*keep, self.tree_values().alias("each"))
        stages = F.array(*[F.struct(F.lit(end).alias("trees"), F.aggregate(
            F.slice("each", 1, end), F.lit(float(self.base)), lambda a, v: a + v).alias("margin"))
            for end in ends])
        return each.select(*keep, F.inline(stages)).select(
            *keep, "trees", (1 / (1 + F.exp(-F.col("margin")))).alias("score"))

    def save(self, spark, path: str) -> None:
        """Write the model: its nodes as a table, and its settings."""
        rows = [(i, *n) for i, n in enumerate(self.nodes)]
        spark.createDataFrame(rows, "node int, " + self.NODE).write.parquet(f"{path}/nodes")
        spark.createDataFrame(
            [(float(self.base), self.depth, self.roots, list(self.categories), list(self.numeric))],
            "base double, depth int, roots array<int>, categories array<string>, "
            "numeric array<string>").write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark, path: str) -> BoostedModel:
        settings = spark.read.parquet(f"{path}/settings").first()
        nodes = spark.read.parquet(f"{path}/nodes").orderBy("node").drop("node").collect()
        return cls(*settings[:3], [tuple(n) for n in nodes], *settings[3:])


def fit_model(frame: DataFrame, growth: trees.Growth, positive_weight: float = 1.0,
              seed: int = 42, categories: Sequence[str] = CATEGORY_COLUMNS,
              numeric: Sequence[str] = NUMERIC_FEATURES, block_rows: int = BLOCK_ROWS
              ) -> BoostedModel:
    """Fit one model on all rows of ``frame``."""
    binned = bin_table(frame.drop("fold"), categories, numeric, block_rows)
    fit = Fit(0, growth, None, positive_weight, base_margins(frame, positive_weight)[None], seed)
    parts = ("root", "split", "child", "value", "rows")
    row = fit_models(binned, [fit]).select(*parts).first()  # every block's row has all trees
    starts, values = binned.layout.starts, binned.values
    nodes, deepest, level = [], 0, [0] * len(row["split"])
    for i, (split, child, value, rows) in enumerate(zip(
            row["split"], row["child"], row["value"], row["rows"])):
        if split == trees.NO_SPLIT:
            nodes.append((None, None, None, None, value, rows))
            continue
        level[child] = level[child + 1] = level[i] + 1
        deepest = max(deepest, level[i] + 1)
        feature = int(np.searchsorted(starts, split, side="right")) - 1
        place = int(split - starts[feature])
        is_category = feature < len(categories)
        nodes.append((feature, binned.vocabularies[feature][place] if is_category else None,
                      None if is_category else float(values[feature - len(categories)][place]),
                      child, value, rows))
    return BoostedModel(fit.base, deepest, list(row["root"]), nodes, tuple(categories),
                        tuple(numeric))


def base_margins(frame: DataFrame, positive_weight: float = 1.0) -> dict[int | None, float]:
    """Log-odds of the weighted mean label without each fold; under None, of all rows."""
    fold = F.col("fold") if "fold" in frame.columns else F.lit(None).cast("int")
    counts = frame.groupBy(fold.alias("fold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    ).collect()
    totals = {None: (0, 0), **{r["fold"]: (r["pos"], r["neg"]) for r in counts if r["fold"] is not None}}
    pos, neg = sum(r["pos"] for r in counts), sum(r["neg"] for r in counts)
    # Half a row of either class keeps the odds finite.
    return {fold: float(np.log((positive_weight * (pos - p) + 0.5) / (neg - n + 0.5)))
            for fold, (p, n) in totals.items()}
