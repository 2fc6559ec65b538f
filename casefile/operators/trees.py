"""Growth of boosted trees from histograms of gradients.

Everything here works on sums per bin, wherever they come from: one block of rows or all blocks of
a table added up. Gradients and curvatures are rounded to multiples of 2**-20, so their sums are
exact and a tree does not depend on how rows are spread.

A category is one column whose bins exclude each other. A split sends one category left and all
others right, as a split on its one-hot slot would; numeric splits send the lower bins left.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNIT = float(1 << 20)
MIX = np.uint64(0x9E3779B97F4A7C15)
NO_SPLIT = -1

# Small features are joined while their bins combine to at most so many codes.
JOINED_CODES = 256

# Histogram cells held at once (24 bytes each); a level with more open nodes takes several turns.
CELLS = 10_000_000


@dataclass(frozen=True)
class Growth:
    """Settings of one boosted model.

    ``depth`` and ``leaves`` may be None for no limit. A split needs ``least_curvature`` (summed
    second derivatives) and ``least_rows`` on either side. Splits with a gain under ``gamma`` are
    pruned from the bottom up.
    """

    trees: int = 100
    depth: int | None = 6
    rate: float = 0.3
    gamma: float = 0.0
    subsample: float = 1.0
    l2: float = 1.0
    least_curvature: float = 1.0
    least_rows: int = 1
    leaves: int | None = None


@dataclass(frozen=True)
class Fit:
    """One model to fit: rows of ``held_out`` (a fold) take no part; positives weigh
    ``positive_weight``; ``base`` is the log-odds before the first tree."""

    number: int
    growth: Growth
    held_out: int | None = None
    positive_weight: float = 1.0
    base: float = 0.0
    seed: int = 42


@dataclass
class Layout:
    """Bins of all features side by side. Categories come first; ``starts`` has the first bin of
    each feature and the number of bins at its end."""

    starts: np.ndarray
    categories: int

    @property
    def bins(self) -> int:
        return int(self.starts[-1])

    def feature_of(self, bins: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, bins, side="right") - 1


@dataclass
class Block:
    """Some rows of the binned table: the bin of every feature, label, fold and a random draw."""

    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    draw: np.ndarray


def derivatives(block: Block, margin: np.ndarray, fit: Fit, tree: int) -> tuple[np.ndarray, ...]:
    """Rows that take part in this tree, with their gradient and curvature of the log-loss."""
    used = np.ones(len(margin), bool) if fit.held_out is None else block.fold != fit.held_out
    if fit.growth.subsample < 1:
        turn = (fit.seed * 1_000_003 + tree) * int(MIX) & (1 << 64) - 1
        drawn = (block.draw ^ np.uint64(turn)) * MIX
        drawn = (drawn ^ drawn >> np.uint64(32)) * MIX
        used &= (drawn >> np.uint64(11)) / float(1 << 53) < fit.growth.subsample
    rows = np.flatnonzero(used)
    chance = 1 / (1 + np.exp(-margin[rows]))
    weight = np.where(block.label[rows] == 1, fit.positive_weight, 1.0)
    return (rows, np.rint(weight * (chance - block.label[rows]) * UNIT),
            np.rint(weight * chance * (1 - chance) * UNIT))


class Packed:
    """Bins of some rows, with small features joined: one code tells the bins of all of them, so
    their sums come from one count instead of one for each."""

    def __init__(self, bins: np.ndarray, layout: Layout) -> None:
        self.n_bins = layout.bins
        sizes = np.diff(layout.starts)
        groups: list[list[int]] = []
        for feature in np.argsort(sizes, kind="stable"):
            if not groups or sizes[groups[-1]].prod() * sizes[feature] > JOINED_CODES:
                groups.append([])
            groups[-1].append(int(feature))
        self.codes, self.places = np.zeros((len(groups), len(bins)), np.int32), []
        for code, group in zip(self.codes, groups):
            every = np.unravel_index(np.arange(sizes[group].prod()), sizes[group])
            for feature in group:
                code *= np.int32(sizes[feature])
                code += (bins[:, feature] - layout.starts[feature]).astype(np.int32)
            self.places.append([(int(layout.starts[f]), int(sizes[f]), own)
                                for f, own in zip(group, every)])

    def histograms(self, rows: np.ndarray, node: np.ndarray, gradient: np.ndarray,
                   curvature: np.ndarray, nodes: int) -> np.ndarray:
        """Sums (gradient, curvature, rows) x node x bin of ``rows``; ``node`` counts from 0."""
        sums = np.zeros((3, nodes, self.n_bins))
        for codes, places in zip(self.codes, self.places):
            size = len(places[0][2])
            cell = node * size + codes[rows]
            found = [np.bincount(cell, values, nodes * size).reshape(nodes, size)
                     for values in (gradient, curvature, None)]
            for start, own_size, own in places:
                if len(places) == 1:
                    sums[:, :, start:start + own_size] = found
                    continue
                # Sums are whole numbers, so a product with zeros and ones is exact.
                belongs = (own[:, None] == np.arange(own_size)).astype(float)
                for out, values in zip(sums, found):
                    out[:, start:start + own_size] = values @ belongs
        return sums


@dataclass
class Splits:
    """Best split of each open node: its bin (``NO_SPLIT`` for none), gain, and the sums of the
    left side and of the node."""

    bin: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    total: np.ndarray


@dataclass
class Candidates:
    """Possible splits: position of the open node, bin, and the sums of the left side. Those of one
    node are in the order of their bins."""

    node: np.ndarray
    bin: np.ndarray
    left: np.ndarray


def candidates(sums: np.ndarray, layout: Layout) -> Candidates:
    """Every split of each node at a bin that has rows."""
    numeric, left = int(layout.starts[layout.categories]), sums
    if numeric < layout.bins:
        # Every feature sums to the total, so one running sum serves all of them.
        left, first = sums.copy(), int(layout.starts[layout.categories + 1])
        total = sums[:, :, numeric:first].sum(2)
        earlier = layout.feature_of(np.arange(numeric, layout.bins)) - layout.categories
        left[:, :, numeric:] = np.cumsum(sums[:, :, numeric:], axis=2) - total[:, :, None] * earlier
    # A split at an empty bin equals an earlier one or leaves a side without rows.
    node, place = np.nonzero(sums[2])
    return Candidates(node, place, left[:, node, place])


def choose(found: Sequence[Candidates], total: np.ndarray, growth: Growth) -> Splits:
    """The split of each node that lowers the second-order loss most; ties go to the first bin.
    ``total`` has the sums of every node."""
    allowed = []
    for own in found:
        right = total[:, own.node] - own.left
        allowed.append(np.flatnonzero(
            (np.minimum(own.left[1], right[1]) >= growth.least_curvature * UNIT)
            & (np.minimum(own.left[2], right[2]) >= growth.least_rows)))
    node, place = (np.concatenate([getattr(own, name)[kept] for own, kept in zip(found, allowed)])
                   for name in ("node", "bin"))
    left = np.concatenate([own.left[:, kept] for own, kept in zip(found, allowed)], axis=1)
    if len(found) > 1:
        order = np.argsort(node.astype(np.min_scalar_type(total.shape[1])), kind="stable")
        node, place, left = node[order], place[order], left[:, order]
    right = total[:, node] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        worth = left[0] ** 2 / (left[1] + growth.l2 * UNIT) + right[0] ** 2 / (
            right[1] + growth.l2 * UNIT)
        alone = total[0] ** 2 / (total[1] + growth.l2 * UNIT)
    best, at = np.full(len(alone), -np.inf), np.zeros(len(alone), np.int64)
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    if len(starts):
        best[node[starts]] = np.maximum.reduceat(worth, starts)
    first = np.flatnonzero(worth == best[node])[::-1]
    at[node[first]] = first  # of equal ones the first stays
    gain = (best - alone) / UNIT
    chosen = gain > 1e-6
    sides = np.zeros((3, len(alone)))
    sides[:, chosen] = left[:, at[chosen]]
    bins = np.full(len(alone), NO_SPLIT)
    bins[chosen] = place[at[chosen]]
    return Splits(bins, gain, sides, total)


def best_splits(sums: np.ndarray, layout: Layout, growth: Growth) -> Splits:
    """The best split of each node from the sums of all its bins."""
    return choose([candidates(sums, layout)], sums[:, :, :int(layout.starts[1])].sum(2), growth)


class Tree:
    """A tree under growth. Nodes are numbered from the root (0) down, children side by side."""

    def __init__(self, growth: Growth) -> None:
        self.growth = growth
        self.bin = np.array([NO_SPLIT])
        self.child = np.zeros(1, np.int64)  # the left child; the right one follows it
        self.gain = np.zeros(1)
        self.sums = np.zeros((3, 1))
        self.value = np.zeros(1)
        self.depth = 0
        self.open = np.zeros(1, np.int64)
        if growth.depth == 0:
            self.open = self.open[:0]

    def extend(self, found: Splits) -> None:
        """Split the open nodes as found and open those children that may be split again."""
        self.sums[:, self.open] = found.total
        split = found.bin != NO_SPLIT
        parents, first = self.open[split], len(self.bin)
        children = first + 2 * np.arange(len(parents))
        self.bin[parents], self.gain[parents] = found.bin[split], found.gain[split]
        self.child[parents] = children
        added = np.empty((3, 2 * len(parents)))
        added[:, ::2], added[:, 1::2] = found.left[:, split], (found.total - found.left)[:, split]
        self.sums = np.concatenate([self.sums, added], axis=1)
        self.bin = np.r_[self.bin, np.full(2 * len(parents), NO_SPLIT)]
        self.child = np.r_[self.child, np.zeros(2 * len(parents), np.int64)]
        self.gain = np.r_[self.gain, np.zeros(2 * len(parents))]
        self.depth += 1
        self.open = np.arange(first, len(self.bin))
        if self.growth.depth is not None and self.depth >= self.growth.depth:
            self.open = self.open[:0]
        elif self.growth.leaves is not None and len(parents):
            # A split that is not among the best now cannot become so when deeper ones are known.
            chosen = self.child[self._best_first()]
            self.open = self.open[np.isin(self.open, np.r_[chosen, chosen + 1])]
        _, curvature, rows = self.sums[:, self.open]
        self.open = self.open[(curvature >= 2 * self.growth.least_curvature * UNIT)
                              & (rows >= 2 * self.growth.least_rows)]

    def _best_first(self) -> np.ndarray:
        """Splits made when the open leaf with the largest gain is split next, up to ``leaves``."""
        queue, chosen = [(-self.gain[0], 0)] if self.bin[0] != NO_SPLIT else [], []
        while queue and len(chosen) < self.growth.leaves - 1:
            _, node = heapq.heappop(queue)
            chosen.append(node)
            for child in (self.child[node], self.child[node] + 1):
                if self.bin[child] != NO_SPLIT:
                    heapq.heappush(queue, (-self.gain[child], int(child)))
        return np.array(chosen, np.int64)

    def finish(self) -> None:
        """Prune the grown tree and set the value of every node."""
        if self.growth.leaves is not None:
            dropped = np.ones(len(self.bin), bool)
            dropped[self._best_first()] = False
            self.bin[dropped] = NO_SPLIT
        if self.growth.gamma > 0:
            for node in np.flatnonzero(self.bin != NO_SPLIT)[::-1]:
                child = self.child[node]
                if self.gain[node] < self.growth.gamma and (
                        self.bin[child:child + 2] == NO_SPLIT).all():
                    self.bin[node] = NO_SPLIT
        self.value = -self.growth.rate * self.sums[0] / np.maximum(
            self.sums[1] + self.growth.l2 * UNIT, 1.0)

    def step(self, node: np.ndarray, rows: np.ndarray, bins: np.ndarray, layout: Layout
             ) -> np.ndarray:
        """Where ``rows`` of ``bins``, now at ``node``, are one level down; rows at a leaf stay."""
        feature, leaf = layout.feature_of(np.maximum(self.bin, 0)), self.bin == NO_SPLIT
        # A left child takes bins between two bounds; a leaf is its own left child.
        low = np.where(leaf | (feature >= layout.categories), 0, self.bin)
        high = np.where(leaf, layout.bins, self.bin)
        child = np.where(leaf, np.arange(len(leaf)), self.child)
        own = bins.ravel()[rows * bins.shape[1] + feature[node]]
        return child[node] + ((own < low[node]) | (own > high[node]))

    def kept(self) -> np.ndarray:
        """For each node as it was grown, the node where its rows stay after pruning."""
        end = np.arange(len(self.bin))
        for node in np.flatnonzero((self.bin == NO_SPLIT) & (self.child > 0)):
            end[self.child[node]:self.child[node] + 2] = end[node]
        return end

    def place(self, bins: np.ndarray, layout: Layout, rows: np.ndarray | None = None
              ) -> np.ndarray:
        """The node that every row of ``bins``, or each of ``rows``, reaches."""
        rows = np.arange(len(bins)) if rows is None else rows
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            node = self.step(node, rows, bins, layout)
        return node

    def number_open(self, node: np.ndarray) -> np.ndarray:
        """Position of each row's node among the open ones, -1 for closed nodes."""
        position = np.full(len(self.bin), -1)
        position[self.open] = np.arange(len(self.open))
        return position[node]

    def siblings(self, above: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Open nodes whose sibling is open too and has fewer rows, those siblings, and their
        parents: positions among the open nodes and in ``above``, the open nodes one level up."""
        parents = np.flatnonzero(self.bin[above] != NO_SPLIT)
        parent = np.zeros(len(self.bin), np.int64)
        for side in (0, 1):
            parent[self.child[above[parents]] + side] = parents
        own, size = parent[self.open], self.sums[2, self.open]
        # Children stand side by side, so an open pair follows each other.
        first = np.flatnonzero(own[:-1] == own[1:])
        second_larger = size[first + 1] > size[first]
        return first + second_larger, first + ~second_larger, own[first]


class Shares:
    """What each category of a feature has of every open node, as far as it can be split off.

    A category with too little curvature or too few rows in a node has too little in all nodes below
    it, so its rows there are not added up again. Deep nodes hold few of many categories: work and
    memory follow the rows that are left, not nodes times categories.
    """

    def __init__(self, tree: Tree, rows: np.ndarray, position: np.ndarray, codes: np.ndarray,
                 bins: np.ndarray) -> None:
        """``rows`` are at the open nodes ``position`` and have ``codes``, which count ``bins``."""
        self.rows, self.share = rows, position * len(bins) + codes
        self.bin, self.node = np.tile(bins, len(tree.open)), np.repeat(tree.open, len(bins))

    def descend(self, tree: Tree, node: np.ndarray) -> None:
        """Divide every share between the children of its node; ``node`` has that of each row."""
        left = np.where(tree.bin[self.node] == NO_SPLIT, self.node, tree.child[self.node])
        self.share = 2 * self.share + node[self.rows] - left[self.share]
        self.bin, self.node = np.repeat(self.bin, 2), np.stack([left, left + 1], 1).ravel()

    def candidates(self, tree: Tree, gradient: np.ndarray, curvature: np.ndarray) -> Candidates:
        """Splits that send one category left. Other shares are dropped."""
        size = len(self.bin)
        sums = np.stack([np.bincount(self.share, values, size) for values in (
            gradient[self.rows], curvature[self.rows], None)])
        kept = np.flatnonzero((sums[1] >= tree.growth.least_curvature * UNIT)
                              & (sums[2] >= max(1, tree.growth.least_rows)))
        position = tree.number_open(self.node[kept])
        kept, position = kept[position >= 0], position[position >= 0]
        if len(kept) < size:
            place = np.full(size, -1)
            place[kept] = np.arange(len(kept))
            share = place[self.share]
            still = np.flatnonzero(share >= 0)
            self.rows, self.share = self.rows[still], share[still]
            self.bin, self.node = self.bin[kept], self.node[kept]
        return Candidates(position, self.bin, sums[:, kept])


def boost(block: Block, layout: Layout, fit: Fit) -> tuple[list[Tree], np.ndarray]:
    """All trees of a model whose rows are in one block, and the log-odds of its fitted rows; held-out
    rows keep those before the first tree."""
    margin, trees = np.full(len(block.label), fit.base), []
    fitted = np.ones(len(margin), bool) if fit.held_out is None else block.fold != fit.held_out
    first, kinds = int(layout.starts[layout.categories]), layout.categories
    numeric = Layout(layout.starts[kinds:] - first, 0)
    every_packed = Packed(block.bins, layout)
    numeric_packed = None
    for number in range(fit.growth.trees):
        tree = Tree(fit.growth)
        rows, gradient, curvature = derivatives(block, margin, fit, number)
        tree.sums[:, 0] = gradient.sum(), curvature.sum(), len(rows)
        node, still, above = np.zeros(len(rows), np.int64), np.arange(len(rows)), None
        packed, added, offset, shares = every_packed, layout, 0, None
        while len(tree.open):
            position = tree.number_open(node if len(still) == len(rows) else node[still])
            if (position < 0).any():
                kept = np.flatnonzero(position >= 0)
                still, position = still[kept], position[kept]
            # A slice spares the copies while no row has reached a leaf.
            live = slice(None) if len(still) == len(rows) else still
            every = np.arange(len(tree.open))
            if shares is None and len(every) * layout.bins >= 2 * len(still):
                # From here on most categories have no row in a node.
                numeric_packed = numeric_packed or Packed(
                    block.bins[:, kinds:].astype(np.int64) - first, numeric)
                packed, added, offset = numeric_packed, numeric, first
                above = above and (above[0], above[1][:, :, first:])
                shares = [Shares(tree, still, position, block.bins[rows[still], i] - int(start),
                                 np.arange(start, end)) for i, (start, end) in enumerate(
                                     zip(layout.starts[:kinds], layout.starts[1:]))]

            def sums_of(nodes: np.ndarray) -> np.ndarray:
                """Sums of some open nodes, given by position."""
                own, place = live, position
                if len(nodes) < len(tree.open):
                    place = np.full(len(tree.open), -1)
                    place[nodes] = np.arange(len(nodes))
                    place = place[position]
                    kept = np.flatnonzero(place >= 0)
                    own, place = kept if live is not still else still[kept], place[kept]
                return packed.histograms(rows[own], place, gradient[own], curvature[own], len(nodes))

            found = [own.candidates(tree, gradient, curvature) for own in shares or ()]
            at_once = max(1, CELLS // max(1, added.bins))
            if len(every) > at_once:
                above = None
                for nodes in np.split(every, range(at_once, len(every), at_once)):
                    own = candidates(sums_of(nodes), added)
                    found.append(Candidates(nodes[own.node], own.bin + offset, own.left))
            elif added.bins:
                larger = smaller = parent = every[:0]
                # With few rows in a node, adding them up is less work than a difference.
                if above and len(every) * added.bins < 2 * len(still):
                    larger, smaller, parent = tree.siblings(above[0])
                sums, summed = np.empty((3, len(every), added.bins)), np.delete(every, larger)
                sums[:, summed] = sums_of(summed)
                sums[:, larger] = above[1][:, parent] - sums[:, smaller] if len(larger) else 0
                own, above = candidates(sums, added), (tree.open, sums)
                found.append(Candidates(own.node, own.bin + offset, own.left))
            tree.extend(choose(found, tree.sums[:, tree.open], fit.growth))
            node[live] = tree.step(node[live], rows[live], block.bins, layout)
            if len(tree.open):
                for own in shares or ():
                    own.descend(tree, node)
        reached, undrawn = np.zeros(len(margin), np.int64), fitted.copy()
        reached[rows], undrawn[rows] = node, False
        tree.finish()
        reached, undrawn = tree.kept()[reached], np.flatnonzero(undrawn)
        reached[undrawn] = tree.place(block.bins, layout, undrawn)
        margin[fitted] += tree.value[reached[fitted]]
        trees.append(tree)
    return trees, margin
