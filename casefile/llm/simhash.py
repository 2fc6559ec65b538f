"""Near-duplicate detection on SimHash fingerprints with covering-code anchors.

A fingerprint's 64 bits are cut into three parts, so two fingerprints at most ``max_bits`` apart
agree up to ``max_bits // 3`` bits in some part. The anchors of a part are the words of a code
with covering radius 1: a Hamming code on 15 of its bits, every value on the rest. Each part has
a home anchor within that radius, and the fingerprint is replicated to all anchors within radius
plus threshold. By the triangle inequality a linked pair meets at the home anchor of either one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefile.llm.rows import KEY, own_columns, row_key, stored
from casefile.llm.tables import read

PARTS = ((0, 21), (21, 21), (42, 22))
HAMMING_BITS = 15
COVERING_RADIUS = 1
SEED = 42

# Hashes whose bits are counted at once, and pairs compared at once: they bound memory.
HASH_BLOCK = 65_536
PAIR_BLOCK = 2_000_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one whole text: bit b is set when over half of its shingles' hashes have it."""
    tokens = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    starts = range(max(1, len(tokens) - shingle_words + 1))
    ones = np.zeros(64, np.int64)
    for block in range(0, len(starts), HASH_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(tokens[i:i + shingle_words]), SEED)
                           for i in starts[block:block + HASH_BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprint of every text as a long; null and blank texts give 0."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def _syndrome(values: np.ndarray) -> np.ndarray:
    """0 for a Hamming code word, else the place (from 1) of the bit whose flip gives one."""
    out = np.zeros(len(values), np.int64)
    for place in range(1, HAMMING_BITS + 1):
        out ^= np.where(values >> (place - 1) & 1, place, 0)
    return out


def anchors(values: np.ndarray, part: int, threshold: int) -> tuple[np.ndarray, ...]:
    """Row numbers, anchor ids and home marks of every anchor within covering radius plus
    ``threshold`` of each fingerprint's ``part``."""
    shift, width = PARTS[part]
    own = values.view(np.uint64) >> np.uint64(shift) & np.uint64((1 << width) - 1)
    own = own.astype(np.int64)
    flips = np.array([sum(1 << b for b in bits)
                      for weight in range(COVERING_RADIUS + threshold + 1)
                      for bits in combinations(range(width), weight)], np.int64)
    leads_from, at = _syndrome(flips), _syndrome(own)
    rows, ids, home = [], [], []
    for syndrome in range(HAMMING_BITS + 1):
        members, masks = np.flatnonzero(at == syndrome), flips[leads_from == syndrome]
        rows.append(np.repeat(members, len(masks)))
        ids.append((own[members, None] ^ masks).ravel() | part << 32)
        nearest = 1 << (syndrome - 1) if syndrome else 0
        home.append(np.tile(masks == nearest, len(members)))
    return np.concatenate(rows), np.concatenate(ids), np.concatenate(home)


def _roots(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node index reachable from each node over the links left-right."""
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, root[left], low)
        np.minimum.at(after, root[right], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _links_at_anchors(frame: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Compares each fingerprint with all others at its home anchor. Returns links that connect
    what is connected here: at most one per fingerprint, not one per pair."""
    anchor, value = frame["anchor"].to_numpy(), frame["print"].to_numpy()
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    group = np.repeat(np.arange(len(starts)), sizes)
    homes = np.flatnonzero(frame["home"].to_numpy() & (sizes[group] > 1))
    if not len(homes):
        return pd.DataFrame({"u": value[:0], "v": value[:0]})
    nodes, at = np.unique(value, return_inverse=True)
    root = np.arange(len(nodes))
    pairs = np.cumsum(sizes[group[homes]])
    cuts = np.searchsorted(pairs, np.arange(PAIR_BLOCK, pairs[-1] + PAIR_BLOCK, PAIR_BLOCK))
    for block in np.split(homes, np.unique(cuts)):
        many = sizes[group[block]]
        left = np.repeat(block, many)
        right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many) \
            + np.repeat(starts[group[block]], many)
        near = np.bitwise_count((value[left] ^ value[right]).view(np.uint64)) <= max_bits
        root = _roots(nodes, np.r_[np.arange(len(nodes)), at[left[near]]],
                      np.r_[root, at[right[near]]])
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"u": nodes[moved], "v": nodes[root[moved]]})


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) between distinct fingerprints (column ``print``) whose connected groups are
    those of all pairs at most ``max_bits`` bits apart."""
    threshold = max_bits // len(PARTS)

    def replicate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["print"].to_numpy(np.int64)
            for part in range(len(PARTS)):
                rows, ids, home = anchors(values, part, threshold)
                yield pd.DataFrame({"anchor": ids, "print": values[rows], "home": home})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by anchor; the last anchor of a batch may go on in the next.
        held: list[pd.DataFrame] = []
        for frame in frames:
            last = frame["anchor"].iloc[-1]
            if frame["anchor"].iloc[0] == last and (
                    not held or held[-1]["anchor"].iloc[-1] == last):
                held.append(frame)
                continue
            whole = pd.concat([*held, frame], ignore_index=True)
            done = int(whole["anchor"].searchsorted(last))
            yield _links_at_anchors(whole.iloc[:done], max_bits)
            held = [whole.iloc[done:]]
        if held:
            yield _links_at_anchors(pd.concat(held, ignore_index=True), max_bits)

    replicas = prints.mapInPandas(replicate, "anchor long, print long, home boolean")
    return (replicas.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "u long, v long").distinct())


def connect(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every node that has a link.

    Alternates two steps on the links alone until they stand still: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Each turn is a stored table.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("low"))

    def state(pairs: DataFrame) -> tuple:
        # Decimal sums of hashes do not overflow.
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter("u != v").distinct(), "links")
    seen = state(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(smallest(both), "u").filter("v > u").select(
            F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()
        low = smallest(larger)
        smaller = larger.join(low, "u").filter("v != low").select(
            F.col("v").alias("u"), F.col("low").alias("v")).union(
            low.select("u", F.col("low").alias("v"))).distinct()
        edges = stored(smaller, "links")
        now = state(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key columns, id, ``print`` and ``component``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a
    component is named by the smallest id in it. Texts without a word share fingerprint 0.
    Repeated rows share a component. Null ids never name one: a component of null ids only
    has a null name.
    """
    prints = stored(docs.select(*row_key(docs, id_col), docs[id_col].alias("id"),
                                fingerprints(docs[text], shingle_words).alias("print")), "prints")
    per_print = prints.groupBy("print").agg(F.min("id").alias("lowest"))
    roots = connect(linked_prints(per_print.select("print"), max_bits))
    rooted = per_print.join(roots, per_print["print"] == roots["node"], "left").select(
        "print", "lowest", F.coalesce("root", "print").alias("root"))
    names = rooted.groupBy("root").agg(F.min("lowest").alias("component"))
    return prints.join(rooted.join(names, "root").select("print", "root", "component"), "print")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate component, unchanged: the one with the smallest id,
    null ids last; among exact repeats any one."""
    found = near_duplicates(docs)
    chosen = found.groupBy("root").agg(F.min(F.struct(
        F.col("id").isNull().alias("none"), "id", *KEY)).alias("first")).select(
        *[F.col(f"first.{k}") for k in KEY])
    keyed = docs.select("*", *row_key(docs, "doc_id")).join(chosen, KEY, "left_semi")
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(KEY[1]))
    return keyed.withColumn("__copy", copy).filter("__copy = 1").select(*own_columns(docs))
