"""Exact similarity join of documents on their sets of word shingles.

Two sets that are similar enough share a shingle among the rarest of each. Only documents that
meet at such a shingle are compared, in groups sorted by size. Within a group, sizes come first,
then bitmap signatures, whose differing bits bound the overlap from above, and at last the sorted
sets themselves. A group that outgrows one task is cut into tiles.

Shingles travel as packed 64-bit hashes, many to a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.llm.rows import small, stored
from casefile.llm.simhash import connect
from casefile.llm.tables import read

SEED = 42
MIX = np.uint64(0x9E3779B97F4A7C15)

# Shingles packed at once, and 64-bit words of a bitmap signature.
PACK = 1_000_000
BITMAP_WORDS = 16

# Rows of a group that one task compares; larger groups are cut into tiles.
TILE_ROWS = 4_000

# A shingle found in so many rows of a sample is placed by document, not by shingle, so no task
# gets all its documents. The sample moves work; it never changes a result.
COMMON_SAMPLE = 2_000
COMMON_ROWS = 20

OWNER = np.dtype([("print", "<i8"), ("size", "<u4"), ("count", "<u4")])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.uint64) * MIX
    return (values ^ values >> np.uint64(32)) * MIX


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words give one hash of all."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(w, SEED) for w in words], np.uint64)
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = (out + hashes[i:i + len(out)]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _print(text: bytes | None) -> int:
    """Signed hash of the words of a text: equal for documents that read alike."""
    return xxhash.xxh64_intdigest(b" ".join((text or b"").lower().split()), SEED) - (1 << 63)


def fingerprints(text: Column, size: int) -> Column:
    """Struct of ``n_shingles`` and ``print`` (a hash of all words) for every whole text."""
    @F.pandas_udf("n_shingles long, print long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"n_shingles": [len(shingles(t, size)) for t in texts],
                             "print": [_print(t) for t in texts]})

    return measure(text.cast("binary"))


def _pack(part: np.ndarray, prints: np.ndarray, sizes: np.ndarray,
          *values: np.ndarray) -> pd.DataFrame:
    """One row per part: its owners (print, set size, number of values) and their values."""
    order = np.lexsort((prints, part))
    part, prints, sizes = part[order], prints[order], sizes[order]
    values = [v[order] for v in values]
    rows = []
    for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        if not len(at):
            continue
        low, high = at[0], at[-1] + 1
        first = np.flatnonzero(np.r_[True, np.diff(prints[low:high]) != 0])
        owners = np.zeros(len(first), OWNER)
        owners["print"], owners["size"] = prints[low:high][first], sizes[low:high][first]
        owners["count"] = np.diff(np.r_[first, high - low])
        rows.append((int(part[low]), owners.tobytes(), *(v[low:high].tobytes() for v in values)))
    return pd.DataFrame(rows, columns=["part", "owners", "shingles", "ranks"][:2 + len(values)])


def _unpack(frames: Iterator[pd.DataFrame], *columns: str) -> list[np.ndarray]:
    """Print, set size and the named values of everything packed into ``frames``."""
    packed = {c: [] for c in ("owners", *columns)}
    for frame in frames:
        for c, parts in packed.items():
            parts += frame[c].tolist()
    owners = np.frombuffer(b"".join(packed["owners"]), OWNER)
    return [np.repeat(owners["print"], owners["count"]), np.repeat(owners["size"], owners["count"]),
            *(np.frombuffer(b"".join(packed[c]), np.uint64) for c in columns)]


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Hashes of shingles in at least ``COMMON_ROWS`` of about ``COMMON_SAMPLE`` rows of ``texts``
    (column ``text``): no more than a hundred average sets."""
    rows = texts.count()
    slots = 1 << 30
    drawn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(slots))
                         < F.lit(slots * COMMON_SAMPLE / max(rows, 1)))

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text in frame["text"]:
                yield pd.DataFrame({"shingle": shingles(text, size).view(np.int64)})

    found = drawn.mapInPandas(sets, "shingle long").groupBy("shingle").count().filter(
        F.col("count") >= COMMON_ROWS).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def comparable_sets(docs: DataFrame, size: int, percent: int, text: str = "text") -> DataFrame:
    """Distinct texts that may have a partner: (print, size, keys, shingles).

    ``keys`` are groups in which every partner is met; ``shingles`` are those that other texts
    have too, packed and sorted. Shingles are ranked by the number of texts that have them; those
    of the very same texts share a rank, and with it a group.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(docs[text].cast("binary").alias("text")).filter("text is not null")
    common = common_shingles(texts, size)
    count = np.uint64(parts)
    top = (1 << 20) - 1

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = [], 0

        def packed() -> pd.DataFrame:
            sizes = np.array([len(s) for _, s in held], np.uint32)
            prints = np.repeat(np.array([p for p, _ in held], np.int64), sizes)
            values = np.concatenate([s for _, s in held])
            by = np.where(_is_in(values, common), prints.view(np.uint64), values) % count
            return _pack(by.astype(np.int32), prints, np.repeat(sizes, sizes), values)

        for frame in frames:
            for one in frame["text"]:
                found = shingles(one, size)
                if len(found):
                    held.append((_print(one), found))
                    total += len(found)
                if total >= PACK:
                    yield packed()
                    held, total = [], 0
        if held:
            yield packed()

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints, sizes, values = _unpack(frames, "shingles")
        if not len(values):
            return
        order = np.lexsort((prints, values))
        prints, sizes, values = prints[order], sizes[order], values[order]
        once = np.r_[True, (np.diff(values) != 0) | (np.diff(prints) != 0)]  # copies of a text
        prints, sizes, values = prints[once], sizes[once], values[once]
        first = np.flatnonzero(np.r_[True, np.diff(values) != 0])
        owners = np.diff(np.r_[first, len(values)])
        # Shingles of the same texts have the same sum of hashed prints.
        same = np.add.reduceat(_mixed(prints.view(np.uint64)), first)
        ranks = np.minimum(owners, top - 1).astype(np.uint64) << np.uint64(43) | same >> np.uint64(21)
        everywhere = _is_in(values[first], common)
        ranks[everywhere] = np.uint64(top << 43) | values[first][everywhere] >> np.uint64(21)
        shared = np.repeat((owners > 1) | everywhere, owners)
        ranks = np.repeat(ranks, owners)[shared]
        prints, sizes, values = prints[shared], sizes[shared], values[shared]
        if len(values):
            yield _pack((prints.view(np.uint64) % count).astype(np.int32), prints, sizes, values,
                        ranks)

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints, sizes, values, ranks = _unpack(frames, "shingles", "ranks")
        order = np.lexsort((values, ranks, prints))
        prints, sizes, values, ranks = (a[order] for a in (prints, sizes, values, ranks))
        first = np.flatnonzero(np.r_[len(prints) > 0, np.diff(prints) != 0])
        last = np.r_[first[1:], len(prints)]
        # Shingles that no other text has come first in the order and lead to no partner.
        rarest = last - first - -(-percent * sizes[first].astype(np.int64) // 100) + 1
        rows = [(prints[a], sizes[a], np.unique(ranks[a:a + n]).view(np.int64),
                 np.sort(values[a:b]).tobytes())
                for a, b, n in zip(first, last, rarest) if n > 0]
        yield pd.DataFrame(rows, columns=["print", "size", "keys", "shingles"])

    packed = "part int, owners binary, shingles binary"
    return (texts.mapInPandas(place, packed).repartitionById(parts, "part")
            .mapInPandas(rank, packed + ", ranks binary").repartitionById(parts, "part")
            .mapInPandas(choose, "print long, size long, keys array<long>, shingles binary"))


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Number of elements that the sorted array ``one`` shares with each of ``others``."""
    ends = np.cumsum([len(o) for o in others])
    hits = np.r_[0, np.cumsum(_is_in(np.concatenate(others), one))]
    return hits[ends] - hits[np.r_[0, ends[:-1]]]


def links_within(prints: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray],
                 percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in a group. Whoever has been reached is not compared
    again, so a group of near copies takes about one comparison per member."""
    lengths = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    bit = _mixed(values) >> np.uint64(64 - 10)  # 16 words of 64 bits
    bitmaps = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    np.bitwise_or.at(bitmaps, (owner, (bit >> np.uint64(6)).astype(int)),
                     np.uint64(1) << (bit & np.uint64(63)))
    links, left, reached = [], np.arange(len(sets)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        near = left[(100 * np.minimum(sizes[left], sizes[one])
                     >= percent * np.maximum(sizes[left], sizes[one]))]
        wanted = -(-percent * (sizes[near] + sizes[one]) // (100 + percent))
        # Every bit that only one side has is an element that only this side has.
        own = np.bitwise_count(bitmaps[one] & ~bitmaps[near]).sum(1)
        other = np.bitwise_count(bitmaps[near] & ~bitmaps[one]).sum(1)
        possible = np.minimum(lengths[one] - own.astype(int), lengths[near] - other.astype(int))
        near, wanted = near[possible >= wanted], wanted[possible >= wanted]
        if len(near):
            near = near[_overlaps(sets[one], [sets[i] for i in near]) >= wanted]
            links += [(prints[one], prints[i]) for i in near]
            reached += near.tolist()
            left = left[~np.isin(left, near)]
    return links


def _tiled(members: DataFrame, groups: DataFrame, percent: int,
           tile: int) -> tuple[DataFrame, DataFrame]:
    """Members of groups larger than ``tile``, dealt to cells of at most about two tiles, and the
    links (u, v) found on the way.

    Members similar to the group's first one are connected through it, so only the rest, cut into
    tiles, must meet everyone. The cells are (key, print, size, shingles), with a key for each.
    """
    large = groups.filter(F.col("members") > tile)
    rows = large.count()
    hot = members.join(small(large, rows), "key")
    firsts = hot.groupBy("key").agg(F.min(F.struct("print", "size", "shingles")).alias("first"))

    def compare(sizes: pd.Series, sets: pd.Series, first_sizes: pd.Series,
                first_sets: pd.Series) -> pd.Series:
        shared = [_overlaps(np.frombuffer(a, np.uint64), [np.frombuffer(b, np.uint64)])[0]
                  for a, b in zip(first_sets, sets)]
        return (100 + percent) * pd.Series(shared) >= percent * (sizes + first_sizes)

    near = F.pandas_udf(compare, "boolean")
    settled = stored(hot.join(small(firsts, rows), "key").withColumn(
        "near", near("size", "shingles", "first.size", "first.shingles")), "settled")
    apart = settled.filter("not near").groupBy(F.col("key").alias("of")).agg(
        F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
    dealt = settled.join(small(apart, rows), F.col("key") == F.col("of"), "left").withColumns({
        "tiles": F.coalesce("tiles", F.lit(0)), "slots": F.ceil(F.col("members") / tile)})
    slot, own = F.pmod(F.xxhash64("print"), "slots"), F.pmod(F.xxhash64("print", F.lit(1)), "tiles")
    none = F.array().cast("array<struct<tile:bigint,slot:bigint>>")
    cell = lambda t, s: F.struct(t.cast("long").alias("tile"), s.cast("long").alias("slot"))
    with_all = F.when(F.col("tiles") > 0, F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: cell(t, slot))).otherwise(none)
    with_slots = F.when(~F.col("near"), F.transform(
        F.sequence(F.lit(0), F.col("slots") - 1), lambda s: cell(own, s))).otherwise(none)
    cells = dealt.select("key", "print", "size", "shingles", F.explode(
        F.array_distinct(F.concat(with_all, with_slots))).alias("cell")).select(
        F.xxhash64("key", "cell").alias("key"), "print", "size", "shingles")
    return cells, settled.filter("near").select(F.col("print").alias("u"),
                                                F.col("first.print").alias("v"))


def _named(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (u, v), roots included."""
    roots = connect(links)
    return roots.union(roots.select("root", "root")).distinct()


def similar_links(sets: DataFrame, percent: int, tile: int = TILE_ROWS) -> DataFrame:
    """Links (u, v) between the prints of ``comparable_sets`` whose connected groups are those of
    all pairs with a Jaccard similarity of at least ``percent``.

    Groups that overlap are compared as one, so each set travels once. Where that makes more than
    ``tile`` members, the groups stay apart.
    """
    members = sets.select(F.explode("keys").alias("key"), "print")
    groups = stored(members.groupBy("key").agg(
        F.min("print").alias("lowest"), F.count(F.lit(1)).alias("members")).filter("members > 1"),
        "groups")
    by_key = members.join(small(groups, groups.count()), "key")
    clumps = _named(by_key.select(F.col("print").alias("u"), F.col("lowest").alias("v")))
    sizes = clumps.groupBy("root").agg(F.count(F.lit(1)).alias("together"))
    clumps = stored(clumps.join(sizes, "root"), "clumps")
    placed = sets.join(small(clumps, clumps.count()), F.col("print") == F.col("node"))
    usual = placed.filter(F.col("together") <= tile).select(
        F.col("root").alias("key"), "print", "size", "shingles")
    through_first = None
    if (clumps.agg(F.max("together")).first()[0] or 0) > tile:
        apart = placed.filter(F.col("together") > tile).select(
            F.explode("keys").alias("key"), "print", "size", "shingles")
        usual = usual.union(apart.join(groups.filter(F.col("members") <= tile), "key").select(
            *usual.columns))
        if groups.agg(F.max("members")).first()[0] > tile:
            cells, through_first = _tiled(apart, groups.drop("lowest"), percent, tile)
            usual = usual.union(cells)

    def link(frame: pd.DataFrame) -> list[tuple[int, int]]:
        links = []
        key = frame["key"].to_numpy()
        for at in np.split(np.arange(len(key)), np.flatnonzero(np.diff(key)) + 1):
            if len(at) > 1:
                group = frame.iloc[at[0]:at[-1] + 1]
                links += links_within(group["print"].to_numpy(), group["size"].to_numpy(),
                                      [np.frombuffer(s, np.uint64) for s in group["shingles"]],
                                      percent)
        return links

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last group of a batch may go on in the next
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            whole = int(frame["key"].searchsorted(frame["key"].iloc[-1])) if len(frame) else 0
            yield pd.DataFrame(link(frame.iloc[:whole]), columns=["u", "v"], dtype="int64")
            held = frame.iloc[whole:]
        if held is not None:
            yield pd.DataFrame(link(held), columns=["u", "v"], dtype="int64")

    links = usual.repartition("key").sortWithinPartitions("key", "size").mapInPandas(
        compare, "u long, v long")
    return (links if through_first is None else links.union(through_first)).distinct()


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component``, the smallest id
    among all documents reachable over links.

    Two documents are linked when they share at least ``percent`` of the shingles that either has.
    Null and blank texts have no shingle and no link. Repeated rows and ids are linked like any
    other; null ids name no component that has another id. Other columns are not read.
    """
    measured = stored(docs.select(docs[id_col].alias("id"), fingerprints(
        docs[text], shingle_words).alias("f")).select("id", "f.*"), "shingle-counts")
    sets = stored(comparable_sets(docs, shingle_words, percent, text), "shingle-sets")
    roots = _named(similar_links(sets, percent))
    texts = measured.filter("n_shingles > 0").groupBy("print").agg(
        F.min("id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
    grouped = texts.join(roots, texts["print"] == roots["node"], "left").filter(
        "root is not null or copies > 1").select(
        "print", "lowest", F.coalesce("root", "print").alias("root"))
    names = grouped.groupBy("root").agg(F.min("lowest").alias("component"))
    # Texts without a copy or a link need no name.
    named = stored(grouped.join(names, "root").select(
        F.col("print").alias("of"), "component"), "components")
    return measured.join(small(named, named.count()), (F.col("print") == F.col("of"))
                         & (F.col("n_shingles") > 0), "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct five-word shingles and group of similar texts of every document."""
    found = similar_documents(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"))
