"""Sharding along a Hilbert curve over document metadata.

Language, source and size are quantised to a grid, and a document's cell has a place on the
Hilbert curve through it. Consecutive runs of the curve become shards, so a shard spans a narrow
range in every dimension and a filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefile.llm.rows import KEY, carry_back, row_key, stored, with_running_total
from casefile.llm.tables import read

SHARDS = 24
GRID_BITS = 4
ROW_BYTES = 8


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates, from 0 to 2 ** (bits * dims).

    Walks from the coarsest bit to the finest. Each level's corner, in Gray code order, is one
    digit of the place, and it reflects or swaps the axes of the levels below it.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        corner, below = 1 << level, (1 << level) - 1
        for axis in range(dims):
            flipped = x[axis] & corner != 0
            swap = np.where(flipped, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(flipped, below, swap)
            x[axis] ^= swap
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            place = place << 1 | (x[axis] >> level & 1)
    return place


def curve_place(*coordinates: Column) -> Column:
    """``hilbert_index`` of grid coordinates as a column."""
    @F.pandas_udf("long")
    def place(*axes: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(axes), GRID_BITS))

    return place(*coordinates)


def _grid_ranks(rows: DataFrame, column: str) -> DataFrame:
    """Grid coordinate of each distinct value: its rank in code point order, scaled to the grid."""
    order = Window.orderBy(F.col(column).asc_nulls_first())
    share = F.percent_rank().over(order) * ((1 << GRID_BITS) - 1)
    return rows.select(column).distinct().select(
        F.col(column).alias(f"{column}_value"), share.cast("int").alias(f"{column}_cell"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: key columns, id, size, text_crc32, shard (from 0) and slot (place in
    the shard, from 0).

    Sizes (UTF-8 bytes of the text plus ``ROW_BYTES``) are near equal across shards. Equal texts
    are neighbours and share a shard, unless together they are larger than one. Null texts have
    no bytes and CRC 0. Missing lang or source columns count as null.
    """
    known = {c.lower() for c in docs.columns}
    text = F.coalesce(docs["text"], F.lit(""))
    rows = stored(docs.select(
        *row_key(docs, "doc_id"), docs["doc_id"].alias("id"),
        *[(docs[c] if c in known else F.lit(None)).cast("string").alias(c)
          for c in ("lang", "source")],
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")),
        "rows")
    # Equal texts take the metadata of one of them, so that they meet on the curve.
    texts = rows.groupBy("text_crc32", "text_hash").agg(
        F.min(F.struct("lang", "source", "size")).alias("of")).select(
        "text_crc32", "text_hash", "of.*")
    cells = texts.select("text_crc32", "text_hash", "lang", "source", F.least(
        F.greatest(F.log2("size") - 3, F.lit(0)), F.lit((1 << GRID_BITS) - 1.0))
        .cast("int").alias("size_cell"))
    for column in ("lang", "source"):
        ranks = _grid_ranks(texts, column)
        cells = cells.join(ranks, cells[column].eqNullSafe(ranks[f"{column}_value"]))
    curve = cells.select("text_crc32", "text_hash", curve_place(
        F.col("lang_cell"), F.col("source_cell"), F.col("size_cell")).alias("place"))
    lined = stored(with_running_total(
        rows.drop("lang", "source").join(curve, ["text_crc32", "text_hash"]),
        ["place", "text_hash", "text_crc32", *KEY], "size"), "lined")
    total = lined.agg(F.sum("size")).first()[0] or 1

    def shard_at(begin: Column, size: Column) -> Column:
        """The shard that holds the middle of a span of the curve."""
        return F.least(F.floor((begin + size / 2) * shards / total), F.lit(shards - 1)).cast("int")

    # A text that spans a border goes whole to one side; at most one text spans each border.
    across = lined.groupBy("text_crc32", "text_hash").agg(
        F.min("before").alias("begin"), F.sum("size").alias("bytes")).filter(
        (F.floor(F.col("begin") * shards / total)
         != F.floor((F.col("begin") + F.col("bytes")) * shards / total))
        & (F.col("bytes") <= total / shards))
    sharded = lined.join(F.broadcast(across), ["text_crc32", "text_hash"], "left").withColumn(
        "shard", F.when(F.col("begin").isNull(), shard_at(F.col("before"), F.col("size")))
        .otherwise(shard_at(F.col("begin"), F.col("bytes"))))
    # One row per shard.
    firsts = sharded.groupBy("shard").agg(F.min("row_index").alias("first"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        *KEY, "id", "size", "text_crc32", "shard",
        (F.col("row_index") - F.col("first")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document under the law of near equal bytes."""
    placed = assign_shards(read(spark, data_dir, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32",
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and slot, partitioned by shard in slot order."""
    placed = carry_back(docs, "doc_id", assign_shards(docs).select(*KEY, "shard", "slot"))
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
