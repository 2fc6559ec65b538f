"""Vector compression by product codes, in integers throughout.

Vectors are scaled to integers and cut into equal parts. Each part is replaced by the number of
its nearest entry in that part's codebook. Parts and entries are compared after a Walsh-Hadamard
transform, which multiplies every squared distance by its length and puts most of it into the
first places. Distances are summed in that order (sequency), and an entry is out as soon as its
partial sum exceeds a distance already reached. No floating point takes part, so results do not
depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.llm.rows import small, stored
from casefile.llm.tables import read

SCALE = 4096

# Largest scaled component whose squared distances stay exact in 64 bits for vectors of up to
# 2,048 components.
LARGEST = 1 << 22


def transformed(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the rows of ``values``, zero-padded to a power of two, with
    coefficients by the number of sign changes of their pattern."""
    bits = (values.shape[1] - 1).bit_length()
    size = 1 << bits
    out = np.zeros((len(values), size), np.int64)
    out[:, :values.shape[1]] = values
    half = 1
    while half < size:
        pairs = out.reshape(len(values), size // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                       axis=2).reshape(len(values), size)
        half *= 2
    order = np.arange(size)
    gray = order ^ (order >> 1)
    natural = np.zeros(size, np.int64)  # sequency s is the bit-reversed Gray code of s
    for bit in range(bits):
        natural |= (gray >> bit & 1) << (bits - 1 - bit)
    return out[:, natural]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for every row of ``parts`` (ties: the lower index),
    and the squared distance to it."""
    parts, entries = transformed(parts), transformed(entries)
    first = (parts[:, :1] - entries[:, 0]) ** 2
    reached = ((parts - entries[first.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(first <= reached[:, None])
    total = first[row, entry]
    for place in range(1, parts.shape[1]):
        total = total + (parts[row, place] - entries[entry, place]) ** 2
        still = total <= reached[row]
        if not still.all():
            row, entry, total = row[still], entry[still], total[still]
    best = np.minimum.reduceat(total, np.flatnonzero(np.r_[True, row[1:] != row[:-1]]))
    least = np.flatnonzero(total == best[row])
    chosen = least[np.unique(row[least], return_index=True)[1]]
    return entry[chosen], best // parts.shape[1]


def _scaled(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as integer rows of ``width`` components; shorter ones end in zeros."""
    lengths = np.array([len(v) for v in vectors])
    values = np.floor(np.concatenate(vectors.to_numpy()).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST / SCALE} cannot be coded exactly")
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return vectors.filter(finite & (F.size(vector) > 0))


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, turns: int = 6,
                    id_col: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Integer codebooks (part, entry, place) of usable ``vectors``.

    They start from the vectors with the smallest ids, null ids last. Each turn is one scan that
    returns the sum and count of every entry's parts, so the driver holds no more than the
    codebooks. Fewer vectors than ``entries`` give as many entries; vectors whose length is not a
    multiple of ``parts`` are padded with zeros.
    """
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    place = -(-longest // parts)
    seeds = vectors.select(id_col, vector).orderBy(
        F.col(id_col).asc_nulls_last(), vector).limit(entries).toPandas()
    if not len(seeds):
        return np.zeros((parts, 0, place), np.int64)
    books = _scaled(seeds[vector], parts * place).reshape(-1, parts, place).swapaxes(0, 1)

    for _ in range(turns):
        def sums(frames: Iterator[pd.DataFrame], books: np.ndarray = books
                 ) -> Iterator[pd.DataFrame]:
            total, used = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for frame in frames:
                values = _scaled(frame[vector], parts * place).reshape(-1, parts, place)
                for part in range(parts):
                    entry, _ = nearest(values[:, part], books[part])
                    np.add.at(total[part], entry, values[:, part])
                    used[part] += np.bincount(entry, minlength=books.shape[1])
            part, entry, at = (i.ravel() for i in np.indices(books.shape))
            yield pd.DataFrame({"part": part, "entry": entry, "at": at, "total": total.ravel(),
                                "used": used[part, entry]})

        found = vectors.select(vector).mapInPandas(
            sums, "part int, entry int, at int, total long, used long").groupBy(
            "part", "entry", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                       F.sum("used").alias("used")).filter("used > 0")
        books = books.copy()
        for row in found.collect():  # one row per codebook component
            books[row["part"], row["entry"], row["at"]] = int(row["total"]) // row["used"]
    return books


def encode(vector: Column, books: np.ndarray) -> Column:
    """Struct of ``code`` (two hex digits per part) and ``error`` (squared distance between the
    scaled vector and its entries) for every usable vector."""
    parts, _, place = books.shape

    @F.pandas_udf("code string, error long")
    def assign(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "error": []})
        values = _scaled(vectors, parts * place).reshape(-1, parts, place)
        codes, error = np.zeros((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
        for part in range(parts):
            codes[:, part], distance = nearest(values[:, part], books[part])
            error += distance
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": error})

    return assign(vector)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as a code of 8 bytes, with its own error, the error of all
    embeddings of its label (null is a label of its own) and a checksum of the codebooks.

    Repeated rows each give a row. An empty table gives none.
    """
    vectors = usable(read(spark, data_dir, "embeddings"), "embedding")
    books = learn_codebooks(vectors)
    coded = stored(vectors.select("vec_id", "label", encode(F.col("embedding"), books).alias("c"))
                   .select("vec_id", "label", "c.code", "c.error"), "codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    listed = ",".join(map(str, books.ravel().tolist()))
    return coded.join(small(labels, labels.count()), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(listed), 256).alias(
            "codebooks_sha256"))
