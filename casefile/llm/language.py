"""Language identification by compression.

Each language has a raw-content dictionary of sample text. A text is encoded with every
dictionary, and the one that makes it smallest names its language. Narrow margins are marked as
not reliable.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefile.llm.rows import small
from casefile.llm.tables import read

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BETWEEN_WORDS = regex.compile(r"[^\p{L}\p{M}]+")
LEVEL = 6

# Bytes encoded at once: pieces keep the dictionary, not the text's own past, in the lead.
PIECE_BYTES = 2_000
MIN_MARGIN = 0.02

# The dictionaries' texts are drawn from this many times as many rows, by hash slots.
SPARE_DRAWS = 4
DRAW_SLOTS = 1 << 30


def letters(text: str) -> bytes:
    """Lower-case letters of the whole text with single spaces between words; nothing for a text
    without a letter. Marks stay with their letters; other signs, ``½`` and ``²`` too, go."""
    if not LETTER.search(text):
        return b""
    return BETWEEN_WORDS.sub(" ", text.lower()).strip().encode()


def fit(docs: DataFrame, docs_per_language: int = 200) -> dict[str, bytes]:
    """Dictionary content for each language of ``docs`` (doc_id, text, lang): at most
    ``docs_per_language`` whole texts, spread by hash. The commonest language comes first and wins
    ties. Rows without a language or a letter teach nothing; an empty table gives no language."""
    counts = docs.filter("lang is not null").groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    languages = counts.orderBy(F.desc("rows"), "lang").collect()
    # A share of each language's rows by hash, some of them unusable, goes to the exact draw:
    # no task gets a whole language.
    share = F.lit(DRAW_SLOTS * SPARE_DRAWS * docs_per_language) / F.col("rows")
    drawn = docs.select("lang", "doc_id", "text", F.xxhash64("doc_id").alias("draw")).join(
        small(counts, len(languages)), "lang").filter(
        (F.pmod("draw", F.lit(DRAW_SLOTS)) < share) & F.col("text").rlike(r"\p{L}")).select(
        "lang", "draw", "text")
    order = Window.partitionBy("lang").orderBy("draw", "text")
    rows = drawn.withColumn("n", F.row_number().over(order)).filter(
        F.col("n") <= docs_per_language).orderBy("lang", "n").collect()
    content: dict[str, list[bytes]] = {}
    for row in rows:
        content.setdefault(row["lang"], []).append(letters(row["text"]))
    return {r["lang"]: b" ".join(content[r["lang"]]) for r in languages if r["lang"] in content}


def identify(text: Column, content: dict[str, bytes]) -> Column:
    """Struct of ``lang`` (``und`` for null and for text without a letter), ``score`` (0 to 1) and
    ``reliable`` (the runner-up is at least ``MIN_MARGIN`` larger) for every whole text. Without any
    language in ``content`` every text is ``und``. Repeated rows get the same answer."""
    langs = list(content)

    @F.pandas_udf("lang string, score double, reliable boolean")
    def smallest(texts: pd.Series) -> pd.DataFrame:
        coders = []
        for lang in langs:
            known = zstandard.ZstdCompressionDict(
                content[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False))

        def one(text: str | None) -> tuple[str, float, bool]:
            plain = letters(text or "")
            if not plain or not coders:
                return UNKNOWN, 0.0, False
            pieces = [plain[i:i + PIECE_BYTES] for i in range(0, len(plain), PIECE_BYTES)]
            sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in coders], float)
            order = np.argsort(sizes, kind="stable")
            best = sizes[order[0]]
            second = sizes[order[1]] if len(order) > 1 else 2 * best
            # Odds double with every byte saved.
            score = 1 / np.exp2(np.maximum(best - sizes, -60)).sum()
            return langs[order[0]], float(score), bool(second >= (1 + MIN_MARGIN) * best)

        return pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "reliable"])

    return smallest(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter, by a checksum of the id, is held out from
    the dictionaries, so their stored languages measure the accuracy."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    content = fit(docs.filter("not held_out"))
    return docs.select("doc_id", "held_out", identify(F.col("text"), content).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.reliable")
