"""Benchmark decontamination with a positional inverted index of the training text.

1. One scan of the documents stores the postings of every benchmark term: document, word
   position, term. A closing mark after the last word gives each document's length.
2. The index gives corpus frequencies, and with them the two rarest places of each benchmark
   window. Subtracting a place from its postings gives the position where the item would begin;
   where all such lists of some window meet at the same (or nearly the same) position, the
   document is a candidate.
3. The lists of the remaining terms are intersected at the candidate positions only.

An exact window always holds its rarest terms in place, so step 2 loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefile.llm.rows import small, stored
from casefile.llm.tables import read
from casefile.llm.text import bind, lower_ascii

WINDOW_WORDS = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words(text: Column) -> Column:
    """Words of digits, a-z and non-ASCII characters after lower-casing A-Z, between two empty
    marks: word i (from 1) is element i, and the last element's place is the word count plus 1."""
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    return F.split(lower_ascii(padded), NOT_WORD)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """item_id and terms (hashes of the words, in order) of every distinct item with a word."""
    words = F.filter(_split_words(F.col("text")), lambda w: w != "")
    items = benchmark.select("item_id", F.transform(words, lambda w: F.xxhash64(w)).alias("terms"),
                             words.alias("words"))
    return items.filter(F.size("terms") > 0).distinct()


def build_index(docs: DataFrame, items: DataFrame, text: str = "text",
                id_col: str = "doc_id") -> DataFrame:
    """Stored postings (doc, at, term) of the items' terms in ``docs``. ``doc`` holds the id and
    a hash of the text, so repeated and null ids stay apart. The empty term marks the end."""
    vocabulary = items.select(F.explode("words").alias("word")).union(
        items.sparkSession.range(1).select(F.lit("").alias("word"))).distinct()
    vocabulary = vocabulary.withColumn("term", F.xxhash64("word"))
    tokens = docs.select(
        F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text]).alias("text")).alias("doc"),
        F.posexplode(_split_words(docs[text])).alias("at", "word")).filter("at > 0")
    return stored(tokens.join(small(vocabulary, vocabulary.count()), "word")
                  .select("doc", "at", "term"), "postings")


def rarest_places(items: DataFrame, postings: DataFrame, width: int) -> DataFrame:
    """The places (from 1) in each item that hold one of the two rarest terms of some window."""
    frequencies = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    placed = items.select("item_id", "terms", F.posexplode("terms").alias("place", "term"))
    starts = F.sequence(
        F.greatest(F.lit(0), F.col("place") - (width - 1)),
        F.greatest(F.lit(0), F.least(F.col("place"), F.size("terms") - width)))
    by_window = Window.partitionBy("item_id", "terms", "start").orderBy("n", "place")
    rare = (placed.join(frequencies, "term").withColumn("start", F.explode(starts))
            .withColumn("rank", F.row_number().over(by_window)).filter("rank <= 2")
            .select("term", "item_id", "terms", (F.col("place") + 1).alias("place")).distinct())
    return rare.withColumn("places", F.collect_list("place").over(
        Window.partitionBy("item_id", "terms"))).select(
        "term", "item_id", F.xxhash64("terms").alias("version"), "place", "places",
        F.size("terms").alias("length"))


def candidate_places(postings: DataFrame, rare: DataFrame, width: int, slop: int) -> DataFrame:
    """(doc, item_id, version, length, offset): where the position lists of all rare places of
    some window of an item meet.

    ``offset`` is the document position before the item's first word. Offsets at most ``slop``
    apart count as met, which leaves room for words put in or left out.
    """
    offset = F.col("at") - F.col("place")
    lists = postings.join(small(rare, rare.count()), "term").groupBy(
        "doc", "item_id", "version", "length").agg(
        F.collect_set(F.struct(offset.alias("offset"), "place")).alias("met"),
        F.first("places").alias("places")).filter("length = 1 or size(met) > 1")
    # Cheap and mostly decisive: two lists must come close at all.
    close = bind(F.array_sort(F.transform("met", lambda x: x["offset"])), lambda s: F.exists(
        F.transform(s, lambda o, k: F.coalesce(F.get(s, k + 1) - o <= slop, F.lit(False))),
        lambda x: x))
    lists = lists.filter((F.col("length") == 1) | close)
    size = F.least(F.lit(width), F.col("length"))

    def holds_window(o: Column) -> Column:
        """Whether ``size`` places in a row have no rare one that is missing at offset ``o``."""
        present = F.transform(F.filter("met", lambda x: F.abs(x["offset"] - o) <= slop),
                              lambda x: x["place"])
        missing = F.array_sort(F.concat(F.array(F.lit(0), F.col("length") + 1),
                                        F.array_except("places", present)))
        return bind(missing, lambda m: F.exists(F.transform(
            m, lambda x, k: F.coalesce(F.get(m, k + 1) - x > size, F.lit(False))), lambda x: x))

    offsets = F.filter(F.array_distinct(F.transform("met", lambda x: x["offset"])), holds_window)
    return lists.select("doc", "item_id", "version", "length", F.explode(offsets).alias("offset"))


def _runs(places: Column, size: Column) -> Column:
    """Those of the distinct ``places`` that begin ``size`` consecutive ones."""
    return bind(F.array_sort(places), lambda s: F.filter(s, lambda p, k: F.coalesce(
        F.get(s, k + size - 1) == p + size - 1, F.lit(False))))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                   slop: int = 2) -> DataFrame:
    """Exact and near occurrences of benchmark windows in every document.

    A window is ``width`` consecutive words of an item, or the whole of a shorter item. Returns
    one row per document: doc_id; text_hash (xxhash64 of the text); n_words; n_hit (words inside any exact occurrence); items
    (sorted ids, as text, of items that occur exactly); near_items (ids of items with a window
    whose words all lie within ``slop`` words of their places, exact ones included). Null texts
    have no words. Repeated documents get equal rows; repeated items count once; a null item id
    reads "null". An empty benchmark hits nothing.
    """
    items = stored(benchmark_items(benchmark.select("item_id", "text")), "benchmark")
    postings = build_index(docs.select("doc_id", "text"), items)
    rare = stored(rarest_places(items.select("item_id", "terms"), postings, width),
                  "rare-places")
    places = stored(candidate_places(postings, rare, width, slop), "candidates")
    inside = postings.withColumnRenamed("doc", "in_doc").join(
        small(places, places.count()),
        (F.col("in_doc") == F.col("doc")) & (F.col("at") > F.col("offset") - slop)
        & (F.col("at") <= F.col("offset") + F.col("length") + slop))
    versions = items.select(F.col("item_id").alias("of_item"), "terms",
                            F.xxhash64("terms").alias("of_version"))
    # The item's words around a posting's place, of which one must be the posting's term.
    around = F.slice("terms", F.greatest(F.col("at") - F.col("offset") - slop, F.lit(1)),
                     F.greatest(F.least(F.lit(2 * slop + 1), F.col("at") - F.col("offset") + slop),
                                F.lit(0)))
    matched = inside.join(
        small(versions, items.count()), F.col("item_id").eqNullSafe(F.col("of_item"))
        & (F.col("version") == F.col("of_version"))).filter(F.array_contains(around, F.col("term")))
    first = F.greatest(F.col("at") - F.col("offset") - slop, F.lit(1))
    near = F.filter(F.transform(around, lambda t, k: F.when(t == F.col("term"), first + k)),
                    lambda p: p.isNotNull())
    size = F.least(F.lit(width), F.size("terms"))
    runs = matched.groupBy("doc", "item_id", "offset", size.alias("size")).agg(
        F.collect_set(F.when(F.get("terms", F.col("at") - F.col("offset") - 1) == F.col("term"),
                             F.col("at") - F.col("offset"))).alias("exact"),
        F.array_distinct(F.flatten(F.collect_set(near))).alias("near")).select(
        "doc", F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
        F.flatten(F.transform(_runs(F.col("exact"), F.col("size")), lambda p: F.sequence(
            F.col("offset") + p, F.col("offset") + p + F.col("size") - 1))).alias("hit"),
        (F.size(_runs(F.col("near"), F.col("size"))) > 0).alias("is_near"))
    found = runs.filter("is_near").groupBy("doc").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.size("hit") > 0, F.col("item")))).alias("items"),
        F.array_sort(F.collect_set("item")).alias("near_items"))
    lengths = postings.filter(F.col("term") == F.xxhash64(F.lit(""))).select(
        F.col("doc").alias("of"), (F.col("at") - 1).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return lengths.join(found, F.col("of") == F.col("doc"), "left").select(
        F.col("of.id").alias("doc_id"), F.col("of.text").alias("text_hash"), "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and a digest of the items found."""
    found = find_benchmark(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without an exact benchmark window, unchanged. Other texts under the id of a
    contaminated one stay, null ids included."""
    found = find_benchmark(docs, read(spark, data_dir, "benchmark"))
    hit = found.filter("n_hit > 0").select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"])
                     & (F.xxhash64(docs["text"]) == hit["hit_text"]), "left_anti")
