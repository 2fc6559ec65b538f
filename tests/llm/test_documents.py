"""Document operators against brute-force versions, on rows made up for the tests: null and empty
texts, repeated rows, ties, clashing column names and empty tables."""

import re
from collections import Counter

import pytest

from casefile.llm import decontamination, mixing, quality, sharding, simhash
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, size int"
PHRASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
LONG = " ".join(f"w{i * i % 977}" for i in range(3000))
ROWS = [
    (1, PHRASE, "en", "a", 1), (1, PHRASE, "en", "a", 1), (2, f"x {PHRASE} y", "en", "a", 2),
    (3, None, None, None, None), (4, "", "en", "b", 0), (5, " \n\t", "de", "b", 0),
    (None, "Élan É A b", "fr", None, 3), (6, LONG, "en", "a", 4), (7, LONG + " end", "en", "c", 5),
    (8, "one two three one two three\nsame\nsame\n# $5 |!", "de", "c", 6),
    (9, PHRASE.replace("zeta", "zeta inserted"), "en", "b", 7), (10, "Kappa", "en", "b", 8),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def by_id(table):
    return {r["doc_id"]: r for r in table.collect()}


def test_text_statistics_match_a_plain_count(docs):
    stats = by_id(docs.select("doc_id", quality.text_statistics(F.col("text")).alias("s")))
    for doc_id, text, *_ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        s = stats[doc_id]["s"]
        assert (s["n_words"], s["word_chars"]) == (len(words), sum(map(len, words)))
        assert s["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert s["n_dup_lines"] == len(lines) - len(set(lines))
        assert s["n_repeat_words"] == len(covered)


def test_rules_separate_labelled_rows_and_survive_empty_tables(spark, docs):
    good = [(i, " ".join(f"g{i}x{j}" for j in range(60))) for i in range(60)]
    bad = [(i, " ".join(f"g{i}x{j}#$" for j in range(60))) for i in range(60, 120)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)],
                                   "doc_id long, quality int")
    rules = quality.fit(table, labels)
    kept = table.filter(quality.judge(table, rules)["kept"])
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))
    assert quality.fit(docs.limit(0), labels) == []


def test_a_repeated_id_gives_one_labelled_row(spark):
    table = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other")],
                                  "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    assert quality.labelled_sample(table, labels, 2).count() == 2


def test_benchmark_windows_match_a_scan(spark, docs):
    items = [(11, PHRASE), (11, PHRASE), (12, "KAPPA"), (13, None), (14, "never seen words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(decontamination.find_benchmark(docs, benchmark))
    assert len(found) == len({r[0] for r in ROWS})
    assert (found[1]["n_hit"], found[1]["items"]) == (12, ["11", "12"])
    assert (found[2]["n_words"], found[2]["n_hit"]) == (14, 12)
    assert (found[9]["items"], found[9]["near_items"]) == (["12"], ["11", "12"])
    assert (found[10]["n_hit"], found[3]["n_words"], found[6]["n_hit"]) == (1, 0, 0)
    assert found[None]["n_words"] == 4
    assert decontamination.find_benchmark(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_only_contaminated_texts_go_not_all_under_their_id(spark, tmp_path):
    spark.createDataFrame([(11, PHRASE)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = [(None, PHRASE), (None, "clean"), (None, None), (1, f"x {PHRASE}"), (1, "clean too"),
            (2, PHRASE), (2, PHRASE), (3, "clean")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.drop_contaminated(spark, table, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(
        map(str, [r for r in rows if PHRASE not in (r[1] or "")]))


def test_groups_match_all_pairs(spark):
    texts = [LONG.replace("w1 ", f"v{i} ", i) for i in range(12)] + [None, "", "solo word", LONG]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(t and t.encode(), 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["id"]: r["component"] for r in simhash.near_duplicates(table).collect()}
    assert found == dict(enumerate(group))
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark, docs):
    kept = simhash.keep_one_per_group(spark, docs, "")
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert 1 in ids and 3 in ids and 4 not in ids and 5 not in ids


def test_far_links_connect_through_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "u long, v long")
    assert {tuple(r) for r in simhash.connect(links).collect()} == {
        *((i, 0) for i in range(1, 41)), (90, 80)}


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(ROWS)
    total = sum(r["size"] for r in rows)
    assert abs(sum(r["taken"] for r in rows) - 1.5 * total) <= 3
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_training_order_keeps_columns_and_reruns_agree(spark, docs):
    first = mixing.training_order(spark, docs, "")
    assert first.columns == docs.columns
    assert sorted(map(str, first.collect())) == sorted(
        map(str, mixing.training_order(spark, docs, "").collect()))


def test_shards_are_gapless_and_near_equal(spark):
    rows = [(i, "x" * (i % 50), None, f"s{i % 7}", i) for i in range(2000)]
    table = spark.createDataFrame(rows, SCHEMA)
    placed = sharding.assign_shards(table, 8).collect()
    sizes, slots, homes = Counter(), {}, {}
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
    assert len(sizes) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(40 * (8 + r["size"]) for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert all(len(h) == 1 for h in homes.values())
    out = sharding.sharded_documents(spark, table, "")
    assert out.count() == 2000 and out.columns == [*table.columns, "shard", "slot"]
    assert sharding.assign_shards(table.limit(0)).count() == 0


def test_curve_visits_every_cell_by_single_steps():
    import numpy as np
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    place = sharding.hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_stages_take_maps_and_dotted_column_names(spark, docs):
    wide = docs.select("*", F.create_map(F.lit("k"), "size").alias("tags"),
                       F.array(F.create_map(F.lit("k"), "lang")).alias("nested"),
                       F.col("lang").alias("meta.lang"))
    for stage, added in ((simhash.keep_one_per_group, []),
                         (sharding.sharded_documents, ["shard", "slot"])):
        found = stage(spark, wide, "")
        assert found.columns == [*wide.columns, *added]
        assert found.count() == stage(spark, docs, "").count()
    # The order of reading depends on all columns, so which documents are read twice may differ.
    read = mixing.training_order(spark, wide, "")
    assert read.columns == wide.columns
    assert {r["doc_id"] for r in read.collect()} <= {r[0] for r in ROWS}
