"""The similarity join against a comparison of all pairs."""

import random

import pytest

from casefile.llm import jaccard
from casefile.llm.simhash import connect


def plain_sets(rows):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        size = min(5, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
                    if words else set())
    return sets


def plain_components(rows):
    sets, names = plain_sets(rows), [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and 100 * len(a & b) >= 80 * len(a | b) and names[i] != names[j]:
                    names[i] = names[j] = min(names[i], names[j])
                    changed = True
    return names


def made_up(seed, size=160):
    """Texts that share lines, differ in a few words or are equal."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randint(0, 400)
    line = " ".join(word() for _ in range(30))
    texts = [None, "", " \n ", "one two", "ONE  two", "one two three", "É a b c d", "é a b c d"]
    while len(texts) < size:
        kind = rng.random()
        old = (rng.choice(texts) or "").split()
        if kind < 0.5 and len(old) > 10:
            for _ in range(rng.randint(0, 4)):
                old[rng.randrange(len(old))] = word()
            texts.append(" ".join(old[rng.randint(0, 3):]))
        elif kind < 0.7:
            texts.append(line + " " + " ".join(word() for _ in range(rng.randint(1, 12))))
        else:
            texts.append(" ".join(word() for _ in range(rng.randint(1, 150))))
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


@pytest.mark.parametrize("seed", range(3))
def test_groups_are_those_of_all_pairs(spark, seed):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "map(1, 2) as id", "1 as `print`")
    found = {r["id"]: r for r in jaccard.similar_documents(docs).collect()}
    assert [found[i]["component"] for i, _ in rows] == plain_components(rows)
    assert [found[i]["n_shingles"] for i, _ in rows] == [len(s) for s in plain_sets(rows)]


def test_tiles_lose_no_link(spark):
    rows = made_up(7, 200)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = jaccard.comparable_sets(docs, 5, 80).cache()
    assert sets.count() > 20
    groups = [sorted(map(tuple, connect(jaccard.similar_links(sets, 80, tile)).collect()))
              for tile in (4_000, 3)]
    assert groups[0] == groups[1] and groups[0]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (7, text), (7, text), (5, text + " more"), (None, None), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["id"], r["n_shingles"], r["component"])
             for r in jaccard.similar_documents(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 36, 5), (7, 36, 5), (7, 36, 5), (5, 37, 5), (None, 0, None), (None, 1, None)],
        key=str)
    assert jaccard.similar_documents(docs.limit(0)).count() == 0
