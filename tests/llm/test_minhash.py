"""Near-duplicates by MinHash against all pairs, on small documents made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from salesflow.llm import minhash

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, N_Shingles string, x int, node int"


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(own[i:i + 3]) for i in range(max(len(own) - 2, 1))} if own else set()


def all_pairs(texts):
    """Each document's set size and smallest reachable document, by comparing every two sets."""
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def made_up_texts():
    """Made-up documents: edited copies that reach each other only through an original, chains of edits, and odd texts."""
    draw = random.Random(3)
    phrase = lambda n: [draw.choice("abcdefgh") + str(draw.randrange(500)) for _ in range(n)]
    found = [" ".join(phrase(draw.randint(1, 80))) for _ in range(40)]
    original = phrase(300)
    for i in range(50):  # each is 87 to 95 percent like the original, but most are too far from one another
        copy = list(original)
        for at in draw.sample(range(0, 300, 3), draw.randint(3, 7)):
            copy[at] = f"new{i}"
        found.append(" ".join(copy))
    found.append(" ".join(original).upper())
    chain = phrase(100)
    for i in range(8):
        chain[12 * i] = f"step{i}"
        found.append(" ".join(chain))
    draw.shuffle(found)
    return dict(enumerate(found + [found[0]] * 5 + [None, "", " \n\t", "One", "one", "one two", "two one", "one  TWO", " ".join(phrase(20_000)), "é ß 中", "É ß 中"]))


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", "n_shingles", "component_id", "kept").collect()}


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "a", 1, 2) for k, t in texts.items()], SCHEMA).repartition(3)
    expected = all_pairs(texts)
    assert len({g for _, g, _ in expected.values()}) < len(texts) - 60
    assert rows_of(minhash.near_duplicates(docs)) == expected


def test_no_key_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d"), (None, "x y z"), (5, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 2, 5, False), (None, 1, None, True), (5, 2, 5, True), (7, 2, 5, False), (7, 2, 5, False), (None, 0, None, True)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_estimate_the_similarity_and_fill_up():
    draw = random.Random(5)
    for shared, apart in ((900, 50), (60, 20), (1, 0), (5, 5)):
        common = [f"w{draw.random()}" for _ in range(shared)]
        texts = ["\n".join(common + [f"{k}{i}" for i in range(apart)]) for k in "ab"]
        values, first = minhash.shingle_sets(pa.array(texts), size=1)
        a, b = minhash.sketches(values, first)
        assert np.all(a != 2**64 - 1)
        assert abs(np.mean(a == b) - shared / (shared + 2 * apart)) < 0.15
