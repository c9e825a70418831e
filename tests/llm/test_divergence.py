"""Differences between sources against a plain sum over all terms, on small documents made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from salesflow.llm import divergence

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "lang string, source string, text string, n int, Term string, p0 int"


def plain_audit(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = set()
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return result


def test_audit_equals_plain_sums(spark):
    """Made-up documents with null and empty columns, sources without terms, a language with rare terms only, equal sources."""
    draw = random.Random(2)
    vocabulary = ["".join(draw.choices("abcdÉß中", k=draw.randint(1, 4))) for _ in range(400)]
    pick = lambda: " ".join(vocabulary[min(int(draw.expovariate(0.02)), 399)] for _ in range(draw.randint(1, 150)))
    rows = [(draw.choice(["en", "en", None, "", "fr"]), draw.choice(["a", "a", "b", "c", None]), pick().upper()) for _ in range(300)]
    rows += [("en", "none", None), ("en", "digits", "1 2_3"), ("xx", "a", "rare terms"), ("xx", "b", "only"), ("yy", "alone", "one")]
    rows += [("en", s, "same same text") for s in ("é", "z") for _ in range(4)] + [("fr", "long", " ".join([pick()] * 300))]
    expected = plain_audit(rows, 4, 12)
    assert len(expected) > 100
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)
    found = [tuple(r) for r in divergence.source_divergence(docs, 4, 12).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected
    assert divergence.source_divergence(docs.limit(0)).count() == 0
