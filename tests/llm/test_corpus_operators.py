"""Corpus operators against brute-force versions, on small documents made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from salesflow.llm import benchmarks, encoding, licenses, lines, packing, pages, simhash, substrings, tokencounts, urls

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, N_Words string, extra int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: plain ones, copies whole and in part, empty, null and very long ones."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdeéßж中", k=draw.randint(1, 7))) for _ in range(300)]
    phrase = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared, line = phrase(30), "A line that many documents share"
    found = [phrase(draw.randint(1, 120)).replace(" a", "\n") for _ in range(60)]
    found += [f"{phrase(9)} {shared} {phrase(5)}" for _ in range(6)] + [f"{phrase(8)}\n  {line.upper()}\t\n{phrase(3)}\n{line}" for _ in range(5)]
    found += [found[0]] * 4 + [None, "", " \n\t ", "x", phrase(20_000), "one two\n\n\n", line, "\n"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "en", "fr"][k % 3], None, k) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows_of(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_passages_go_from_all_but_the_first_document(docs, texts, monkeypatch):
    monkeypatch.setattr(substrings, "UNIT_BYTES", 20_000)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 50_000)
    first, expected = {}, {}
    for k, text in sorted(texts.items()):
        own = words(text)
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), k)
    for k, text in texts.items():
        own = words(text)
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < k for j in range(i, i + 13)}
        expected[k] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    assert sum(x[2] for x in expected.values()) > 100
    found = substrings.drop_repeated_passages(docs.withColumnRenamed("extra", "key"))
    assert rows_of(found, "text", "n_words", "n_removed") == expected


def test_shared_lines_stay_in_the_last_document_only(docs, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(FOLD)
    held = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(k)
    drops = lambda k, line: len(key(line)) >= 20 and len(held[key(line)]) >= 3 and max(held[key(line)]) != k
    expected = {k: "\n".join(x for x in (t or "").split("\n") if not drops(k, x)) for k, t in texts.items()}
    assert expected != texts
    assert {k: v[0] for k, v in rows_of(lines.drop_repeated_lines(docs), "text").items()} == expected
    batches = [docs.where(f"doc_id % 9 = {k}") for k in range(9)]  # enough runs to be merged twice
    assert {k: v[0] for k, v in rows_of(lines.drop_repeated_lines(docs, batches=batches), "text").items()} == expected


def test_fingerprints_and_their_components(docs, texts):
    prints = {}
    for k, text in texts.items():
        own = words((text or "").translate(FOLD))
        shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints[k] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    found = rows_of(simhash.near_duplicates(docs), "fingerprint", "component_id")
    assert {k: v[0] % 2**64 for k, v in found.items()} == prints
    assert {k: v[1] for k, v in found.items()} == components(prints)


def components(prints):
    parent = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


def test_anchors_find_every_pair_of_near_fingerprints(spark):
    draw, prints = random.Random(3), []
    for _ in range(40):
        base = draw.getrandbits(64)
        prints += [base] + [base ^ sum(1 << b for b in draw.sample(range(64), n)) for n in (1, 2, 2, 3)]
    signed = [(x - 2**64 if x >> 63 else x, k) for k, x in enumerate(dict.fromkeys(prints))]
    found = {frozenset((r.a, r.b)) for r in simhash.near_pairs(spark.createDataFrame(signed, "fingerprint long, node long")).collect()}
    expected = {frozenset((i, j)) for x, i in signed for y, j in signed if i < j and ((x ^ y) % 2**64).bit_count() <= 2}
    assert found == expected


def test_fingerprints_at_their_anchors_are_not_broadcast(spark, capsys):
    simhash.near_pairs(spark.range(100).selectExpr("xxhash64(id) AS fingerprint", "id AS node")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_of_benchmark_items_are_found_edited_or_not(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    items = [[word() for _ in range(30)] for _ in range(5)]
    around = lambda x: " ".join([*(word() for _ in range(40)), *x, *(word() for _ in range(40))])
    edited = [w if i % 8 else word() for i, w in enumerate(items[1])]
    shorter = items[2][:12] + items[2][14:]
    texts = [around(items[0]), around(edited), around(shorter), around(items[3][:8]), around([]), None, "", " ".join(items[4]).upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (8, None), (9, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmarks.benchmark_copies(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (7, 4)}
    assert (found[0, 0].score, found[0, 0].first_word, found[0, 0].last_word) == (1.0, 40, 69)


def test_copies_are_found_up_to_the_lowest_score_whatever_else_is_in_the_corpus(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    replaced = lambda x, places: [word() if i in places else w for i, w in enumerate(x)]
    edits = [
        (lambda x: replaced(x, range(4, 29, 5)), 20 / 30),
        (lambda x: replaced(x, range(3, 27, 4)), 0.6),
        (lambda x: [w for i, w in enumerate(x) if i not in range(3, 27, 4)], 0.6),
        (lambda x: [y for i, w in enumerate(x) for y in ((w, word()) if i % 5 in (1, 3) else (w,))], 0.6),
        (lambda x: x[12:], 0.6),
        (lambda x: replaced(x, range(3, 30, 4)), None),
        (lambda x: x[13:], None),
    ]
    items = [[word() for _ in range(30)] for _ in edits]
    texts = [" ".join([*(word() for _ in range(20)), *edit(x), *(word() for _ in range(20))]) for x, (edit, _) in zip(items, edits, strict=True)]
    bench = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = bench.selectExpr("item_id + 100 AS doc_id", "text")
    expected = {(k, k): score for k, (_, score) in enumerate(edits) if score}
    for corpus, others in ((docs, {}), (docs.unionAll(whole), {(100 + k, k): 1.0 for k in range(len(items))})):
        found = {(r.doc_id, r.item_id): r.score for r in benchmarks.benchmark_copies(corpus, bench).collect()}
        assert found == pytest.approx(expected | others)


def test_pieces_hold_all_tokens_and_fill_their_sequences(docs, texts, tokenizer):
    model, expected = Tokenizer.from_file(tokenizer), {}
    for k, text in texts.items():
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -100)
        for piece, end in enumerate(reversed(ends)):
            start = max(end - 100, 0)
            expected[k, piece] = (start, end - start, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[start:end])))
    found = packing.pack_documents(docs, tokenizer, capacity=100).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 100
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 100 + 1


def test_tiny_pieces_do_not_end_the_search_for_best_places(caplog):
    caplog.set_level("INFO", packing.__name__)
    plan, sequences = packing.plan_packing({1: 3, 90: 1, 60: 5, 40: 5, 55: 2, 45: 2}, 100)
    assert sequences == 8 and sum(x.high - x.low for x in plan) == 18
    assert caplog.messages == ["14 of 18 pieces have their best place, best fit takes the rest"]


def test_token_ids_of_unusual_texts(tokenizer):
    model = Tokenizer.from_file(tokenizer)
    assert model.encode("a <|endoftext|>", add_special_tokens=False).ids[-1] == 50256
    for text in ["", "a  <|endoftext|><|endoftext|>  b<|endoftext|", " " * 1_000_000 + "x", "a" * 100_000, "<|endoftext|> it's 'S\x00\x85 \u3000 x \r\n ", "0123 =-" * 999]:
        assert encoding.Encoder.of(tokenizer).ids(text).tolist() == model.encode(text, add_special_tokens=False).ids


def test_counts_after_edits_are_those_of_the_edited_text(docs, texts, tokenizer):
    model = Tokenizer.from_file(tokenizer)
    edits = lambda text: [(m.start(), m.end(), "X y") for m in re.finditer(r"\w\s|ab|c\Z", text)][:50]

    def edited(text):
        for a, b, new in reversed(edits(text)):
            text = text[:a] + new + text[b:]
        return text

    counted = tokencounts.count_tokens(docs, tokenizer)
    count = lambda text: len(model.encode(text or "", add_special_tokens=False).ids)
    assert {k: v[0] for k, v in rows_of(counted, "n_tokens").items()} == {k: count(t) for k, t in texts.items()}
    found = rows_of(tokencounts.edit_documents(counted, tokenizer, edits), "text", "n_tokens", "n_encoded")
    assert {k: v[:2] for k, v in found.items()} == {k: (t and edited(t), count(t and edited(t))) for k, t in texts.items()}


def test_license_phrases_and_misspelt_notices():
    phrases, notices = licenses.find_notices(" under the mit license or apache license ")
    assert phrases == [("mit license", 11), ("apache license", 26)] and not notices
    _, notices = licenses.find_notices(" relesed under the mit licence ")
    assert [licenses.NOTICES[x[0]] for x in notices] == ["mit"]
    assert licenses.find_notices(" a plain text about permission and software ") == ([], [])


def test_notices_in_a_row_are_found_each():
    notice = "released under the mit license"
    for text, errors in ((f" {notice} {notice} {notice} ", 0), (f" {notice} relesed under the mit license {notice} ", 1)):
        found = licenses.find_notices(text)[1]
        assert len(found) == 3 and sum(x[3] for x in found) == errors
        assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))


def test_license_phrases_are_counted_as_by_a_plain_search(spark):
    draw = random.Random(8)
    parts = ["GNU", "general", "public", "license", "Apache", "mit", "cc", "by", "é", "licenses", "cc-by"]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(parts, k=draw.randint(0, 80))) for _ in range(300)] + ["gnu general public license " * 50]
    found = rows_of(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "n_base", "first_word", "last_word", "base_labels")
    for k, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(FOLD))
        places = [(i, label) for x, label in licenses.PHRASES.items() for i in range(len(own)) if own[i:i + len(x.split())] == x.split()]
        starts = [i for i, _ in places]
        assert found[k] == (len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_license_scan_of_odd_texts(docs, texts):
    found = rows_of(licenses.scan_licenses(docs), "n_base", "first_word", "labels", "score")
    assert set(found.values()) == {(0, None, "", 0.0)} and len(found) == len(texts)


PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class="cookie-notice">OK?</div>
<article><h1>A &amp; B</h1><p>One <b>t</b>wo<br>three<p>Four<ul><li>a<li>b</ul><script>if (a<b) "</p>"</script><div class=ad>Buy</div>
<form>Name</form><section id="comments"><p>First!</section></article><aside>More</aside><footer>&copy;</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "http://a.org/1", PAGE), (2, "http://a.org/2", PAGE[:300]), (3, None, None), (4, "http://a.org/", ""), (5, "x", "<p>Only &lt;this&gt;"), (5, "x", "<p>Only &lt;this&gt;")]
    df = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: r.text for r in df.collect()}
    assert df.count() == 6
    assert found[1] == "A & B\nOne two three\nFour\na\nb" and found[2].startswith("A & B\nOne two")
    assert (found[3], found[4], found[5]) == ("", "", "Only <this>")


def test_classes_that_tell_of_side_matter_do_not_hide_the_article():
    page = """<html class="has-search"><body class="post no-sidebar"><div class="page with-sidebar"><div class="sidebar no-print">Side</div>
    <main class="share"><article class="has-comments"><p>Text</p><p class="share">Share</p></article></main></div></body></html>"""
    assert [x.text for x in pages.text_blocks(page)] == ["Text"]


def test_pages_without_article_elements_lose_only_what_many_of_them_share(spark):
    page = "<body><div>Our site</div><h1>Title {0}</h1><p>Lead {0}</p><div><p>" + "long text {0} " * 40 + "</p><p>More {0}</p><p>All rights reserved</p></div></body>"
    rows = [(k, f"http://a.org/{k}", page.format(k)) for k in range(12)]
    rows += [(100 + k, "http://copies.org/", page.format(0)) for k in range(12)]
    found = {r.page_id: r.text.split("\n") for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = lambda k: [f"Title {k}", f"Lead {k}", " ".join([f"long text {k}"] * 40), f"More {k}"]
    assert all(found[k] == article(k) for k in range(12))
    assert all(found[100 + k] == ["Our site", *article(0), "All rights reserved"] for k in range(12))


def test_urls_follow_rules_then_labelled_templates(spark):
    rows = [(f"https://Shop.net/{'spam' if k % 2 else 'news'}/{k}?x", bool(k % 2 == 0)) for k in range(60)]
    rows += [("http://a.example.org/en/12", None), ("http://example.org/fr", None), ("http://x.com/de/1", None), ("no url", None), (None, None), ("ftp://", None)]
    found = {r.url: r for r in urls.judge_urls(spark.createDataFrame(rows, "url string, good boolean")).collect()}
    assert found["https://Shop.net/spam/1?x"].verdict == "block" and found["https://Shop.net/news/2?x"].verdict == "allow"
    assert found["https://Shop.net/spam/1?x"].template == "/spam/*" and found["https://Shop.net/spam/1?x"].host == "shop.net"
    assert (found["http://a.example.org/en/12"].rule, found["http://example.org/fr"].rule) == ("example.org/en/1", "org/")
    assert found["http://x.com/de/1"].verdict == "block" and found[None].host == found["no url"].path == ""


def test_small_and_deep_url_sections_are_told_apart_by_their_labels(spark):
    rows = [(f"http://many.net/s{k % 40}/{k}", k % 40 != 7) for k in range(1600)]
    rows += [(f"http://deep.net/a/b/c/d/e/{'bad' if k % 4 == 0 else 'good'}/{k}", k % 4 != 0) for k in range(80)]
    found = urls.judge_urls(spark.createDataFrame(rows, "url string, good boolean")).collect()
    assert all((r.verdict == "allow") == r.good for r in found) and len(found) == len(rows)
    assert {"/s7/*", "/*/*", "/*/*/*/*/*/bad/*"} <= {r.template for r in found}


def test_wrappers_keep_every_slot_of_a_varied_host():
    one, other = ([pages.Slot(f"html/{side}{k}", False, False, k, frozenset([k]), frozenset([k])) for k in range(300)] for side in "ab")
    assert {x.name for x in pages.align(one, other)} == {x.name for x in (*one, *other)}
