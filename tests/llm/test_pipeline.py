"""What each stage of the corpus pipeline keeps, on documents made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, N_Lines string, score int"
LINE = "Read more of this in our weekly letter"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Plain documents 0 to 79, then one or more for every stage to act on."""
    draw = random.Random(9)
    vocabulary = ["".join(draw.choices("aeioustrn", k=draw.randint(4, 8))) for _ in range(200)]
    prose = lambda n=120: " ".join(draw.sample(vocabulary, n))
    item = prose(40)
    texts = {k: prose() for k in range(80)}
    texts |= {100: None, 101: "", 102: "too short", 103: " ".join(w + "$$" for w in prose().split()), 104: prose(10) * 20}
    texts |= {k: f"{prose()}\n{LINE}" for k in (200, 201, 202)}
    texts |= {300: texts[5], 400: f"{prose(50)} {item} {prose(50)}"}
    rows = [(k, t, "en", "made up", len(t or ""), f"own {k}", k) for k, t in texts.items()]
    rows += [(None, prose(), None, None, None, None, None)] + [rows[7]]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_is_for_and_nothing_else(spark, folder):
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.collect()), key=lambda x: (x is None, x))
    plain = sorted([*range(80), 7])

    good = stages[0](spark, docs, folder)
    assert ids(good) == [*plain, 200, 201, 202, 300, 400, None] and good.columns == docs.columns

    lines = stages[1](spark, good, folder)
    assert ids(lines) == ids(good) and lines.columns == docs.columns
    assert [r.doc_id for r in lines.collect() if LINE in r.text] == [202]
    assert {r.N_Lines for r in lines.where("doc_id = 200").collect()} == {"own 200"}

    single = stages[2](spark, lines, folder)
    assert ids(single) == [*plain, 200, 201, 202, 400, None] and single.columns == docs.columns

    clean = stages[3](spark, single, folder)
    assert ids(clean) == [*plain, 200, 201, 202, None] and clean.columns == docs.columns

    packed = stages[4](spark, clean, folder)
    assert ids(packed.where("piece = 0").select("doc_id")) == ids(clean)


def test_the_first_stage_drops_common_words_in_an_odd_order(spark, folder):
    draw = random.Random(8)  # made-up prose of fixed phrases; the last documents have its words in any order
    phrases = [["".join(draw.choices("aeioustrn", k=5)) for _ in range(6)] for _ in range(60)]
    texts = [[w for p in draw.choices(phrases, k=25) for w in p] for _ in range(200)]
    for own in texts[195:]:
        draw.shuffle(own)
    rows = [(k, " ".join(t), "en", "made up", 0, None, k) for k, t in enumerate(texts)]
    kept = {r.doc_id for r in corpus_pipeline.STAGES[0][1](spark, spark.createDataFrame(rows, SCHEMA), folder).collect()}
    assert not kept & set(range(195, 200)) and len(kept) >= 180


def test_the_pipeline_applies_all_stages(spark, folder):
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert found == {*range(80), 200, 201, 202, None}


def test_an_empty_table_gives_an_empty_result(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
