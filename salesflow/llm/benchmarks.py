"""Benchmark decontamination: documents that hold a test item, copied or edited.

Runs of three words that an item shares with a document are the seeds.  Every copy that scores high enough has a number
of them close together, which follows from the item's length.  Where a document has as many, the item is aligned with it
by Smith-Waterman, which scores replaced, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesflow.llm import tables
from salesflow.llm.textarrays import Words, byte_set, find_words, hash_words, slices, text_bytes, whole_windows, window_hashes

#: Letters, digits and all that is not ASCII; marks between them don't count.
PLAIN_WORD = byte_set(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))

SEED_WORDS = 3
#: Points of a document's best alignment with an item for each word of the item, from which on it counts as a copy.
MIN_SCORE = 0.6
#: A word that differs, is missing or is added takes as much as an equal word gives.
GAP = 1
#: Bytes of test items that are sent to the executors at once; more are taken in turn.
BLOCK_BYTES = 8_000_000
#: Table cells of alignments computed together.
CELLS = 2_000_000
#: Pairs of a seed in a text and in an item that are held at once; a single text may have more.
PAIRS = 2_000_000

FOUND = "score double, first_word long, last_word long"


class Items(NamedTuple):
    """Test items as word hashes, and the sorted seeds with the item and place of each."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _items(rows: pa.Table, item: str, text: str) -> Items:
    data, offsets = text_bytes(pc.utf8_lower(rows.column(text)))
    words = find_words(data, offsets, PLAIN_WORD)
    hashes = hash_words(data, words)
    whole = np.flatnonzero(whole_windows(words.rows, SEED_WORDS))
    seeds = window_hashes(hashes, SEED_WORDS)[whole]
    order = np.argsort(seeds, kind="stable")
    rows_of = words.rows[whole][order]
    return Items(rows.column(item).to_pylist(), hashes, words.first, seeds[order], rows_of, (whole - words.first[words.rows[whole]])[order])


def _hits(batch: pa.RecordBatch, text: str, seeds: np.ndarray):
    """The word hashes of a batch, its words, the places where a seed starts, and which seeds (a range of equal ones)."""
    data, offsets = text_bytes(pc.utf8_lower(batch.column(text)))
    words = find_words(data, offsets, PLAIN_WORD)
    hashes = hash_words(data, words)
    windows = window_hashes(hashes, SEED_WORDS)
    if not len(seeds) or not len(windows):
        none = np.zeros(0, np.int64)
        return hashes, words, none, none, none
    at = np.searchsorted(seeds, windows)
    hit = np.flatnonzero((seeds[np.minimum(at, len(seeds) - 1)] == windows) & whole_windows(words.rows, SEED_WORDS))
    return hashes, words, hit, at[hit], np.searchsorted(seeds, windows[hit], "right")


def _allowance(length: np.ndarray) -> np.ndarray:
    """How many points a copy of an item of this many words may lose."""
    return length - np.ceil(MIN_SCORE * length - 1e-9).astype(np.int64)


def _candidates(row: np.ndarray, item: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which seeds are followed by as many others as every copy has, in the order of row, item and begin.

    A lost point costs an item two seeds at most, and moves the later words by one place at most.
    """
    lost = _allowance(length)
    others = np.maximum(length - SEED_WORDS + 1 - 2 * lost, 1) - 1
    last = np.minimum(np.arange(len(row)) + others, max(len(row) - 1, 0))
    enough = np.arange(len(row)) + others < len(row)
    return np.flatnonzero(enough & (row[last] == row) & (item[last] == item) & (begin[last] - begin <= lost))


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smith-Waterman for many pairs at once: the best score of each, and its first and last place in the text.

    ``items`` and ``texts`` hold a pair's words in a row, filled up with words that occur nowhere else.
    """
    n, width = texts.shape
    step = np.arange(width) * GAP
    above, begun = np.zeros((n, width + 1), np.int32), np.tile(np.arange(width + 1), (n, 1))
    best, first, last = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    pairs = np.arange(n)
    for k in range(items.shape[1]):
        taken = above[:, :-1] + np.where(texts == items[:, k:k + 1], 1, -1)
        start = np.where(above[:, :-1] > 0, begun[:, :-1], np.arange(width))
        skipped = above[:, 1:] - GAP
        start = np.where(skipped > taken, begun[:, 1:], start)
        row = np.maximum(np.maximum(taken, skipped), 0) + step
        reach = np.maximum.accumulate(row, axis=1)  # text words may be left out, too
        source = np.maximum.accumulate(np.where(row == reach, np.arange(width), 0), axis=1)
        above[:, 1:] = reach - step
        begun[:, 1:] = np.take_along_axis(start, source, 1)
        at = above[:, 1:].argmax(1)
        top = above[pairs, at + 1]
        better = top > best
        best[better], last[better], first[better] = top[better], at[better], begun[pairs, at + 1][better]
    return best, first, last


def _places(words: Words, hit: np.ndarray, low: np.ndarray, high: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """Row, item and stretch of text of all that has to be aligned; a stretch is a fifth of the item's length."""
    length = np.diff(items.first)
    number = high - low
    total = np.concatenate([[0], np.cumsum(number)])
    ends = total[np.searchsorted(hit, words.first)]  # pairs up to each row
    found, at = [], 0
    while at < len(ends) - 1:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + PAIRS, "right")) - 1)
        own = slice(*np.searchsorted(hit, words.first[[at, to]]))
        at = to
        times = number[own]
        seed = np.arange(int(times.sum())) + np.repeat(low[own] - (np.cumsum(times) - times), times)
        place = np.repeat(hit[own], times)
        row, item = words.rows[place], items.item[seed]
        begin = place - items.place[seed]  # where the item would start in the text
        order = np.lexsort((begin, item, row))
        row, item, begin = row[order], item[order], begin[order]
        near = _candidates(row, item, begin, length[item])
        row, item, begin = row[near], item[near], begin[near]
        found.append(np.unique(np.stack([row, item, begin // np.maximum(length[item] // 5, 1)]), axis=1))
    row, item, stretch = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return row, item, stretch


def _copies(batch: pa.RecordBatch, text: str, items: Items) -> tuple[np.ndarray, ...]:
    """Row, item, score, first and last word of every copy in a batch; one for each row and item."""
    hashes, words, hit, low, high = _hits(batch, text, items.seeds)
    row, item, stretch = _places(words, hit, low, high, items)
    length = np.diff(items.first)
    step, lost = np.maximum(length // 5, 1), _allowance(length)
    order = np.argsort(length[item], kind="stable")
    found = []
    while len(order):
        width = (length + step + 2 * lost)[item[order]]  # all that a copy can reach from its stretch
        take = max(1, int(np.searchsorted(np.cumsum(width), CELLS // 8)))
        own, order = order[:take], order[take:]
        size, width = int(length[item[own]].max()), int(width[:take].max())
        at = np.arange(size)
        query = np.where(at < length[item[own]][:, None], _at(items.words, items.first[item[own]][:, None] + at), 0)
        start = np.maximum(stretch[own] * step[item[own]] - lost[item[own]], words.first[row[own]])
        place = start[:, None] + np.arange(width)
        target = np.where(place < words.first[row[own] + 1][:, None], _at(hashes, place), 1)
        score, first, last = align(query, target)
        origin = start - words.first[row[own]]
        found.append((row[own], item[own], score / length[item[own]], first + origin, last + origin))
    if not found:
        return tuple(np.zeros(0, t) for t in (int, int, float, int, int))
    row, item, score, first, last = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((first, -score, item, row))
    order = order[score[order] >= MIN_SCORE]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(row[order]) != 0) | (np.diff(item[order]) != 0)
    return tuple(x[order[new]] for x in (row, item, score, first, last))


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    return values[np.minimum(places, len(values) - 1)]


def benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The test items that documents hold: (key, item, score, first_word, last_word), one row for each pair.

    ``score`` is 1 for an exact copy and falls with each edited word.  Words are compared without marks and in lower
    case.  Null and empty texts hold nothing; repeated rows are found each.  A copy must share three words in a row with
    the item, as all do that score ``MIN_SCORE`` or more, unless the item has ten words or fewer.  The items are sent to
    all executors in blocks of about ``BLOCK_BYTES``.
    """
    size = F.sum(F.octet_length(item_text))
    blocks = 1 + int((benchmark.agg(size).first()[0] or 0) // BLOCK_BYTES)
    context = docs.sparkSession.sparkContext
    schema = StructType([docs.schema[key], StructField("_item", benchmark.schema[item].dataType), *StructType.fromDDL(FOUND)])

    def search(shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                row, which, score, first, last = _copies(batch, text, shared.value)
                ids = pa.array([shared.value.ids[k] for k in which.tolist()], kind)
                yield pa.record_batch([batch.column(key).take(pa.array(row)), ids, *map(pa.array, (score, first, last))], names=schema.names)

        return run

    parts = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64(item), F.lit(blocks)) == block).select(F.col(item).alias("_item"), F.col(item_text).alias("_text"))
        rows = rows.toArrow()
        kind = rows.schema.field("_item").type
        items = _items(rows, "_item", "_text")
        parts.append(docs.select(key, text).mapInArrow(search(context.broadcast(items)), schema))
    return reduce(DataFrame.unionAll, parts).withColumnRenamed("_item", item)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the score and place of the copy."""
    docs, items = (tables.read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return benchmark_copies(docs, items)
