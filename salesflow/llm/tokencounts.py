"""Token counts that stay right while documents are edited, without encoding a whole document again.

A document is cut into leaves of about ``LEAF_CHUNKS`` words, at places where no token can cross.  A segment tree over
the leaves holds characters and tokens below each node.  An edit descends to the leaves that it touches, encodes
these and one more on either side, whose outer ends the edit can't move, and corrects the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import tables
from salesflow.llm.encoding import Encoder, default_tokenizer
from salesflow.llm.textarrays import sums, text_bytes

LEAF_CHUNKS = 64

COUNTED = "n_tokens long, leaf_chars array<int>, leaf_tokens array<int>"
UPDATED = COUNTED + ", n_edits long, n_encoded long"

#: What stands in for personal data: e-mail addresses, telephone numbers, and addresses of machines.
REDACTIONS = {
    r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+": "[email]",
    r"\+\d{1,3} \(\d{3}\) \d{3}-\d{4}": "[phone]",
    r"\b\d{1,3}(?:\.\d{1,3}){3}\b": "[address]",
}
#: Characters without one of which a text holds none of these.
_HINT = re.compile("[@0-9]")
_PERSONAL = regex.compile("|".join(f"({x})" for x in REDACTIONS))


class TokenTree:
    """A segment tree of the characters and tokens in a text's leaves."""

    def __init__(self, text: str, chars: list[int], tokens: list[int], count: Callable[[str], list[tuple[int, int]]]):
        self.text, self.count, self.encoded = text, count, 0
        self.size = 1 << max(len(chars) - 1, 0).bit_length()
        self.used = max(len(chars), 1)
        self.nodes = [[0, 0] for _ in range(2 * self.size)]
        for k, pair in enumerate(zip(chars, tokens, strict=True)):
            self.nodes[self.size + k] = list(pair)
        for k in range(self.size - 1, 0, -1):
            self._sum(k)

    def _sum(self, node: int) -> None:
        left, right = self.nodes[2 * node], self.nodes[2 * node + 1]
        self.nodes[node] = [left[0] + right[0], left[1] + right[1]]

    @property
    def n_tokens(self) -> int:
        return self.nodes[1][1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, first = 1, 0
        while node < self.size:
            node *= 2
            if at >= first + self.nodes[node][0] and self.nodes[node + 1][0]:
                first += self.nodes[node][0]
                node += 1
        return node - self.size, first

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end`` (excluded)."""
        low, first = self._leaf(start)
        high, last = self._leaf(max(end - 1, start))
        last += self.nodes[self.size + high][0]
        while low and first > 0:  # one more leaf that isn't empty on either side
            low -= 1
            first -= self.nodes[self.size + low][0]
            if self.nodes[self.size + low][0]:
                break
        while high + 1 < self.used:
            high += 1
            last += self.nodes[self.size + high][0]
            if self.nodes[self.size + high][0]:
                break
        part = self.text[first:start] + new + self.text[end:last]
        self.text = self.text[:first] + part + self.text[last:]
        self.encoded += len(part)
        chunks, leaves = self.count(part), high - low + 1
        for k in range(leaves):
            own = chunks[len(chunks) * k // leaves:len(chunks) * (k + 1) // leaves]
            self.nodes[self.size + low + k] = [sum(c for c, _ in own), sum(t for _, t in own)]
        low, high = low + self.size, high + self.size
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self._sum(node)

    def leaves(self) -> tuple[list[int], list[int]]:
        own = self.nodes[self.size:self.size + self.used]
        return [c for c, _ in own], [t for _, t in own]


def _chunk_counts(encoder: Encoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each chunk of the texts: where it starts, its characters, and its tokens."""
    starts, which, ids = encoder.chunks(data, offsets)
    tokens = np.fromiter(map(len, ids), np.int64, len(ids))[which]
    return starts, sums(data & 0xC0 != 0x80, np.append(starts, len(data))), tokens


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add each text's number of tokens and the leaves of its tree.

    A null or empty text has none.  Input columns named like a new one are replaced.
    """

    def measure(batch: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(batch.column(text))
        starts, chars, tokens = _chunk_counts(Encoder.of(tokenizer), data, offsets)
        first = np.searchsorted(starts, offsets)
        leaves = -(-np.diff(first) // LEAF_CHUNKS)
        row = np.repeat(np.arange(len(leaves)), leaves)
        begin = np.cumsum(leaves) - leaves
        bounds = np.append(first[row] + (np.arange(len(row)) - begin[row]) * LEAF_CHUNKS, len(starts))
        ends = pa.array(np.append(begin, len(row)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(sums(x, bounds), pa.int32())) for x in (chars, tokens)]
        return {"n_tokens": sums(tokens, first), "leaf_chars": lists[0], "leaf_tokens": lists[1]}

    return tables.annotated(docs, measure, COUNTED, text)


def edit_documents(counted: DataFrame, tokenizer: str, find_edits: Callable[[str], list[tuple[int, int, str]]], text: str = "text") -> DataFrame:
    """Apply edits to counted documents and bring their counts up to date.

    ``find_edits`` gives a text's edits as (start, end, new text) in characters, apart from each other.  Replaces the
    text and its counts, and adds the number of edits and of characters that had to be encoded again.
    """
    encoder_of = Encoder.of

    def count(part: str) -> list[tuple[int, int]]:
        data, offsets = text_bytes(pa.array([part]))
        _, chars, tokens = _chunk_counts(encoder_of(tokenizer), data, offsets)
        return list(zip(chars.tolist(), tokens.tolist(), strict=True))

    def measure(batch: pa.RecordBatch) -> dict:
        names = ("n_tokens", "leaf_chars", "leaf_tokens")
        columns = {name: batch.column(name).to_pylist() for name in names} | {text: batch.column(text).to_pylist()}
        columns |= {"n_edits": [0] * batch.num_rows, "n_encoded": [0] * batch.num_rows}
        for row, own in enumerate(columns[text]):
            edits = find_edits(own) if own else []
            if not edits:
                continue
            tree = TokenTree(own, columns["leaf_chars"][row], columns["leaf_tokens"][row], count)
            for start, end, new in sorted(edits, reverse=True):  # from the end, so that the places stay right
                tree.replace(start, end, new)
            chars, tokens = tree.leaves()
            values = (tree.n_tokens, chars, tokens, tree.text, len(edits), tree.encoded)
            for name, value in zip((*names, text, "n_edits", "n_encoded"), values, strict=True):
                columns[name][row] = value
        return columns

    return tables.annotated(counted, measure, f"`{text}` string, {UPDATED}", text)


def redactions(text: str) -> list[tuple[int, int, str]]:
    """Edits that replace personal data in a text."""
    names = list(REDACTIONS.values())
    if not _HINT.search(text):
        return []
    return [(m.start(), m.end(), names[m.lastindex - 1]) for m in _PERSONAL.finditer(text)]


def redacted_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens before and after personal data is redacted, and how much was encoded again for it."""
    tokenizer = tokenizer or default_tokenizer()
    docs = tables.read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer).withColumn("n_tokens_before", F.col("n_tokens"))
    edited = edit_documents(counted, tokenizer, redactions)
    return edited.select("doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_encoded")
