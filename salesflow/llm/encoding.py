"""Token ids of whole batches of text by a public byte-level tokenizer."""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from salesflow.llm.textarrays import SPACED_WORD, Words, hash_words, text_bytes

#: Distinct chunks whose tokens a Python worker remembers.
REMEMBERED = 500_000

#: Where a byte-level tokenizer splits text before it merges bytes.
SPLITS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a JSON file; where a text holds the string of a special token, it is that token.

    Such files write each byte as one visible character: printable Latin-1 as itself, the others from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLITS, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Tokens of whole texts, and of the chunks that texts can be cut into; each distinct chunk is encoded once.

    A byte-level tokenizer never joins a word with the white space after it, so a text may be cut before white space
    that follows a visible character, encoded in parts and put together again.
    """

    _made: dict[str, Encoder] = {}

    def __init__(self, path: str):
        self.path = path
        self.fast = load_tokenizer(path)
        self.keys, self.known, self.again = np.zeros(0, np.uint64), np.zeros(0, object), np.zeros(0, bool)

    @classmethod
    def of(cls, path: str) -> Encoder:
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    @cached_property
    def patient(self) -> Tokenizer:
        """The same tokenizer, slower, for what the fast one can't split."""
        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> np.ndarray:
        """The token ids of one text."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million white space characters in a row
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and where each text's begin (one more offset than texts)."""
        ids = [self.ids(text or "") for text in column.to_pylist()]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)])

    def chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the texts can be cut, which distinct chunk follows each cut, and the token ids of these."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~SPACED_WORD[data[1:]] & _visible(data)[:-1]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        chunks = Words(starts, ends, starts, starts)
        distinct, first, which = np.unique(hash_words(data, chunks), return_index=True, return_inverse=True)
        return starts, which, self._tokens(distinct, data, starts[first], ends[first])

    def _tokens(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        result = np.empty(len(keys), object)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            new = self.keys[at] != keys
            self.again[at[~new]] = True
            result[:] = self.known[at]
        new = np.flatnonzero(new)
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        made = np.empty(len(new), object)
        for k, text in enumerate(texts):
            made[k] = self.ids(text)
        result[new] = made
        if 100 * len(new) < len(self.keys):
            return result  # too few to sort them in
        if len(self.keys) + len(new) > REMEMBERED:  # forget what no later batch has used
            kept = self.again if self.again.sum() < REMEMBERED // 2 else np.zeros(len(self.keys), bool)
            self.keys, self.known = self.keys[kept], self.known[kept]
            self.again = np.zeros(len(self.keys), bool)
        merged = np.concatenate([self.keys, keys[new]])
        order = np.argsort(merged)
        self.keys, self.known = merged[order], np.concatenate([self.known, made])[order]
        self.again = np.concatenate([self.again, np.zeros(len(new), bool)])[order]
        return result


def _visible(data: np.ndarray) -> np.ndarray:
    """Whether a byte surely ends a visible character: no control byte, and not the end of Unicode white space."""
    sure = data > 0x20
    sure[1:] &= ~((data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0)))
    lead, second = data[:-2], data[1:-1]
    space = (lead == 0xE1) & (second == 0x9A) | (lead == 0xE2) & ((second == 0x80) | (second == 0x81)) | (lead == 0xE3) & (second == 0x80)
    sure[2:] &= ~space
    return sure
