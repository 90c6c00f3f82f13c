"""Byte-level BPE by rank-synchronous array merging.

Many texts lie in one array of characters, in which numpy finds where the
pre-tokens begin. Each distinct one is encoded once and remembered. New ones are
encoded together: their symbols lie in one flat array, and each pass merges the
lowest-rank pair of every pre-token at once, until none has a pair left. The ids
equal those of the `tokenizers` library for the same file, special strings inside
a text included.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.llm.text import FACTOR, mixed

#: Kinds of characters that the vocabulary's byte-level pre-tokenizer tells apart; anything else is 0.
SPACE = 3
KINDS = {1: regex.compile(r"\p{L}+"), 2: regex.compile(r"\p{N}+"), SPACE: regex.compile(r"\s+")}
#: What an apostrophe takes with it.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Slots of the table of merge rules, as a power of two.
SLOT_BITS = 20
NO_RANK = np.int32(1 << 30)
#: Characters of pre-tokens remembered at a time, which bounds a Python worker's memory.
REMEMBERED_CHARS = 2_500_000
#: Characters of text that are split at a time.
GROUP_CHARS = 2_000_000


def byte_symbols() -> dict[str, int]:
    """The printable stand-in of every byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    every = "".join(map(chr, range(len(kinds))))
    for kind, pattern in KINDS.items():
        for run in pattern.finditer(every):
            kinds[run.start() : run.end()] = kind
    return kinds


def pre_token_starts(chars: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which characters begin a pre-token, in texts that begin at `begins`.

    A pre-token is a run of one kind, with a blank before it if there is one. Other
    white space before a run stays alone. An apostrophe takes the ending of a short form.
    """
    kind = character_kinds()[chars]
    text = np.zeros(len(chars) + 3, bool)
    text[begins] = True
    starts = text.copy()
    starts[1 : len(chars)] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~text[1 : len(chars)]) + 1
    starts[after - 1] = True
    starts[after] = chars[after - 1] != ord(" ")
    marks = np.flatnonzero((chars == ord("'")) & starts[: len(chars)])
    for ending in ENDINGS:
        fits = marks[marks + len(ending) < len(chars)]
        for i, letter in enumerate(ending, 1):
            fits = fits[(chars[fits + i] == ord(letter)) & ~text[fits + i]]
        starts[fits + 1] = False
        starts[fits + len(ending) + 1] = True
    return starts[: len(chars)]


class BytePairEncoder:
    """Token ids of texts under one `tokenizers` file of a byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.size = len(vocab) + 1
        self.byte_id = np.zeros(256, np.int32)
        for symbol, byte in byte_symbols().items():
            self.byte_id[byte] = vocab[symbol]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        key = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(key)
        self.key, self.rank = key[order], order.astype(np.int32)
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.slots[self.slot(self.key)] = np.arange(len(pairs))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.held = 0

    def forget(self) -> None:
        """Drop the remembered pre-tokens; a reused Python worker would keep them otherwise."""
        self.known.clear()
        self.held = 0

    def slot(self, key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * FACTOR) >> np.uint64(64 - SLOT_BITS)

    def ranks(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge rank of the pairs that start at `at`; NO_RANK where a pre-token ends or no rule fits."""
        after = np.minimum(at + 1, len(ids) - 1)
        key = ids[at].astype(np.int64) * self.size + ids[after]
        found = self.slots[self.slot(key)]
        fits = self.key[found] == key
        shared = np.flatnonzero(~fits & (found >= 0))  # another rule has the slot
        found[shared] = np.minimum(np.searchsorted(self.key, key[shared]), len(self.key) - 1)
        fits[shared] = self.key[found[shared]] == key[shared]
        fits &= (owner[at] == owner[after]) & (after > at)
        return np.where(fits, self.rank[found], NO_RANK)

    def merge(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens in one array, and how many each has."""
        length = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        ids = self.byte_id[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        owner = np.repeat(np.arange(len(pre_tokens), dtype=np.int32), length)
        place = np.arange(len(ids), dtype=np.int32)  # where a symbol began, to put finished pre-tokens back in order
        rank = self.ranks(ids, owner, place) if len(ids) else ids
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(ids)]))
            live = lowest < NO_RANK
            if not live.all():
                done.append((place[~live], ids[~live]))
                ids, owner, place, rank, lowest = (x[live] for x in (ids, owner, place, rank, lowest))
                if not len(ids):
                    break
            hit = rank == lowest
            if (hit[1:] & hit[:-1]).any():  # "aaa": of overlapping pairs, every other one from the left
                index = np.arange(len(hit))
                start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], index, 0))
                hit &= (index - start) % 2 == 0
            ids[hit] = self.merged[rank[hit]]
            keep = ~np.r_[False, hit[:-1]]
            ids, owner, place, rank, hit = (x[keep] for x in (ids, owner, place, rank, hit))
            changed = np.flatnonzero(hit | np.r_[hit[1:], False])
            rank[changed] = self.ranks(ids, owner, changed)
        if not done:
            return np.zeros(0, np.int32), length
        place, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(place, kind="stable")
        ends = np.cumsum(length)
        upto = np.searchsorted(place[order], ends)
        return ids[order], np.diff(np.r_[0, upto])

    def learn(self, pre_tokens: list[str]) -> None:
        """Encode pre-tokens not met before, all at once."""
        ids, counts = self.merge([x.encode() for x in pre_tokens])
        data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
        self.known.update(zip(pre_tokens, [data[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))

    def split(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct pre-tokens of some texts, which of them stand in the texts, and how many each text has."""
        parts, ends, special = [], [], []
        for text in texts:
            if self.special_pattern and any(s in text for s in self.special):
                own = self.special_pattern.split(text)
                special += range(len(parts) + 1, len(parts) + len(own), 2)
                parts += own
            else:
                parts.append(text)
            ends.append(len(parts))
        whole = "".join(parts)
        if not whole:
            return [], np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        chars = np.frombuffer(whole.encode("utf-32-le"), "<u4")
        bounds = np.cumsum([0, *map(len, parts)])
        begins = pre_token_starts(chars, bounds[bounds < len(chars)])
        for i in special:
            begins[bounds[i] + 1 : bounds[i + 1]] = False
        first = np.flatnonzero(begins)
        size = np.diff(np.r_[first, len(chars)])
        place = np.arange(len(chars)) - np.repeat(first, size)
        hashes = np.add.reduceat(mixed(chars * FACTOR + place.view(np.uint64)), first)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        found = [whole[a:b] for a, b in zip(first[one].tolist(), (first + size)[one].tolist(), strict=True)]
        return found, which, np.diff(np.searchsorted(first, np.r_[0, bounds[ends]]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        begin, held = 0, 0
        for i, text in enumerate(texts):
            held += len(text)
            if held >= GROUP_CHARS or i == len(texts) - 1:
                yield from self.encode_group(texts[begin : i + 1])
                begin, held = i + 1, 0

    def encode_group(self, texts: list[str]) -> Iterator[bytes]:
        present, which, counts = self.split(texts)
        new = [x for x in present if x not in self.known]
        self.held += sum(map(len, new))
        if self.held > REMEMBERED_CHARS:  # keep what these texts use, which has the frequent words
            self.known = {x: self.known[x] for x in present if x in self.known}
            self.held = sum(map(len, present))
        for s in self.special.keys() & set(new):
            new.remove(s)
            self.known[s] = self.special[s].to_bytes(4, "little")
        if new:
            self.learn(new)
        data = [self.known[x] for x in present]
        size = np.fromiter(map(len, data), np.int64, len(data)) // 4
        first = np.cumsum(size) - size
        ends = np.r_[0, np.cumsum(size[which])]
        places = np.repeat(first[which] - ends[:-1], size[which]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(data), "<u4")[places]
        bounds = ends[np.r_[0, np.cumsum(counts)]].tolist()
        for a, b in zip(bounds, bounds[1:], strict=False):
            yield ids[a:b].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """One encoder per file and Python worker."""
    return BytePairEncoder(path)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """How many tokens a text has; a null text counts as empty."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(tokenizer_file)
        for texts in batches:
            yield pd.Series([len(ids) // 4 for ids in bpe.encode(texts.tolist())], dtype="int64")
        bpe.forget()

    return count(F.coalesce(text, F.lit("")))
