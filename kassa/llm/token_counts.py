"""Token counts of texts for a byte-level BPE tokenizer, without making the tokens.

Many pre-tokens are merged at once. Their symbols lie one after the other in
one numpy array. In each step every pre-token applies its own lowest-ranked
pair, wherever it occurs in it, and leaves the array once none of its pairs can be
merged. How many symbols were left is its number of tokens.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.vocabularies import ByteLevelFile, Remembered, text_parts

#: Texts are cut and counted in groups of about so many characters, which bounds a task's memory.
GROUP = 1 << 20


class Merges:
    """The merge rules of a tokenizer file as arrays, sorted by pair."""

    def __init__(self, file: ByteLevelFile):
        model = file.spec["model"]
        vocab, rules = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size, self.none = max(vocab.values()) + 1, len(rules)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in file.byte_letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in rules], np.int64)
        self.order = np.argsort(pairs)
        self.pairs, self.made = pairs[self.order], np.array([vocab[a + b] for a, b in rules], np.int64)

    def ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place ``at``; ``none`` where there is no rule or the pre-token ends."""
        following = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * self.size + symbols[following]
        place = np.minimum(np.searchsorted(self.pairs, pair), self.none - 1)
        mergeable = (self.pairs[place] == pair) & (owner[at] == owner[following]) & (following > at)
        return np.where(mergeable, self.order[place], self.none)

    def count(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        return self.count_bytes([p.encode() for p in pieces])

    def count_bytes(self, parts: list[bytes]) -> np.ndarray:
        left = np.array([len(p) for p in parts], np.int64)
        symbols, owner = self.byte_ids[np.frombuffer(b"".join(parts), np.uint8)], np.repeat(np.arange(len(parts)), left)
        rank = self.ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            merging = (rank == lowest) & (rank < self.none)
            # Of overlapping equal pairs, as in "aaa", the first, third and so on are merged.
            place = np.arange(len(rank))
            run = np.maximum.accumulate(np.where(merging & ~np.concatenate([[False], merging[:-1]]), place, 0))
            first = np.flatnonzero(merging & ((place - run) % 2 == 0))
            left -= np.bincount(owner[first], minlength=len(left))
            symbols[first] = self.made[rank[first]]
            staying = lowest < self.none
            staying[first + 1] = False
            moved = np.cumsum(staying) - 1
            symbols, owner, rank = symbols[staying], owner[staying], rank[staying]
            changed = moved[first]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            rank[changed] = self.ranks(symbols, owner, changed)
        return left


class Counter:
    """Counts tokens with one tokenizer file; pre-tokens seen before are looked up."""

    def __init__(self, content: bytes):
        self.file = ByteLevelFile(content)
        merges = Merges(self.file)
        self.known = Remembered(lambda pieces: merges.count(pieces).tolist())
        added = self.file.spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("special tokens that depend on their surroundings are not supported")
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names)) or r"(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text. A special token's string in a text is that one token."""
        total = np.zeros(len(texts), np.int64)
        pieces, owners, size = [], [], 0

        def add() -> None:
            nonlocal pieces, owners, size
            per_piece = np.fromiter(self.known(pieces), np.int64, len(pieces))
            which, lengths = np.array(owners, np.int64).reshape(-1, 2).T
            ends = np.concatenate([[0], np.cumsum(per_piece)])[np.concatenate([[0], np.cumsum(lengths)])]
            np.add.at(total, which, np.diff(ends))
            pieces, owners, size = [], [], 0

        for i, text in enumerate(texts):
            sections = self.special.split(text)
            total[i] += len(sections) - 1
            for section in sections:
                for part in text_parts(section, GROUP):
                    found = self.file.pre_tokens(part)
                    pieces += found
                    owners.append((i, len(found)))
                    size += len(part)
                    if size > GROUP:
                        add()
        add()
        return total


@functools.cache
def counter(content: bytes) -> Counter:
    return Counter(content)


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """Number of tokens that the tokenizer file ``path`` (JSON, byte-level BPE) makes of a text.

    No tokens for the start or end are added, and nothing is cut off. Null
    counts as an empty text, which has no tokens. The file (1 to 2 MB) is read once on the driver.
    """
    with open(path, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(T.LongType())
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(counter(content.value).count(texts.to_pylist()), pa.int64())

    return of_batch(F.coalesce(text, F.lit("")))
