"""Texts cut into the pieces that tokenizers treat separately, and results remembered per piece.

A byte-level BPE tokenizer never merges across its pre-tokens, and a
sentencepiece BPE model none across the start of a word. So a text's tokens
are those of its pieces in order, and a piece that occurs again needs no
second look.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterable, Iterator

import regex
from tokenizers import Tokenizer

from kassa.llm.bpe import SPLIT, unsure_characters

#: Before such a space both kinds of tokenizer start a new piece, whatever else the text holds.
BREAK = regex.compile(r"(?<=[!-~]) (?=[!-~])")


def text_parts(text: str, size: int) -> Iterator[str]:
    """The text in parts of about ``size`` characters that can be tokenized one by one; all but the first start with a space.

    A text without a single space between printable ASCII characters stays in one part.
    """
    start = 0
    while (found := BREAK.search(text, start + size)) is not None:
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


class Remembered:
    """What ``compute`` returned for a piece of text; all is forgotten once the pieces add up to ``limit`` characters."""

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 1 << 22):
        self.compute, self.limit, self.held, self.known = compute, limit, 0, {}

    def __call__(self, pieces: list[str]) -> Iterator:
        """The results for ``pieces``, in their order."""
        new = set(pieces).difference(self.known)
        if new and self.held > self.limit:
            self.known.clear()
            self.held, new = 0, set(pieces)
        if new:
            self.held += sum(map(len, new))
            self.known.update(zip(new, self.compute(list(new))))
        return map(self.known.__getitem__, pieces)


class ByteLevelFile:
    """A tokenizer file (JSON) of the byte-level BPE kind, without normalisation or added spaces."""

    def __init__(self, content: bytes):
        self.library, self.spec, self._split = Tokenizer.from_buffer(content), json.loads(content), regex.compile(SPLIT)
        before = self.spec["pre_tokenizer"]
        if self.spec["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError("not a plain byte-level BPE tokenizer")

    def pre_tokens(self, text: str) -> list[str]:
        """The text's pieces as the library cuts them."""
        if text.isascii() or not unsure_characters().search(text):
            return self._split.findall(text)
        return [text[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    @functools.cached_property
    def byte_letters(self) -> dict[str, int]:
        """The byte that each letter in a token stands for: printable Latin-1 ones for themselves, those from 256 on for the rest."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(printable)]
        return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
