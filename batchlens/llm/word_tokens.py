"""Token ids of whole texts, encoding each distinct word once.

A byte-pair tokenizer splits text into words before it merges anything, and
words repeat, so a text's ids are its words' ids joined. Where ids follow the
order of merges, as is usual, words are merged by ``tiktoken``, which is the faster
library. Ids are the same as those of encoding the text at once with
``tokenizers``, without special tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache

import regex

#: Unicode white space, as the inside of a character class.
SPACES = "\t-\r \x85\xa0  -     　"

#: The word pattern that byte-level tokenizers use unless their file states one.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct stretches kept in memory; beyond that the cache starts anew.
CACHE_ENTRIES = 160_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def _merger(stated: dict) -> Callable[[str], Iterable[int]] | None:
    """A function from a word to its ids, or None if ids don't follow the order of merges."""
    import tiktoken

    vocabulary, suffix = stated["model"]["vocab"], stated["model"]["end_of_word_suffix"] or ""
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in stated["model"]["merges"])
    merged = [vocabulary["".join(pair)] for pair in pairs]
    letters = {letter: byte for byte, letter in _byte_letters().items()}
    special = {token["content"] for token in stated["added_tokens"]}
    # no text has the byte 255, so it can stand for a word's end; its merges come first
    end = b"\xff" if suffix else b""
    ranks = {}
    for piece, number in vocabulary.items():
        if piece not in special:
            ended = suffix and piece.endswith(suffix) and piece != suffix
            ranks[bytes(letters[c] for c in piece.removesuffix(suffix if ended else "")) + (end if ended else b"")] = number
    if merged != sorted(merged) or any(ranks.get(bytes([b]) + end, merged[0]) >= merged[0] for b in range(256)):
        return None
    merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
    return lambda word: merge(word.encode("utf-8") + end)


class _Stretches(dict):
    """Packed ids of a stretch of text that no word crosses the ends of, by what follows its ``prefix``."""

    def __init__(self, encode: Callable[[str], array], merge: Callable[[str], Iterable[int]], pattern: str, lower: bool, prefix: str = ""):
        self.prefix, self.encode, self.merge, self.split, self.lower = prefix, encode, merge, regex.compile(pattern).findall, lower

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        stretch = self.prefix + key
        if max(stretch, default="") >= "\u0250":
            # beyond Latin letters, libraries differ in what they compose and in what is a letter
            ids = self.encode(stretch)
        else:
            text = stretch.lower() if self.lower else stretch
            words = [text] if text.removeprefix(" ").isalpha() else self.split(text)
            ids = array("I", [number for word in words for number in self.merge(word)])
        self[key] = packed = ids.tobytes()
        return packed


class TextEncoder:
    """Ids of texts under a ``tokenizers`` file, given as its JSON."""

    def __init__(self, spec: str):
        self.spec = spec
        stated = json.loads(spec)
        self.special = [token["content"] for token in stated["added_tokens"]]
        self.stretches = self.after_space = None
        splitter, normalizer = stated["pre_tokenizer"] or {}, stated["normalizer"]
        steps = splitter.get("pretokenizers", [splitter])
        merge = _merger(stated) if stated["model"]["type"] == "BPE" and steps[-1].get("type") == "ByteLevel" else None
        if merge and splitter["type"] == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"] and not normalizer:
            # a word may take the one space before it; other white space stands alone
            self.stretches = _Stretches(self.whole, merge, BYTE_LEVEL_WORDS, lower=False)
            self.after_space = _Stretches(self.whole, merge, BYTE_LEVEL_WORDS, lower=False, prefix=" ")
            self.cut = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+").findall
        elif merge and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
            # white space separates words and is dropped
            kinds = [step["type"] for step in (normalizer or {}).get("normalizers", [])]
            if kinds == ["NFC", "Replace", "Lowercase"]:
                self.stretches = _Stretches(self.whole, merge, steps[0]["pattern"]["Regex"], lower=True)
                self.cut = re.compile(f"[^{SPACES}]+").findall

    @cached_property
    def tokenizer(self):
        """The library's own tokenizer, which few texts need."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.spec)

    def whole(self, text: str) -> array:
        """Ids of a text encoded at once."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)

    def packed(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return b""
        if self.stretches is None or any(token in text for token in self.special):
            return self.whole(text).tobytes()
        if self.after_space is not None and "  " not in text:
            # a single space always belongs to what follows it
            first, *others = text.split(" ")
            return self.stretches[first] + b"".join(map(self.after_space.__getitem__, others))
        if self.after_space is None and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
            # but for these four, ``split`` has the tokenizer's own idea of white space
            return b"".join(map(self.stretches.__getitem__, text.split()))
        return b"".join(map(self.stretches.__getitem__, self.cut(text)))


@lru_cache(maxsize=2)
def encoder(spec: str) -> TextEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(spec)
