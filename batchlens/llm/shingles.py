"""Word shingles of whole texts as 64-bit hashes, computed a block of texts at a time.

Words are runs of characters other than the six ASCII white-space characters,
with A-Z lower-cased. A text's shingles are its runs of ``width`` words; a text
with fewer words has its whole word sequence as its only shingle, and a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text hashed at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The six ASCII white-space characters.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _all_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    return _all_powers(base, 2 * BLOCK_BYTES)[:n] if n <= 2 * BLOCK_BYTES else _all_powers.__wrapped__(base, n)


def blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts in lists of about ``BLOCK_BYTES``; a null text is empty."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def word_hashes(block: list[bytes], spaces: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the number of words of each text.

    ``spaces`` tells for each byte value whether it separates words.
    """
    data = _LOWER[np.frombuffer(b"\n" + b"\n".join(block) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(spaces[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers, dtype=np.uint64)])
    # dividing by the power at the word's start makes its hash the same wherever it stands
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.cumsum([1] + [len(x) + 1 for x in block])
    return hashes, np.diff(np.searchsorted(starts, limits))


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring words."""
    n = max(len(words) - width + 1, 0)
    hashes = np.full(n, width, np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(_BASE) + words[k : k + n]
    return mix(hashes)


def shingles(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the hashes of its shingles in order, repeats included."""
    for block in blocks(texts):
        words, counts = word_hashes(block)
        hashes, start = runs(words, width), 0
        for count in counts.tolist():
            if count >= width:
                yield hashes[start : start + count - width + 1]
            else:
                yield runs(words[start : start + count], count) if count else words[:0]
            start += count


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order."""
    for found in shingles(texts, width):
        found = np.sort(found)
        yield found[np.concatenate([np.ones(min(len(found), 1), bool), found[1:] != found[:-1]])]
