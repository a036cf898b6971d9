"""Texts to SentencePiece ids and back, many words at a time in numpy.

A text splits into words that start with their spaces; each distinct word is
encoded once. Words of equal length form a matrix and advance together: hashes
of substrings are looked up among the sorted hashes of all pieces. A unigram
model takes the path of pieces with the largest sum of scores (Viterbi). A
merge (BPE) model, whose scores are the order of merges, joins the two
neighbours that make the best piece until none do, since its ids are not those
of the largest sum; they equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct words after which a Python process starts a new memory and keeps only the one before it.
REMEMBERED = 100_000
#: Characters encoded together, and texts looked at together.
MATRIX_CHARS, TEXTS = 1 << 20, 256

#: Leading bits of a hash that lead to the few pieces it may stand for.
FIRST_BITS = 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Matrix:
    """Words of one length and the hashes of all their substrings."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)
        self.width = codes.shape[1]
        sums = np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, self.width + 1)[1:], axis=1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros((len(words), 1), np.uint64), sums], axis=1)
        self.inverse = _powers(_INVERSE, self.width + 1)

    def hashes(self, rows, start, end) -> np.ndarray:
        return (self.sums[rows, end] - self.sums[rows, start]) * self.inverse[start]


class PieceCodec:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.unknown = library.unk_id()
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in every if library.is_byte(i)}
        plain = [i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        pieces = [library.id_to_piece(i) for i in plain]
        keys = np.array([_Matrix([piece]).hashes(0, 0, len(piece)) for piece in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        # where the keys begin that share their first bits, and how many do at most
        self.first = np.searchsorted(self.keys, np.arange(1 << FIRST_BITS, dtype=np.uint64) << np.uint64(64 - FIRST_BITS)).astype(np.int32)
        self.most = int(np.diff(self.first, append=len(self.keys)).max())
        self.scores = np.array([library.get_score(i) for i in plain])[order]
        self.longest = max(map(len, pieces))
        self.merges = bool((self.scores == np.round(self.scores)).all())
        self.text = {i: library.id_to_piece(i).replace(SPACE, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.text |= {i: b"" for i in every if library.is_control(i)} | {self.unknown: " ⁇ ".encode()}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of pieces with these hashes, and whether there are any."""
        last = len(self.keys) - 1
        places = np.minimum(self.first[hashes >> np.uint64(64 - FIRST_BITS)], last)
        for _ in range(self.most - 1):
            places = np.minimum(places + (self.keys[places] < hashes), last)
        return places, self.keys[places] == hashes

    def _merged(self, words: _Matrix, count: int) -> np.ndarray:
        """For every word the ends of the pieces that start at each character, 0 where none starts."""
        width = words.width
        ends = np.tile(np.arange(1, width + 1), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        worth = np.full((count, width), -np.inf)

        def weigh(rows: np.ndarray, start: np.ndarray) -> None:
            """Set what joining the piece at ``start`` with the next one is worth."""
            middle = ends[rows, start]
            worth[rows, start] = -np.inf
            inside = middle < width
            rows, start, middle = rows[inside], start[inside], middle[inside]
            places, found = self._find(words.hashes(rows, start, ends[rows, middle]))
            worth[rows[found], start[found]] = self.scores[places[found]]

        rows = np.arange(count)
        weigh(np.repeat(rows, width - 1), np.tile(np.arange(width - 1), count))
        while len(rows):
            best = worth[rows].argmax(axis=1)
            going = worth[rows, best] > -np.inf
            rows, best = rows[going], best[going]
            gone = ends[rows, best]
            after = ends[rows, gone]
            ends[rows, best], ends[rows, gone], worth[rows, gone] = after, 0, -np.inf
            before[rows, after] = best
            led = best > 0
            weigh(np.concatenate([rows, rows[led]]), np.concatenate([best, before[rows[led], best[led]]]))
        return ends

    def _best_paths(self, words: _Matrix, count: int) -> np.ndarray:
        """Like ``_merged``, by the largest sum of scores; an unknown character costs more than any piece."""
        width, rows = words.width, np.arange(count)
        total = np.full((count, width + 1), -np.inf)
        total[:, 0] = 0
        back = np.zeros((count, width + 1), int)
        for end in range(1, width + 1):
            for start in range(max(0, end - self.longest), end):
                places, found = self._find(words.hashes(rows, np.full(count, start), end))
                score = np.where(found, self.scores[places], self.scores.min() - 10 if start == end - 1 else -np.inf)
                better = total[:, start] + score > total[:, end]
                total[better, end] = (total[:, start] + score)[better]
                back[better, end] = start
        ends, at = np.zeros((count, width), int), np.full(count, width)
        while len(rows):
            start = back[rows, at]
            ends[rows, start] = at
            rows, at = rows[start > 0], start[start > 0]
        return ends

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words that are not yet known, those of one length together."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            step = max(1, MATRIX_CHARS // length)
            for some in (group[k : k + step] for k in range(0, len(group), step)):
                matrix = _Matrix(some)
                ends = (self._merged if self.merges else self._best_paths)(matrix, len(some))
                rows, starts = np.nonzero(ends)
                places, found = self._find(matrix.hashes(rows, starts, ends[rows, starts]))
                ids = np.where(found, self.ids[places], -1).astype("<i4")
                bounds = np.searchsorted(rows, np.arange(len(some) + 1)).tolist()
                packed, whole = ids.tobytes(), (np.add.reduceat(~found, bounds[:-1]) == 0).tolist()
                for word, a, b, plain in zip(some, bounds, bounds[1:], whole, strict=False):
                    self.known[word] = packed[4 * a : 4 * b] if plain else self._with_bytes(word, starts[a:b], ids[a:b])

    def _with_bytes(self, word: str, starts: np.ndarray, ids: np.ndarray) -> bytes:
        """Spell unknown characters in bytes, if the model has these."""
        out: list[int] = []
        for start, piece in zip(starts.tolist(), ids.tolist(), strict=True):
            spelled = [self.bytes.get(b, self.unknown) for b in word[start].encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]
            out += [piece] if piece >= 0 else spelled
        return np.array(out, "<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of every text; none for a null or empty one."""
        split = [_words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = {word for words in split for word in words if word not in self.known}
        again = missing & self.older.keys()
        self.known.update((word, self.older[word]) for word in again)
        self._learn(missing - again)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the space that encoding puts before it."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per Python process."""
    return PieceCodec(model)


def _slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """A few rows at a time, so that no task holds the texts and ids of a whole batch as Python objects."""
    return (batch.slice(k, TEXTS) for batch in batches for k in range(0, len(batch), TEXTS))


def encode_batches(batches: Iterable[pa.Array], model: bytes) -> Iterator[pa.Array]:
    """The ids of all texts in order, in arrays of a few rows."""
    encode = codec(model).encode
    for some in _slices(batches):
        ids = encode(some.to_pylist())
        yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))


def decode_batches(batches: Iterable[pa.Array], model: bytes) -> Iterator[pa.Array]:
    """The texts of all rows of ids in order, in arrays of a few rows."""
    decode = codec(model).decode
    for some in _slices(batches):
        yield pa.array([decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in some], pa.string())


def encode_pieces(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``documents`` with ``piece_ids``, an array of ids; it is empty for a null or empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(batches, shared.value)

    return documents.withColumn("piece_ids", of(text))


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "piece_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ids; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decode_batches(batches, shared.value)

    return encoded.withColumn("decoded", of(ids))
