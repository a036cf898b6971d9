"""Token ids in files of fixed-width integers, readable from any document on.

Each id takes as many bits as the vocabulary needs. A file holds blocks of whole
documents, one after the other, then an index: for each block its offset and
number of ids, and for each document its id and number of ids. The last 24 bytes
give the index's offset, the number of blocks and the number of documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.word_tokens import encoder

#: A block is closed once it has so many ids.
BLOCK_IDS = 1 << 18


def bits_for(vocabulary: int) -> int:
    """Bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each (32 at most), filled up to a multiple of 32 ids."""
    groups = np.zeros((-(-len(ids) // 32), 32), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), bits + 1), np.uint64)  # 32 ids fill ``bits`` words of 32 bits
    for place in range(32):
        word, shift = divmod(place * bits, 32)
        shifted = groups[:, place] << np.uint64(shift)
        words[:, word] |= shifted & np.uint64(0xFFFFFFFF)
        words[:, word + 1] |= shifted >> np.uint64(32)
    return words[:, :bits].astype("<u4").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``pack_ids``."""
    words = np.frombuffer(data, "<u4").reshape(-1, bits).astype(np.uint64)
    words = np.concatenate([words, np.zeros((len(words), 1), np.uint64)], axis=1)
    groups = np.empty((len(words), 32), "<u4")
    for place in range(32):
        word, shift = divmod(place * bits, 32)
        both = words[:, word] | words[:, word + 1] << np.uint64(32)
        groups[:, place] = both >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return groups.reshape(-1)[:count]


class TokenFileWriter:
    """Writes documents one by one and the index at the end."""

    def __init__(self, out: BinaryIO, bits: int):
        self.out, self.bits, self.offset = out, bits, 0
        self.waiting: list[bytes] = []
        self.blocks: list[tuple[int, int]] = []
        self.documents: list[tuple[int, int]] = []
        self.open_ids = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.waiting.append(ids)
        self.documents.append((doc_id, len(ids) // 4))
        self.open_ids += len(ids) // 4
        if self.open_ids >= BLOCK_IDS:
            self._close_block()

    def _close_block(self) -> None:
        data = pack_ids(np.frombuffer(b"".join(self.waiting), "<u4"), self.bits)
        self.out.write(data)
        self.blocks.append((self.offset, self.open_ids))
        self.offset, self.open_ids, self.waiting = self.offset + len(data), 0, []

    def finish(self) -> None:
        if self.waiting:
            self._close_block()
        index = np.array(self.blocks + self.documents, "<i8").tobytes()
        self.out.write(index + np.array([self.offset, len(self.blocks), len(self.documents)], "<i8").tobytes())


def read_token_file(source: BinaryIO, size: int, bits: int, first: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """Documents of a file of ``size`` bytes from number ``first`` on, as (id, token ids)."""
    source.seek(size - 24)
    start, n_blocks, n_documents = np.frombuffer(source.read(24), "<i8").tolist()
    source.seek(start)
    index = np.frombuffer(source.read(size - 24 - start), "<i8").reshape(-1, 2)
    blocks, documents = index[:n_blocks], index[n_blocks:]
    ends = np.cumsum(documents[:, 1])
    block_ends = np.cumsum(blocks[:, 1])
    at = first
    for (offset, count), end in zip(blocks.tolist(), block_ends.tolist(), strict=True):
        stop = int(np.searchsorted(ends, end, "right"))
        if stop <= at:
            continue  # the documents before ``first`` are not read
        source.seek(offset)
        ids = unpack_ids(source.read(-(-count // 32) * 4 * bits), bits, count)
        for k in range(at, stop):
            place = int(ends[k]) - (end - count)
            yield int(documents[k, 0]), ids[place - int(documents[k, 1]) : place]
        at = stop


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, vocabulary: int, folder: str) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) into files in ascending order of ids.

    ``tokenizer`` is the JSON of a ``tokenizers`` file. ``end_id`` follows each
    document; a null text has nothing else. Rows without an id are left out.
    Returns one row per file: ``path``, ``first_id``, ``n_documents`` and
    ``n_ids``, also stored as ``files`` in ``folder``. A task that runs twice
    writes two files, of which only one is listed.
    """
    spec = documents.sparkSession.sparkContext.broadcast(tokenizer)
    bits, end = bits_for(vocabulary), np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        store, root = FileSystem.from_uri(folder) if ":" in folder else FileSystem.from_uri(f"file://{folder}")
        store.create_dir(root, recursive=True)
        name, packed = f"tokens-{uuid.uuid4().hex}.bin", encoder(spec.value).packed
        with store.open_output_stream(f"{root}/{name}") as out:
            writer = TokenFileWriter(out, bits)
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                    writer.add(doc_id, packed(text) + end)
            writer.finish()
        if writer.documents:
            n_ids = sum(n for _, n in writer.documents)
            yield pd.DataFrame([(f"{folder}/{name}", writer.documents[0][0], len(writer.documents), n_ids)])

    ordered = documents.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(write, "path string, first_id long, n_documents long, n_ids long").write.parquet(f"{folder}/files")
    return documents.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, vocabulary: int) -> DataFrame:
    """All documents of the files that ``write_token_files`` lists.

    Returns ``doc_id``, ``start`` (the number of ids of all documents before it),
    ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers.
    """
    bits, tasks = bits_for(vocabulary), max(1, files.count())
    # one row per file, so one task can add them up
    before = F.sum("n_ids").over(Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("start", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        for path, start in ((path, start) for batch in batches for path, start in zip(batch["path"], batch["start"], strict=True)):
            store, name = FileSystem.from_uri(path if ":" in path else f"file://{path}")
            rows, size = [], 0
            with store.open_input_file(name) as source:
                for doc_id, ids in read_token_file(source, source.size(), bits):
                    rows.append((doc_id, start, len(ids), ids.tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size > BLOCK_IDS:
                        yield pd.DataFrame(rows)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows)

    return placed.select("path", "start").repartitionByRange(tasks, "start", "path").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
