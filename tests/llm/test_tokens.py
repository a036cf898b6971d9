"""Tokenizers, packing and token files against their libraries and by round trips."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm import packing, token_files
from batchlens.llm.sentencepiece_codec import TEXTS, PieceCodec, decode_batches, decode_pieces, encode_batches, encode_pieces
from batchlens.llm.word_tokens import encoder

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "a  b\n\nc \t d", "x<|endoftext|>y", "İstanbul ΣΑΣ ς it's  can't　x\x1cy", "é é ﬁ ½ 12３ 漢字 😀😀 \r\n", "  \x85a\xa0b ", "a▁b </s>", "no-space" * 300]


def _spec(name):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_the_whole_text(name):
    own = encoder(_spec(name))

    @settings(max_examples=150, deadline=None)
    @given(st.text())
    def check(text):
        assert np.frombuffer(own.packed(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids

    @settings(max_examples=300, deadline=None)
    @given(st.text(" \n\tab'.1é\x1c\xa0"))
    def check_spaces(text):
        check.hypothesis.inner_test(text)

    check()
    check_spaces()
    for text in ODD:
        assert np.frombuffer(own.packed(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def _model():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_merged_ids_equal_those_of_the_library():
    from sentencepiece import SentencePieceProcessor

    texts = [*ODD, "The quick brown fox, and others; 1234 times.", " " * 40 + "x" + " " * 37, "aaaaaaaabbbbbbbbbb"]
    own = PieceCodec(_model())
    found = own.encode(texts)
    assert [ids.tolist() for ids in found] == SentencePieceProcessor(model_proto=_model()).encode(texts)
    assert [own.decode(ids.tolist()) for ids in found] == [text.replace("▁", " ") for text in texts]


def test_paths_have_the_largest_sum_of_scores():
    own = PieceCodec(_model())
    own.merges = False
    score = {own.text[i].decode(): s for i, s in zip(own.ids.tolist(), own.scores.tolist())}

    def best(word):
        return max((score[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in score), default=-1e18) if word else 0

    for word in ("the", "quick", "another", "ox"):
        ids = own.encode([word])[0].tolist()
        assert own.decode(ids) == word and sum(score[own.text[i].decode()] for i in ids) == best(f" {word}")


def test_pieces_of_null_texts(spark):
    documents = spark.createDataFrame([(1, None), (2, "hello there")], "doc_id long, text string")
    found = decode_pieces(encode_pieces(documents, _model()), _model()).orderBy("doc_id").collect()
    assert [(r["piece_ids"] == [], r["decoded"]) for r in found] == [(True, ""), (False, "hello there")]


def test_large_batches_pass_a_few_rows_at_a_time():
    texts = [None if k % 7 == 0 else f"text {k} é" for k in range(2 * TEXTS + 5)]
    ids = list(encode_batches([pa.array(texts, pa.string())], _model()))
    assert [len(some) for some in ids] == [TEXTS, TEXTS, 5]
    decoded = list(decode_batches([pa.concat_arrays([*ids, pa.array([None], ids[0].type)])], _model()))
    assert [len(some) for some in decoded] == [TEXTS, TEXTS, 6]
    assert [text for some in decoded for text in some.to_pylist()] == [*(text or "" for text in texts), None]


def test_words_stay_right_when_older_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr("batchlens.llm.sentencepiece_codec.REMEMBERED", 3)
    own, fresh = PieceCodec(_model()), PieceCodec(_model())
    for text in ("a b c d", "a e", "f g h i", "a b e f", "j k l m", "a j"):
        assert own.encode([text])[0].tolist() == fresh.encode([text])[0].tolist()
        assert len(own.known) + len(own.older) <= 12
        fresh.known, fresh.older = {}, {}


@given(st.integers(1, 32), st.integers(0, 300), st.randoms())
@settings(max_examples=60, deadline=None)
def test_packed_ids_come_back(bits, count, draw):
    ids = np.array([draw.randrange(2**bits) for _ in range(count)], "<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-count // 32) * 4 * bits
    assert token_files.unpack_ids(packed, bits, count).tolist() == ids.tolist()


def test_a_token_file_is_readable_from_any_document(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 7)
    documents = [(k * 2, np.arange(k % 5, dtype="<u4") + k) for k in range(20)]
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, 6)
    for doc_id, ids in documents:
        writer.add(doc_id, ids.tobytes())
    writer.finish()
    for first in range(21):
        found = [(i, ids.tolist()) for i, ids in token_files.read_token_file(out, len(out.getvalue()), 6, first)]
        assert found == [(i, ids.tolist()) for i, ids in documents[first:]]


def test_token_files_hold_all_documents_in_order(spark, tmp_dir):
    rows = [(5, "b a"), (1, None), (3, ""), (None, "left out"), (2, "Same words"), (9, "same words")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spec = _spec("word_bpe_49k.json")
    files = token_files.write_token_files(documents, spec, 2, 49_408, f"{tmp_dir}/tokens")
    found = sorted(map(tuple, token_files.read_token_files(files, 49_408).collect()))
    want, start = [], 0
    for doc_id, text in sorted(row for row in rows if row[0]):
        ids = encoder(spec).packed(text) + np.array([2], "<u4").tobytes()
        want.append((doc_id, start, len(ids) // 4, bytearray(ids)))
        start += len(ids) // 4
    assert found == want


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=12))
@settings(max_examples=200, deadline=None)
def test_plans_fill_sequences_without_gaps(counts):
    used = {}
    ranks = {length: set() for length in counts}
    for length, first, many, sequence, offset in packing.plan_sequences(counts, 30):
        for k in range(many):
            ranks[length].add(first + k)
            used.setdefault(sequence + k, []).append((offset, length))
    assert {length: len(found) for length, found in ranks.items()} == counts
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 30
    total = sum(length * count for length, count in counts.items())
    assert not used or len(used) <= 1.7 * total / 30 + 1 or min(counts) > 7


def test_documents_are_cut_and_packed_whole(spark):
    rows = [(k, "word " * (k * 3)) for k in range(12)] + [(50, None), (50, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.cut_documents(documents, _spec("byte_bpe_50k.json"), end_id=0, capacity=8)
    packed = packing.pack_pieces(pieces, capacity=8).collect()
    by_document = {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["length"] == 8 or r["piece"] == 0
        by_document.setdefault(r["doc_id"], b"")
        by_document[r["doc_id"]] += bytes(r["ids"])
    own = encoder(_spec("byte_bpe_50k.json"))
    assert by_document == {k: (own.packed(text) + bytes(4)) * (2 if k == 50 else 1) for k, text in rows}
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == len(packed)
    empty = packing.pack_pieces(packing.cut_documents(documents.limit(0), _spec("byte_bpe_50k.json"), 0, 8), 8)
    assert empty.collect() == []
