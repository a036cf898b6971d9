"""Near-duplicate groups and fingerprints against brute force on small invented texts."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm import fingerprints, ngram_join
from batchlens.llm.components import components
from batchlens.llm.shingles import shingle_sets


def _texts():
    """Made-up texts: near copies, exact copies, a passage that many share, and odd ones."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(5000)]
    text = lambda n: [draw.choice(words) for _ in range(n)]
    passage, rows = text(60), []
    for _ in range(25):
        base = text(draw.randint(30, 200))
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    rows += [" ".join(text(40) + passage + text(40)) for _ in range(30)]
    rows += ["Same Text here", "same  text\there", "same text", "", " \n ", None, None, "İ", "one two three four five", rows[0], rows[0]]
    return [(k, row) for k, row in enumerate(rows)]


def _brute_force(rows):
    def shingles(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block_shingles", [2_000_000, 300])
def test_groups_equal_brute_force(spark, block_shingles):
    rows = _texts()
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("clashing name")).repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(documents, block_shingles).collect()}
    assert found == _brute_force(rows)


def test_texts_of_common_passages_are_soon_told_apart():
    # 100 times as many comparisons would be needed if every text met every other
    draw = np.random.default_rng(1)
    passages = [draw.integers(0, 2**62, 40) for _ in range(1500)]
    sets = [np.unique(np.concatenate([passages[k] for k in draw.choice(1500, 4, replace=False)])) for _ in range(6000)]
    sets += [np.concatenate([sets[0][:-9], [1, 2]]), np.concatenate([sets[6000 - 1][:-9], [3]])]
    block = ngram_join.Block(np.array([len(s) for s in sets]), sets, [s[: len(s) // 4 + 1] for s in sets])
    started = time.process_time()
    first, partner, _ = block.clusters()
    assert time.process_time() - started < 20
    assert first[6000] == partner[6000] == 0 and first[6001] == 5999 and len(set(first.tolist())) == 6000


def test_groups_of_an_empty_table_and_of_rows_without_ids(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    repeated = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)]
    found = ngram_join.similar_groups(spark.createDataFrame(repeated, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 0, 2)]


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 99), (99, 98), (200, 200)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 98: 98, 99: 98, 100: 98, 200: 200}


def test_signatures_estimate_the_overlap_of_shingles():
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words), " ".join(words[40:]), " ".join(f"v{k}" for k in range(400)), "", None]
    sets, rows = list(shingle_sets(texts)), fingerprints.signatures(texts)
    true = len(np.intersect1d(sets[0], sets[1])) / len(np.union1d(sets[0], sets[1]))
    assert abs((rows[0] == rows[1]).mean() - true) < 0.12
    assert (rows[0] == rows[2]).mean() < 0.05 and (rows[3] == rows[4]).all()


def test_edited_texts_take_the_next_document(spark):
    rows = [(k * 3, text) for k, text in enumerate(["abcdefg", "", None, "xy", "ÄÖ 😀 ü", "12345"] * 5)]
    spread = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(spread).collect()}
    order = sorted(((i, text or "") for i, text in rows), reverse=True)
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_linked_pairs_are_verified(spark):
    rows = _texts()
    groups = _brute_force(rows)
    pairs = fingerprints.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert pairs and all(r["similarity"] >= 0.75 and groups[r["left_id"]][1] == groups[r["right_id"]][1] for r in pairs)


def test_pairs_reach_every_document_with_a_partner(spark):
    # made-up texts, the last of which have no partner but an exact copy
    rows = [*_texts(), (900, "alone but for a copy of it"), (901, "alone but for a copy of it")]
    pairs = fingerprints.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["node"]: r["component"] for r in components(pairs.selectExpr("left_id a", "right_id b")).collect()}
    assert {k: found.get(k, k) for k, _ in rows} == {k: group for k, (_, group) in _brute_force(rows).items()}


@pytest.mark.parametrize("block_shingles", [2_000_000, 2_000])
def test_pairs_connect_every_edited_copy(spark, block_shingles):
    # made-up texts: every copy is like the base, but no copy is like another
    draw, base, rows = random.Random(1), [f"w{k}" for k in range(400)], []
    for k in range(60):
        copy = list(base)
        for place in draw.sample(range(5, 395), 10):
            copy[place] = f"x{k}"
        rows.append((k + (k >= 30), " ".join(copy)))
    rows.append((30, " ".join(base)))
    pairs = fingerprints.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), block_shingles=block_shingles)
    found = {r["node"]: r["component"] for r in components(pairs.selectExpr("left_id a", "right_id b")).collect()}
    assert found == {k: group for k, (_, group) in _brute_force(rows).items()} == dict.fromkeys(range(61), 0)
