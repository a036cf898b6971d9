"""The filter audit against a run of every order, document by document."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from batchlens.llm.filter_audit import audit_filters, potentials, removed_by

DOCUMENTS = "doc_id long, text string, lang string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def _fails(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": is_copy,
    }


def _expected(documents, labels):
    first = {}
    for doc_id, text, *_ in documents:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    judged = [(lang or "", _fails(text or "", doc_id > first[text or ""]), doc_id) for doc_id, text, lang, _ in documents]
    good, toxic = ({d for d, *flags in labels if flags[k] == 1} for k in (0, 1))
    out, shapley = {}, Counter()
    for part in {part for part, *_ in judged}:
        for order in permutations("ABCDE"):
            left = [(fails, doc_id) for p, fails, doc_id in judged if p == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [doc_id for fails, doc_id in left if fails[name]]
                left = [x for x in left if not x[0][name]]
                failing = sum(fails[name] for fails, _ in everything)
                alone = sum(fails[name] and sum(fails.values()) == 1 for fails, _ in everything)
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, len(good & set(gone)), len(toxic & set(gone))]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def _documents():
    """Made-up texts that fail different filters; some are copies, some empty, and an extra column bears a name used inside."""
    draw = random.Random(8)
    texts = [None, "", " \t ", "SHOUT"]
    for k in range(40):
        words = [f"w{draw.randrange(40 + 500 * (k % 2))}" for _ in range(draw.choice([5, 99, 100, 180]))]
        if k % 5 == 0:
            words = [w.upper() + "X" for w in words]
        texts.append(draw.choice([" ", "\n", "  "]).join(words) + draw.choice(["", "", " |"]))
    return [(k, draw.choice(texts), draw.choice(["en", "de", None]), "x") for k in range(150)]


def test_equals_a_run_of_every_order(spark):
    documents = _documents()
    labels = [(k, k % 2, k // 2 % 2 if k % 7 else None) for k in range(0, 160, 3)]
    got = audit_filters(spark.createDataFrame(documents, DOCUMENTS).repartition(4), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _expected(documents, labels)
    assert len(got) == 3 * 120 * 5


def test_repeated_rows_and_labels_count_as_stated(spark):
    documents = spark.createDataFrame([(1, "same", "en", "")] * 3 + [(None, "same", "en", "")], DOCUMENTS)
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0), (None, 1, 1)], LABELS)
    row = audit_filters(documents, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (1, 3, 2, 2)


def test_empty_table(spark):
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).isEmpty()


def test_potential_differences_share_out_all_removed():
    counts = np.random.default_rng(2).integers(0, 50, (16, 1))
    removed = removed_by(counts)
    assert removed[:, 0].tolist() == [sum(int(counts[m, 0]) for m in range(16) if m & mask) for mask in range(16)]
    potential = potentials(removed[:, 0])
    assert sum(potential[15] - potential[15 ^ 1 << k] for k in range(4)) == 24 * removed[15, 0]
