"""Source divergence against a plain count of all words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from batchlens.llm.source_divergence import LONG_WORD, number_words, source_divergence, word_slices

SCHEMA = "text string, lang string, source string, item string"
UPPER = {k: k + 32 for k in range(65, 91)}


def _expected(rows, least, top):
    words, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        words[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    out = set()
    for lang in {lang for lang, _ in words}:
        kept = [w for w, n in texts[lang].items() if n >= least]
        sources = {s: words[lang, s] for g, s in words if g == lang}
        whole = sum(sources.values(), Counter())

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}

        of = {s: shares(c) for s, c in sources.items()}
        base = shares(whole)
        for s, mine in of.items():
            parts = {
                "pair": {o: sum(abs(mine[w] - theirs[w]) for w in kept) for o, theirs in of.items() if o != s},
                "term": {w: mine[w] - base[w] for w in kept if sources[s][w] and mine[w] > base[w]},
            }
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1) if part == "pair" or k <= top}
    return out


def _rows():
    """Made-up texts of few words, some beyond ASCII, with odd rows among them."""
    draw = random.Random(3)
    words = "sun Moon über naïve 日本 a aaaaaaaa aaaaaaaab aaaaaaaabaaaaaaaac x1y rain-bow".split() + ["z" * 90, "z" * 91]
    rows = []
    for k in range(160):
        weights = [draw.random() ** (1 + k % 4) for _ in words]
        text = " ".join(draw.choices(words, weights, k=draw.randrange(1, 40)))
        rows.append((text, draw.choice(["en", "de", None]), f"s{draw.randrange(5)}", "x"))
    return [*rows, rows[0], rows[0], (None, "en", None, "x"), ("", "fr", "s1", "x"), ("12 34", "fr", "s2", "x"), ("lonely", "it", "s1", None)]


def test_equals_a_plain_count(spark):
    rows = _rows()
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), least_documents=9, top=4).collect()
    assert {tuple(r) for r in got} == _expected(rows, 9, 4)
    assert len(got) == len({tuple(r) for r in got})


def test_many_sources_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("batchlens.llm.source_divergence.COMPARED_SOURCES", 2)
    monkeypatch.setattr("batchlens.llm.source_divergence.COMPARED_TERMS", 3)
    rows = _rows()
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=9, top=4).collect()
    assert {tuple(r) for r in got} == _expected(rows, 9, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_words_are_numbered_by_their_bytes():
    draw = random.Random(1)
    words = ["".join(draw.choices("ab", k=draw.choice([1, 7, 8, 9, 16, 17, LONG_WORD, LONG_WORD + 1]))) for _ in range(800)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends = word_slices(data, np.array([0, len(data)]))
    numbers = number_words(data, starts, ends).tolist()
    assert len(numbers) == len(words) and len(set(numbers)) == len(set(words)) == len(set(zip(words, numbers, strict=True)))
