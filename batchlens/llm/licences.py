"""Licence notices found in documents by word-pair overlap with known notices.

Texts and notices are reduced to lower-case words without punctuation. A stretch
of text holds a notice if their sets of neighbouring word pairs have a Dice
coefficient (twice the shared pairs over the sum of both sizes) above a limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from batchlens.llm.shingles import blocks, runs, word_hashes

#: Wordings that state a licence without its name, with SPDX identifiers.
NOTICES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

#: What common licences are called where a text is put under them.
NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2 License", "Apache Software License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "0BSD": ("0BSD", "Zero-Clause BSD", "BSD Zero Clause License"),
    "ISC": ("ISC License", "ISC"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License v1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License v. 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "EPL 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"),
    "CC0-1.0": ("CC0", "Creative Commons CC0", "Creative Commons Zero", "CC0 1.0 Universal"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "OFL-1.1": ("SIL Open Font License", "SIL Open Font License, Version 1.1", "Open Font License"),
    "EUPL-1.2": ("EUPL 1.2", "EUPL, Version 1.2", "European Union Public Licence 1.2", "European Union Public Licence, Version 1.2"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "WTFPL": ("WTFPL",),
    "Unlicense": ("Unlicense",),
}
GNU = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.0", "2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
    "GFDL": ("Free Documentation License", ("1.1", "1.2", "1.3")),
}
CREATIVE_COMMONS = ("Attribution", "Attribution-ShareAlike", "Attribution-NonCommercial", "Attribution-NoDerivatives", "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-NoDerivatives")
#: How texts are put under a licence; what stands before these words does not matter.
PHRASES = ("under the {}", "under {}", "under a {}", "under an {}", "terms of the {}", "SPDX-License-Identifier: {}")
#: The same for names of one word, which may mean something else: "under MIT professors".
PLAIN_PHRASES = (*(f"{put} under {the}{{}}" for put in ("licensed", "released", "distributed", "available", "published") for the in ("", "the ")), "SPDX-License-Identifier: {}")


def _named() -> Iterator[tuple[str, str]]:
    """Licences and what they are called, every version by its own number."""
    for licence, names in NAMES.items():
        yield from ((licence, name) for name in (licence, *names))
    for short, (name, versions) in GNU.items():
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                for called in (f"GNU {name} version {number}", f"GNU {name} v{number}", f"GNU {name} {number}", f"{short} version {number}", f"{short} v{number}", f"{short}v{number}", f"{short} {number}", f"GNU {short} v{number}", f"GNU {short} version {number}"):
                    yield f"{short}-{version}", called
                    yield from ((f"{short}-{version}-or-later", called + later) for later in (" or later", " or any later version", " or (at your option) any later version"))
    for name in CREATIVE_COMMONS:
        code = "-".join({"Attribution": "BY", "ShareAlike": "SA", "NonCommercial": "NC", "NoDerivatives": "ND"}[part] for part in name.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            for called in {f"CC {code} {version}", f"Creative Commons {name} {version}", f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')} {version}", f"Creative Commons {code} {version}"}:
                yield f"CC-{code}-{version}", called


@lru_cache(maxsize=1)
def known_notices() -> tuple[tuple[str, str], ...]:
    """Whole licence texts, the notices they ask for, and every phrase that names a licence."""
    phrases = ((licence, name, PHRASES if len(name.split()) > 1 else PLAIN_PHRASES) for licence, name in _named())
    found = [*NOTICES, *((licence, phrase.format(name)) for licence, name, usual in phrases for phrase in usual)]
    for short, (name, versions) in GNU.items():
        for number, version in ((v.removesuffix(".0"), v) for v in versions):
            start = f"under the terms of the GNU {name} as published by the Free Software Foundation, "
            found.append((f"{short}-{version}", f"{start}version {number} of the License"))
            found.append((f"{short}-{version}-or-later", f"{start}either version {number} of the License, or any later version"))
            found.append((f"{short}-{version}-or-later", f"{start}either version {number} of the License, or (at your option) any later version"))
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files("batchlens.llm").joinpath("licence_texts").iterdir() if file.name.endswith(".txt")}
    # the Affero licence is the general one under its own name, with another section 13
    before, rest = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL").split("  13. Use with the GNU Affero")
    texts["AGPL-3.0"] = before + AFFERO_SECTION + rest[rest.index("  14. Revised Versions") :]
    return tuple(dict.fromkeys([*found, *sorted(texts.items())]))


AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software.
"""

#: Everything in ASCII but letters and digits separates words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words and how many each text has; both spellings of "license" count as one."""
    words, counts = word_hashes(block, PUNCTUATION)
    british, american = word_hashes([b"licence license"], PUNCTUATION)[0]
    return np.where(words == british, american, words), counts


def _pairs(text: str) -> np.ndarray:
    return runs(_words([text.encode()])[0], 2)


def dice(left: np.ndarray, right: np.ndarray) -> float:
    """Dice coefficient of two collections of pairs, each pair counted once; 0 if both are empty."""
    left, right = np.unique(left), np.unique(right)
    return 2 * len(np.intersect1d(left, right)) / max(1, len(left) + len(right))


def find_licences(documents: DataFrame, notices: tuple[tuple[str, str], ...] | None = None, limit: float = 0.8) -> DataFrame:
    """The licences stated in documents, each at the place where its wording is closest.

    ``documents`` has ``doc_id`` and ``text``; a null text states none. ``notices``
    are pairs of a licence and a wording, by default ``known_notices()``. A notice is
    sought in stretches of its own length. Texts and stretches with too few of its
    word pairs to reach ``limit`` are passed over without a comparison. Returns
    ``doc_id``, ``licence``, ``similarity``, and ``word`` and ``n_words``, the place
    and length of the stretch in words.
    """
    listed = [(name, _pairs(text)) for name, text in (known_notices() if notices is None else notices)]
    templates = documents.sparkSession.sparkContext.broadcast([(name, np.unique(pairs), len(pairs)) for name, pairs in listed if len(pairs)])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = templates.value
        every, numbers = np.unique(np.concatenate([pairs for _, pairs, _ in known]), return_inverse=True)
        # the notices that have a pair stand together, from its place in ``firsts``
        having = np.repeat(np.arange(len(known)), [len(pairs) for _, pairs, _ in known])[np.argsort(numbers, kind="stable")]
        firsts = np.concatenate([[0], np.cumsum(np.bincount(numbers))])
        # Dice can reach the limit only if so many of a notice's pairs are there
        needed = np.array([limit / (2 - limit) * len(pairs) for _, pairs, _ in known]) - 1e-9

        def likely(places: np.ndarray) -> list[int]:
            """Notices with enough pairs among those at ``places`` of ``every``."""
            places = np.unique(places)
            sizes = firsts[places + 1] - firsts[places]
            at = np.repeat(firsts[places] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            return np.flatnonzero(np.bincount(having[at], minlength=len(known)) >= needed).tolist()

        def matches(pairs: np.ndarray, near: np.ndarray, places: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
            for number in likely(places):
                name, wanted, length = known[number]
                width = min(length, len(pairs))
                hits = near[np.isin(pairs[near], wanted)]
                starts = np.unique(np.clip(hits, 0, len(pairs) - width))
                shared = np.searchsorted(hits, starts + width) - np.searchsorted(hits, starts)
                found = [(dice(pairs[k : k + width], wanted), -k) for k in starts[shared >= needed[number]].tolist()]
                if found and max(found)[0] >= limit:
                    yield name, max(found)[0], -max(found)[1], width + 1

        def weight(match: tuple[str, float, int, int]) -> tuple[float, float, int]:
            """A long wording outweighs a short one inside it, unless it is hardly above the limit."""
            _, similarity, _, n_words = match
            return n_words * (similarity - limit), similarity, n_words

        for batch in batches:
            ids, rows = iter(batch["doc_id"].astype("Int64")), []
            for block in blocks(batch["text"]):
                words, counts = _words(block)
                pairs = runs(words, 2)
                place = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
                marked = np.flatnonzero(every[place] == pairs)
                start = 0
                for count in counts.tolist():
                    doc_id, end = next(ids), start + max(count - 1, 0)
                    near = marked[np.searchsorted(marked, start) : np.searchsorted(marked, end)]
                    found = sorted(matches(pairs[start:end], near - start, place[near]), key=weight, reverse=True) if len(near) else []
                    stated = set()
                    for k, (name, similarity, word, n_words) in enumerate(found):
                        # notices with much wording in common match the same stretch; the closest names it
                        if name not in stated and all(word >= at + n or at >= word + n_words for _, _, at, n in found[:k]):
                            stated.add(name)
                            rows.append((doc_id, name, similarity, word, n_words))
                    start += count
            out = pd.DataFrame(rows, columns=["doc_id", "licence", "similarity", "word", "n_words"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, licence string, similarity double, word long, n_words long")
