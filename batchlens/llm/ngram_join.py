"""Documents with alike word shingles, linked exactly and at any group size.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more. No link is missed, and no group's pairs are listed:

1. A text can only link if enough of its shingles occur elsewhere. Half of the
   shingles (by hash) are counted over the whole corpus to drop the others.
2. Texts left over that share one of their rarest shingles form groups; all links
   lie within groups.
3. In a group, texts that link form clusters, each with the union of its shingles.
   The overlap with the union bounds that with any member, so a cluster is opened
   only to texts for which the bound is high enough.
4. Groups too large for a task are cut into blocks. Clusters of different blocks
   are first joined through single pairs; what stays apart is held against the
   blocks that share its rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.components import components
from batchlens.llm.shingles import BLOCK_BYTES, shingle_sets
from batchlens.session import stored

#: Two sets link if 100 times their intersection is at least so many times their union.
PERCENT = 75
#: Shingles that a task holds at once when it links texts.
BLOCK_SHINGLES = 2_000_000
#: Bits of the map that marks documents worth a second look: 8 MB, whatever the input.
SLOTS = 1 << 26


def _count_shingles(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (its shingles) and ``likely``: whether enough of them occur in other texts.

    A linked text shares all but a quarter of its shingles at most, so it shares all
    but that many of any half of them. Texts of about a megabyte are looked at
    together: shingles that several of them have need no row for each.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(ids: list, sets: list[np.ndarray]) -> pd.DataFrame:
            halves = [s[: np.searchsorted(s, np.uint64(2**63))].astype(np.int64) for s in sets]
            values, places, counts = np.unique(np.concatenate(halves), return_inverse=True, return_counts=True)
            alone = np.split(counts[places] == 1, np.cumsum([len(h) for h in halves])[:-1])
            missing = [len(h) - len(s) * (100 - PERCENT) // 100 - int((~a).sum()) for h, s, a in zip(halves, sets, alone, strict=True)]
            # a negative number of its own keeps a row for a text without other rows
            own = [np.append(h[a], -1 - i) for h, a, i in zip(halves, alone, ids, strict=True)]
            return pd.DataFrame(
                {
                    "doc_id": pd.array([*ids, None], dtype="Int64"),
                    "n": [*map(len, sets), 0],
                    "missing": [*missing, 0],
                    "shingles": pd.Series([*own, values[counts > 1]], dtype=object),
                }
            )

        ids, sets, size = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].tolist(), shingle_sets(batch["text"]), strict=True):
                ids.append(doc_id)
                sets.append(found)
                size += len(found)
                if size > BLOCK_BYTES // 4:
                    yield rows(ids, sets)
                    ids, sets, size = [], [], 0
        if ids:
            yield rows(ids, sets)

    found = documents.mapInPandas(spread, "doc_id long, n int, missing int, shingles array<long>")
    each = found.select("doc_id", "n", "missing", F.explode("shingles").alias("shingle"))
    elsewhere = (F.count("*").over(Window.partitionBy("shingle")) > 1).cast("int")
    counted = each.withColumn("elsewhere", elsewhere).where("doc_id is not null").groupBy("doc_id")
    enough = (F.max("n") > 0) & (F.sum("elsewhere") >= F.min("missing"))
    return counted.agg(F.max("n").cast("long").alias("n"), enough.alias("likely"))


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))


def _sets(documents: DataFrame, likely: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (one for each different set), ``n`` and ``shingles`` of the ``likely`` documents.

    A bitmap of fixed size tells tasks nearly all other texts apart, so that these
    are neither hashed again nor shuffled. The few that slip through do no harm:
    they are compared like the others.
    """
    spark = documents.sparkSession
    place = _slot()
    parts = likely.groupBy(F.floor(place / 32768).alias("part")).agg(F.bitmap_construct_agg(place % 32768).alias("bits")).collect()
    bitmap = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for part, bits in parts:
        bitmap[part] = np.frombuffer(bits, np.uint8)
    shared = spark.sparkContext.broadcast(bitmap.reshape(-1))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["slot"].to_numpy()
            batch = batch[(shared.value[slot >> 3] >> (slot & 7) & 1).astype(bool)]
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n": pd.Series([len(s) for s in sets], dtype="int64"), "shingles": pd.Series(sets, dtype=object)})

    found = documents.withColumn("slot", place).mapInPandas(of, "doc_id long, n long, shingles array<long>")
    return found.where("n > 0").withColumn("key", F.struct(F.xxhash64("shingles"), F.hash("shingles"), "n"))


def _rare_first(sets: DataFrame) -> DataFrame:
    """Texts by ``doc_id`` with their shared ``shingles``, and of these the ``rarest``.

    Two linked texts have one of their ``rarest`` in common: with all shingles
    of a text in order of how many texts have them, these are the first quarter and
    one more, without those that no other text has.
    """
    each = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    shared = each.withColumn("texts", F.count("*").over(Window.partitionBy("shingle"))).where("texts > 1")
    ordered = shared.groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("found"))
    needed = F.ceil(F.col("n") * PERCENT / 100).cast("int")
    linkable = ordered.where(F.size("found") >= needed)
    return linkable.select("doc_id", "n", F.col("found.shingle").alias("shingles"), F.slice("found.shingle", 1, F.size("found") - needed + 1).alias("rarest"))


def linked(both, left, right, percent: float = PERCENT):
    """Whether sets of these sizes link, given the size of their intersection."""
    return 100 * both >= percent * (left + right - both)


class Block:
    """Texts of one task, numbered from 0: their sizes ``n``, their shared shingles, and ``rarest``, of which two that link share one."""

    def __init__(self, n: np.ndarray, shingles: list[np.ndarray], rarest: list[np.ndarray], percent: float = PERCENT):
        self.n, self.percent = n, percent
        self.sizes, self.rare = np.array([len(s) for s in shingles]), np.array([len(r) for r in rarest])
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, numbers = np.unique(np.concatenate(shingles), return_inverse=True)
        self.numbers, self.marked = numbers.astype(np.int32), np.zeros(len(values), bool)
        # the texts that have one among their rarest stand together, from its place in ``firsts``
        self.rarest = np.unique(np.concatenate(rarest), return_inverse=True)[1]
        self.having = np.repeat(np.arange(len(n)), self.rare)[np.argsort(self.rarest, kind="stable")]
        self.firsts = np.concatenate([[0], np.cumsum(np.bincount(self.rarest))])
        self.rare_starts = np.cumsum(self.rare) - self.rare

    def sharing(self, texts) -> np.ndarray:
        """All texts that share one of their ``rarest`` with one of ``texts``; no others link to them."""
        rarest = np.unique(self.rarest[_ranges(self.rare_starts[texts], self.rare[texts])])
        return np.unique(self.having[_ranges(self.firsts[rarest], self.firsts[rarest + 1] - self.firsts[rarest])])

    def overlap(self, union, texts: np.ndarray) -> np.ndarray:
        """How many shingles each of ``texts`` has in common with those of ``union`` together."""
        if not len(texts):
            return np.zeros(0, np.int64)
        marks, sizes = self.numbers[_ranges(self.starts[union], self.sizes[union])], self.sizes[texts]
        self.marked[marks] = True
        both = np.add.reduceat(self.marked[self.numbers[_ranges(self.starts[texts], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
        self.marked[marks] = False
        return both

    def clusters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the first text of its cluster, a member it links to, and how many shingles they share."""
        first = np.arange(len(self.n))
        partner, shared, left = first.copy(), self.n.copy(), np.ones(len(self.n), bool)
        for start in range(len(self.n)):
            level = [start] if left[start] else []
            left[level] = False
            while level:
                # no member shares more than the union does: only texts with enough in it are compared with members
                near, reached = self.sharing(level), []
                near = near[left[near]]
                near = near[100 * self.overlap(level, near) >= self.percent * self.n[near]]
                for member in level:
                    if not len(near):
                        break
                    both = self.overlap([member], near)
                    hits = linked(both, self.n[member], self.n[near], self.percent)
                    partner[near[hits]], shared[near[hits]] = member, both[hits]
                    reached += near[hits].tolist()
                    near = near[~hits]
                first[reached], left[reached] = start, False
                level = reached
        return first, partner, shared


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _clusters(texts: DataFrame, percent: float) -> DataFrame:
    """``doc_id`` with ``cluster``, the smallest id of the texts it links to within its block, and one of these as ``partner``."""

    def link(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc_id", ignore_index=True)
        ids, n = block["doc_id"].to_numpy(), block["n"].to_numpy()
        first, partner, shared = Block(n, block["shingles"].tolist(), block["rarest"].tolist(), percent).clusters()
        return pd.DataFrame({"doc_id": ids, "cluster": ids[first], "partner": ids[partner], "similarity": shared / (n + n[partner] - shared)})

    return texts.groupBy("part", "block").applyInPandas(link, "doc_id long, cluster long, partner long, similarity double")


def _bridges(texts: DataFrame, percent: float) -> DataFrame:
    """Links ``a``, ``b`` between clusters of different blocks, by one pair of texts for each two that meet in a shingle."""
    rare = texts.select("cluster", "doc_id", F.explode("rarest").alias("shingle")).groupBy("shingle", "cluster").agg(F.min("doc_id").alias("text"))
    first = F.min(F.struct("cluster", "text")).over(Window.partitionBy("shingle"))
    met = rare.withColumn("first", first).where("first.cluster <> cluster")
    pairs = met.groupBy(F.col("first.cluster").alias("a"), F.col("cluster").alias("b")).agg(F.min(F.struct(F.col("first.text").alias("left"), F.col("text").alias("right"))).alias("pair"))
    left, right = (texts.select(F.col("doc_id").alias(side), F.col("n").alias(f"{side}_n"), F.col("shingles").alias(f"{side}_shingles")) for side in ("left", "right"))
    compared = pairs.select("a", "b", "pair.left", "pair.right").join(left, "left").join(right, "right")
    both = F.size(F.array_intersect("left_shingles", "right_shingles"))
    compared = compared.withColumn("both", both)
    similarity = F.col("both") / (F.col("left_n") + F.col("right_n") - F.col("both"))
    return compared.where(linked(F.col("both"), F.col("left_n"), F.col("right_n"), percent)).select("a", "b", "left", "right", similarity.alias("similarity"))


def _late_links(texts: DataFrame, percent: float) -> DataFrame:
    """All remaining links ``a``, ``b`` between clusters of different blocks.

    One side of such a link is outside the part's largest cluster. These texts
    are held against every block where another cluster has one of their ``rarest``.
    """
    sizes = texts.groupBy("part", "cluster").count()
    largest = sizes.groupBy("part").agg(F.max_by("cluster", F.struct("count", "cluster")).alias("cluster"))
    asking = texts.join(largest, ["part", "cluster"], "left_anti")
    # a block counts once for each shingle, however many of its clusters have it
    present = texts.select(F.explode("rarest").alias("shingle"), "part", "block", "cluster").groupBy("shingle", "part", "block").agg(F.min("cluster").alias("least"), F.max("cluster").alias("most"))
    wanted = asking.select("doc_id", "cluster", F.explode("rarest").alias("shingle")).join(present, "shingle").where("cluster <> least or cluster <> most")
    columns = ["doc_id", "n", "shingles", "rarest", "cluster"]
    sent = stored(wanted.select("doc_id", "part", "block").distinct().join(asking.select(columns), "doc_id"), "sent")

    def link(there: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns, found = ["a", "b", "left", "right", "similarity"], {}
        if not len(there) or not len(asked):
            return pd.DataFrame(columns=columns)
        every = pd.concat([there, asked], ignore_index=True)
        ids, n, cluster = (every[c].to_numpy() for c in ("doc_id", "n", "cluster"))
        block = Block(n, every["shingles"].tolist(), every["rarest"].tolist(), percent)
        for text in range(len(there), len(every)):
            others = block.sharing([text])
            others = others[(others < len(there)) & (cluster[others] != cluster[text])]
            both = block.overlap([text], others)
            hits = linked(both, n[text], n[others], percent)
            for member, shared in zip(others[hits].tolist(), both[hits].tolist(), strict=True):
                found[cluster[text], cluster[member]] = (ids[text], ids[member], shared / (n[text] + n[member] - shared))
        return pd.DataFrame([(*pair, *link) for pair, link in found.items()], columns=columns)

    return texts.select(*columns, "part", "block").groupBy("part", "block").cogroup(sent.groupBy("part", "block")).applyInPandas(link, "a long, b long, left long, right long, similarity double")


def connect(texts: DataFrame, block_shingles: int = BLOCK_SHINGLES, percent: float = PERCENT) -> DataFrame:
    """Links that connect all ``texts`` that link, directly or through others.

    ``texts`` is stored and has ``doc_id``, ``n``, ``shingles`` and ``rarest``; texts
    that link have one of their ``rarest`` in common. Pairs ``a``, ``b`` lead to the
    first text of each cluster; ``left`` and ``right`` are two texts that link
    themselves (or one text twice), with their ``similarity``.
    """
    meeting = texts.select("doc_id", F.explode("rarest").alias("shingle")).withColumn("first", F.min("doc_id").over(Window.partitionBy("shingle")))
    parts = stored(components(meeting.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()), "parts")
    parted = texts.join(parts.withColumnsRenamed({"node": "doc_id", "component": "part"}), "doc_id")
    sizes = parted.groupBy("part").agg(F.count("*").alias("texts"), F.sum(F.size("shingles")).alias("held"))
    # no more rows than all shingles divided by those of a block
    cut = stored(sizes.where(F.col("held") > block_shingles).select("part", F.ceil(F.col("held") / block_shingles).alias("blocks")), "cut")
    block = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1)))
    blocks = parted.join(sizes.where("texts > 1").select("part"), "part", "left_semi").join(cut, "part", "left").withColumn("block", block)
    clusters = stored(_clusters(blocks.select("doc_id", "n", "shingles", "rarest", "part", "block"), percent), "clusters")
    links = clusters.select(F.col("doc_id").alias("a"), F.col("cluster").alias("b"), F.col("partner").alias("left"), F.col("doc_id").alias("right"), "similarity")
    if cut.isEmpty():
        return links
    large = stored(blocks.where("blocks is not null").join(clusters.select("doc_id", "cluster"), "doc_id"), "large")
    bridges = stored(_bridges(large, percent), "bridges")
    joined = components(bridges.select("a", "b").union(large.select(F.col("cluster").alias("a"), F.col("cluster").alias("b")).distinct()))
    late = large.join(joined.withColumnRenamed("node", "cluster"), "cluster").drop("cluster").withColumnRenamed("component", "cluster")
    return links.union(bridges).union(_late_links(late, percent))


def similar_groups(documents: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Every document with the group of documents that it links to, directly or through others.

    ``documents`` has ``doc_id`` (long) and ``text``. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id of the group. Texts without
    words link with nothing. Rows without an id are left out; rows that share
    an id count as one document with each of their texts.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    counted = stored(_count_shingles(documents), "shingles")
    sets = stored(_sets(documents, counted.where("likely").select("doc_id")), "sets")
    different = sets.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    copies = sets.select("doc_id", "key").join(different.select("key", F.col("doc_id").alias("first")), "key")
    links = connect(stored(_rare_first(different.drop("key")), "rare"), block_shingles).select("a", "b")
    groups = components(links.union(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    found = counted.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with only the document of the smallest id of each group of similar ones."""
    kept = similar_groups(documents).where("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
