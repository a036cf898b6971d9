"""Web addresses allowed or blocked by rules, and by a classifier where no rule fits.

The classifier is a gradient-boosted tree ensemble over what an address looks
like: lengths, depth, shares of digits, entropy, parameters, and how often hosts
of the same ending or addresses of the same first folder were blocked among the
labelled ones. All steps are Spark SQL functions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About so many labelled addresses are learned from at most.
TRAINING_URLS = 200_000
#: Endings and folders whose own share of blocked addresses is kept, the most frequent ones.
KNOWN_PARTS = 1_000

FEATURES = [
    "length", "host_length", "depth", "labels", "digit_share", "host_digit_share", "hyphens",
    "entropy", "parameters", "suffix_blocked", "folder_blocked",
]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the start of a path, like ``example.org/news/``; it fits
    the host and everything below it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, folder = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + folder)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of the characters' own distribution."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters), lambda c: F.size(F.array_remove(letters, c)))
    total = F.size(letters)
    return F.aggregate(shares, F.lit(0.0), lambda bits, others: bits - (1 - others / total) * F.log2(1 - others / total))


def with_features(urls: DataFrame) -> DataFrame:
    """Add the columns that an address alone decides; ``url``, ``host`` and ``path`` are given."""
    url = F.coalesce("url", F.lit(""))
    share = lambda text: F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1))
    return urls.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "digit_share": share(url),
            "host_digit_share": share(F.col("host")),
            "hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
            "entropy": _entropy(F.col("host")),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
            "folder": F.regexp_extract("path", "^/([^/]*)/", 1),
        }
    )


def _blocked_shares(labelled: DataFrame, part: str) -> tuple[Column, float]:
    """A map from a part's values to their share of blocked addresses, drawn towards the overall share."""
    overall = labelled.agg(F.avg("blocked")).first()[0]
    counts = labelled.groupBy(part).agg(F.sum("blocked").alias("blocked"), F.count("*").alias("n")).orderBy(F.desc("n"), part)
    rows = counts.limit(KNOWN_PARTS).collect()
    return F.create_map(*[F.lit(x) for value, blocked, n in rows for x in (value, (blocked + 5 * overall) / (n + 5))]), overall


def judge_urls(urls: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """``urls`` (column ``url``) with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` maps rules to verdicts; see ``rule_for``. Other addresses are judged by
    a classifier learned from ``labelled`` (columns ``url`` and ``blocked``, 0 or 1),
    or without it from those of ``urls`` that a rule decides. If there are not
    both blocked and allowed examples, they are allowed. A null address has an
    empty host and path and is judged like others.
    """
    parts = {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    judged = urls.withColumns(parts).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    if labelled is None:
        labelled = judged.where("rule is not null").select("url", "host", "path", (by_rule == "block").cast("double").alias("blocked"))
    else:
        labelled = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).withColumns(parts)
    counts = labelled.agg(F.count("blocked"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if not 0 < counts[1] < counts[0]:
        return judged.withColumn("verdict", F.coalesce(by_rule, F.lit("allow")))

    kept = min(1.0, TRAINING_URLS / counts[0])
    sample = labelled.where(F.pmod(F.xxhash64("url", F.lit("sample")), F.lit(1_000_000)) < int(kept * 1_000_000)) if kept < 1 else labelled
    examples = with_features(sample.where("blocked is not null"))
    shares = {part: _blocked_shares(examples, part) for part in ("suffix", "folder")}
    blocked = {f"{part}_blocked": F.coalesce(known[F.col(part)], F.lit(overall)) for part, (known, overall) in shares.items()}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=1, predictionCol="guess")
    model = trees.fit(assembler.transform(examples.withColumns(blocked)).select("features", "blocked"))
    scored = model.transform(assembler.transform(with_features(judged).withColumns(blocked)))
    verdict = F.coalesce(by_rule, F.when(F.col("guess") == 1, "block").otherwise("allow"))
    return scored.withColumn("verdict", verdict).select(*judged.columns, "verdict")
