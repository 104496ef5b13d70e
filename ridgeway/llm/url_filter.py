"""Judge web addresses by site rules and, where none fits, by how they are spelled.

Two character models learn from the addresses that the rules allow and block.  Each
predicts the next character from the longest context it knows, blending in shorter
ones.  An address is allowed if the log-likelihood ratio per character lies above a
threshold that is calibrated on labelled addresses kept out of training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.llm.storage import written

# Characters of context in the longest predictions.
CONTEXT = 4
# Weight of the shorter context's prediction, in observations.
PRIOR = 2.0
# Size of the alphabet for which characters without any observation count.
ALPHABET = 256
# One address in this many is kept out of training to calibrate the threshold.
HELD_OUT = 5


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; empty without a ``://``."""
    host = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns(
        {
            "host": F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")),
            "path": F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit("")),
        }
    )


def matching_rule(rules: Sequence[SiteRule], value: str) -> Column:
    """``value`` (``text`` or ``verdict``) of the longest rule that fits ``host`` and ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = (F.concat(F.lit("."), "host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def _grams(addresses: DataFrame, *keep: str) -> DataFrame:
    """One row per character: ``gram`` is the character after its ``CONTEXT`` predecessors."""
    padded = F.concat(F.lit("^" * CONTEXT), "address", F.lit("$"))
    return addresses.select(
        *keep, F.posexplode(F.transform(F.sequence(F.lit(1), F.length("address") + 1), lambda i: F.substr(padded, i, F.lit(CONTEXT + 1)))).alias("place", "gram")
    )


def gram_ratios(labelled: DataFrame, grams: DataFrame) -> DataFrame:
    """``ratio``: log-probability of each gram's last character if allowed, less that if blocked.

    ``labelled`` has ``address`` and ``verdict``; ``grams`` has distinct ``gram`` values.
    """
    allowed = F.count_if(F.col("verdict") == "allow").alias("allowed")
    blocked = F.count_if(F.col("verdict") == "block").alias("blocked")
    longest = _grams(labelled, "verdict").groupBy("gram").agg(allowed, blocked)
    tails = F.sequence(F.lit(1), F.lit(CONTEXT + 1))
    # Every observed gram counts for its shorter tails too.
    counts = (
        longest.select(F.explode(F.transform(tails, lambda n: F.right("gram", n))).alias("tail"), "allowed", "blocked")
        .groupBy("tail")
        .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    )
    contexts = (
        counts.groupBy(F.expr("left(tail, length(tail) - 1)").alias("context"))
        .agg(F.sum("allowed").alias("context_allowed"), F.sum("blocked").alias("context_blocked"))
    )
    steps = (
        grams.select("gram", F.explode(F.transform(tails, lambda n: F.right("gram", n))).alias("tail"))
        .withColumn("context", F.expr("left(tail, length(tail) - 1)"))
        .join(contexts, "context")
        .join(counts, "tail", "left")
        .groupBy("gram")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.length("tail").alias("n"),
                        F.coalesce("allowed", F.lit(0)).alias("allowed"),
                        F.coalesce("blocked", F.lit(0)).alias("blocked"),
                        "context_allowed",
                        "context_blocked",
                    )
                )
            ).alias("steps")
        )
    )

    def log_probability(label: str) -> Column:
        return F.log(
            F.aggregate(
                "steps",
                F.lit(1.0 / ALPHABET),
                lambda shorter, s: (s[label] + PRIOR * shorter) / (s[f"context_{label}"] + PRIOR),
            )
        )

    known = steps.select("gram", (log_probability("allowed") - log_probability("blocked")).alias("ratio"))
    return grams.join(known, "gram", "left").select("gram", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))


def calibrated_threshold(scores: DataFrame) -> float:
    """The score at which as large a share of allowed as of blocked addresses is misjudged.

    ``scores`` has ``score`` and ``verdict``.  Zero if either kind is missing.
    """
    shares = F.array(*[F.lit(i / 200) for i in range(201)])
    row = scores.agg(
        F.percentile_approx(F.when(F.col("verdict") == "allow", F.col("score")), shares).alias("allowed"),
        F.percentile_approx(F.when(F.col("verdict") == "block", F.col("score")), shares).alias("blocked"),
    ).first()
    if row is None or not row.allowed or not row.blocked:
        return 0.0
    pairs = zip(row.allowed, reversed(row.blocked))
    return next(((a + b) / 2 for a, b in pairs if a >= b), 0.0)


def filter_urls(pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES) -> DataFrame:
    """Allow or block each of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that decided (null if none
    fits), ``verdict`` and ``score``, the log-likelihood ratio per character where the
    models decided.

    A null address, or one without ``://``, has an empty host and path and is judged by
    the models as an empty address.  If the rules do not give examples of both verdicts,
    the models allow everything.  Repeated rows count each in the result and once in
    training; other columns are ignored, and an empty table gives an empty result.
    """
    judged = with_host_and_path(pages.select("page_id", "url")).withColumns(
        {"rule": matching_rule(rules, "text"), "by_rule": matching_rule(rules, "verdict")}
    )
    addresses = written(
        judged.groupBy(F.concat("host", "path").alias("address"), F.col("by_rule").alias("verdict"))
        .agg(F.first("host").alias("of"))
        .select("address", "verdict", (F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0).alias("held_out")),
        "url-addresses",
    )
    labelled = addresses.where("verdict IS NOT NULL")
    scored = addresses.where("verdict IS NULL OR held_out")
    ratios = gram_ratios(labelled.where("NOT held_out"), _grams(scored).select("gram").distinct())
    scores = written(
        _grams(scored, "address", "verdict").join(ratios, "gram").groupBy("address", "verdict").agg(F.avg("ratio").alias("score")),
        "url-scores",
    )
    threshold = calibrated_threshold(scores.where("verdict IS NOT NULL"))
    by_models = scores.where("verdict IS NULL").select("address", "score")
    return (
        judged.withColumn("address", F.when(F.col("by_rule").isNull(), F.concat("host", "path")))
        .join(by_models, "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("by_rule", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
            "score",
        )
    )
