"""Mix sources to target weights by apportioning equal blocks of words.

Every source gets a share of the mix by weight, at most a few repeats of itself.  The
shares are dealt out in equal blocks by Sainte-Laguë's highest quotients.  A source whose
share is only a few blocks gets it to the word instead, so that none is rounded away.
Shards of a source share its words by size.  A shard takes them from a seeded shuffle of
its documents, starting over when it is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeway.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
# The mix has this many blocks, or more where a block would exceed LARGEST_BLOCK words.
BLOCKS = 10_000
LARGEST_BLOCK = 10_000_000
# Sources with a target of fewer blocks get single words.
FEW_BLOCKS = 64
# Blocks' worth of words in one shard of a source.
SHARD_BLOCKS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn.  Targets add
    up to all words; one that would exceed ``repeats`` times its source stops there and
    the others share what it leaves by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * repeats
    everything = Window.partitionBy()
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, after = rising.rowsBetween(Window.unboundedPreceding, 0), rising.rowsBetween(0, Window.unboundedFollowing)
    # Sources are filled in the order in which they reach their caps. Before each one,
    # level is what a unit of weight would get if all earlier ones had stopped.
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int") + 1))
        .withColumn("cap", cap)
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.sum("cap").over(upto) + F.col("cap"))
            / F.sum("weight").over(after),
        )
        .withColumn("stops", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("water", F.max(F.when(~F.col("stops"), F.col("level"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("stops") | F.col("water").isNull(), F.col("cap").cast("double")).otherwise(
                F.col("water") * F.col("weight")
            ),
        )
        .select("source", "source_size", "target")
    )


def apportion(claims: DataFrame, claim: Column, seats: Column, within: Sequence[str]) -> DataFrame:
    """Add ``quota``: whole seats by Sainte-Laguë, the highest quotients claim / (2k + 1).

    ``seats`` are dealt out among the rows that agree in ``within``.  A row's claim
    decides how many quotients it can win at most, so only those are listed.
    """
    group = Window.partitionBy(*within)
    ranked = Window.partitionBy(*within).orderBy(F.desc("quotient"), "unit")
    named = claims.withColumns({"claim": claim.cast("double"), "seats": seats}).withColumn(
        "unit", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in claims.columns])
    )
    shares = named.withColumn("share", F.try_divide(F.col("seats") * F.col("claim"), F.sum("claim").over(group)))
    # Webster's rule gives a claim more than a seat beyond its share only in contrived
    # cases; listing twice the share and three more covers these too.
    listed = shares.withColumn("k", F.explode(F.expr("sequence(0L, CAST(2 * coalesce(share, 0) AS BIGINT) + 3)")))
    won = (
        listed.withColumn("quotient", F.col("claim") / (2 * F.col("k") + 1))
        .withColumn("place", F.row_number().over(ranked))
        .withColumn("won", (F.col("place") <= F.col("seats")) & (F.col("claim") > 0))
    )
    return won.groupBy(*claims.columns).agg(F.count_if("won").alias("quota"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 11
) -> DataFrame:
    """How many words a weighted mix takes from each of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` of the
    source and ``taken``, which counts repeats and is at most ``repeats`` times ``size``.
    The same rows, weights and seed give the same mix, however the table is partitioned.

    Null and empty texts have size 0 and nothing is taken; a null source is a source of
    its own, the last one.  Repeated rows count each.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    sized = written(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    totals = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    total = F.sum("source_size").over(Window.partitionBy())
    block = F.greatest(F.lit(1), F.least(F.lit(LARGEST_BLOCK), F.floor(total / BLOCKS)))
    sources = totals.withColumn("block", block.cast("long")).withColumn(
        "shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / (F.col("block") * SHARD_BLOCKS))).cast("long")
    )
    few = F.col("target") < F.col("block") * FEW_BLOCKS
    large = sources.where(~few).withColumn(
        "all_seats", F.round(F.sum("target").over(Window.partitionBy("block")) / F.col("block")).cast("long")
    )
    in_blocks = apportion(large, F.col("target"), F.col("all_seats"), ["block"]).withColumn("words", F.col("quota") * F.col("block"))
    in_words = sources.where(few).withColumn("words", F.round("target").cast("long"))
    quotas = written(in_blocks.select(in_words.columns).union(in_words).drop("block"), "mix-sources")

    draw = F.xxhash64(F.lit(seed), "doc_id")
    dealt = (
        sized.join(quotas.withColumnRenamed("source", "of"), sized["source"].eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("shards")))
    )
    shards = dealt.groupBy("source", "shard", "source_size", "words").agg(F.sum("size").alias("shard_size"))
    # Rounding running totals instead of shares leaves no word of the source over.
    upto = F.sum("shard_size").over(Window.partitionBy("source").orderBy("shard"))

    def dealt_by(size: Column) -> Column:
        return F.coalesce(F.round(F.col("words") * F.try_divide(size, F.col("source_size"))), F.lit(0)).cast("long")

    shard_quotas = shards.select(
        F.col("source").alias("of"),
        F.col("shard").alias("part"),
        "shard_size",
        (dealt_by(upto) - dealt_by(upto - F.col("shard_size"))).alias("quota"),
    )

    stream = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    before = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    wanted = F.least(F.col("quota"), F.col("shard_size") * repeats)
    passes = F.floor(F.try_divide(wanted, F.col("shard_size")))
    rest = wanted - passes * F.col("shard_size")
    again = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (
        dealt.withColumn("draw", draw)
        .withColumn("before", before)
        .join(shard_quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.when(F.col("shard_size") > 0, passes * F.col("size") + again).otherwise(0).cast("long").alias("taken"),
        )
    )
