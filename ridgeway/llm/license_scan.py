"""Find licence notices with a positional index of rare words.

Each known notice is indexed by its rarest words and where they stand in it.  A text's
own rare licence words are looked up there; hits that agree on where the notice would
begin point to it, and its mandatory phrase must then stand in the text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of letters, digits and non-ASCII characters, A-Z lower-cased.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Phrases that are always reported, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice and the phrase without which it does not hold."""

    label: str
    text: str
    mandatory: str


NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "free of charge to any person"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("cc0", "released under cc0 1 0 universal public domain dedication", "cc0 1 0"),
)
# Words of each notice that are indexed, the rarest first.
RARE_WORDS = 4


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``spaced``: the words of ``text``, each with a space before and after it.

    Two words in a row then have two spaces between them, so that places of a phrase
    which follow each other directly do not share a character.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower())
    runs = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), NOT_WORD, "  ")
    inner = F.expr("substring(runs, 2, length(runs) - 2)")
    return docs.withColumn("runs", runs).withColumn("spaced", F.when(F.col("runs") != "  ", inner).otherwise("")).drop("runs")


def spaced(phrase: str) -> str:
    return "".join(f" {word} " for word in phrase.split())


def places(text: str, phrase: str) -> Column:
    """How often a phrase stands in spaced words."""
    part = spaced(phrase)
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("long")


def count_words(text: Column) -> Column:
    """Words in spaced words: half of their spaces."""
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))) / 2).cast("long")


def notice_index(words: DataFrame, notices: Sequence[Notice]) -> dict[str, list[tuple[int, int, float]]]:
    """Postings of each notice's rarest words: word to (notice, position there, weight).

    Rarity is the inverse document frequency over all texts.  The weights of a notice's
    words add up to one.  The index has at most ``RARE_WORDS`` postings for each notice.
    """
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    seen = words.agg(
        F.count(F.lit(1)), *[F.count_if(F.contains("spaced", F.lit(f" {w} "))) for w in vocabulary]
    ).first()
    rarity = {w: math.log((2 + seen[0]) / (1 + n)) for w, n in zip(vocabulary, seen[1:])}
    index: dict[str, list[tuple[int, int, float]]] = {}
    for i, notice in enumerate(notices):
        places = {w: at for at, w in enumerate(notice.text.split())}
        rarest = sorted(places, key=lambda w: (-rarity[w], w))[:RARE_WORDS]
        total = sum(rarity[w] for w in rarest)
        for w in rarest:
            index.setdefault(w, []).append((i, places[w], rarity[w] / total))
    return index


def aligned_shares(index: dict[str, list[tuple[int, int, float]]]) -> Column:
    """Hits of ``spaced`` in the index: structs of notice, where it would begin, and weight."""
    postings = F.create_map(
        *[
            x
            for word, found in index.items()
            for x in (
                F.lit(word),
                F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(at).alias("at"), F.lit(w).alias("weight")) for i, at, w in found]),
            )
        ]
    )
    words = F.transform(F.split(F.trim("spaced"), " +"), lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    rare = F.filter(words, lambda x: x["word"].isin(list(index)))
    return F.flatten(
        F.transform(
            rare,
            lambda x: F.transform(
                F.element_at(postings, x["word"]),
                lambda p: F.struct(p["notice"].alias("notice"), (x["at"] - p["at"]).alias("begin"), p["weight"].alias("weight")),
            ),
        )
    )


def best_share(notice: int) -> Column:
    """The largest weight among ``hits`` of a notice that agree on where it begins."""
    own = F.array_sort(F.filter("hits", lambda h: h["notice"] == notice))

    def add(state: Column, hit: Column) -> Column:
        weight = F.when(hit["begin"] == state["begin"], state["weight"]).otherwise(0.0) + hit["weight"]
        return F.struct(
            hit["begin"].alias("begin"), weight.alias("weight"), F.greatest(state["best"], weight).alias("best")
        )

    start = F.struct(F.lit(-(1 << 30)).alias("begin"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("best"))
    return F.aggregate(own, start, add, lambda state: state["best"])


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, least_share: float = 0.5) -> DataFrame:
    """Licence phrases and notices in each of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the
    number of places of the fixed phrases and their smallest and largest start;
    ``base_labels``; ``labels``, which adds those of the notices found; and ``score``,
    the largest share of a found notice's rare words that stand in place, 1 for a phrase.
    A notice is found if its mandatory phrase stands in the text and at least
    ``least_share`` of its rare words, by weight, agree on where it begins.

    Null and empty texts have no words and no labels, written as empty strings.  Each of
    several equal rows is reported, other columns are ignored, and an empty table gives
    an empty result.
    """
    words = with_words(docs.select("doc_id", "text")).select("doc_id", "spaced")
    index = notice_index(words, notices)
    found = {p: F.contains("spaced", F.lit(spaced(p))) for p in PHRASES}
    first = [F.when(found[p], count_words(F.substring_index("spaced", spaced(p), 1))) for p in PHRASES]
    last = [
        F.when(found[p], F.col("n_words") - count_words(F.substring_index("spaced", spaced(p), -1)) - len(p.split()))
        for p in PHRASES
    ]
    base = F.array_compact(F.array(*[F.when(found[p], F.lit(label)) for p, label in PHRASES.items()]))
    # Texts without any mandatory phrase are not taken apart: no notice can hold there.
    holds = [F.contains("spaced", F.lit(spaced(n.mandatory))) for n in notices]
    hits = F.when(reduce(or_, holds), aligned_shares(index))
    shares = F.array_compact(
        F.array(
            *[
                F.when(hold, F.struct(F.lit(n.label).alias("label"), best_share(i).alias("share")))
                for i, (n, hold) in enumerate(zip(notices, holds))
            ]
        )
    )
    scanned = (
        words.withColumn("n_words", count_words(F.col("spaced")))
        .withColumns({"base": base, "hits": hits})
        .withColumn("notices", F.filter(F.when(F.col("hits").isNotNull(), shares), lambda n: n["share"] >= least_share))
    )
    labels = F.array_union("base", F.coalesce(F.col("notices")["label"], F.array().cast("array<string>")))
    return scanned.select(
        "doc_id",
        "n_words",
        sum((places("spaced", p) for p in PHRASES), F.lit(0)).cast("long").alias("n_base"),
        F.least(*first).alias("first_word"),
        F.greatest(*last).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0))).alias("score"),
    )
