"""Find toxic texts with a chain of linear models.

Each category has a logistic model over telling words.  A model also sees the
probabilities of the categories before it.  In training these come from models that did
not see the text, so that later models do not trust them more than they deserve.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.llm.storage import written

# Labelled rows that training uses at most, and words that the models know at most.
TRAINING_ROWS = 20_000
VOCABULARY = 2000
FOLDS = 3
# The association (G statistic) that a word needs.
LEAST_ASSOCIATION = 12.0


def words_of(text: str) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def telling_words(sample: DataFrame, categories: Sequence[str], vocabulary: int = VOCABULARY) -> list[str]:
    """The words most associated with any category, at most ``vocabulary``."""
    totals = sample.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    words = (
        sample.select(*categories, F.explode(F.array_distinct("words")).alias("word"))
        .where("word <> ''")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories])
        .where("n >= 3")
    )

    def association(category: str) -> Column:
        share = (totals[category] or 0) / max(1, totals["n"])
        seen, n = F.col(category), F.col("n")
        rest = n - seen
        parts = [F.when(x > 0, x * F.log(x / (n * p))).otherwise(0.0) for x, p in ((seen, share), (rest, 1 - share)) if p > 0]
        return 2 * sum(parts, F.lit(0.0))

    best = words.withColumn("g", F.greatest(F.lit(0.0), *[association(c) for c in categories]))
    top = best.where(F.col("g") >= LEAST_ASSOCIATION).orderBy(F.desc("g"), "word").limit(vocabulary)
    return [r.word for r in top.select("word").collect()]


def _probability(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    return model.transform(rows).withColumn(name, vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction", "seen")


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted models, in the order of their categories."""

    vocabulary: list[str]
    categories: list[str]
    models: list[LogisticRegressionModel]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``p_<category>`` for each category to rows with ``text``."""
        out = with_counts(rows.withColumn("words", words_of("text")), self.vocabulary).drop("words")
        for i, (category, model) in enumerate(zip(self.categories, self.models)):
            out = _probability(model, _inputs(out, self.categories[:i]), f"p_{category}")
        return out.drop("counts")


def with_counts(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary or ["\0"], inputCol="words", outputCol="counts")
    return vectorizer.setBinary(True).setMinTF(1.0).transform(rows)


def _inputs(rows: DataFrame, earlier: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=["counts", *[f"p_{c}" for c in earlier]], outputCol="seen").transform(rows)


def training_texts(docs: DataFrame, known: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``known`` with ``text`` for at most ``training_rows`` ids that ``docs`` has, chosen by their hash.

    They are chosen by id alone; only then are their texts looked up, where they lie.
    """
    ids = docs.select("doc_id").join(known, "doc_id").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy(*chosen.columns).agg(F.min("text").alias("text"))


def fit_chain(labelled: DataFrame, categories: Sequence[str], vocabulary_size: int = VOCABULARY) -> ToxicityChain | None:
    """Fit on ``labelled``: ``doc_id``, ``text`` and a 0/1 column for each category.

    Returns None if no row belongs to the last category.
    """
    sample = written(
        labelled.select(
            "doc_id", *[F.col(c).cast("double").alias(c) for c in categories], words_of("text").alias("words"),
            F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"),
        ),
        "toxicity-sample",
    )
    if not sample.where(F.col(categories[-1]) == 1).take(1):
        return None
    vocabulary = telling_words(sample, categories, vocabulary_size)
    rows = with_counts(sample, vocabulary).drop("words").coalesce(4).persist()
    first, models = rows, []
    for i, category in enumerate(categories):
        learner = LogisticRegression(featuresCol="seen", labelCol=category, maxIter=30, regParam=1e-3, family="binomial")
        seen = _inputs(rows, categories[:i])
        models.append(learner.fit(seen))
        if i + 1 < len(categories):
            parts = []
            for fold in range(FOLDS):
                others, own = seen.where(F.col("fold") != fold), seen.where(F.col("fold") == fold)
                model = learner.fit(others) if others.take(1) else models[-1]
                parts.append(_probability(model, own, f"p_{category}"))
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.union(part)
    first.unpersist()
    return ToxicityChain(vocabulary, list(categories), models)


def judge_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, training_rows: int = TRAINING_ROWS, vocabulary: int = VOCABULARY
) -> DataFrame:
    """Add ``p_poor``, ``p_toxic`` and ``is_toxic`` to ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``quality``, ``toxic``) covers some of them.  The chain first
    predicts poor quality and then toxicity.  Whole texts are judged.  ``training_rows`` bounds the
    labelled texts that the models learn from and ``vocabulary`` the words that they know.

    Null and empty texts are judged by the models' intercepts, so a rare category leaves
    them clean.  Labels with nulls are left out; without any toxic text to learn from, all
    are clean.  Each repeated row is judged, columns of ``docs`` with the added names are
    replaced, and an empty table gives an empty result.
    """
    docs = docs.drop("p_poor", "p_toxic", "is_toxic")
    known = labels.where("toxic IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max(1 - F.col("quality")).alias("poor"), F.max("toxic").alias("toxic")
    )
    chain = fit_chain(training_texts(docs, known, training_rows), ["poor", "toxic"], vocabulary)
    if chain is None:
        return docs.withColumns({"p_poor": F.lit(0.0), "p_toxic": F.lit(0.0), "is_toxic": F.lit(False)})
    judged = chain.predict(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    return judged.select("doc.*", "p_poor", "p_toxic", (F.col("p_toxic") >= threshold).alias("is_toxic"))
