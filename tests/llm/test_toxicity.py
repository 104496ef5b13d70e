from pyspark.sql import functions as F

from ridgeway.llm.toxicity import judge_toxicity, training_texts


def test_held_out_accuracy(spark):
    """Half of the made-up texts are labelled; the others must be judged right."""
    import random

    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [f"word{rng.randint(0, 400)}" for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            words[3:3] = rng.sample(["vile", "nasty", "rotten"], 2)
        rows.append((i, " ".join(words), int(toxic), 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, is_rare int")
    labels = table.where("doc_id < 300").select("doc_id", "toxic", (F.col("doc_id") % 2).cast("int").alias("quality"))
    odd = spark.createDataFrame([(900, None), (901, ""), (None, "word1"), (902, "word7 " * 50_000)], "doc_id long, text string")
    docs = table.select("doc_id", "text").union(odd)
    judged = {r.doc_id: r.is_toxic for r in judge_toxicity(docs, labels).collect()}
    right = sum(judged[i] == bool(toxic) for i, _, toxic, _ in rows[300:])
    assert right >= 295
    assert not any(judged[i] for i in (900, 901, None, 902))
    assert judge_toxicity(docs.limit(0), labels).collect() == []
    assert judge_toxicity(docs, labels.limit(0)).where("is_toxic").collect() == []


def test_training_reads_labelled_texts_only(spark):
    """Labels without a document do not count, and columns with the names of results are replaced."""
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in range(30)] + [(3, "again", "x")], "doc_id long, text string, p_toxic string")
    known = spark.createDataFrame([(i, 0, i % 2) for i in range(20, 60)], "doc_id long, poor int, toxic int")
    rows = {r.doc_id: r.text for r in training_texts(docs, known).collect()}
    assert rows == {i: f"text {i}" for i in range(20, 30)}
    assert training_texts(docs, known, 4).count() == 4
    labels = known.select("doc_id", "toxic", F.lit(1).alias("quality"))
    assert judge_toxicity(docs, labels).columns == ["doc_id", "text", "p_poor", "p_toxic", "is_toxic"]
