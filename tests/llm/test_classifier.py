"""The quality classifier on held-out labels and odd texts."""

from pyspark.sql import functions as F

from ledgerlens.llm import classifier


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = docs.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", F.col("quality").alias("label"))
    test = F.col("id") % 4 == 2
    model = classifier.train(rows.filter(~test))
    scored = classifier.score(rows.filter(test), model, id_col="id").join(rows.select("id", "label"), "id").toPandas()
    ranks, good = scored["score"].rank(), scored["label"] == 1
    n, m = good.sum(), (~good).sum()
    area = (ranks[good].sum() - n * (n + 1) / 2) / (n * m)
    accuracy = ((scored["score"] >= 0.5) == good).mean()
    print("area under the curve", area, "accuracy", accuracy, "share of label 1", good.mean())
    assert area > 0.85 and accuracy > good.mean() + 0.05
    expected = scored["score"].mean()
    assert abs(expected - good.mean()) < 0.05  # calibrated on average


def test_odd_texts_and_few_labels(spark, odd_docs, no_docs):
    rows = odd_docs.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 3).alias("label"))
    for labelled in (rows, rows.filter("id < 2"), rows.filter("false")):
        model = classifier.train(labelled)
        scores = {r["doc_id"]: r["score"] for r in classifier.score(odd_docs, model).collect()}
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores.values())
        assert scores[0] == scores[1] == scores[2]
    assert classifier.score(no_docs, model).count() == 0
