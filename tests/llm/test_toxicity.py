"""Toxicity on labelled texts that the model has not seen, and on insults in disguise; the disguises are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import toxicity


@pytest.fixture(scope="module")
def learned(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("toxic is not null")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return toxicity.train(docs, labels.where(~unseen)), docs.join(labels.where(unseen), "doc_id")


def test_unseen_documents(learned):
    model, unseen = learned
    rows = toxicity.score(unseen, model).select("toxic", "score").toPandas()
    found = rows["score"] >= 0.5
    assert found[rows["toxic"] == 1].mean() >= 0.85 and (~found[rows["toxic"] == 0]).mean() >= 0.95


def test_disguised_insults(learned):
    model, unseen = learned
    words = unseen.where("toxic = 1").select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))).alias("w")).groupBy("w").count()
    clean = unseen.where("toxic = 0").select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("w")).distinct()
    insults = [r.w for r in words.join(clean, "w", "left_anti").where("count >= 8 and length(w) > 3").collect()]
    assert len(insults) >= 5
    score = lambda text: model.probability(model.margins(sorted({toxicity.fold(w) for w in toxicity.words_of(text)} - {""})).max())
    spelled = [score(" ".join(w)) for w in insults]
    longer = [score(w[:i] + "x" + w[i:]) for w in insults for i in range(1, len(w))]
    assert np.mean(np.array(spelled) >= 0.5) >= 0.9 and np.mean(np.array(longer) >= 0.5) >= 0.7


def test_kernel_equals_sum_over_subsequences():
    """The likeness of two words, by plain loops over their subsequences of three characters."""

    def weights(word):
        marked, out = f"^{word}`", {}
        for i in range(len(marked)):
            for gap in toxicity.GAPS:
                if i + gap[1] < len(marked):
                    key = marked[i], marked[i + gap[0]], marked[i + gap[1]]
                    out.setdefault(key, []).append(toxicity.DECAY ** (gap[1] - 2))
        return out

    a, b = "insulting", "inxsults"
    one, two = weights(a), weights(b)
    dot = sum(sum(one[k]) * sum(two[k]) for k in one.keys() & two.keys())
    norm = np.sqrt(sum(sum(v) ** 2 for v in one.values())) * np.sqrt(sum(x * x for v in two.values() for x in v))
    model = toxicity.Model(toxicity._profile([a]), np.zeros(1), 0.0)
    assert np.isclose(model.likeness([b])[0, 0], dot / norm, atol=1e-5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).collect() == []
    assert model.probability(np.array([model.bias]))[0] < 0.5
