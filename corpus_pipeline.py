"""Turn a table of documents into packed training sequences.

The stages, in order: toxic documents go, lines that many documents share go,
one of each group of near-copies stays, sources are mixed to their weights, and
what is left is packed into sequences of token ids. Each stage's result is
written as Parquet to the shared checkpoint folder and read by the next, so a
lost executor costs no finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.mixing import mix
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.repeated_lines import drop_repeated_lines
from tidemark.llm.scratch import shared_folder
from tidemark.llm.toxicity import score, train


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on ``<root>/labels.parquet``, doesn't find toxic."""
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score(docs.select("text", F.struct("*").alias("_document")), model)
    return scored.where(F.col("score") < 0.5).select("_document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with each line that ten or more of them share left only in the first, so copied content stays once."""
    kept = drop_repeated_lines(docs, min_docs=10, keep_first=True).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's weight asks for; see :func:`tidemark.llm.mixing.mix`."""
    return mix(docs, weights=(5, 2, 1), share=1.5, most=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of training sequences of at most 2048 tokens, with their token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_shared_lines),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet`` and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
