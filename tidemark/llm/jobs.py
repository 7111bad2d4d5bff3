"""Named jobs over ``<root>/<table>.parquet``; each takes ``(spark, root)``."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_duplicates import exact_duplicates as find_exact_duplicates
from tidemark.llm.mixing import mix_report
from tidemark.llm.near_duplicates import near_duplicates as find_near_duplicates
from tidemark.llm.nearest import top_k
from tidemark.llm.packing import pack
from tidemark.llm.pseudonyms import pseudonymize
from tidemark.llm.repeated_lines import drop_repeated_lines
from tidemark.llm.scratch import shared_folder
from tidemark.llm.shared_passages import shared_passages as find_shared_passages
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.toxicity import score, train


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because ten or more documents share them."""
    docs = _documents(spark, root).select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return find_exact_duplicates(_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of documents in each training sequence of at most 2048 tokens."""
    return pack(_documents(spark, root), _tokenizer("word_bpe_49k.json"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix weighted 5, 2 and 1 by source takes from each document."""
    return mix_report(_documents(spark, root), weights=(5, 2, 1), share=1.5, most=2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs = _documents(spark, root).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return find_near_duplicates(_documents(spark, root), threshold=0.8, width=5)


def pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    The key is the hexadecimal setting ``spark.tidemark.pseudonymKey``. Without
    one, a new key is drawn: pseudonyms then link values within this run alone.
    """
    key = spark.conf.get("spark.tidemark.pseudonymKey", None)
    docs = _documents(spark, root).select("doc_id", "text")
    return pseudonymize(docs, bytes.fromhex(key) if key else secrets.token_bytes(32))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in files written to the shared folder, as read back from them."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(_documents(spark, root), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """The passages of each document that an earlier document has too."""
    return find_shared_passages(_documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
