"""Preparing text for training language models: cleaning, dedup, mixing, packing, search.

Each module holds one operator over Spark DataFrames; ``tidemark.llm.jobs``
holds the named jobs that read ``<root>/<table>.parquet``.
"""
