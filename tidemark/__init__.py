"""tidemark: land raw CSV drops into a lakehouse with Spark, and report on them.

The package is a set of functions over Spark DataFrames:

* ``tidemark.sources``   typed CSV scans, lossless CSV export, atomic table replace
* ``tidemark.functions`` column expressions: lineage stamps, text-time parsing,
                         canonical categories, cleaning rules
* ``tidemark.operators`` ingestion, audits, data-quality reports, current-state
                         merges, usage / billing / support analytics, sketches,
                         models and synthetic data generation
* ``tidemark.plans``     named jobs that wire source tables to operators
* ``tidemark.streaming`` Structured Streaming versions of the landing jobs

Nothing runs at import time; sessions, paths, contracts, batch ids and clocks
are always arguments.
"""

__version__ = "0.1.0"
