"""Command line: generate sample drops, land them, inspect and audit what landed, or run a named report job.

    python -m tidemark generate --raw /raw/landing
    python -m tidemark ingest --raw /raw/landing --landed /lake/landed --contracts /data/declared_columns.parquet
    python -m tidemark audit --landed /lake/landed --contracts ... --batch-id <id>
    python -m tidemark inspect --landed /lake/landed
    python -m tidemark report customer_360 --root /data --out /lake/reports/customer_360

With spark-submit, submit a script that calls ``tidemark.__main__.main()``;
the session then takes its settings from spark-submit.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from tidemark.contracts import SOURCES, contracts_from_table, default_contracts


def _contracts(spark, path):
    return contracts_from_table(spark.read.parquet(path)) if path else default_contracts()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="land raw CSV sources as stamped tables")
    ing.add_argument("--raw", required=True, help="folder holding one folder of drops per source")
    ing.add_argument("--landed", required=True, help="folder of the landed tables")
    ing.add_argument("--contracts", help="declared_columns table (Parquet); built-in contracts if absent")
    ing.add_argument("--tables", nargs="*", help="sources to land, in order (default: all four)")
    ing.add_argument("--batch-id", help="run id (default: a new UUID)")
    gen = sub.add_parser("generate", help="write sample CSV drops of the four sources")
    gen.add_argument("--raw", required=True)
    ins = sub.add_parser("inspect", help="row counts, schemas and lineage samples of landed tables")
    ins.add_argument("--landed", required=True)
    ins.add_argument("--tables", nargs="*", default=list(SOURCES))
    aud = sub.add_parser("audit", help="post-load checks of landed tables")
    aud.add_argument("--landed", required=True)
    aud.add_argument("--contracts")
    aud.add_argument("--batch-id", required=True)
    rep = sub.add_parser("report", help="run a named job over raw source tables")
    rep.add_argument("job")
    rep.add_argument("--root", required=True, help="folder holding <table>.parquet")
    rep.add_argument("--out", required=True, help="where to write the result (Parquet)")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    if args.command == "ingest":
        from tidemark.operators.ingest import ingest_all

        ingest_all(spark, args.raw, args.landed, _contracts(spark, args.contracts), args.tables, args.batch_id).show(truncate=False)
    elif args.command == "generate":
        from tidemark.operators.synthetic import write_sample_dataset

        write_sample_dataset(spark, default_contracts(), args.raw)
    elif args.command == "inspect":
        from tidemark.operators.audit import preview_lineage, summarize
        from tidemark.sources.tables import read_table

        summarize(spark, args.landed, args.tables).show(1000, truncate=False)
        for name in args.tables:
            preview_lineage(read_table(spark, args.landed, name), name=name).show(truncate=False)
    elif args.command == "audit":
        from tidemark.operators.audit import audit

        verdicts = audit(spark, args.landed, _contracts(spark, args.contracts), args.batch_id)
        verdicts.show(100, truncate=False)
        return 0 if all(r.passed for r in verdicts.collect()) else 1
    else:
        from tidemark.plans import jobs
        from tidemark.sources.tables import replace_table

        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job!r}")
        replace_table(job(spark, args.root), args.out, overwrite_schema=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
