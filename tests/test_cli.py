"""The command line runs named jobs and writes their results."""

import glob
import os

from tidemark.__main__ import main
from tidemark.contracts import SOURCES, default_contracts
from tidemark.operators.audit import audit, preview_lineage, summarize
from tidemark.plans import jobs


def test_report_command(spark, data_dir, workdir):
    out = f"{workdir}/dac"
    assert main(["report", "daily_active_customers", "--root", f"{data_dir}/sf0.001", "--out", out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, jobs.daily_active_customers(spark, f"{data_dir}/sf0.001").collect()))


def test_generated_drops_land_and_pass_the_audit(spark, workdir, capsys):
    raw, landed = f"{workdir}/raw", f"{workdir}/landed"
    assert main(["generate", "--raw", raw]) == 0
    assert main(["ingest", "--raw", raw, "--landed", landed, "--batch-id", "b1"]) == 0
    assert main(["audit", "--landed", landed, "--batch-id", "b1"]) == 0
    assert main(["inspect", "--landed", landed]) == 0
    shown = capsys.readouterr().out
    assert "session_duration_seconds" in shown and "customers.csv" in shown
    counts = {r.table_name: r.row_count for r in summarize(spark, landed, SOURCES).collect()}
    assert counts == {"customers": 1000, "product_events": 9999, "support_tickets": 2999, "invoices": 4999}
    lineage = preview_lineage(spark.read.parquet(f"{landed}/invoices"), n=2, name="invoices").collect()
    assert [(r.table_name, r._batch_id) for r in lineage] == [("invoices", "b1")] * 2


def test_audit_reports_a_damaged_file(spark, workdir):
    raw, landed = f"{workdir}/raw", f"{workdir}/landed"
    main(["generate", "--raw", raw])
    main(["ingest", "--raw", raw, "--landed", landed, "--batch-id", "b1"])
    for part in glob.glob(f"{landed}/invoices/part-*"):
        with open(part, "r+b") as f:  # damage the data, not the footer with the schema
            f.seek(4)
            f.write(b"\xff" * 2000)
    for crc in glob.glob(f"{landed}/invoices/.part-*.crc"):
        os.rename(crc, f"{workdir}/{os.path.basename(crc)}")
    rows = audit(spark, landed, default_contracts(), "b1").collect()
    assert len(rows) == 24
    assert {r.table_name for r in rows if not r.passed} == {"invoices"}
    assert sum(not r.passed for r in rows) == 6
