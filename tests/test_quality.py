"""Schema conformance of the stored sources against their declared contracts."""

from tidemark.plans import jobs


def test_schema_conformance(spark, data_dir):
    rows = {(r.table_name, r.column_name): r for r in jobs.schema_conformance(spark, f"{data_dir}/sf0.01").collect()}
    for t in ("customers", "product_events", "support_tickets", "invoices"):
        r = rows[(t, "customer_id")]
        assert (r.declared_type, r.actual_type, r.status) == ("int", "bigint", "type_mismatch")
        for extra in ("drop_file", "landed_at"):
            assert rows[(t, extra)].status == "extra" and rows[(t, extra)].declared_type is None
    assert rows[("invoices", "amount")].status == "ok"
    assert {r.status for r in rows.values()} == {"ok", "type_mismatch", "extra"}
    assert len(rows) == 26 + 8


def test_reports_read_only_the_columns_they_use(spark, data_dir):
    plan = jobs.daily_active_customers(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "event_timestamp" in plan and "session_duration_seconds" not in plan and "event_type" not in plan
