"""Declared table contracts of the four raw sources.

A contract is the ordered, typed column list a raw CSV source must follow.
Contracts normally come from the ``declared_columns`` table (table_name,
ordinal, column_name, data_type, nullable); the built-in defaults below are
the same four contracts for callers without that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# The four raw sources, in the order an ingestion run lands them.
SOURCES = ("customers", "product_events", "support_tickets", "invoices")

# Each source's key column (its first declared column).
KEYS = {
    "customers": "customer_id",
    "product_events": "event_id",
    "support_tickets": "ticket_id",
    "invoices": "invoice_id",
}

# Built-in contracts: column name and Spark type, in declared order; keys and
# customer_id are declared non-nullable.
DEFAULT_CONTRACT_DDL = {
    "customers": "customer_id INT NOT NULL, customer_name STRING, email STRING, industry STRING, "
    "company_size STRING, country STRING, signup_date STRING, plan_type STRING, is_active BOOLEAN",
    "product_events": "event_id BIGINT NOT NULL, customer_id INT NOT NULL, event_type STRING, "
    "event_timestamp STRING, session_duration_seconds INT",
    "support_tickets": "ticket_id BIGINT NOT NULL, customer_id INT NOT NULL, priority STRING, "
    "status STRING, category STRING, created_at STRING, resolution_hours INT",
    "invoices": "invoice_id BIGINT NOT NULL, customer_id INT NOT NULL, invoice_date STRING, "
    "amount DOUBLE, payment_status STRING",
}

# The lineage columns every landed table carries after its contract columns.
LINEAGE_COLUMNS = ("_ingested_at", "_source_file", "_batch_id")


def default_contracts() -> dict[str, StructType]:
    """The built-in contracts as ``StructType`` per source name."""
    return {name: StructType.fromDDL(ddl) for name, ddl in DEFAULT_CONTRACT_DDL.items()}


def contracts_from_table(declared: DataFrame) -> dict[str, StructType]:
    """Build contracts from a ``declared_columns`` DataFrame.

    The table is schema metadata (a few rows per source), so it is collected
    to the driver; a row repeated for the same (table, column) counts once.
    """
    rows = (
        declared.select("table_name", "ordinal", "column_name", "data_type", "nullable")
        .dropDuplicates(["table_name", "column_name"])
        .orderBy("table_name", "ordinal")
        .collect()
    )
    fields: dict[str, list[StructField]] = {}
    for r in rows:
        fields.setdefault(r.table_name, []).append(
            StructField(r.column_name, _parse_datatype_string(r.data_type), bool(r.nullable))
        )
    return {name: StructType(cols) for name, cols in fields.items()}


def contract_for(contracts: dict[str, StructType], name: str) -> StructType:
    """Resolve a source name to its contract; an unknown name raises ``KeyError``."""
    if name not in contracts:
        raise KeyError(f"unknown table {name!r}; known: {sorted(contracts)}")
    return contracts[name]


def type_name(data_type) -> str:
    """Spark's simple type name: int, bigint, string, double, boolean, timestamp, ..."""
    return data_type.simpleString()
