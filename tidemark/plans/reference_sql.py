"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant computes one job's result over the raw source tables registered
as views under their names (customers, product_events, support_tickets,
invoices). They are written the plain way, with windows over whole keys and
no regard for skew, so they serve as an independent statement of the rules the
Spark jobs implement. Timestamps are returned as UTC without a zone.
"""

from tidemark.functions.categories import ALLOWED

_CLOCK = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_TIME_RE = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {_CLOCK}|T{_CLOCK}Z)"
_DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _ts(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_TIME_RE}') AND substr({c}, 12, 2) < '24' "
        f"AND substr({c}, 15, 2) < '60' AND substr({c}, 18, 2) < '60' "
        f"THEN TRY_CAST(replace(replace({c}, 'T', ' '), 'Z', '') AS TIMESTAMP) END)"
    )


def _date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_DATE_RE}') THEN TRY_CAST({c} AS DATE) END)"


def _canon(c: str, column: str | None = None) -> str:
    values = next(cols[column or c] for cols in ALLOWED.values() if (column or c) in cols)
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"(CASE lower(trim({c})) {whens} END)"


def _in_list(column: str) -> str:
    values = next(cols[column] for cols in ALLOWED.values() if column in cols)
    return ", ".join(f"'{v}'" for v in values)


def _utc(c: str) -> str:
    return f"timezone('UTC', {c})"


# Each event once: the values of its earliest-landed copy, with the parsed time.
_EVENTS_ONCE = f"""ev AS (
  SELECT event_id, customer_id, event_type, event_timestamp, session_duration_seconds,
         {_utc('landed_at')} AS first_landed_at, {_ts('event_timestamp')} AS event_time,
         {_canon('event_type')} AS event_kind
  FROM product_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at) = 1)"""

# Current versions: each key's row with the latest landed_at.
_CUST_NOW = f"""cust AS (
  SELECT customer_id, {_canon('plan_type')} AS plan_type, {_canon('country')} AS country,
         {_canon('industry')} AS industry, {_canon('company_size')} AS company_size,
         is_active, {_date('signup_date')} AS signup
  FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC) = 1)"""

_INV_NOW = f"""inv AS (
  SELECT invoice_id, customer_id, {_ts('invoice_date')} AS invoice_time, amount,
         {_canon('payment_status')} AS payment_status,
         (amount IS NOT NULL AND NOT isnan(amount)) AS billable, {_utc('landed_at')} AS landed_at
  FROM invoices
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC) = 1)"""

_TICKETS_NOW = f"""tk AS (
  SELECT ticket_id, customer_id, {_canon('priority')} AS priority, {_canon('status')} AS status,
         {_canon('category')} AS category, {_ts('created_at')} AS created, resolution_hours,
         {_utc('landed_at')} AS landed_at
  FROM support_tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at DESC) = 1)"""

_KEYS = {"customers": "customer_id", "product_events": "event_id", "support_tickets": "ticket_id", "invoices": "invoice_id"}
_CONTRACT = {
    "customers": "customer_id, customer_name, email, industry, company_size, country, signup_date, plan_type, is_active",
    "product_events": "event_id, customer_id, event_type, event_timestamp, session_duration_seconds",
    "support_tickets": "ticket_id, customer_id, priority, status, category, created_at, resolution_hours",
    "invoices": "invoice_id, customer_id, invoice_date, amount, payment_status",
}
_STORED = {
    "customers": [("customer_id", "bigint"), ("customer_name", "string"), ("email", "string"), ("industry", "string"),
                  ("company_size", "string"), ("country", "string"), ("signup_date", "string"), ("plan_type", "string"),
                  ("is_active", "boolean"), ("drop_file", "string"), ("landed_at", "timestamp")],
    "product_events": [("event_id", "bigint"), ("customer_id", "bigint"), ("event_type", "string"),
                       ("event_timestamp", "string"), ("session_duration_seconds", "int"), ("drop_file", "string"),
                       ("landed_at", "timestamp")],
    "support_tickets": [("ticket_id", "bigint"), ("customer_id", "bigint"), ("priority", "string"), ("status", "string"),
                        ("category", "string"), ("created_at", "string"), ("resolution_hours", "int"),
                        ("drop_file", "string"), ("landed_at", "timestamp")],
    "invoices": [("invoice_id", "bigint"), ("customer_id", "bigint"), ("invoice_date", "string"), ("amount", "double"),
                 ("payment_status", "string"), ("drop_file", "string"), ("landed_at", "timestamp")],
}


def _union(parts):
    return "\nUNION ALL\n".join(parts)


NULL_KEY_REPORT_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM {t}"
        for t in _KEYS
        for c in ([_KEYS[t]] + (["customer_id"] if t != "customers" else []))
    ]
)

DUPLICATE_KEY_REPORT_SQL = _union(
    [
        f"""SELECT '{t}' AS table_name,
  (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeat_rows,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT {_CONTRACT[t]} FROM {t}) WHERE {k} IS NOT NULL
                         GROUP BY {k} HAVING count(*) > 1)) AS conflicting_keys"""
        for t, k in _KEYS.items()
    ]
)

ORPHAN_CUSTOMER_REFS_SQL = _union(
    [
        f"""SELECT '{t}' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_ids
FROM {t}"""
        for t in ("product_events", "support_tickets", "invoices")
    ]
)

DOMAIN_VIOLATIONS_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows, {_canon(c)} AS canonical "
        f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(c)}) GROUP BY {c}"
        for t, cols in ALLOWED.items()
        for c in cols
    ]
)

CANONICAL_CATEGORY_MAP_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, {_canon(c)} AS canonical, count(*) AS rows "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
        for t, cols in ALLOWED.items()
        for c in cols
    ]
)

COLUMN_PROFILE_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{d}' AS data_type, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
        for t, cols in _STORED.items()
        for c, d in cols
    ]
)

_BUSINESS = {"product_events": "event_timestamp", "support_tickets": "created_at", "invoices": "invoice_date"}

FRESHNESS_REPORT_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, {_utc('max(landed_at)')} AS last_landed_at, "
        + (f"max(CAST({_date('signup_date')} AS TIMESTAMP))" if t == "customers" else f"max({_ts(_BUSINESS[t])})")
        + f" AS last_business_time, count(DISTINCT drop_file) AS files, count(*) AS rows FROM {t}"
        for t in _KEYS
    ]
)

LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (SELECT {_utc('landed_at')} AS landed, {_ts('event_timestamp')} AS t FROM product_events)
SELECT CAST(landed AS DATE) AS landed_date, count(*) AS rows,
       count(*) FILTER (WHERE t < landed - INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE t > landed) AS future_rows,
       count(*) FILTER (WHERE t IS NULL) AS invalid_time_rows
FROM e GROUP BY 1"""

CUSTOMERS_CURRENT_SQL = f"""
SELECT customer_id,
       nfc_normalize(trim(customer_name)) AS customer_name,
       CASE WHEN regexp_full_match(lower(trim(email)), '[^@]+@[^@]+') THEN lower(trim(email)) END AS email,
       {_canon('industry')} AS industry, {_canon('company_size')} AS company_size, {_canon('country')} AS country,
       {_date('signup_date')} AS signup_date, {_canon('plan_type')} AS plan_type, is_active,
       {_utc('landed_at')} AS updated_at
FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC) = 1"""

TICKET_CURRENT_STATE_SQL = f"""
WITH {_TICKETS_NOW},
v AS (SELECT ticket_id, count(DISTINCT landed_at) AS versions, {_utc('min(landed_at)')} AS first_landed_at
      FROM support_tickets GROUP BY ticket_id)
SELECT tk.ticket_id, customer_id, priority, status, category, created AS created_at, resolution_hours,
       versions, first_landed_at, landed_at AS last_landed_at
FROM tk JOIN v USING (ticket_id)"""

INVOICE_CURRENT_STATE_SQL = f"""
WITH {_INV_NOW},
v AS (SELECT invoice_id, count(DISTINCT landed_at) AS versions FROM invoices GROUP BY invoice_id)
SELECT inv.invoice_id, customer_id, invoice_time, amount, payment_status, versions, landed_at AS last_landed_at
FROM inv JOIN v USING (invoice_id)"""

EVENTS_DEDUP_SQL = f"""
WITH {_EVENTS_ONCE},
c AS (SELECT event_id, count(*) AS copies FROM product_events GROUP BY event_id)
SELECT ev.event_id, customer_id, event_type, event_timestamp, session_duration_seconds, first_landed_at, copies
FROM ev JOIN c USING (event_id)"""

BUSINESS_TIME_PARSE_SQL = f"""
SELECT event_id, {_utc('landed_at')} AS landed_at, {_ts('event_timestamp')} AS event_time,
       CASE WHEN {_ts('event_timestamp')} IS NULL THEN 'invalid'
            WHEN event_timestamp LIKE '%Z' THEN 'iso' ELSE 'space' END AS time_form
FROM product_events"""

DAILY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_EVENTS_ONCE}
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT customer_id) AS customers, count(*) AS events
FROM ev WHERE event_time IS NOT NULL GROUP BY 1"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_EVENTS_ONCE}
SELECT strftime(event_time, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers, count(*) AS events
FROM ev WHERE event_time IS NOT NULL GROUP BY 1"""

EVENT_MIX_BY_PLAN_SQL = f"""
WITH {_EVENTS_ONCE}, {_CUST_NOW}
SELECT cust.plan_type, ev.event_kind AS event_type, count(*) AS events, count(DISTINCT ev.customer_id) AS customers
FROM ev LEFT JOIN cust ON ev.customer_id = cust.customer_id
GROUP BY 1, 2"""

SESSION_DURATION_PERCENTILES_SQL = f"""
WITH {_EVENTS_ONCE}
SELECT event_kind AS event_type, count(*) AS events,
       CAST(quantile_disc(session_duration_seconds, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(session_duration_seconds, 0.9) AS INTEGER) AS p90,
       CAST(quantile_disc(session_duration_seconds, 0.99) AS INTEGER) AS p99
FROM ev WHERE session_duration_seconds IS NOT NULL GROUP BY 1"""

TOP_CUSTOMERS_BY_EVENTS_SQL = f"""
WITH {_EVENTS_ONCE},
c AS (SELECT customer_id, count(*) AS events FROM ev WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, customer_id) AS INTEGER) AS rank, customer_id, events,
       events / (SELECT sum(events) FROM c) AS share
FROM c ORDER BY events DESC, customer_id LIMIT 10"""

HOT_CUSTOMER_SHARE_SQL = f"""
WITH {_EVENTS_ONCE},
c AS (SELECT customer_id, count(*) AS events FROM ev WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT customer_id, events, events / (SELECT sum(events) FROM c) AS share FROM c)
SELECT customer_id, events, share,
       sum(share) OVER (ORDER BY events DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s WHERE share >= 0.01"""

_PAID = "payment_status = 'Paid' AND invoice_time IS NOT NULL AND billable"

REVENUE_BY_MONTH_SQL = f"""
WITH {_INV_NOW}
SELECT strftime(invoice_time, '%Y-%m') AS month, count(*) AS paid_invoices, sum(amount) AS paid_amount
FROM inv WHERE {_PAID} GROUP BY 1"""

REVENUE_BY_PLAN_COUNTRY_SQL = f"""
WITH {_INV_NOW}, {_CUST_NOW}
SELECT cust.plan_type, cust.country, sum(inv.amount) AS paid_amount, count(DISTINCT inv.customer_id) AS customers
FROM inv LEFT JOIN cust ON inv.customer_id = cust.customer_id
WHERE {_PAID} GROUP BY 1, 2"""

RECEIVABLES_AGING_SQL = f"""
WITH {_INV_NOW},
a AS (SELECT *, floor(epoch_us(TIMESTAMP '2027-01-01 00:00:00' - invoice_time) / 86400000000) AS age FROM inv
      WHERE payment_status = 'Pending')
SELECT CASE WHEN invoice_time IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
            WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       count(*) AS invoices, coalesce(sum(amount) FILTER (WHERE billable), 0.0) AS amount
FROM a GROUP BY 1"""

PAYMENT_FAILURE_RATE_BY_SEGMENT_SQL = f"""
WITH {_INV_NOW}, {_CUST_NOW}
SELECT cust.company_size, count(*) AS invoices, count(*) FILTER (WHERE inv.payment_status = 'Failed') AS failed,
       count(*) FILTER (WHERE inv.payment_status = 'Failed') / count(*) AS failure_rate
FROM inv LEFT JOIN cust ON inv.customer_id = cust.customer_id
WHERE inv.payment_status IS NOT NULL GROUP BY 1"""

FREE_PLAN_BILLING_SQL = f"""
WITH {_INV_NOW}, {_CUST_NOW}
SELECT cust.customer_id, count(*) AS invoices, coalesce(sum(inv.amount) FILTER (WHERE inv.billable), 0.0) AS amount
FROM cust JOIN inv ON inv.customer_id = cust.customer_id
WHERE cust.plan_type = 'Free' GROUP BY 1"""

INVOICE_RUNNING_TOTAL_SQL = f"""
WITH {_INV_NOW}
SELECT invoice_id, customer_id, invoice_time, amount, payment_status,
       coalesce(sum(CASE WHEN payment_status = 'Paid' AND billable THEN amount END)
                OVER (PARTITION BY customer_id ORDER BY invoice_time, invoice_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS running_paid
FROM inv WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL"""

RESOLUTION_ON_UNRESOLVED_SQL = f"""
WITH {_TICKETS_NOW}
SELECT status, count(*) AS tickets, count(resolution_hours) AS with_hours,
       count(*) FILTER (WHERE resolution_hours < 0) AS negative_hours
FROM tk GROUP BY 1"""

TICKET_VOLUME_BY_CATEGORY_SQL = f"""
WITH {_TICKETS_NOW}
SELECT strftime(created, '%Y-%m') AS month, category, priority, count(*) AS tickets FROM tk GROUP BY 1, 2, 3"""

TICKET_RESOLUTION_STATS_SQL = f"""
WITH {_TICKETS_NOW}
SELECT priority, count(*) AS tickets, avg(resolution_hours) AS mean_hours,
       CAST(quantile_disc(resolution_hours, 0.5) AS INTEGER) AS median_hours, max(resolution_hours) AS max_hours
FROM tk WHERE status = 'Resolved' AND resolution_hours >= 0 GROUP BY 1"""

TICKET_BACKLOG_DAILY_SQL = f"""
WITH s AS (SELECT ticket_id, {_utc('landed_at')} AS landed, {_canon('status')} AS status FROM support_tickets),
days AS (SELECT CAST(d AS DATE) AS d FROM range((SELECT min(CAST(landed AS DATE)) FROM s),
                                       (SELECT max(CAST(landed AS DATE)) FROM s) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
st AS (SELECT days.d, s.ticket_id, s.status
       FROM days JOIN s ON CAST(s.landed AS DATE) <= days.d
       QUALIFY row_number() OVER (PARTITION BY days.d, s.ticket_id ORDER BY s.landed DESC) = 1)
SELECT days.d AS as_of_date, count(st.ticket_id) AS known_tickets,
       count(st.ticket_id) FILTER (WHERE st.status IS DISTINCT FROM 'Resolved') AS open_tickets,
       count(st.ticket_id) FILTER (WHERE st.status = 'Escalated') AS escalated
FROM days LEFT JOIN st ON st.d = days.d GROUP BY 1"""

CUSTOMER_360_SQL = f"""
WITH {_EVENTS_ONCE}, {_CUST_NOW}, {_TICKETS_NOW}, {_INV_NOW},
e AS (SELECT customer_id, count(*) AS events, max(event_time) AS last_event_time FROM ev GROUP BY 1),
t AS (SELECT customer_id, count(*) FILTER (WHERE status IS DISTINCT FROM 'Resolved') AS open_tickets FROM tk GROUP BY 1),
i AS (SELECT customer_id,
             sum(amount) FILTER (WHERE billable AND payment_status = 'Paid') AS paid_amount,
             sum(amount) FILTER (WHERE billable AND payment_status = 'Pending') AS pending_amount
      FROM inv GROUP BY 1)
SELECT cust.customer_id, plan_type, country, is_active, coalesce(events, 0) AS events, last_event_time,
       coalesce(open_tickets, 0) AS open_tickets, coalesce(paid_amount, 0.0) AS paid_amount,
       coalesce(pending_amount, 0.0) AS pending_amount
FROM cust LEFT JOIN e USING (customer_id) LEFT JOIN t USING (customer_id) LEFT JOIN i USING (customer_id)"""

CUSTOMER_ROLLUP_SQL = f"""
WITH {_CUST_NOW}
SELECT CASE grouping(country, industry) WHEN 0 THEN 'country_industry' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, industry, count(*) AS customers, count(*) FILTER (WHERE is_active) AS active_customers
FROM cust GROUP BY ROLLUP (country, industry)"""

PLAN_SIZE_CUBE_SQL = f"""
WITH {_CUST_NOW}
SELECT plan_type, company_size, grouping(plan_type) = 1 AS plan_all, grouping(company_size) = 1 AS size_all,
       count(*) AS customers, count(*) FILTER (WHERE is_active) AS active_customers
FROM cust GROUP BY CUBE (plan_type, company_size)"""

ACTIVATION_LAG_SQL = f"""
WITH {_EVENTS_ONCE}, {_CUST_NOW},
f AS (SELECT customer_id, min(CAST(event_time AS DATE)) AS first_event_date FROM ev
      WHERE customer_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
SELECT customer_id, signup AS signup_date, first_event_date, CAST(first_event_date - signup AS INTEGER) AS lag_days
FROM cust JOIN f USING (customer_id) WHERE signup IS NOT NULL"""

EVENTS_BEFORE_SIGNUP_SQL = f"""
WITH {_EVENTS_ONCE}, {_CUST_NOW}
SELECT cust.customer_id, cust.signup AS signup_date, min(ev.event_time) AS first_event_time,
       count(*) FILTER (WHERE CAST(ev.event_time AS DATE) < cust.signup) AS events_before
FROM cust JOIN ev ON ev.customer_id = cust.customer_id
WHERE cust.signup IS NOT NULL AND ev.event_time IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE CAST(ev.event_time AS DATE) < cust.signup) > 0"""

CUSTOMER_SESSIONS_SQL = f"""
WITH {_EVENTS_ONCE},
g AS (SELECT customer_id, event_time,
             CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS new_session
      FROM ev WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY event_time
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM n GROUP BY customer_id, sid"""

RETENTION_COHORTS_SQL = f"""
WITH {_EVENTS_ONCE},
a AS (SELECT DISTINCT customer_id, date_trunc('month', event_time) AS m FROM ev
      WHERE customer_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1),
r AS (SELECT c.cohort, datediff('month', c.cohort, a.m) AS k, count(*) AS retained
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
grid AS (SELECT cohort, customers, k FROM sizes, range(0, 6) t(k)
         WHERE cohort + to_months(CAST(k AS INTEGER)) <= (SELECT max(m) FROM a))
SELECT strftime(grid.cohort, '%Y-%m') AS cohort_month, CAST(grid.k AS INTEGER) AS months_after, customers,
       coalesce(retained, 0) AS retained, coalesce(retained, 0) / customers AS rate
FROM grid LEFT JOIN r ON r.cohort = grid.cohort AND r.k = grid.k"""

DAILY_EVENT_ANOMALIES_SQL = f"""
WITH {_EVENTS_ONCE},
v AS (SELECT * FROM ev WHERE event_time IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS event_date FROM range((SELECT min(CAST(event_time AS DATE)) FROM v),
         (SELECT max(CAST(event_time AS DATE)) FROM v) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
types AS (SELECT unnest([{_in_list('event_type')}]) AS event_type),
c AS (SELECT event_kind AS event_type, CAST(event_time AS DATE) AS event_date, count(*) AS n FROM v
      WHERE event_kind IS NOT NULL GROUP BY 1, 2),
g AS (SELECT types.event_type, days.event_date, coalesce(c.n, 0) AS events
      FROM types, days LEFT JOIN c ON c.event_type = types.event_type AND c.event_date = days.event_date),
w AS (SELECT *, count(*) OVER p AS n_prev, avg(events) OVER p AS m, stddev_pop(events) OVER p AS s FROM g
      WINDOW p AS (PARTITION BY event_type ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT event_type, event_date, events,
       CASE WHEN n_prev >= 28 THEN m END AS mean_prev, CASE WHEN n_prev >= 28 THEN s END AS std_prev,
       coalesce(n_prev >= 28 AND abs(events - m) > 3 * s, false) AS is_anomaly
FROM w"""

SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT {_CONTRACT['customers']} FROM customers WHERE landed_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC) = 1),
b AS (SELECT {_CONTRACT['customers']} FROM customers
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC) = 1),
j AS (SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
             CASE WHEN a.customer_id IS NULL THEN 'added' WHEN b.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
             list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(_CONTRACT['customers'].split(', ')[1:]))}],
                         lambda x: x IS NOT NULL) AS diffs
      FROM a FULL JOIN b ON a.customer_id = b.customer_id)
SELECT customer_id, change, CASE WHEN change = 'changed' THEN diffs ELSE [] END AS changed_columns
FROM j WHERE change <> 'changed' OR len(diffs) > 0"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH c AS (
  SELECT DISTINCT customer_id,
         nfc_normalize(trim(customer_name)) AS customer_name,
         CASE WHEN regexp_full_match(lower(trim(email)), '[^@]+@[^@]+') THEN lower(trim(email)) END AS email,
         {_canon('industry')} AS industry, {_canon('company_size')} AS company_size, {_canon('country')} AS country,
         {_date('signup_date')} AS signup_date, {_canon('plan_type')} AS plan_type, is_active,
         {_utc('landed_at')} AS landed_at
  FROM customers),
v AS (
  SELECT *, lag(struct_pack(customer_name, email, industry, company_size, country, signup_date, plan_type, is_active))
              OVER (PARTITION BY customer_id ORDER BY landed_at) AS prev
  FROM c)
SELECT customer_id, customer_name, email, industry, company_size, country, signup_date, plan_type, is_active,
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) IS NULL AS is_current
FROM v
WHERE prev IS NULL
   OR prev IS DISTINCT FROM struct_pack(customer_name, email, industry, company_size, country, signup_date, plan_type, is_active)"""

REVENUE_MOVEMENT_BY_MONTH_SQL = f"""WITH {_INV_NOW},
rev AS (SELECT customer_id, CAST(date_trunc('month', invoice_time) AS DATE) AS m, round(sum(amount), 2) AS amount
        FROM inv WHERE payment_status = 'Paid' AND billable AND invoice_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM rev), (SELECT max(m) FROM rev), INTERVAL 1 MONTH)) AS DATE) AS m),
moved AS (
  SELECT months.m, c.customer_id, a.amount AS now, b.amount AS before,
         EXISTS (SELECT 1 FROM rev r WHERE r.customer_id = c.customer_id AND r.m < months.m) AS earlier
  FROM months CROSS JOIN (SELECT DISTINCT customer_id FROM rev) c
  LEFT JOIN rev a ON a.customer_id = c.customer_id AND a.m = months.m
  LEFT JOIN rev b ON b.customer_id = c.customer_id AND b.m = months.m - INTERVAL 1 MONTH
  WHERE a.amount IS NOT NULL OR b.amount IS NOT NULL)
SELECT strftime(m, '%Y-%m') AS month,
       CASE WHEN now IS NULL THEN 'lost' WHEN NOT earlier THEN 'new' WHEN before IS NULL THEN 'returned'
            WHEN now > before THEN 'grown' WHEN now < before THEN 'shrunk' ELSE 'same' END AS movement,
       count(*) AS customers, coalesce(sum(before), 0) AS previous_amount, coalesce(sum(now), 0) AS amount
FROM moved GROUP BY ALL"""

# Each month anew from all rows that had landed by its end.
CUSTOMER_MONTHLY_HISTORY_SQL = f"""WITH landed AS (
  SELECT landed_at FROM customers UNION ALL SELECT landed_at FROM product_events
  UNION ALL SELECT landed_at FROM support_tickets UNION ALL SELECT landed_at FROM invoices),
months AS (SELECT DISTINCT date_trunc('month', {_utc('landed_at')}) AS m FROM landed),
c AS (SELECT m, customer_id, {_canon('plan_type')} AS plan_type, is_active
      FROM months JOIN customers ON {_utc('landed_at')} < m + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m, customer_id ORDER BY landed_at DESC) = 1),
e AS (SELECT m, customer_id, count(*) AS events FROM (
        SELECT m, event_id, customer_id FROM months JOIN product_events ON {_utc('landed_at')} < m + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY m, event_id ORDER BY landed_at) = 1) GROUP BY ALL),
t AS (SELECT m, customer_id, count(*) FILTER (status IS DISTINCT FROM 'Resolved') AS open_tickets FROM (
        SELECT m, ticket_id, customer_id, {_canon('status')} AS status
        FROM months JOIN support_tickets ON {_utc('landed_at')} < m + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY m, ticket_id ORDER BY landed_at DESC) = 1) GROUP BY ALL),
i AS (SELECT m, customer_id, sum(amount) FILTER (status = 'Paid' AND NOT isnan(amount)) AS paid_amount FROM (
        SELECT m, invoice_id, customer_id, amount, {_canon('payment_status')} AS status
        FROM months JOIN invoices ON {_utc('landed_at')} < m + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY m, invoice_id ORDER BY landed_at DESC) = 1) GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS month, customer_id, plan_type, is_active, coalesce(events, 0) AS events,
       coalesce(open_tickets, 0) AS open_tickets, coalesce(paid_amount, 0) AS paid_amount
FROM c LEFT JOIN e USING (m, customer_id) LEFT JOIN t USING (m, customer_id) LEFT JOIN i USING (m, customer_id)"""


def _accounted(name: str, versions: str = "DESC") -> str:
    key = _KEYS[name]
    unknown = "false" if name == "customers" else "customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)"
    return f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS source_rows,
  (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT {key}, landed_at FROM {name})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {key}, landed_at FROM {name})) - count(*) AS other_versions,
  count(*) FILTER ({unknown}) AS rejected_keys, count(*) FILTER (NOT ({unknown})) AS published_keys
FROM (SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at {versions}) = 1)"""


CONFORMED_TABLES_REFRESH_SQL = " UNION ALL ".join(
    [_accounted("customers"), _accounted("product_events", "ASC"), _accounted("support_tickets"), _accounted("invoices")]
)

PEAK_CONCURRENT_SESSIONS_SQL = f"""WITH {_EVENTS_ONCE},
s AS (SELECT event_time AS a, event_time + session_duration_seconds * INTERVAL 1 SECOND AS b
      FROM ev WHERE event_time IS NOT NULL AND session_duration_seconds > 0),
days AS (SELECT CAST(a AS DATE) AS d, count(*) AS sessions FROM s GROUP BY 1),
changes AS (SELECT a AS t, 1 AS n FROM s UNION ALL SELECT b, -1 FROM s UNION ALL SELECT CAST(d AS TIMESTAMP), 0 FROM days),
counts AS (SELECT t, sum(sum(n)) OVER (ORDER BY t) AS running FROM changes GROUP BY t)
SELECT d AS session_date, sessions, CAST(running AS BIGINT) AS peak_sessions, t AS peak_at
FROM days JOIN counts ON CAST(t AS DATE) = d
QUALIFY row_number() OVER (PARTITION BY d ORDER BY running DESC, t) = 1"""

USAGE_AROUND_TICKETS_SQL = f"""WITH {_EVENTS_ONCE}, {_TICKETS_NOW}
SELECT ticket_id, tk.customer_id, priority, created AS created_at,
       count(event_id) FILTER (event_time < created) AS events_before,
       count(event_id) FILTER (event_time >= created) AS events_after
FROM tk LEFT JOIN ev ON ev.customer_id = tk.customer_id
  AND event_time >= created - INTERVAL 168 HOUR AND event_time < created + INTERVAL 168 HOUR
WHERE tk.customer_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL"""

# Exact counts, to which the estimates are compared.
ROLLING_ACTIVE_CUSTOMERS_SQL = f"""WITH used AS (
  SELECT DISTINCT CAST({_ts('event_timestamp')} AS DATE) AS d, customer_id FROM product_events
  WHERE {_ts('event_timestamp')} IS NOT NULL AND customer_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM used), (SELECT max(d) FROM used), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day AS active_date, count(DISTINCT customer_id) FILTER (d > day - 7) AS customers_7d, count(DISTINCT customer_id) AS customers_28d
FROM days LEFT JOIN used ON d <= day AND d > day - 28 GROUP BY day"""

REFERENCE_SQL = {
    "peak_concurrent_sessions": PEAK_CONCURRENT_SESSIONS_SQL,
    "usage_around_tickets": USAGE_AROUND_TICKETS_SQL,
    "revenue_movement_by_month": REVENUE_MOVEMENT_BY_MONTH_SQL,
    "customer_monthly_history": CUSTOMER_MONTHLY_HISTORY_SQL,
    "conformed_tables_refresh": CONFORMED_TABLES_REFRESH_SQL,
    "null_key_report": NULL_KEY_REPORT_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "orphan_customer_refs": ORPHAN_CUSTOMER_REFS_SQL,
    "domain_violations": DOMAIN_VIOLATIONS_SQL,
    "canonical_category_map": CANONICAL_CATEGORY_MAP_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "freshness_report": FRESHNESS_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "customers_current": CUSTOMERS_CURRENT_SQL,
    "ticket_current_state": TICKET_CURRENT_STATE_SQL,
    "invoice_current_state": INVOICE_CURRENT_STATE_SQL,
    "events_dedup": EVENTS_DEDUP_SQL,
    "business_time_parse": BUSINESS_TIME_PARSE_SQL,
    "daily_active_customers": DAILY_ACTIVE_CUSTOMERS_SQL,
    "monthly_active_customers": MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "event_mix_by_plan": EVENT_MIX_BY_PLAN_SQL,
    "session_duration_percentiles": SESSION_DURATION_PERCENTILES_SQL,
    "top_customers_by_events": TOP_CUSTOMERS_BY_EVENTS_SQL,
    "hot_customer_share": HOT_CUSTOMER_SHARE_SQL,
    "revenue_by_month": REVENUE_BY_MONTH_SQL,
    "revenue_by_plan_country": REVENUE_BY_PLAN_COUNTRY_SQL,
    "receivables_aging": RECEIVABLES_AGING_SQL,
    "payment_failure_rate_by_segment": PAYMENT_FAILURE_RATE_BY_SEGMENT_SQL,
    "free_plan_billing": FREE_PLAN_BILLING_SQL,
    "invoice_running_total": INVOICE_RUNNING_TOTAL_SQL,
    "resolution_on_unresolved": RESOLUTION_ON_UNRESOLVED_SQL,
    "ticket_volume_by_category": TICKET_VOLUME_BY_CATEGORY_SQL,
    "ticket_resolution_stats": TICKET_RESOLUTION_STATS_SQL,
    "ticket_backlog_daily": TICKET_BACKLOG_DAILY_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "customer_rollup": CUSTOMER_ROLLUP_SQL,
    "plan_size_cube": PLAN_SIZE_CUBE_SQL,
    "activation_lag": ACTIVATION_LAG_SQL,
    "events_before_signup": EVENTS_BEFORE_SIGNUP_SQL,
    "customer_sessions": CUSTOMER_SESSIONS_SQL,
    "retention_cohorts": RETENTION_COHORTS_SQL,
    "daily_event_anomalies": DAILY_EVENT_ANOMALIES_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "customer_history_scd2": CUSTOMER_HISTORY_SCD2_SQL,
}
