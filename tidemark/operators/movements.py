"""What changed from month to month: revenue by customer, and what was known about each customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.categories import canonical_column
from tidemark.functions.texttime import utc_date
from tidemark.operators.prepared import invoices_now, paid
from tidemark.operators.versions import first_copy

MONEY = "decimal(38,6)"


def month_number(ts: Column) -> Column:
    """UTC calendar months counted from year 0, so that neighbours differ by 1."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def month_text(number: Column) -> Column:
    """A month number as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def revenue_movement_by_month(invoices: DataFrame) -> DataFrame:
    """Each month's paid revenue against the calendar month before, by what its customers did.

    A customer is ``new`` in its first month with a paid invoice, ``returned`` after
    a gap, ``lost`` in the month after its last one or before a gap, else ``grown``,
    ``shrunk`` or ``same``. Returns ``month``, ``movement``, ``customers``,
    ``previous_amount`` and ``amount``. Revenue without a customer is left out.
    """
    rows = paid(invoices_now(invoices)).where(F.col("customer_id").isNotNull())
    # One row for each customer and month, however many invoices there are.
    months = rows.groupBy("customer_id", month_number(F.col("invoice_time")).alias("m")).agg(F.round(F.sum("amount"), 2).alias("amount"))
    own = Window.partitionBy("customer_id").orderBy("m")
    months = months.select("m", "amount", F.lag("m").over(own).alias("last_m"), F.lag("amount").over(own).alias("last"), F.lead("m").over(own).alias("next_m"))
    follows = F.col("last_m") == F.col("m") - 1
    kind = (
        F.when(F.col("last_m").isNull(), "new")
        .when(~follows, "returned")
        .when(F.col("amount") > F.col("last"), "grown")
        .when(F.col("amount") < F.col("last"), "shrunk")
        .otherwise("same")
    )
    zero = F.lit(0.0)
    here = F.struct("m", kind.alias("movement"), F.when(follows, F.col("last")).otherwise(zero).alias("previous"), "amount")
    gone = F.struct((F.col("m") + 1).alias("m"), F.lit("lost").alias("movement"), F.col("amount").alias("previous"), zero.alias("amount"))
    both = F.when(F.col("next_m") == F.col("m") + 1, F.array(here)).otherwise(F.array(here, gone))
    found = months.select(F.inline(both)).groupBy("m", "movement").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("previous").alias("previous_amount"), F.sum("amount").alias("amount")
    )
    # After the last month with a paid invoice nothing is known to be lost. Only a few rows a month are left here.
    last = F.max(F.when(F.col("movement") != "lost", F.col("m"))).over(Window.partitionBy())
    found = found.withColumn("_last", last).where(F.col("m") <= F.col("_last"))
    return found.select(month_text(F.col("m")).alias("month"), "movement", "customers", "previous_amount", "amount")


def _changes(rows: DataFrame, key: str, **amounts: Column) -> DataFrame:
    """(customer_id, m, amounts): by how much each month changed a customer's sums over the current versions of ``key``.

    Of the versions that land in a month, only the last one counts. It takes away
    what the version before it gave, maybe to another customer.
    """
    value = F.struct("customer_id", *[c.alias(n) for n, c in amounts.items()])
    states = rows.groupBy(key, month_number(F.col("landed_at")).alias("m")).agg(F.max_by(value, "landed_at").alias("now"))
    states = states.withColumn("before", F.lag("now").over(Window.partitionBy(key).orderBy("m")))
    side = lambda s, sign: F.struct(F.col(f"{s}.customer_id").alias("customer_id"), *[(F.col(f"{s}.{n}") * sign).alias(n) for n in amounts])
    both = F.when(F.col("before").isNull(), F.array(side("now", 1))).otherwise(F.array(side("now", 1), side("before", -1)))
    changed = states.select("m", F.explode(both).alias("c")).select("m", "c.*").where(F.col("customer_id").isNotNull())
    return changed.groupBy("customer_id", "m").agg(*[F.sum(n).alias(n) for n in amounts])


def customer_monthly_history(customers: DataFrame, events: DataFrame, tickets: DataFrame, invoices: DataFrame) -> DataFrame:
    """What was known about each customer at the end of each month in which anything landed.

    Returns ``month``, ``customer_id``, ``plan_type``, ``is_active``, ``events``,
    ``open_tickets`` and ``paid_amount``, from a customer's first month on. Later
    drops never change an earlier month, and the last month is the present state.

    Each source is read once and reduced to the changes of each month, which are
    then summed over the months. Amounts are summed as decimals, so that what is
    taken away leaves nothing behind; infinite amounts are left out.
    """
    landed = [df.select(month_number(F.col("landed_at")).alias("m")).distinct() for df in (customers, events, tickets, invoices)]
    months = sorted(r.m for r in reduce(DataFrame.union, landed).distinct().collect())  # bounded by the time span
    plan = F.struct(canonical_column("plan_type").alias("plan_type"), "is_active")
    versions = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month_number(F.col("landed_at")).alias("m")).agg(
        F.max_by(plan, "landed_at").alias("plan")
    )
    used = first_copy(events.select("event_id", "customer_id", "landed_at"), "event_id")
    used = used.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month_number(F.col("first_landed_at")).alias("m")).agg(
        F.count(F.lit(1)).alias("events")
    )
    status = canonical_column("status")
    opened = _changes(tickets, "ticket_id", open_tickets=F.when(status == "Resolved", 0).otherwise(1))
    amount = F.when((canonical_column("payment_status") == "Paid") & ~F.isnan("amount"), F.col("amount").try_cast(MONEY))
    billed = _changes(invoices, "invoice_id", paid_amount=F.coalesce(amount, F.lit(0).cast(MONEY)))
    every = versions.select("customer_id").distinct().select("customer_id", F.explode(F.array(*map(F.lit, months)).cast("array<int>")).alias("m"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [every, versions, used, opened, billed])
    sums = ("events", "open_tickets", "paid_amount")
    rows = rows.groupBy("customer_id", "m").agg(F.first("plan", ignorenulls=True).alias("plan"), *[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(c)
    known = rows.select(
        month_text(F.col("m")).alias("month"), "customer_id", F.last("plan", ignorenulls=True).over(so_far).alias("plan"),
        total("events", "long"), total("open_tickets", "long"), total("paid_amount", "double"),
    )
    return known.where(F.col("plan").isNotNull()).select("month", "customer_id", "plan.plan_type", "plan.is_active", *sums)
