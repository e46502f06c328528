"""Order timeouts: create-then-pay matching and order reconciliation.

``event_type`` is trimmed of spaces, tabs and CR and compared
case-sensitively; only ``create`` and ``pay`` matter. Times are epoch
seconds; the payment deadline is ``create + timeout`` (15 minutes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import trim_blanks
from eventlens.functions.time import epoch_floor
from eventlens.operators.scans import running_aggregate

TIMEOUT_S = 900
ORDER = ("epoch_s", "src_file", "src_row")


def order_events(events: DataFrame) -> DataFrame:
    """Valid create and pay events with a trimmed ``event_type``."""
    trimmed = events.where(F.col("order_id").isNotNull() & F.col("epoch_s").isNotNull()).withColumn(
        "event_type", trim_blanks(F.col("event_type"))
    )
    return trimmed.where(F.col("event_type").isin("create", "pay"))


def creates_followed_by_pay(
    events: DataFrame, *, timeout_s: int = TIMEOUT_S, order: Sequence[str] = ORDER
) -> DataFrame:
    """Each create (repeats included) with the first pay after it, if within ``timeout_s``.

    Other events may lie between the two, and one pay can settle several
    creates. Returns ``order_id, status, create_ts, pay_ts, deadline`` with
    status ``paid`` (``pay - create < timeout_s``) or ``timeout``.
    The next pay is a reverse running minimum of pay times per order.
    """
    ev = order_events(events).withColumn(
        "_pay_s", F.when(F.col("event_type") == "pay", F.col("epoch_s"))
    )
    nxt = running_aggregate(
        ev, ["order_id"], list(order), "_pay_s", "_next_pay", how="min", reverse=True, inclusive=False
    )
    creates = nxt.where(F.col("event_type") == "create")
    paid = F.col("_next_pay").isNotNull() & (F.col("_next_pay") - F.col("epoch_s") < timeout_s)
    return creates.select(
        "order_id",
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.timestamp_seconds("epoch_s").alias("create_ts"),
        F.when(paid, F.timestamp_seconds("_next_pay")).alias("pay_ts"),
        F.timestamp_seconds(F.col("epoch_s") + F.lit(timeout_s)).alias("deadline"),
    )


def reconcile_orders(events: DataFrame, *, timeout_s: int = TIMEOUT_S, grace_s: int | None = None) -> DataFrame:
    """Earliest create ``c`` and earliest pay ``p`` per order, reconciled.

    With ``grace_s`` None (the whole input is read before any deadline) both
    always pair. Otherwise they pair when ``c - grace <= p <= c + timeout +
    grace``. A pair is ``paid`` when ``p < c + timeout``, else ``paid_late``;
    an unpaired create is ``timeout`` and an unpaired pay
    ``pay_without_create`` -- one order can give both. Returns
    ``order_id, status, create_ts, pay_ts``, one row per (order, status).
    A plain per-order aggregate, so repeats collapse to the earliest.
    """
    ev = order_events(events)
    per_order = ev.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("epoch_s"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("epoch_s"))).alias("p"),
    )
    return order_outcomes(per_order, timeout_s=timeout_s, grace_s=grace_s)


def order_outcomes(per_order: DataFrame, *, timeout_s: int = TIMEOUT_S, grace_s: int | None = None) -> DataFrame:
    """The rule of ``reconcile_orders`` for orders given by their earliest create ``c`` and pay ``p``, in seconds."""
    c, p = F.col("c"), F.col("p")
    both = c.isNotNull() & p.isNotNull()
    if grace_s is None:
        paired = both
    else:
        paired = both & (p >= c - F.lit(grace_s)) & (p <= c + F.lit(timeout_s + grace_s))
    on_time = p < c + F.lit(timeout_s)
    outcomes = F.when(
        paired,
        F.array(F.struct(F.when(on_time, F.lit("paid")).otherwise(F.lit("paid_late")).alias("status"), c.alias("cs"), p.alias("ps"))),
    ).otherwise(
        F.filter(
            F.array(
                F.struct(F.lit("timeout").alias("status"), c.alias("cs"), F.lit(None).cast("bigint").alias("ps")),
                F.struct(F.lit("pay_without_create").alias("status"), F.lit(None).cast("bigint").alias("cs"), p.alias("ps")),
            ),
            lambda o: F.coalesce(o["cs"], o["ps"]).isNotNull(),
        )
    )
    return per_order.select("order_id", F.explode(outcomes).alias("o")).select(
        "order_id",
        F.col("o.status").alias("status"),
        F.timestamp_seconds("o.cs").alias("create_ts"),
        F.timestamp_seconds("o.ps").alias("pay_ts"),
    )


def payment_latency_hourly(events: DataFrame, *, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Per UTC hour of creation, how long the orders that were paid took to be paid.

    Orders are counted per latency first. Each percentile is then the smallest
    latency at which the running count reaches its share, compared in whole
    numbers. Payments stamped before their order's creation have a negative
    latency and count too.

    Returns ``window_start, window_end, orders, paid_late, p50_s, p90_s, p95_s, p99_s``.
    """
    settled = reconcile_orders(events, timeout_s=timeout_s).where(F.col("status").isin("paid", "paid_late"))
    created = F.unix_seconds("create_ts")
    counted = settled.groupBy(
        epoch_floor(created, 3600).alias("hour"), (F.unix_seconds("pay_ts") - created).alias("latency")
    ).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == "paid_late", True)).alias("late"))
    hour = Window.partitionBy("hour")
    reached = counted.withColumn("upto", F.sum("n").over(hour.orderBy("latency"))).withColumn("total", F.sum("n").over(hour))
    return reached.groupBy("hour").agg(
        F.sum("n").alias("orders"),
        F.sum("late").alias("paid_late"),
        *(F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("latency"))).alias(f"p{p}_s") for p in (50, 90, 95, 99)),
    ).select(
        F.timestamp_seconds("hour").alias("window_start"),
        F.timestamp_seconds(F.col("hour") + 3600).alias("window_end"),
        "orders",
        "paid_late",
        *(f"p{p}_s" for p in (50, 90, 95, 99)),
    )


def payments(events: DataFrame) -> DataFrame:
    """All ``pay`` rows as ``order_id, tx_id, pay_s``; ``tx_id`` is trimmed, and NULL where it is empty."""
    paid = events.where(
        F.col("order_id").isNotNull() & F.col("epoch_s").isNotNull() & (trim_blanks(F.col("event_type")) == "pay")
    )
    return paid.select("order_id", F.nullif(trim_blanks(F.col("tx_id")), F.lit("")).alias("tx_id"), F.col("epoch_s").alias("pay_s"))


def duplicate_payments(paid: DataFrame) -> DataFrame:
    """Payments on orders that another transaction had paid before, from ``payments``.

    A transaction counts once, at its earliest time. An order's payments are
    numbered by time, ties by ``tx_id``; all after the first are returned, with
    the first beside them. Payments without a ``tx_id`` are not used.

    Returns ``order_id, tx_id, pay_ts, payment_no, first_tx_id, first_pay_ts``.
    """
    once = paid.where(F.col("tx_id").isNotNull()).groupBy("order_id", "tx_id").agg(F.min("pay_s").alias("pay_s"))
    # Most orders have one payment; only the others are put in order.
    first = F.min(F.struct("pay_s", "tx_id")).alias("first")
    again = once.groupBy("order_id").agg(first, F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    numbered = running_aggregate(
        once.join(again, "order_id"), ["order_id"], ["pay_s", "tx_id"], F.lit(1).cast("long"), "payment_no"
    )
    return numbered.where(F.col("payment_no") > 1).select(
        "order_id",
        "tx_id",
        F.timestamp_seconds("pay_s").alias("pay_ts"),
        F.col("payment_no").cast("int").alias("payment_no"),
        F.col("first.tx_id").alias("first_tx_id"),
        F.timestamp_seconds("first.pay_s").alias("first_pay_ts"),
    )


# Reference SQL for reconciliation with unbounded grace (DuckDB dialect).
RECONCILE_ORDERS_SQL = """
WITH e AS (
  SELECT order_id, trim(event_type, E' \\t\\r') AS t, epoch_s FROM order_events
  WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL
), o AS (
  SELECT order_id, min(epoch_s) FILTER (WHERE t = 'create') AS c,
         min(epoch_s) FILTER (WHERE t = 'pay') AS p
  FROM e WHERE t IN ('create', 'pay') GROUP BY order_id
)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL THEN
              CASE WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS status,
       to_timestamp(c) AS create_ts, to_timestamp(p) AS pay_ts
FROM o
"""

# Reference SQL (DuckDB dialect): percentiles of the time from creation to payment, per hour.
PAYMENT_LATENCY_SQL = f"""
WITH o AS (
  SELECT epoch(create_ts)::BIGINT AS c, epoch(pay_ts)::BIGINT - epoch(create_ts)::BIGINT AS latency, status
  FROM ({RECONCILE_ORDERS_SQL}) WHERE status IN ('paid', 'paid_late')
), r AS (
  SELECT *, c - c % 3600 AS h, row_number() OVER (PARTITION BY c - c % 3600 ORDER BY latency) AS i,
         count(*) OVER (PARTITION BY c - c % 3600) AS n FROM o
)
SELECT make_timestamp(h * 1000000) AS window_start, make_timestamp((h + 3600) * 1000000) AS window_end,
       count(*) AS orders, count(*) FILTER (WHERE status = 'paid_late') AS paid_late,
       min(latency) FILTER (WHERE 100 * i >= 50 * n) AS p50_s, min(latency) FILTER (WHERE 100 * i >= 90 * n) AS p90_s,
       min(latency) FILTER (WHERE 100 * i >= 95 * n) AS p95_s, min(latency) FILTER (WHERE 100 * i >= 99 * n) AS p99_s
FROM r GROUP BY h
"""

# Reference SQL (DuckDB dialect): second and later transactions that paid an order.
DUPLICATE_PAYMENTS_SQL = """
WITH p AS (
  SELECT order_id, trim(tx_id, E' \\t\\r') AS tx_id, min(epoch_s) AS s FROM order_events
  WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND trim(event_type, E' \\t\\r') = 'pay'
    AND trim(tx_id, E' \\t\\r') <> ''
  GROUP BY ALL
), n AS (
  SELECT *, row_number() OVER w AS payment_no, first_value(tx_id) OVER w AS first_tx_id, first_value(s) OVER w AS first_s
  FROM p WINDOW w AS (PARTITION BY order_id ORDER BY s, tx_id)
)
SELECT order_id, tx_id, make_timestamp(s * 1000000) AS pay_ts, CAST(payment_no AS INTEGER) AS payment_no, first_tx_id,
       make_timestamp(first_s * 1000000) AS first_pay_ts
FROM n WHERE payment_no > 1
"""
