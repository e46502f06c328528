"""Order-timeout jobs: pattern matching and state-based reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import trim_blanks
from eventlens.operators import orders
from eventlens.operators.scans import materialize
from eventlens.plans.common import feed, output_for, prepare, write_and_read
from eventlens.sources.sinks import write_labelled, write_table
from eventlens.sources.tables import read_feed

STATUSES = ("paid", "paid_late", "timeout", "pay_without_create")
GRACE_STREAM_S = 3600


def write_by_status(spark: SparkSession, rows: DataFrame, output: str) -> DataFrame:
    """Write each status under its own label, ``output/by_status/status=<label>``.

    The folder is overwritten, so a rerun replaces earlier output. Returns
    all written rows, columns in their original order.
    """
    path = f"{output}/by_status"
    write_table(rows, path, partition_by=["status"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def run_order_pattern_job(spark: SparkSession, input_path: str, output: str, *, timeout_s: int = orders.TIMEOUT_S) -> DataFrame:
    """Creates matched to a pay within ``timeout_s``: labels ``paid`` and ``timeout``."""
    prepare(spark)
    events = read_feed(spark, input_path, "order_events", stored_order=True)
    return write_by_status(spark, orders.creates_followed_by_pay(events, timeout_s=timeout_s), output)


def run_order_state_job(
    spark: SparkSession, input_path: str, output: str, *, timeout_s: int = orders.TIMEOUT_S, grace_s: int | None = None
) -> DataFrame:
    """Reconciled orders, main output ``paid`` and side outputs per other status."""
    prepare(spark)
    events = read_feed(spark, input_path, "order_events")
    rows = orders.reconcile_orders(events, timeout_s=timeout_s, grace_s=grace_s)
    return write_by_status(spark, rows, output)


def run_duplicate_payments_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Payments to refund, to ``output/refunds``; payments without a transaction id go to ``output/without_id``."""
    prepare(spark)
    paid = orders.payments(read_feed(spark, input_path, "order_events"))
    write_table(paid.where(F.col("tx_id").isNull()), f"{output}/without_id")
    return write_and_read(spark, orders.duplicate_payments(paid), f"{output}/refunds")


def run_labelled_sinks(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write each reconciliation status and the trimmed input to its own table.

    Returns one row per label (zero-row labels included) with the number of
    rows written. Each label folder is overwritten, so reruns never add rows.
    """
    prepare(spark)
    events = read_feed(spark, input_path, "order_events")
    rows = materialize(orders.reconcile_orders(events))
    outputs = {status: rows.where(F.col("status") == status) for status in STATUSES}
    outputs["input"] = events.withColumn("event_type", trim_blanks(F.col("event_type")))
    report = None
    for label, path in write_labelled(outputs, output).items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("label"), "rows")
        report = part if report is None else report.unionByName(part)
    return report


def order_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-then-pay matching for a data folder, paid and timed-out rows labelled."""
    return run_order_pattern_job(spark, feed(data_dir, "order_events"), output_for(spark, "order_pattern_job", None))


def order_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order reconciliation with the whole input read first, each status labelled."""
    return run_order_state_job(spark, feed(data_dir, "order_events"), output_for(spark, "order_state_job", None))


def duplicate_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments on orders that another transaction had already paid, for a data folder."""
    return run_duplicate_payments_job(spark, feed(data_dir, "order_events"), output_for(spark, "duplicate_payments_job", None))


def order_payment_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of creation, exact percentiles of the time until an order is paid."""
    return orders.payment_latency_hourly(_orders(spark, data_dir))


def labelled_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reconciliation status and the trimmed input in its own table, with row counts."""
    return run_labelled_sinks(spark, feed(data_dir, "order_events"), output_for(spark, "labelled_sinks", None))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_feed(spark, feed(data_dir, "order_events"), "order_events")


def order_reconciliation_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation with zero grace, as a prompt watermark gives."""
    return orders.reconcile_orders(_orders(spark, data_dir), grace_s=0)


def order_reconciliation_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation with the one-hour grace the streaming job keeps."""
    return orders.reconcile_orders(_orders(spark, data_dir), grace_s=GRACE_STREAM_S)


# Reference SQL (DuckDB dialect; needs ``file_row_number`` for stored order):
# each create with the first later pay of its order.
ORDER_PATTERN_SQL = """
WITH e AS (
  SELECT order_id, trim(event_type, E' \\t\\r') AS t, epoch_s, file_row_number AS rn
  FROM order_events WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL
), m AS (
  SELECT c.order_id, c.epoch_s AS cs,
         (SELECT min(p.epoch_s) FROM e p
          WHERE p.order_id = c.order_id AND p.t = 'pay'
            AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.rn > c.rn))) AS ps
  FROM e c WHERE c.t = 'create'
)
SELECT order_id,
       CASE WHEN ps IS NOT NULL AND ps - cs < 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(cs * 1000000) AS create_ts,
       CASE WHEN ps IS NOT NULL AND ps - cs < 900 THEN make_timestamp(ps * 1000000) END AS pay_ts,
       make_timestamp((cs + 900) * 1000000) AS deadline
FROM m
"""


def reconciliation_sql(grace_s: int) -> str:
    """Reference SQL (DuckDB dialect): reconciliation with a finite grace."""
    return f"""
WITH e AS (
  SELECT order_id, trim(event_type, E' \\t\\r') AS t, epoch_s FROM order_events
  WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL
), o AS (
  SELECT order_id, min(epoch_s) FILTER (WHERE t = 'create') AS c,
         min(epoch_s) FILTER (WHERE t = 'pay') AS p
  FROM e WHERE t IN ('create', 'pay') GROUP BY order_id
), k AS (
  SELECT *, c IS NOT NULL AND p IS NOT NULL AND p >= c - {grace_s} AND p <= c + 900 + {grace_s} AS paired FROM o
)
SELECT order_id, CASE WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END AS status,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts
FROM k WHERE paired
UNION ALL
SELECT order_id, 'timeout', make_timestamp(c * 1000000), NULL FROM k WHERE NOT paired AND c IS NOT NULL
UNION ALL
SELECT order_id, 'pay_without_create', NULL, make_timestamp(p * 1000000) FROM k WHERE NOT paired AND p IS NOT NULL
"""
