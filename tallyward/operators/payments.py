"""Payment reconciliation: receivables aging, payment allocation, duplicate charges and orphan payment matching."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tallyward.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    ONE_DAY,
    Period,
    micros_between,
)
from tallyward.functions.money import CENT, zero_if_null, total
from tallyward.model import MONEY_TYPE
from tallyward.operators.relational import lacking, union_all
from tallyward.operators.running import (
    detect_hot_groups,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from tallyward.sources.ledger import Ledger


def compute_receivables_aging(
    ledger: Ledger, as_of: date, tolerance: Decimal = CENT
) -> DataFrame:
    """Compute each seller's outstanding balances as of a date, bucketed by the age of the order's first invoice."""
    ledger = ledger.current()
    period_to_date = Period(end=as_of + ONE_DAY)
    invoices = ledger.issued_invoices(
        "order_id", "issue_date", "total_invoiced", during=period_to_date
    )
    payments = ledger.approved_payments(
        "order_id", "paid_amount", during=period_to_date
    )
    open_orders = (
        union_all([invoices, payments])
        .groupBy("order_id")
        .agg(
            (F.sum("total_invoiced") - zero_if_null(F.sum("paid_amount"))).alias(
                "balance"
            ),
            datediff(lit(as_of), F.min("issue_date")).alias("age"),
        )
        .filter(col("balance") > tolerance)
    )
    age = col("age")
    aging_buckets = {
        "due_0_30": age <= 30,
        "due_31_60": age.between(31, 60),
        "due_61_90": age.between(61, 90),
        "due_over_90": age > 90,
    }
    return (
        open_orders.join(
            ledger.table("order_header", "order_id", "seller_id"), "order_id"
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("open_orders"),
            F.max(age).alias("oldest_days"),
            *(
                total(when(in_bucket, col("balance"))).alias(name)
                for name, in_bucket in aging_buckets.items()
            ),
        )
    )


def allocate_payments(ledger: Ledger) -> DataFrame:
    """Allocate each order's payments to its invoices in FIFO order. A remainder has a null payment or invoice id.

    Running totals are computed separately for payments and invoices, then sorted together. The segment between two
    consecutive totals belongs to at most one payment and one invoice, which avoids a many-to-many join.
    """
    hot_groups = detect_hot_groups(
        ledger.table("payment", "order_id").union(ledger.table("invoice", "order_id")),
        "order_id",
    )
    payments = ledger.current().approved_payments(
        "order_id", "payment_id", "paid_amount", "paid_at"
    )
    invoices = ledger.current().issued_invoices(
        "order_id", "invoice_id", "total_invoiced", "issue_date"
    )
    documents = (
        payments.withColumn("is_payment", lit(True))
        .union(invoices.withColumn("is_payment", lit(False)))
        .toDF("order_id", "id", "value", "dated", "is_payment")
        .filter(col("value") > 0)
    )
    running_totals = with_running_aggregates(
        documents,
        ["order_id", "is_payment"],
        ["dated", "id"],
        hot=hot_groups,
        start=sum_before("value"),
    ).select(
        "order_id",
        "is_payment",
        "id",
        (zero_if_null("start") + col("value")).alias("end"),
    )

    is_payment = col("is_payment")
    document = struct("end", "id")
    segments = with_running_aggregates(
        running_totals,
        ["order_id"],
        ["end", "is_payment"],
        hot=hot_groups,
        previous_end=max_before("end"),
        next_payment=min_after(when(is_payment, document)),
        next_invoice=min_after(when(~is_payment, document)),
    )
    return segments.select(
        "order_id",
        when(is_payment, col("id"))
        .otherwise(col("next_payment.id"))
        .alias("payment_id"),
        when(~is_payment, col("id"))
        .otherwise(col("next_invoice.id"))
        .alias("invoice_id"),
        (col("end") - zero_if_null("previous_end")).cast(MONEY_TYPE).alias("amount"),
    ).filter(col("amount") > 0)


def find_double_charges(ledger: Ledger, within_seconds: int) -> DataFrame:
    """Find repeat charges for the same order and amount within ``within_seconds``, ignoring redelivered rows."""
    approved = ledger.approved_payments().filter(col("paid_amount") > 0)
    charges = approved.groupBy("order_id", "payment_id", "paid_amount").agg(
        F.min("paid_at").alias("paid_at")
    )
    partition_columns = ["order_id", "paid_amount"]
    charges_with_previous = with_running_aggregates(
        charges,
        partition_columns,
        ["paid_at", "payment_id"],
        hot=detect_hot_groups(ledger.table("payment"), *partition_columns),
        previous=max_before(struct("paid_at", "payment_id")),
    )
    return charges_with_previous.select(
        *charges.columns,
        col("previous.payment_id").alias("previous_payment_id"),
        (micros_between("previous.paid_at", "paid_at") / MICROS_PER_SECOND).alias(
            "seconds_apart"
        ),
    ).filter(col("seconds_apart") <= within_seconds)


def match_orphan_payments(
    ledger: Ledger, within_hours: int, tolerance_cents: int = 1
) -> DataFrame:
    """For each approved payment with an unknown order, count matching unpaid invoices and pick the nearest in time.

    Common amounts have many orphan payments and many invoices, so a join would fan out. Instead, invoices are
    partitioned by amount and sorted by time, and each payment probes three points: the running counts at the two
    bounds of its time window give the candidate count, and the invoices adjacent to its timestamp give the nearest.
    """
    current_ledger = ledger.current()
    tolerance_micros = within_hours * MICROS_PER_HOUR
    payments = current_ledger.approved_payments(
        "payment_id", "order_id", "paid_amount", "paid_at"
    )
    known_orders = ledger.table("order_header", "order_id").union(
        current_ledger.table("invoice").select("order_id")
    )
    orphan_payments = lacking(payments, known_orders, "order_id")
    unpaid_invoices = (
        lacking(current_ledger.issued_invoices(), payments, "order_id")
        .groupBy(_to_cents("total_invoiced"), unix_micros("created_at").alias("time"))
        .agg(
            count("*").alias("invoices"),
            F.min(struct("invoice_id", "order_id")).alias("invoice"),
        )
        .withColumn("is_probe", lit(False))
    )
    amounts = [
        ledger.table("invoice").select(_to_cents("total_invoiced")),
        _explode_candidate_amounts(ledger.table("payment"), tolerance_cents).select(
            "cents"
        ),
    ]
    candidate = when(~col("is_probe"), struct("time", "invoice"))
    probe_results = with_running_aggregates(
        union_all(
            [
                unpaid_invoices,
                _build_window_probes(
                    _explode_candidate_amounts(orphan_payments, tolerance_cents),
                    tolerance_micros,
                ),
            ]
        ),
        ["cents"],
        ["time", "is_probe", "payment_id"],
        hot=detect_hot_groups(union_all(amounts), "cents"),
        passed=sum_before("invoices"),
        earlier=max_before(candidate),
        later=min_after(candidate),
    ).filter("is_probe")

    def get_match_in_window(neighbour_column: str) -> Column:
        distance = F.abs(col(f"{neighbour_column}.time") - col("paid_time"))
        return when(
            distance <= tolerance_micros,
            struct(distance.alias("distance"), col(f"{neighbour_column}.invoice")),
        )

    matched = probe_results.groupBy("payment_id", "paid_amount").agg(
        F.sum(col("sign") * zero_if_null("passed")).alias("candidates"),
        F.min(
            least(get_match_in_window("earlier"), get_match_in_window("later"))
        ).alias("nearest"),
    )
    return matched.select(
        "payment_id",
        "paid_amount",
        "candidates",
        col("nearest.invoice.invoice_id"),
        col("nearest.invoice.order_id").alias("proposed_order_id"),
    )


def _to_cents(amount_column: str) -> Column:
    return (col(amount_column) * 100).cast("bigint").alias("cents")


def _explode_candidate_amounts(payments: DataFrame, tolerance_cents: int) -> DataFrame:
    """Explode each payment into one row per amount, in ``cents``, within the tolerance of its paid amount."""
    paid_cents = _to_cents("paid_amount")
    return payments.withColumn(
        "cents",
        explode(sequence(paid_cents - tolerance_cents, paid_cents + tolerance_cents)),
    )


def _build_window_probes(
    orphan_payments: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Build three probes per payment row: just before its window starts, at the payment time, and at the window end."""
    paid_time = unix_micros("paid_at")
    probe_points = (
        struct((paid_time + offset).alias("time"), lit(sign).alias("sign"))
        for offset, sign in ((-tolerance_micros - 1, -1), (0, 0), (tolerance_micros, 1))
    )
    probes = orphan_payments.withColumns(
        {"paid_time": paid_time, "is_probe": lit(True)}
    )
    return probes.select(
        "payment_id",
        "paid_amount",
        "cents",
        "paid_time",
        "is_probe",
        inline(array(*probe_points)),
    )
