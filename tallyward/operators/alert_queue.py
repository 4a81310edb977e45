"""Alert queue metrics: daily flow, backlog, SLA status, owner workload and exposure.

Unless noted otherwise, the functions take flattened alerts, one row per alert.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    grouping,
    least,
    lit,
    log10,
    lower,
    map_from_arrays,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_seconds,
    when,
)

from tallyward.functions.dates import SECONDS_PER_DAY, Period, hours_between
from tallyward.functions.money import zero_if_null
from tallyward.operators.alert_documents import is_non_empty
from tallyward.operators.days import calendar_days
from tallyward.operators.quantiles import quantile, rank_values
from tallyward.operators.relational import count_duplicates, union_all
from tallyward.operators.running import max_before, with_running_aggregates
from tallyward.scratch import materialize

# Maps each report dimension name to its source column.
DIMENSIONS = {"status": "status", "type": "type_of_alert", "impact": "impact_level"}

# Alert columns required by the summary, the queue counts and the SLA report.
SUMMARIZED_COLUMNS = (
    *DIMENSIONS.values(),
    "assigned_to_name",
    "claims_resolution",
    "monetary_exposure",
)
QUEUE_COLUMNS = ("status", "impact_level", "assigned_to_name", "monetary_exposure")
SLA_COLUMNS = (
    "alert_id",
    "status",
    "impact_level",
    "creation_date",
    "resolution_date",
    "sla_hours",
)

# Placeholder for null values in the summary file's column names.
_NULL_LABEL = "None"


def compute_daily_flow(
    alerts: DataFrame, period: Period, *, opening_balance: bool = False
) -> DataFrame:
    """Count the alerts created and resolved on each day of a period, with the cumulative difference.

    The difference starts at 0, so it can go negative when older alerts are resolved. Set ``opening_balance``
    to start from the number of alerts open before the period instead.
    """
    events = alerts.select(
        posexplode(array("creation_date", "resolution_date")).alias("kind", "at")
    )
    event_period = Period(end=period.end) if opening_balance else period
    events = events.filter(event_period.contains("at")).select(
        "kind", to_date("at").alias("day")
    )
    daily_counts = (
        union_all([events, calendar_days(alerts.sparkSession, period)])
        .groupBy("day")
        .agg(
            count_if(col("kind") == 0).alias("created_cnt"),
            count_if(col("kind") == 1).alias("resolved_cnt"),
        )
    )
    # The unpartitioned window is safe because the data is already aggregated to one row per day.
    backlog = F.sum(col("created_cnt") - col("resolved_cnt")).over(
        Window.orderBy("day")
    )
    return daily_counts.withColumn("backlog_open", backlog).filter(
        period.contains("day")
    )


def compute_daily_backlog(alerts: DataFrame, period: Period) -> DataFrame:
    """Compute the open alert count, overdue count and open exposure at the end of each day of a period.

    Alerts with the same date range are pre-aggregated, so only the aggregates are exploded into daily rows.
    """
    num_days = len(period.days())
    period_start = unix_seconds(lit(period.start).cast("timestamp"))

    def to_day_index(seconds: Column) -> Column:
        """Return the day offset within the period: 0 if earlier, ``num_days`` if later or null."""
        return greatest(
            least(floor((seconds - period_start) / SECONDS_PER_DAY), lit(num_days)),
            lit(0),
        )

    created_at = unix_seconds("creation_date")
    open_by_day = (
        alerts.groupBy(
            to_day_index(created_at).alias("opens"),
            to_day_index(unix_seconds("resolution_date")).alias("closes"),
            to_day_index(created_at + col("sla_hours").cast("bigint") * 3600).alias(
                "falls_due"
            ),
        )
        .agg(count("*").alias("alerts"), F.sum("monetary_exposure").alias("exposure"))
        .filter(col("opens") < col("closes"))
        .withColumn("number", explode(sequence("opens", col("closes") - 1)))
        .withColumn("day", date_add(lit(period.start), col("number").cast("int")))
    )
    overdue = when(col("number") >= col("falls_due"), col("alerts"))
    return (
        union_all([open_by_day, calendar_days(alerts.sparkSession, period)])
        .groupBy("day")
        .agg(
            zero_if_null(F.sum("alerts")).alias("open_alerts"),
            zero_if_null(F.sum(overdue)).alias("overdue_alerts"),
            zero_if_null(F.sum("exposure")).alias("open_exposure"),
        )
    )


def compute_sla_status(alerts: DataFrame, now: datetime) -> DataFrame:
    """Compute each alert's age and SLA state, based on ``resolution_date`` rather than ``status``."""
    is_resolved = col("resolution_date").isNotNull()
    is_late = col("age_hours") > col("sla_hours")
    sla_state = (
        when(is_late & is_resolved, "BREACHED")
        .when(is_late, "OVERDUE")
        .when(~is_late & is_resolved, "MET")
        .when(~is_late, "OPEN")
    )
    return (
        alerts.select(*SLA_COLUMNS)
        .withColumn(
            "age_hours",
            hours_between("creation_date", coalesce("resolution_date", lit(now))),
        )
        .withColumn("sla_state", sla_state)
    )


def count_by_dimension(alerts: DataFrame) -> DataFrame:
    """Count alerts by status, by type and by impact. Nulls form their own group."""
    dimension_cols = [col(column).alias(name) for name, column in DIMENSIONS.items()]
    return count_duplicates(
        alerts.unpivot([], dimension_cols, "dimension", "value"), "n"
    )


def build_queue_deltas(alerts: DataFrame, sign: int) -> DataFrame:
    """Build signed deltas to the queue totals for alerts entering (``sign=1``) or leaving (``sign=-1``) a state.

    Exposure is bucketed by order of magnitude, so adding and later subtracting a very large value does not
    cause precision loss in the sum of the smaller ones.
    """
    return alerts.select(
        "status",
        "impact_level",
        floor(log10(F.abs("monetary_exposure"))).alias("magnitude"),
        lit(sign).alias("alerts"),
        when(is_non_empty("assigned_to_name"), 0).otherwise(sign).alias("unassigned"),
        (sign * zero_if_null("monetary_exposure")).alias("exposure"),
    )


def aggregate_queue_deltas(deltas: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``build_queue_deltas`` output into alert count, unassigned count and exposure per status and impact."""
    sums = (F.sum(name).alias(name) for name in ("alerts", "unassigned", "exposure"))
    return (
        deltas.groupBy("status", "impact_level", *group_cols)
        .agg(*sums)
        .filter(col("alerts") != 0)
    )


def summary(alerts: DataFrame, *, hot: Column | None) -> DataFrame:
    """Return one row of totals, with the mean and exact 95th percentile of exposure (0 if there is no data).

    ``hot`` indicates whether there are too many alerts to rank in a single task; see ``detect_hot_groups``.
    """
    is_assigned = is_non_empty("assigned_to_name")
    metrics = {
        "total_alerts": count("*"),
        "assigned_present": count_if(is_assigned),
        "assigned_missing": count_if(~is_assigned),
        "unresolved_count": count_if(~col("claims_resolution")),
    }
    exposure_col = "monetary_exposure"
    ranked = rank_values(
        alerts,
        [],
        exposure_col,
        *(expr.alias(name) for name, expr in metrics.items()),
        hot=hot,
    )
    mean = try_divide(F.sum(col(exposure_col) * col("equal")), F.sum("equal"))
    return ranked.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in metrics),
        zero_if_null(bround(mean, 2)).alias(f"{exposure_col}_mean"),
        zero_if_null(quantile(exposure_col, 0.95)).alias(f"{exposure_col}_p95"),
    )


def build_long_summary(alerts: DataFrame, *, hot: Column | None) -> DataFrame:
    """Return the summary totals and a count per observed status, type and impact, in long format.

    The output is (position, column_name, text) rows rather than one column per metric, because dirty values
    can produce column names that differ only in case, which Spark treats as ambiguous.
    """
    totals = summary(alerts, hot=hot)
    texts = map_from_arrays(
        lit(totals.columns),
        array(*(col(name).cast("string") for name in totals.columns)),
    )
    long_totals = totals.select(
        posexplode(texts).alias("position", "column_name", "text")
    )
    dimension_counts = (
        count_by_dimension(alerts)
        .groupBy(
            (
                array_position(lit(list(DIMENSIONS)), col("dimension"))
                + len(totals.columns)
            ).alias("position"),
            concat_ws("_", "dimension", coalesce("value", lit(_NULL_LABEL))).alias(
                "column_name"
            ),
        )
        .agg(F.sum("n").cast("string").alias("text"))
    )
    return long_totals.unionByName(dimension_counts)


def build_wide_summary(alerts: DataFrame, *, hot: Column | None) -> DataFrame:
    """Pivot ``build_long_summary`` into one row. Case-insensitive duplicate names are suffixed with #2, #3, ...

    Columns are part of the query plan, so this fails if their number exceeds ``spark.sql.pivotMaxValues``. The
    long format and the summary file have no such limit.
    """
    long_df = materialize(build_long_summary(alerts, hot=hot))
    occurrence = row_number().over(
        Window.partitionBy(lower("column_name")).orderBy(desc("column_name"))
    )
    unique_name = concat_ws("#", "column_name", when(occurrence > 1, occurrence))
    # Pivot sorts columns by name, so temporarily prefix each name with its position to preserve the order.
    labelled = long_df.select(
        format_string("%02d %s", "position", unique_name).alias("label"), "text"
    )
    wide_df = labelled.groupBy().pivot("label").agg(F.max(col("text").cast("double")))
    names = [label.partition(" ")[2] for label in wide_df.columns]
    wide_df = wide_df.toDF(*(f"cell_{i}" for i in range(len(names))))
    dtypes = (
        "double" if name.startswith("monetary_exposure") else "bigint" for name in names
    )
    return wide_df.select(
        *(col(column).cast(dtype) for column, dtype in zip(wide_df.columns, dtypes))
    ).toDF(*names)


def summarize_sla_by_owner(alerts: DataFrame, *, hot: Column | None) -> DataFrame:
    """Compute workload, SLA breaches and exact resolution-time quantiles per owner (null if unassigned)."""
    durations = alerts.withColumns(
        {
            "owner_name": when(
                is_non_empty("assigned_to_name"), col("assigned_to_name")
            ),
            "hours": hours_between("creation_date", "resolution_date"),
        }
    )
    metrics = {
        "alerts": count("*"),
        "unresolved": count_if(col("resolution_date").isNull()),
        "breached": count_if(col("hours") > col("sla_hours")),
    }
    ranked = rank_values(
        durations,
        ["owner_name"],
        "hours",
        *(expr.alias(name) for name, expr in metrics.items()),
        hot=hot,
    )
    return ranked.groupBy("owner_name").agg(
        *(F.sum(name).alias(name) for name in metrics),
        quantile("hours", 0.5).alias("median_hours"),
        quantile("hours", 0.95).alias("p95_hours"),
    )


def summarize_status_transitions(
    snapshots: DataFrame, *, hot: Column | None
) -> DataFrame:
    """Compute the count and mean duration of status transitions between consecutive snapshots of each alert."""
    with_previous = with_running_aggregates(
        snapshots.select("alert_id", "response_id", "status", "fetched_at"),
        ["alert_id"],
        ["response_id"],
        hot=hot,
        previous=max_before(struct("response_id", "status", "fetched_at")),
    )
    return (
        with_previous.filter(col("previous").isNotNull())
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("alert_id").alias("alerts"),
            avg(hours_between("previous.fetched_at", "fetched_at")).alias("mean_hours"),
        )
    )


def approximate_exposure_quantiles(alerts: DataFrame, accuracy: int) -> DataFrame:
    """Estimate p50, p95 and p99 exposure per type and overall, with a rank error of at most n / ``accuracy``."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = (
        alerts.filter(col("monetary_exposure").isNotNull())
        .rollup("type_of_alert")
        .agg(
            when(grouping("type_of_alert") == 1, "ALL")
            .otherwise("TYPE")
            .alias("scope"),
            count("*").alias("n"),
            percentile_approx(
                "monetary_exposure", list(percentiles.values()), accuracy
            ).alias("estimates"),
        )
    )
    return estimates.select(
        "scope",
        "type_of_alert",
        "n",
        *(col("estimates")[i].alias(name) for i, name in enumerate(percentiles)),
    )
