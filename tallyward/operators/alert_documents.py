"""Parse the alert service's JSON responses into typed rows.

The responses are subject to schema drift: fields go missing, change type or are added without notice. Fields of
the wrong type become null, unknown fields are dropped, and a malformed body never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    inline,
    length,
    lit,
    map_entries,
    map_keys,
    max_by,
    size,
    struct,
    to_date,
    transform,
    when,
)

from tallyward.functions import json_values
from tallyward.model import ALERTS, RESPONSE_LOG
from tallyward.operators.relational import get_latest_records
from tallyward.sources.ledger import Ledger

HTTP_OK = 200
HTTP_NOT_FOUND = 404

OPEN_STATUSES = ("open", "in_progress")

# Schema of a flattened alert, with columns in export order.
ALERT_COLUMNS = {
    "alert_id": "string",
    "type_of_alert": "string",
    "status": "string",
    "assigned_to_name": "string",
    "creation_date": "timestamp",
    "resolution_date": "timestamp",
    "impact_level": "string",
    "sla_hours": "int",
    "jurisdiction": "string",
    "category": "string",
    "tax_code": "string",
    "monetary_exposure": "double",
    "has_invoice_linked": "boolean",
    "order_id": "string",
    "invoice_id": "string",
}

_STATE_COLUMNS = (*ALERT_COLUMNS, "claims_resolution")

# Columns read from nested fields. All others map to the top-level field of the same name.
_NESTED_FIELDS = {"assigned_to_name": ("assigned_to", "name")}

EXPECTED_FIELDS = tuple(_NESTED_FIELDS.get(name, (name,))[0] for name in ALERT_COLUMNS)

_FIELD_PARSERS = {
    "string": json_values.as_text,
    "timestamp": json_values.as_instant,
    "int": json_values.as_integer,
    "double": json_values.as_number,
    "boolean": json_values.as_flag,
}


def with_parsed_fields(df: DataFrame, json_column: str) -> DataFrame:
    """Parse ``json_column`` into a ``fields`` map and flag non-empty JSON objects with ``is_document``."""
    # Use a generator so the JSON is parsed once. A plain column would be inlined into every filter that uses it.
    # Spark's size estimate grows only with columns added by a projection. If the generator alone created this wide
    # column, dropping it would shrink the estimate drastically, and large results would be broadcast.
    wrapped = df.withColumn("fields", array(json_values.parse_object(json_column)))
    parsed = wrapped.withColumn("fields", explode_outer("fields"))
    return parsed.withColumn("is_document", coalesce(size("fields") > 0, lit(False)))


def _get_field(column: str) -> Column:
    if column in _NESTED_FIELDS:
        outer, inner = _NESTED_FIELDS[column]
        return json_values.get_nested_field(col("fields")[outer], inner)
    return col("fields")[column]


def flatten(df: DataFrame, json_column: str, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and the alert columns for each row whose ``json_column`` is a non-empty JSON object.

    Also adds ``claims_resolution``, which is true for any non-empty resolution date string, even an unparseable one.
    """
    return select_typed_fields(
        with_parsed_fields(df, json_column).filter("is_document"), *keep_columns
    )


def select_typed_fields(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns`` and the typed ``flatten`` columns, using ``fields`` from ``with_parsed_fields``."""
    # Extracting and casting the fields in one step would generate code too large for the JVM to compile.
    raw_columns = [_get_field(name).alias(name) for name in ALERT_COLUMNS]
    typed_columns = [
        _FIELD_PARSERS[dtype](col(name)).alias(name)
        for name, dtype in ALERT_COLUMNS.items()
    ]
    typed_columns.append(
        is_non_empty(json_values.as_text(col("resolution_date"))).alias(
            "claims_resolution"
        )
    )
    return df.select(*keep_columns, *raw_columns).select(*keep_columns, *typed_columns)


def is_non_empty(column: Column | str) -> Column:
    return coalesce(length(column) > 0, lit(False))


def filter_successful_details(responses: DataFrame) -> DataFrame:
    """Return the successful responses to alert detail requests."""
    return responses.filter(
        col("alert_id").isNotNull() & (col("http_status") == HTTP_OK)
    )


def normalize(responses: DataFrame, *keep_columns: str) -> DataFrame:
    """Flatten every alert version in the response log, keeping the values given in its document."""
    return flatten(
        filter_successful_details(responses), "body", "response_id", *keep_columns
    ).drop("claims_resolution")


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses without an alert document, unchanged, with the rejection reason in ``route``."""
    status = col("http_status")
    route = (
        when(col("alert_id").isNull(), "LISTING")
        .when(status == HTTP_NOT_FOUND, "NOT_FOUND")
        .when(~status.eqNullSafe(HTTP_OK), "HTTP_ERROR")
        .when(~col("is_document"), "BAD_BODY")
    )
    routed = with_parsed_fields(responses, "body").select(
        *responses.columns, route.alias("route")
    )
    return routed.filter(col("route").isNotNull())


def extract_alert_versions(responses: DataFrame) -> DataFrame:
    """Return every alert version, keyed by the requested id rather than the id in the document."""
    details = filter_successful_details(responses).withColumnRenamed(
        "alert_id", "requested_id"
    )
    documents = flatten(details, "body", "response_id", "fetched_at", "requested_id")
    return documents.withColumn("alert_id", col("requested_id")).drop("requested_id")


def newest_sightings(seen: DataFrame) -> DataFrame:
    return get_latest_records(seen, ["alert_id"], ["response_id"])


def read_alert_source(ledger: Ledger) -> DataFrame:
    """Read the alerts table if the ledger has one, otherwise the response log."""
    return (
        ledger.load(ALERTS)
        if ALERTS in ledger.stored
        else ledger.table(RESPONSE_LOG.name)
    )


def get_current_alerts(ledger: Ledger) -> DataFrame:
    """Return the last known state of each alert. A later 404 or unparseable response does not overwrite it."""
    source = read_alert_source(ledger)
    alerts = (
        source
        if ALERTS in ledger.stored
        else newest_sightings(extract_alert_versions(source))
    )
    return alerts.select(*_STATE_COLUMNS)


def to_alert_records(seen: DataFrame) -> DataFrame:
    """Convert alert versions to the alerts table schema, each with a document count of one."""
    return seen.select(
        *_STATE_COLUMNS,
        "response_id",
        lit(1).cast("bigint").alias("documents"),
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("last_seen"),
    )


def combine_records(records: DataFrame) -> DataFrame:
    """Aggregate to one record per alert, with its latest state, document count, and first and last seen times."""
    state = struct(
        "response_id", *(name for name in _STATE_COLUMNS if name != "alert_id")
    )
    combined = records.groupBy("alert_id").agg(
        max_by(state, "response_id").alias("state"),
        F.sum("documents").alias("documents"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    first_seen_date = to_date("first_seen").alias("first_seen_date")
    return combined.select(
        "alert_id", "state.*", "documents", "first_seen", "last_seen", first_seen_date
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return document counts and time ranges per top-level field and JSON type, including missing expected fields."""
    missing_fields = array_except(lit(list(EXPECTED_FIELDS)), map_keys("fields"))
    null_value = lit(None).cast("variant").alias("value")
    entries = concat(
        map_entries("fields"),
        transform(missing_fields, lambda name: struct(name.alias("key"), null_value)),
    )
    return (
        with_parsed_fields(filter_successful_details(responses), "body")
        .filter("is_document")
        .select("fetched_at", inline(entries))
        .groupBy(
            col("key").alias("field_name"),
            json_values.json_type(col("value")).alias("json_type"),
            col("key").isin(*EXPECTED_FIELDS).alias("is_expected"),
        )
        .agg(
            count("*").alias("documents"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
