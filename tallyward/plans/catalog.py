"""Publish warehouse tables, views and the audit row hash function under stable SQL names.

Each table is stored as a plain Parquet directory at ``<location>/<name>``, with all object definitions in a JSON
file under ``_catalog/``. No metastore is needed: ``attach_catalog`` registers the objects in any later session
from the location alone. The views are not materialized, so they reflect the contents of the underlying tables.
"""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from tallyward.defaults import FIRST_INCREMENT_DATE, REPORT_DATE
from tallyward.functions.dates import Period
from tallyward.functions.money import zero_if_null
from tallyward.model import ALERTS, MODEL_TABLES, STORED_AUDIT, TABLES
from tallyward.operators.alert_documents import ALERT_COLUMNS, get_current_alerts
from tallyward.operators.reconciliation import order_recon
from tallyward.operators.relational import union_all
from tallyward.plans.dashboard import control_totals, dashboard_datasets
from tallyward.scratch import materialize
from tallyward.session import run_concurrently, configure, tune_for_reports
from tallyward.sources.exports import ExportDirectory
from tallyward.sources.folders import Folder
from tallyward.sources.ledger import Ledger, open_ledger
from tallyward.sources.store import UNPARTITIONED
from tallyward.sources.warehouse import get_table_layout, with_business_date

_DEFINITIONS_DIR = "_catalog"

_ROW_HASH_FUNCTION_SQL = """(item_id STRING, seller_id STRING, category_id STRING, price DECIMAL(38, 9), status STRING,
 snapshot_date DATE)
RETURNS STRING
RETURN sha2(to_json(named_struct(
    'item_id', item_id, 'seller_id', seller_id, 'category_id', category_id,
    'price', trim(TRAILING '.' FROM trim(TRAILING '0' FROM try_cast(price AS STRING))),
    'status', status, 'snapshot_date', snapshot_date
), map('ignoreNullFields', 'false')), 256)"""


def warehouse_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    payments_added_from: date = FIRST_INCREMENT_DATE,
) -> DataFrame:
    """Publish the warehouse catalog, append the latest payments, and summarize the catalog from a new session.

    Payments on or after ``payments_added_from`` are appended after the views are defined, as in a daily incremental
    load. The result has a row count per object, and a control total for the views and the audit table.
    """
    ledger = open_ledger(spark, data_dir)
    location = ExportDirectory(spark, output_dir).folder.location
    tables = {
        spec.name: ledger.table(spec.name) for spec in (*MODEL_TABLES, STORED_AUDIT)
    }
    payments = tables["payment"]
    is_incremental = Period(payments_added_from).contains("paid_at").eqNullSafe(True)
    publish(
        location,
        {**tables, "payment": payments.filter(~is_incremental)},
        get_current_alerts(ledger),
        as_of,
    )
    append_rows(location, "payment", payments.filter(is_incremental))
    return _summarize_catalog(spark.newSession(), location)


def publish(
    location: str, tables: dict[str, DataFrame], alerts: DataFrame, as_of: date
) -> None:
    """Create or replace the given model tables, the flattened alerts, and the catalog definitions."""
    exports = ExportDirectory(alerts.sparkSession, location)
    specs = [TABLES[name] for name in tables]
    outputs = {
        spec.name: (with_business_date(tables[spec.name], spec), get_table_layout(spec))
        for spec in specs
    }
    outputs[ALERTS] = alerts.select(*ALERT_COLUMNS), UNPARTITIONED
    run_concurrently(
        exports.spark, lambda name: exports.write_parquet(name, *outputs[name]), outputs
    )
    definitions = {
        "tables": {
            name: ", ".join(map(" ".join, df.dtypes))
            for name, (df, _) in outputs.items()
        },
        "views": {"as_of": str(as_of), "names": ["order_recon", *control_totals()]},
        "functions": {"audit_row_hash": _ROW_HASH_FUNCTION_SQL},
    }
    temp_path = f"{_DEFINITIONS_DIR}/{uuid.uuid4().hex}.draft"
    exports.folder.write_text(temp_path, json.dumps(definitions, indent=2))
    releases = _list_releases(exports.folder)
    exports.folder.rename(
        temp_path,
        f"{_DEFINITIONS_DIR}/{int(releases[-1].split('.')[0]) + 1 if releases else 1:06d}.json",
    )


def append_rows(location: str, table_name: str, df: DataFrame) -> None:
    """Append rows to a published table. Already attached sessions see them after ``REFRESH TABLE``."""
    spec = TABLES[table_name]
    get_table_layout(spec).writer(with_business_date(df, spec)).save(
        f"{location}/{table_name}", mode="append"
    )


def attach_catalog(spark: SparkSession, location: str) -> dict[str, str]:
    """Register the published tables, views and ``audit_row_hash``, and return a mapping of name to TABLE or VIEW.

    Also tunes the session's task sizes for the views, unless they are explicitly configured.
    """
    folder = Folder(configure(spark), location)
    if not (releases := _list_releases(folder)):
        raise LookupError(f"nothing has been published at {location}")
    definitions = json.loads(folder.read_text(f"{_DEFINITIONS_DIR}/{releases[-1]}"))
    schemas = definitions["tables"]
    as_of = date.fromisoformat(definitions["views"]["as_of"])
    tune_for_reports(spark, sum(run_concurrently(spark, folder.size, schemas)))
    scans = run_concurrently(
        spark,
        lambda name: spark.read.schema(schemas[name]).parquet(folder.path(name)),
        schemas,
    )
    tables = dict(zip(schemas, scans))
    ledger = Ledger.of(**tables)
    recon = order_recon(ledger)
    reports = {
        "order_recon": recon,
        **dashboard_datasets(ledger, recon, tables[ALERTS], as_of),
    }
    views = {name: reports[name] for name in definitions["views"]["names"]}
    for name, df in tables.items():
        # Restore the declared column order, since Spark moves partition columns to the end.
        declared_columns = list(TABLES[name].columns) if name in TABLES else []
        df.select(
            *dict.fromkeys([*declared_columns, *df.columns])
        ).createOrReplaceTempView(name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, definition in definitions["functions"].items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")
    return {**dict.fromkeys(tables, "TABLE"), **dict.fromkeys(views, "VIEW")}


def _list_releases(folder: Folder) -> list[str]:
    return [
        name for name in folder.children(_DEFINITIONS_DIR) if name.endswith(".json")
    ]


def _summarize_catalog(spark: SparkSession, location: str) -> DataFrame:
    hash_matches = "row_hash = audit_row_hash(item_id, seller_id, category_id, price, status, snapshot_date)"
    total_exprs = {
        **control_totals(),
        "order_recon": F.sum("is_discrepant"),
        STORED_AUDIT.name: count_if("is_intact"),
    }

    def compute_totals(name: str, object_type: str) -> DataFrame:
        df = spark.table(name)
        if name == STORED_AUDIT.name:
            df = df.selectExpr(f"{hash_matches} AS is_intact")
        return df.agg(
            lit(name).alias("object_name"),
            lit(object_type).alias("object_type"),
            count("*").alias("row_count"),
            (zero_if_null(total_exprs[name]) if name in total_exprs else lit(None))
            .cast("bigint")
            .alias("control_total"),
        )

    object_types = attach_catalog(spark, location)
    # Without this, AQE neither coalesces small partitions nor splits skewed partitions in a persisted join.
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    # Two other views depend on order_recon. Persist it to disk so all three reuse it while the totals are computed.
    recon = spark.table("order_recon").persist(StorageLevel.DISK_ONLY)
    try:
        return materialize(
            union_all(
                compute_totals(name, object_type)
                for name, object_type in object_types.items()
            )
        )
    finally:
        recon.unpersist()
