"""Data quality checks for constraints that the source systems do not enforce."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    inline,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from tallyward.functions.money import zero_if_null
from tallyward.functions.text import ascii_upper, to_json_string
from tallyward.model import (
    ALLOWED_CODES,
    CUSTOMER,
    FOREIGN_KEYS,
    TIMESTAMP_TYPE,
    MODEL_TABLES,
    SELLER,
    ForeignKey,
    ParentKey,
    TableSpec,
)
from tallyward.operators.grouping import aggregate_with_skew_handling
from tallyward.operators.relational import count_duplicates, join_lookup, union_all
from tallyward.scratch import materialize
from tallyward.session import run_concurrently
from tallyward.sources.ledger import Ledger

_KEY_INSTANT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_KEY_WIDTH = max(len(spec.key) for spec in MODEL_TABLES)
_FOREIGN_KEY_WIDTH = max(len(foreign.columns) for foreign in FOREIGN_KEYS)
_PARENT_SLOT = -1


class QualityError(RuntimeError):
    """Raised when data quality checks fail and downstream processing must stop."""


def _pad_key_columns(values: Sequence[Column | str], width: int) -> list[Column]:
    """Return the key as ``width`` string columns (key_1, key_2, ...), padded with nulls."""
    padded = [
        *(col(value) if isinstance(value, str) else value for value in values),
        *[lit(None)] * width,
    ]
    return [
        value.cast("string").alias(f"key_{n}")
        for n, value in enumerate(padded[:width], start=1)
    ]


def has_missing_required_values(spec: TableSpec) -> Column:
    is_missing = lit(False)
    for name in spec.required:
        is_missing |= col(name).isNull()
    return is_missing


def split_rejects(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejects, which hold the row as JSON and the rejection reasons."""
    reject_conditions = {f"null {name}": col(name).isNull() for name in spec.required}
    is_rejected = has_missing_required_values(spec)
    if spec.name == "party_role":
        reject_conditions["unknown role_type"] = ~col("role_type").isin(
            CUSTOMER, SELLER
        )
        is_rejected |= reject_conditions["unknown role_type"]
    rejects = df.filter(is_rejected).select(
        lit(spec.name).alias("table_name"),
        concat_ws(
            ", ",
            *(
                when(condition, reason)
                for reason, condition in reject_conditions.items()
            ),
        ).alias("reason"),
        to_json_string(*spec.columns).alias("row_json"),
    )
    return df.filter(~is_rejected), rejects


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count (``n``) and distinct row count (``distinct_rows``)."""
    # Duplicates are rare, so find them from the key columns alone and compare full rows only for those keys.
    # Joining on a struct makes the key comparison null-safe.
    keyed = df.withColumn("_key", struct(*key_columns))
    duplicate_keys = materialize(
        count_duplicates(df.select(*key_columns))
        .filter(col("copies") > 1)
        .select(struct(*key_columns).alias("_key"))
    )
    row_counts = count_duplicates(
        keyed.join(duplicate_keys, "_key", "left_semi").drop("_key")
    )
    return row_counts.groupBy(*key_columns).agg(
        F.sum("copies").alias("n"), count("*").alias("distinct_rows")
    )


def find_all_duplicate_keys(
    ledger: Ledger, tables: Sequence[TableSpec] = MODEL_TABLES
) -> DataFrame:
    """Run ``find_duplicate_keys`` on each table and union the results."""

    def find_table_duplicates(spec: TableSpec) -> DataFrame:
        key_columns = [
            (
                date_format(name, _KEY_INSTANT_FORMAT)
                if spec.columns[name] == TIMESTAMP_TYPE
                else name
            )
            for name in spec.key
        ]
        return find_duplicate_keys(ledger.table(spec.name), spec.key).select(
            lit(spec.name).alias("table_name"),
            *_pad_key_columns(key_columns, _KEY_WIDTH),
            "n",
            "distinct_rows",
        )

    return union_all(
        run_concurrently(
            ledger.table(tables[0].name).sparkSession, find_table_duplicates, tables
        )
    )


def find_foreign_key_violations(
    ledger: Ledger, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return the foreign key values that have no parent row, with their row counts.

    Instead of one anti join per foreign key, each table is scanned once to emit all its parent and foreign
    key values. A single aggregation then finds the referenced values that are missing from the parent. Each
    foreign key's rows are counted under its ``slot``, its index among the foreign keys of the same parent.
    """
    foreign_keys_by_parent: dict[ParentKey, list[ForeignKey]] = defaultdict(list)
    for foreign in foreign_keys:
        foreign_keys_by_parent[foreign.parent].append(foreign)
    slots = range(max(map(len, foreign_keys_by_parent.values())))
    key_columns = [f"key_{n + 1}" for n in range(_FOREIGN_KEY_WIDTH)]
    reference_counts = array(*(count_if(col("slot") == n) for n in slots)).alias(
        "asked"
    )
    orphan_keys = (
        aggregate_with_skew_handling(
            _extract_key_occurrences(ledger, foreign_keys_by_parent),
            ["parent", *key_columns],
            F.min("slot").alias("lowest"),
            reference_counts,
        )
        .filter(col("lowest") != _PARENT_SLOT)
        .select("parent", *key_columns, posexplode("asked").alias("slot", "n"))
        .filter(col("n") > 0)
    )
    labels = array(
        *(
            array(*map(_build_foreign_key_label, child_keys))
            for child_keys in foreign_keys_by_parent.values()
        )
    )
    return orphan_keys.withColumn("label", labels[col("parent")][col("slot")]).select(
        "label.*", *key_columns, "n"
    )


def _has_key(columns: Sequence[str], role: str | None = None) -> Column:
    condition = col("role_type") == role if role else lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return condition


def _extract_key_occurrences(
    ledger: Ledger, foreign_keys_by_parent: dict[ParentKey, list[ForeignKey]]
) -> DataFrame:
    def build_occurrence(
        parent_index: int, slot: int, columns: Sequence[str], role: str | None = None
    ) -> Column:
        index_columns = lit(parent_index).alias("parent"), lit(slot).alias("slot")
        return when(
            _has_key(columns, role),
            struct(*index_columns, *_pad_key_columns(columns, _FOREIGN_KEY_WIDTH)),
        )

    occurrences_by_table = defaultdict(list)
    for parent_index, (parent, child_keys) in enumerate(foreign_keys_by_parent.items()):
        occurrences_by_table[parent.table].append(
            build_occurrence(parent_index, _PARENT_SLOT, parent.columns, parent.role)
        )
        for slot, foreign in enumerate(child_keys):
            occurrences_by_table[foreign.table].append(
                build_occurrence(parent_index, slot, foreign.columns)
            )
    occurrences = union_all(
        ledger.table(table).select(inline(array(*keys)))
        for table, keys in occurrences_by_table.items()
    )
    return occurrences.filter(col("parent").isNotNull())


def _build_foreign_key_label(foreign: ForeignKey) -> Column:
    return struct(
        lit(foreign.table).alias("child_table"),
        lit(",".join(foreign.columns)).alias("fk_columns"),
        lit(foreign.parent.table).alias("parent_table"),
    )


def with_dangling_count(
    df: DataFrame, ledger: Ledger, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add ``dangling_keys``, the number of foreign keys in each row that have no matching parent."""
    df = df.withColumn("dangling_keys", lit(0))
    for foreign in foreign_keys:
        parent = foreign.parent
        parent_keys = (
            ledger.table(parent.table)
            .filter(_has_key(parent.columns, parent.role))
            .select(*parent.columns)
        )
        joined = join_lookup(
            df,
            count_duplicates(parent_keys.toDF(*foreign.columns), "parents"),
            foreign.columns,
            "left",
        )
        is_dangling = _has_key(foreign.columns) & col("parents").isNull()
        df = joined.withColumn(
            "dangling_keys", col("dangling_keys") + is_dangling.cast("int")
        ).select(*df.columns)
    return df


def find_domain_violations(ledger: Ledger) -> DataFrame:
    """Count invalid codes, suggesting an allowed code where one matches after trimming and uppercasing."""

    def check_domain(column: str, allowed_codes: Sequence[str]) -> Column:
        normalized = ascii_upper(trim(column))
        violation = struct(
            lit(column).alias("column_name"),
            col(column).alias("bad_value"),
            when(normalized.isin(*allowed_codes), normalized).alias("suggested_value"),
        )
        return when(~col(column).isin(*allowed_codes), violation)

    violations = union_all(
        ledger.table(table, *codes).select(
            lit(table).alias("table_name"),
            inline(array(*(check_domain(*entry) for entry in codes.items()))),
        )
        for table, codes in ALLOWED_CODES.items()
    )
    violation_counts = count_duplicates(
        violations.filter(col("column_name").isNotNull()), "n"
    )
    return violation_counts.select(
        "table_name", "column_name", "bad_value", "n", "suggested_value"
    )


def quality_report(
    ledger: Ledger,
    tables: Sequence[TableSpec] = MODEL_TABLES,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count rows with missing required values, duplicate keys and foreign key violations per table."""

    def count_violations_per_key(spec: TableSpec) -> DataFrame:
        keys = ledger.table(spec.name).select(
            *spec.key, has_missing_required_values(spec).alias("is_incomplete")
        )
        is_duplicate = (count("*") > 1).cast("int").alias("duplicate_key")
        violation_counts = aggregate_with_skew_handling(
            keys, spec.key, count_if("is_incomplete").alias("not_null"), is_duplicate
        )
        # Add a placeholder row so that an empty table still appears in the report.
        padded_counts = union_all(
            [
                violation_counts.drop(*spec.key),
                violation_counts.sparkSession.range(1, numPartitions=1).select(),
            ]
        )
        return padded_counts.withColumn("table_name", lit(spec.name))

    results = run_concurrently(
        ledger.table(tables[0].name).sparkSession, count_violations_per_key, tables
    )
    checks = ["not_null", "duplicate_key"]
    if foreign_keys:
        orphan_counts = find_foreign_key_violations(ledger, foreign_keys).select(
            "child_table", "n"
        )
        results.append(orphan_counts.toDF("table_name", "foreign_key"))
        checks.append("foreign_key")
    return (
        union_all(results)
        .groupBy("table_name")
        .agg(*(zero_if_null(F.sum(check)).alias(check) for check in checks))
        .unpivot("table_name", checks, "check_name", "violations")
        .withColumn("passed", col("violations") == 0)
    )


def assert_checks_passed(report: DataFrame) -> None:
    """Raise ``QualityError`` listing any failed checks in a ``quality_report`` (up to three rows per table)."""
    failed_checks = sorted(report.filter(~col("passed")).collect())
    if failed_checks:
        summary = ", ".join(
            f"{row.table_name}.{row.check_name} ({row.violations})"
            for row in failed_checks
        )
        raise QualityError(f"failed checks: {summary}")
