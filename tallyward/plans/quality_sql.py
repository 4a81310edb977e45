"""SQL equivalents of the data quality jobs, with one UNION ALL branch per table or foreign key in the model."""

from tallyward.model import (
    ALLOWED_CODES,
    FOREIGN_KEYS,
    TIMESTAMP_TYPE,
    MODEL_TABLES,
    ForeignKey,
    TableSpec,
)

_UNION_ALL = "\nUNION ALL\n"


def _keys(key_exprs: list[str], num_columns: int) -> str:
    padded = key_exprs + ["NULL::VARCHAR"] * num_columns
    return ", ".join(
        f"{expr} AS key_{i + 1}" for i, expr in enumerate(padded[:num_columns])
    )


def has_missing_required_values(spec: TableSpec) -> str:
    return " OR ".join(f"{column} IS NULL" for column in spec.required)


def _build_duplicate_keys_query(spec: TableSpec) -> str:
    key_exprs = [
        (
            f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f')"
            if spec.columns[name] == TIMESTAMP_TYPE
            else name
        )
        for name in spec.key
    ]
    return f"""SELECT '{spec.name}' AS table_name, {_keys(key_exprs, 3)}, count(*) AS n,
                      count(DISTINCT row({", ".join(spec.columns)})) AS distinct_rows
               FROM {spec.name} GROUP BY {", ".join(spec.key)} HAVING count(*) > 1"""


def _build_fk_violations_query(foreign: ForeignKey) -> str:
    parent = foreign.parent
    join_conditions = [
        f"p.{parent_col} = c.{child_col}"
        for child_col, parent_col in zip(foreign.columns, parent.columns)
    ]
    join_conditions += [f"p.role_type = '{parent.role}'"] if parent.role else []
    return f"""SELECT '{foreign.table}' AS child_table, '{",".join(foreign.columns)}' AS fk_columns,
                      '{parent.table}' AS parent_table, {_keys(list(foreign.columns), 2)}, count(*) AS n
               FROM {foreign.table} c
               WHERE {" AND ".join(f"{column} IS NOT NULL" for column in foreign.columns)}
                 AND NOT EXISTS (SELECT 1 FROM {parent.table} p WHERE {" AND ".join(join_conditions)})
               GROUP BY {", ".join(foreign.columns)}"""


def _build_domain_violations_query(
    table: str, column: str, allowed_codes: tuple[str, ...]
) -> str:
    codes = ", ".join(f"'{code}'" for code in allowed_codes)
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value,
                      count(*) AS n,
                      if(upper(trim({column})) IN ({codes}), upper(trim({column})), NULL) AS suggested_value
               FROM {table} WHERE {column} NOT IN ({codes}) GROUP BY {column}"""


def _build_quality_checks_query(spec: TableSpec) -> str:
    return f"""SELECT '{spec.name}' AS table_name, 'not_null' AS check_name, count(*) AS violations
               FROM {spec.name} WHERE {has_missing_required_values(spec)}
               UNION ALL SELECT '{spec.name}', 'duplicate_key', count(*) FROM ({_build_duplicate_keys_query(spec)})
               UNION ALL SELECT '{spec.name}', 'foreign_key', coalesce(sum(n), 0)::BIGINT
               FROM dangling WHERE child_table = '{spec.name}'"""


DUPLICATE_KEYS = _UNION_ALL.join(map(_build_duplicate_keys_query, MODEL_TABLES))

FK_VIOLATIONS = _UNION_ALL.join(map(_build_fk_violations_query, FOREIGN_KEYS))

DOMAIN_VIOLATIONS = _UNION_ALL.join(
    _build_domain_violations_query(table, *entry)
    for table, codes in ALLOWED_CODES.items()
    for entry in codes.items()
)

QUALITY_GATE = f"""
WITH dangling AS MATERIALIZED ({FK_VIOLATIONS})
SELECT *, violations = 0 AS passed FROM ({_UNION_ALL.join(map(_build_quality_checks_query, MODEL_TABLES))})
"""
