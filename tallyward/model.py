"""The marketplace data model: columns, logical keys, foreign keys and allowed codes.

The source systems enforce none of these constraints. The loads declare them and the quality checks validate them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

STRING_TYPE = "string"
TIMESTAMP_TYPE = "timestamp"
MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,9)"

BUSINESS_DATE = "business_date"

ISSUED = "ISSUED"
APPROVED = "APPROVED"
CHARGEBACK = "CHARGEBACK"
REVERSAL_STATUSES = ("REFUNDED", CHARGEBACK)
ACTIVE = "ACTIVE"
CUSTOMER = "CUSTOMER"
SELLER = "SELLER"

# Placeholder for a missing category or jurisdiction in reports.
UNKNOWN = "UNK"

# String columns that identify a document, buyer or item, or hold a row hash.
_ID_COLUMNS = frozenset(
    "order_id payment_id invoice_id party_id role_id tax_id customer_id buyer_party_id item_id row_hash".split()
)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``version`` orders rows with the same key; ``dated_by`` supplies the business date."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    version: str = "updated_at"
    optional: tuple[str, ...] = ()
    dated_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def precedence(self) -> list[str]:
        """The non-key columns that rank duplicates of a key: the version, then the rest in order as tiebreakers."""
        return [
            name
            for name in dict.fromkeys([self.version, *self.columns])
            if name not in self.key
        ]

    @property
    def seldom_repeated(self) -> tuple[str, ...]:
        """The high-cardinality columns: identifiers, timestamps and amounts."""
        return tuple(
            name
            for name, dtype in self.columns.items()
            if name in _ID_COLUMNS or dtype in (TIMESTAMP_TYPE, MONEY_TYPE)
        )

    @property
    def partition_column(self) -> str | None:
        """The date column that the stored table is partitioned by; derived when ``dated_by`` is a timestamp."""
        if self.dated_by is None or self.columns[self.dated_by] == "date":
            return self.dated_by
        return BUSINESS_DATE


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, STRING_TYPE)


_TIMESTAMP_COLUMNS = {"created_at": TIMESTAMP_TYPE, "updated_at": TIMESTAMP_TYPE}

MODEL_TABLES = (
    TableSpec(
        "party",
        {
            **_string_columns(
                "party_id", "party_type", "tax_id_type", "tax_id", "country_code"
            ),
            **_TIMESTAMP_COLUMNS,
        },
        key=("party_id",),
        optional=("country_code",),
    ),
    TableSpec(
        "party_role",
        {**_string_columns("role_id", "role_type", "party_id"), **_TIMESTAMP_COLUMNS},
        key=("role_id", "role_type"),
        cluster_by=("party_id",),
    ),
    TableSpec(
        "category",
        {
            **_string_columns("category_id", "category_name", "parent_id"),
            **_TIMESTAMP_COLUMNS,
        },
        key=("category_id",),
        optional=("parent_id",),
    ),
    TableSpec(
        "item",
        {
            **_string_columns("item_id", "seller_id", "category_id", "title", "status"),
            "price": MONEY_TYPE,
            "currency": STRING_TYPE,
            **_TIMESTAMP_COLUMNS,
        },
        key=("item_id",),
        optional=("title",),
        cluster_by=("seller_id", "category_id"),
    ),
    TableSpec(
        "item_scd",
        {
            **_string_columns("item_id", "seller_id", "category_id", "status"),
            "price": MONEY_TYPE,
            "currency": STRING_TYPE,
            "valid_from": TIMESTAMP_TYPE,
            "valid_to": TIMESTAMP_TYPE,
            "is_current": "boolean",
        },
        key=("item_id", "valid_from"),
        version="valid_from",
        optional=("valid_to",),
        dated_by="valid_from",
        cluster_by=("item_id", "seller_id", "category_id"),
    ),
    TableSpec(
        "order_header",
        {
            **_string_columns("order_id", "customer_id", "seller_id", "order_status"),
            **_TIMESTAMP_COLUMNS,
        },
        key=("order_id",),
        dated_by="created_at",
        cluster_by=("customer_id", "seller_id"),
    ),
    TableSpec(
        "order_item",
        {
            **_string_columns("order_id", "order_item_id", "item_id"),
            "quantity": "bigint",
            "unit_price": MONEY_TYPE,
            "discount_amount": MONEY_TYPE,
            **_TIMESTAMP_COLUMNS,
        },
        key=("order_id", "order_item_id"),
        optional=("discount_amount",),
        dated_by="created_at",
        cluster_by=("order_id", "item_id"),
        defaults={"discount_amount": 0},
    ),
    TableSpec(
        "payment",
        {
            **_string_columns("payment_id", "order_id"),
            "paid_amount": MONEY_TYPE,
            **_string_columns("currency", "payment_status"),
            "paid_at": TIMESTAMP_TYPE,
        },
        key=("payment_id",),
        version="paid_at",
        dated_by="paid_at",
        cluster_by=("order_id", "payment_status"),
    ),
    TableSpec(
        "invoice",
        {
            **_string_columns(
                "invoice_id", "order_id", "buyer_party_id", "seller_party_id"
            ),
            "issue_date": "date",
            "invoice_status": STRING_TYPE,
            "total_invoiced": MONEY_TYPE,
            **_TIMESTAMP_COLUMNS,
        },
        key=("invoice_id",),
        dated_by="issue_date",
        cluster_by=("order_id", "buyer_party_id", "seller_party_id", "invoice_status"),
    ),
    TableSpec(
        "invoice_item",
        {
            **_string_columns(
                "invoice_id", "invoice_item_id", "order_id", "order_item_id", "item_id"
            ),
            "quantity": "bigint",
            "net_amount": MONEY_TYPE,
            "gross_amount": MONEY_TYPE,
            **_TIMESTAMP_COLUMNS,
        },
        key=("invoice_id", "invoice_item_id"),
        dated_by="created_at",
        cluster_by=("invoice_id", "order_id", "item_id"),
    ),
    TableSpec(
        "tax_calculation",
        {
            **_string_columns("invoice_id", "invoice_item_id", "tax_type"),
            "taxable_base": MONEY_TYPE,
            "tax_rate": RATE_TYPE,
            "tax_amount": MONEY_TYPE,
            "jurisdiction": STRING_TYPE,
            "created_at": TIMESTAMP_TYPE,
        },
        key=("invoice_id", "invoice_item_id", "tax_type"),
        version="created_at",
        optional=("jurisdiction",),
        dated_by="created_at",
        cluster_by=("invoice_id", "tax_type"),
    ),
)

# One row per request to the alert service: a listing page (page_offset) or one alert (alert_id).
RESPONSE_LOG = TableSpec(
    "alert_response",
    {
        "response_id": "bigint",
        "sweep_id": "bigint",
        "fetched_at": TIMESTAMP_TYPE,
        "page_offset": "bigint",
        "alert_id": STRING_TYPE,
        "http_status": "int",
        "body": STRING_TYPE,
    },
    key=("response_id",),
    version="fetched_at",
    optional=("page_offset", "alert_id", "http_status", "body"),
    dated_by="fetched_at",
    cluster_by=("sweep_id", "response_id"),
)

ITEM_AUDIT = TableSpec(
    "audit_item_daily",
    {
        "snapshot_date": "date",
        **_string_columns("item_id", "seller_id", "category_id"),
        "price": MONEY_TYPE,
        **_string_columns("status", "run_id"),
        "inserted_at": TIMESTAMP_TYPE,
        "row_hash": STRING_TYPE,
    },
    key=("snapshot_date", "item_id"),
    version="inserted_at",
    dated_by="snapshot_date",
    cluster_by=("item_id", "seller_id", "category_id"),
)

# The audit table written by previous runs, supplied as an extract.
STORED_AUDIT = replace(
    ITEM_AUDIT,
    name="audit_item_stored",
    columns={"item_id": STRING_TYPE, **ITEM_AUDIT.columns},
)

# The stored table of flattened alerts, one row per alert. If it exists, reports need not parse the response log.
ALERTS = "alerts"

TABLES = {
    spec.name: spec for spec in (*MODEL_TABLES, RESPONSE_LOG, ITEM_AUDIT, STORED_AUDIT)
}

# The warehouse stores party_role as one table per role: (role_type, table, id column).
ROLE_TABLES = ((CUSTOMER, "customer", "customer_id"), (SELLER, "seller", "seller_id"))


@dataclass(frozen=True)
class ParentKey:
    """The key referenced by a foreign key. ``role`` filters party_role to one role type."""

    table: str
    columns: tuple[str, ...]
    role: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    table: str
    columns: tuple[str, ...]
    parent: ParentKey


_PARTY_KEY = ParentKey("party", ("party_id",))
_CUSTOMER_KEY = ParentKey("party_role", ("role_id",), CUSTOMER)
_SELLER_KEY = ParentKey("party_role", ("role_id",), SELLER)
_CATEGORY_KEY = ParentKey("category", ("category_id",))
_ITEM_KEY = ParentKey("item", ("item_id",))
_ORDER_KEY = ParentKey("order_header", ("order_id",))
_ORDER_LINE_KEY = ParentKey("order_item", ("order_id", "order_item_id"))
_INVOICE_KEY = ParentKey("invoice", ("invoice_id",))
_INVOICE_LINE_KEY = ParentKey("invoice_item", ("invoice_id", "invoice_item_id"))

FOREIGN_KEYS = (
    ForeignKey("party_role", ("party_id",), _PARTY_KEY),
    ForeignKey("category", ("parent_id",), _CATEGORY_KEY),
    ForeignKey("item", ("seller_id",), _SELLER_KEY),
    ForeignKey("item", ("category_id",), _CATEGORY_KEY),
    ForeignKey("item_scd", ("item_id",), _ITEM_KEY),
    ForeignKey("item_scd", ("seller_id",), _SELLER_KEY),
    ForeignKey("item_scd", ("category_id",), _CATEGORY_KEY),
    ForeignKey("order_header", ("customer_id",), _CUSTOMER_KEY),
    ForeignKey("order_header", ("seller_id",), _SELLER_KEY),
    ForeignKey("order_item", ("order_id",), _ORDER_KEY),
    ForeignKey("order_item", ("item_id",), _ITEM_KEY),
    ForeignKey("payment", ("order_id",), _ORDER_KEY),
    ForeignKey("invoice", ("order_id",), _ORDER_KEY),
    ForeignKey("invoice", ("buyer_party_id",), _PARTY_KEY),
    ForeignKey("invoice", ("seller_party_id",), _PARTY_KEY),
    ForeignKey("invoice_item", ("invoice_id",), _INVOICE_KEY),
    ForeignKey("invoice_item", ("order_id",), _ORDER_KEY),
    ForeignKey("invoice_item", ("order_id", "order_item_id"), _ORDER_LINE_KEY),
    ForeignKey("invoice_item", ("item_id",), _ITEM_KEY),
    ForeignKey("tax_calculation", ("invoice_id", "invoice_item_id"), _INVOICE_LINE_KEY),
)

ITEM_AUDIT_FOREIGN_KEYS = (
    ForeignKey(ITEM_AUDIT.name, ("item_id",), _ITEM_KEY),
    ForeignKey(ITEM_AUDIT.name, ("seller_id",), _SELLER_KEY),
    ForeignKey(ITEM_AUDIT.name, ("category_id",), _CATEGORY_KEY),
)

# Allowed values by table and column. Order statuses and tax types are unrestricted.
_ITEM_STATUSES = (ACTIVE, "PAUSED", "BLOCKED", "DELISTED")
_CURRENCIES = ("BRL",)
ALLOWED_CODES = {
    "party": {
        "party_type": ("PERSON", "COMPANY"),
        "tax_id_type": ("CPF", "CNPJ", "EIN", "VAT", "OTHER"),
    },
    "item": {"status": _ITEM_STATUSES, "currency": _CURRENCIES},
    "item_scd": {"status": _ITEM_STATUSES, "currency": _CURRENCIES},
    "payment": {
        "currency": _CURRENCIES,
        "payment_status": (APPROVED, *REVERSAL_STATUSES, "PENDING"),
    },
    "invoice": {"invoice_status": (ISSUED, "VOIDED", "PENDING")},
}
