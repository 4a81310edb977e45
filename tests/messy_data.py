"""Generate synthetic extracts that oversample edge cases rarely seen in real data.

IDs are drawn from small pools to produce duplicate keys, version ties and orphaned foreign keys. The first ID in
each pool is a hot key. Timestamps cluster around report boundaries, and amounts differ by as little as a cent.
All names, tax IDs and malformed documents are synthetic.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import timedelta

from tallyward.model import TIMESTAMP_TYPE, MODEL_TABLES, MONEY_TYPE
from tests.builders import parse_utc_timestamp

_BOUNDARY_DATES = (
    "2024-05-20",
    "2024-10-01",
    "2024-11-09",
    "2025-08-01",
    "2025-08-11",
    "2025-09-10",
    "2025-10-01",
    "2025-10-01 02:59:59",
    "2025-10-10",
    "2025-11-01",
    "2025-11-01 02:59:59",
    "2025-11-07",
    "2025-11-10",
)
_TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 0, 10, 30, 60, 72 * 60, -168 * 60)
]
_AMOUNTS = (
    "100.00",
    "100.00",
    "100.01",
    "99.99",
    "100.02",
    "50.00",
    "0.00",
    "-50.00",
    "12.50",
    "5000.00",
)


def _skewed_ids(prefix: str, count: int) -> list[str]:
    return (
        [f"{prefix}0"] * (count // 3)
        + [f"{prefix}{n}" for n in range(count)]
        + [f'{prefix.lower()}"é ', ""]
    )


_PARTIES = _skewed_ids("P", 30)
_CATEGORIES = _skewed_ids("K", 14)
_SELLERS = _skewed_ids("S", 5)
_CUSTOMERS = _skewed_ids("C", 6)
_CHOICES = {
    **dict.fromkeys(["party_id", "buyer_party_id", "seller_party_id"], _PARTIES),
    **dict.fromkeys(["category_id", "parent_id"], _CATEGORIES),
    "seller_id": _SELLERS,
    "customer_id": _CUSTOMERS,
    "role_id": _SELLERS + _CUSTOMERS,
    "item_id": _skewed_ids("I", 16),
    "order_id": _skewed_ids("O", 150),
    "payment_id": _skewed_ids("Y", 400)[100:],
    "invoice_id": _skewed_ids("V", 400)[100:],
    "order_item_id": ["L1", "L1", "L2"],
    "invoice_item_id": ["N1", "N1", "N2"],
    "party_type": ["PERSON", "COMPANY", " person"],
    "tax_id_type": ["CPF", "CPF", "CNPJ", "cpf"],
    "tax_id": [
        "1.2-x",
        "12X",
        " 012x",
        "000",
        "",
        "ISENTO",
        "34",
        "56",
        "78",
        "9٣",
        "9",
    ],
    "country_code": ["BR"],
    "role_type": ["CUSTOMER", "SELLER", "CUSTOMER", "SELLER", "seller"],
    "category_name": ["Books", "Games", "UNK", "a > b", ""],
    "title": ["Café moído", "CAFÉ  forte", "livro", "", " "],
    "status": ["ACTIVE", "ACTIVE", "PAUSED", "active ", "GONE"],
    "currency": ["BRL", "BRL", "USD"],
    "is_current": [True, False],
    "order_status": ["PLACED", "CANCELLED", 'on "hold"\\\n'],
    "quantity": [1, 1, 2, 0, -1],
    "payment_status": ["APPROVED"] * 7
    + ["approved", "PENDING", "REFUNDED", "CHARGEBACK"],
    "invoice_status": ["ISSUED"] * 6 + ["VOIDED", "ISSUED "],
    "tax_type": ["ICMS", "ICMS", "PIS", "icms"],
    "tax_rate": ["0.18", "0.18", "0.18", "0.0002", "18", "-0.1", "1"],
    "jurisdiction": ["BR-SP", "BR-SP", "BR-RJ", "UNK", ""],
}
_ROW_COUNTS = {
    "party": 45,
    "party_role": 30,
    "category": 26,
    "item": 30,
    "item_scd": 150,
}
_NULLABLE_COLUMNS = {"order_item": ("quantity", "unit_price")}

# Most child rows copy these key columns from a parent row; otherwise joins would rarely match.
_FOREIGN_KEYS = {
    "invoice_item": ("invoice", ("invoice_id", "order_id")),
    "tax_calculation": ("invoice_item", ("invoice_id", "invoice_item_id")),
}

_ALERT_FIELDS = {
    "type_of_alert": [
        "MISSING_INVOICE",
        "INVOICE_AMOUNT_MISMATCH",
        "WRONG_TAX_RATE",
        7,
    ],
    "status": [
        "open",
        "open",
        "OPEN",
        "in_progress",
        "closed",
        "None",
        "",
        ' a,"b"\r\n',
        ["open"],
    ],
    "assigned_to": [
        {"name": "Ana"},
        {"name": ' Bé, "Z"\nx '},
        {"name": ""},
        {"name": 5},
        {"Name": "x"},
        "Ana",
    ],
    "impact_level": ["low", "high", True],
    "sla_hours": [24, 72, 168, "72", "007", -24, 72.5, "7 ", True, 10**12],
    "jurisdiction": ["BR-SP", "\\", "#"],
    "category": ["Livros 📚", "null", {"a": 1}],
    "tax_code": ["ICMS", "\r", " "],
    "monetary_exposure": [
        12.5,
        7,
        0,
        1e-7,
        " 7.5 ",
        "-1e3",
        ".5",
        True,
        False,
        "1.234,50",
        "NaN",
        "1d",
        "",
        [1],
    ],
    "has_invoice_linked": [True, False, "true", 1],
    "order_id": _CHOICES["order_id"],
    "invoice_id": ["V1", 1],
    "Status": ["unexpected"],
}
_INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025-10-01T00:00:00",
    "2025-10-01",
    "2025-02-30T00:00:00Z",
    1759276800,
]
_MALFORMED_BODIES = [
    None,
    "",
    "{}",
    " { } ",
    "null",
    '[{"a": 1}]',
    '{"status": "op',
    "<html>",
    '{"a": 1} x',
    '{"a": 1}]',
]


class _RandomDataGenerator(random.Random):
    def time(self):
        jitter = timedelta(microseconds=self.choice([0, 0, 0, -1, 1]))
        return (
            parse_utc_timestamp(self.choice(_BOUNDARY_DATES))
            + self.choice(_TIME_OFFSETS)
            + jitter
        )

    def value(self, column: str, data_type: str):
        if data_type == TIMESTAMP_TYPE:
            return self.time()
        if data_type == "date":
            return self.time().date()
        return self.choice(_AMOUNTS if data_type == MONEY_TYPE else _CHOICES[column])

    def document(self, alert_id: str) -> str | None:
        if self.random() < 0.15:
            return self.choice(_MALFORMED_BODIES)
        fields = {
            name: self.choice([*choices, None])
            for name, choices in _ALERT_FIELDS.items()
        }
        fields["alert_id"] = self.choice([alert_id, alert_id, "another id"])
        for name in ("creation_date", "resolution_date"):
            timestamp = (
                self.time()
                .isoformat()
                .replace("+00:00", self.choice(["+00:00", "Z", "-03:00"]))
            )
            fields[name] = self.choice(
                [
                    timestamp,
                    timestamp,
                    timestamp,
                    None,
                    self.choice(_INVALID_TIMESTAMPS),
                ]
            )
        payload = {name: value for name, value in fields.items() if self.random() < 0.9}
        return json.dumps(payload, ensure_ascii=self.random() < 0.5)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng, tables = _RandomDataGenerator(seed), {}
    for spec in MODEL_TABLES:
        rows = tables[spec.name] = []
        for _ in range(_ROW_COUNTS.get(spec.name, 260)):
            row = {
                name: rng.value(name, data_type)
                for name, data_type in spec.columns.items()
            }
            nullable = (*spec.optional, *_NULLABLE_COLUMNS.get(spec.name, ()))
            row.update({name: None for name in nullable if rng.random() < 0.2})
            if spec.name in _FOREIGN_KEYS and rng.random() < 0.9:
                parent_table, key_columns = _FOREIGN_KEYS[spec.name]
                parent_row = rng.choice(tables[parent_table])
                row.update({name: parent_row[name] for name in key_columns})
            rows.append(row)
            if rng.random() < 0.2:
                changed_column = rng.choice(list(spec.columns))
                rows += [
                    row,
                    {
                        **row,
                        changed_column: rng.value(
                            changed_column, spec.columns[changed_column]
                        ),
                    },
                ]
        rng.shuffle(rows)
    return {
        **tables,
        "alert_response": _generate_response_log(rng),
        "audit_item_stored": _generate_audit_rows(rng, tables["item_scd"]),
    }


def _generate_audit_rows(rng: _RandomDataGenerator, history: list[dict]) -> list[dict]:
    """Assign item versions to random snapshot dates, ignoring validity periods, and corrupt about 20% of the hashes."""
    rows = []
    for version in rng.choices(history, k=200):
        row = {
            name: version[name]
            for name in ("item_id", "seller_id", "category_id", "price", "status")
        }
        row["snapshot_date"] = f"2025-11-0{rng.randint(1, 8)}"
        hash_input = {**row, "price": row["price"].rstrip("0").rstrip(".")}
        digest = hashlib.sha256(
            json.dumps(hash_input, separators=(",", ":"), ensure_ascii=False).encode()
        ).hexdigest()
        metadata = {"run_id": "earlier", "inserted_at": rng.time()}
        rows.append(
            {
                **row,
                **metadata,
                "row_hash": digest.upper() if rng.random() < 0.2 else digest,
            }
        )
    return rows


def _generate_response_log(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for sweep_id in range(1, 9):
        requests = []
        for offset, size in ((0, 12), (25, 1), (50, 9), (100, 0), (150, 2)):
            alert_ids = [rng.choice(_skewed_ids("A", 60)) for _ in range(size)]
            body = json.dumps({"data": alert_ids}) if rng.random() < 0.9 else "<html>"
            requests += [{"page_offset": offset, "body": body}] * 2
            for alert_id in alert_ids:
                attempts = rng.choice([0, 1, 1, 2, 6])
                requests += [
                    {"alert_id": alert_id, "body": rng.document(alert_id)}
                    for _ in range(attempts)
                ]
        for request in [*requests, {}]:
            status = rng.choice([200] * 7 + [404, 429, 500, None])
            metadata = {
                "response_id": len(rows) + 1,
                "sweep_id": sweep_id,
                "fetched_at": rng.time(),
            }
            rows.append({**request, **metadata, "http_status": status})
    rng.shuffle(rows)
    return rows
