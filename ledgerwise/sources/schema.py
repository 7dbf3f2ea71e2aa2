"""Declared schemas and integrity specifications of the bank tables.

Every table is read under the schema declared here, never an inferred one.
The specifications below (required columns, keys, unique columns, domains,
text lengths and references) drive the integrity jobs, the validated load and
the delete policies, so a rule is stated once and used everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BALANCE = T.DecimalType(20, 2)
AMOUNT = T.DecimalType(15, 2)
LIMIT = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "transaction_types": _struct(("id", LONG), ("label", TEXT)),
    "payment_methods": _struct(("id", LONG), ("label", TEXT)),
    "customers": _struct(
        ("id", LONG), ("name", TEXT), ("email", TEXT), ("phone", TEXT), ("created_at", TS)
    ),
    "beneficiaries": _struct(("id", LONG), ("name", TEXT), ("iban", TEXT), ("created_at", TS)),
    "registered_as": _struct(("customer_id", LONG), ("beneficiary_id", LONG)),
    "accounts": _struct(
        ("id", LONG),
        ("num_acc", TEXT),
        ("type", TEXT),
        ("amount", BALANCE),
        ("devise", TEXT),
        ("created_at", TS),
        ("statut", TEXT),
        ("customer_id", LONG),
    ),
    "cards": _struct(
        ("id", LONG),
        ("card_number", TEXT),
        ("status", TEXT),
        ("payment_limit", LIMIT),
        ("withdrawal_limit", LIMIT),
        ("expiry_date", DATE),
        ("account_id", LONG),
        ("card_type_id", LONG),
        ("card_network_id", LONG),
    ),
    "transactions": _struct(
        ("id", LONG),
        ("amount", AMOUNT),
        ("date", TS),
        ("direction", TEXT),
        ("status", TEXT),
        ("parent_transfer_id", LONG),
        ("devise", TEXT),
        ("account_id", LONG),
        ("type_id", LONG),
        ("payment_method_id", LONG),
        ("card_id", LONG),
    ),
    "audit_logs": _struct(
        ("id", LONG),
        ("time", TS),
        ("operation", TEXT),
        ("table_name", TEXT),
        ("transaction_id", LONG),
    ),
    "logs": _struct(("customer_id", LONG), ("audit_log_id", LONG)),
    "transfer_requests": _struct(
        ("request_id", LONG),
        ("source_id", LONG),
        ("dest_id", LONG),
        ("amount", AMOUNT),
        ("devise", TEXT),
        ("requested_at", TS),
    ),
    "account_status_changes": _struct(
        ("change_id", LONG), ("account_id", LONG), ("new_statut", TEXT), ("changed_at", TS)
    ),
}

# The ten tables of the bank's relational schema, parents before children.
BANK_TABLES: tuple[str, ...] = (
    "transaction_types",
    "payment_methods",
    "customers",
    "beneficiaries",
    "registered_as",
    "accounts",
    "cards",
    "transactions",
    "audit_logs",
    "logs",
)

# Batch inputs of the transfer and status jobs.
REQUEST_TABLES: tuple[str, ...] = ("transfer_requests", "account_status_changes")

ALL_TABLES: tuple[str, ...] = BANK_TABLES + REQUEST_TABLES

# Primary key columns; the two bridge tables have composite keys.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "transaction_types": ("id",),
    "payment_methods": ("id",),
    "customers": ("id",),
    "beneficiaries": ("id",),
    "registered_as": ("customer_id", "beneficiary_id"),
    "accounts": ("id",),
    "cards": ("id",),
    "transactions": ("id",),
    "audit_logs": ("id",),
    "logs": ("customer_id", "audit_log_id"),
}

# Columns the schema allows to be null; every other column is required.
NULLABLE: dict[str, frozenset[str]] = {
    "accounts": frozenset({"created_at"}),
    "transactions": frozenset({"parent_transfer_id", "card_id"}),
    "audit_logs": frozenset({"operation", "table_name", "transaction_id"}),
}

# Unique text columns, compared case- and accent-insensitively.
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "transaction_types": ("label",),
    "payment_methods": ("label",),
    "customers": ("email", "phone"),
    "beneficiaries": ("iban",),
    "accounts": ("num_acc",),
    "cards": ("card_number",),
}

# Allowed values of the enumerated columns (compared ignoring case and trailing spaces).
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("accounts", "statut"): ("active", "blocked", "closed"),
    ("cards", "status"): ("active", "blocked", "expired", "cancelled"),
    ("transactions", "direction"): ("D", "C"),
    ("transactions", "status"): ("pending", "completed", "failed", "cancelled"),
}

# Numeric range rules: (table, column) -> (operator, bound).
RANGES: dict[tuple[str, str], tuple[str, int]] = {
    ("accounts", "amount"): (">=", 0),
    ("cards", "payment_limit"): (">", 0),
    ("cards", "withdrawal_limit"): (">", 0),
    ("transactions", "amount"): (">", 0),
}

# Declared maximum text lengths in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "transaction_types": {"label": 50},
    "payment_methods": {"label": 50},
    "customers": {"name": 50, "email": 70, "phone": 20},
    "beneficiaries": {"name": 50, "iban": 35},
    "accounts": {"num_acc": 34, "type": 50, "devise": 10, "statut": 50},
    "cards": {"card_number": 16, "status": 20},
    "transactions": {"direction": 1, "status": 20, "devise": 3},
    "audit_logs": {"operation": 100, "table_name": 50},
}

# Ids are unsigned 32-bit integers in the bank's schema.
ID_MAX = 4294967295


def id_columns(table: str) -> list[str]:
    """Every id and id-reference column of a table."""
    return [f.name for f in SCHEMAS[table].fields if f.name == "id" or f.name.endswith("_id")]


# Foreign keys: (child table, column, parent table, on-delete policy).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("registered_as", "customer_id", "customers", "cascade"),
    ("registered_as", "beneficiary_id", "beneficiaries", "cascade"),
    ("accounts", "customer_id", "customers", "restrict"),
    ("cards", "account_id", "accounts", "restrict"),
    ("transactions", "account_id", "accounts", "restrict"),
    ("transactions", "type_id", "transaction_types", "restrict"),
    ("transactions", "payment_method_id", "payment_methods", "restrict"),
    ("transactions", "parent_transfer_id", "transactions", "set_null"),
    ("transactions", "card_id", "cards", "set_null"),
    ("audit_logs", "transaction_id", "transactions", "set_null"),
    ("logs", "customer_id", "customers", "cascade"),
    ("logs", "audit_log_id", "audit_logs", "cascade"),
)

# Values of omitted columns; RUN_TIME stands for the time of the run. Other omitted columns are null.
RUN_TIME = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"created_at": RUN_TIME},
    "beneficiaries": {"created_at": RUN_TIME},
    "accounts": {"amount": 0, "devise": "EUR", "created_at": RUN_TIME, "statut": "active"},
    "cards": {"status": "active"},
    "transactions": {"date": RUN_TIME, "status": "pending", "devise": "EUR"},
    "audit_logs": {"time": RUN_TIME},
}
