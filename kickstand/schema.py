"""The star schema: nine tables with their types, defaults, constraints and descriptions.

Readers, validators and the SQL catalog all derive from these declarations, so a column or a
constraint only needs to be added in one place.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property

ID_TYPE = "bigint"
MONEY_TYPE = "decimal(12,2)"

# Default expression for columns that record a row's creation time.
CURRENT_TIMESTAMP_SQL = "localtimestamp()"


class RuleKind(StrEnum):
    """Types of integrity constraint."""

    PRIMARY_KEY = "primary_key"
    UNIQUE = "unique"
    NOT_NULL = "not_null"
    FOREIGN_KEY = "foreign_key"
    RANGE = "range"
    DOMAIN = "domain"
    LENGTH = "length"
    DATE_ORDER = "date_order"


@dataclass(frozen=True)
class Check:
    """A SQL check constraint; ``{}`` is a placeholder for the column name. Nulls pass."""

    kind: RuleKind
    condition: str


def between(low: int, high: int) -> Check:
    return Check(RuleKind.RANGE, f"{{}} BETWEEN {low} AND {high}")


def one_of(*values: str) -> Check:
    return Check(RuleKind.DOMAIN, f"{{}} IN ({', '.join(map(repr, values))})")


POSITIVE = Check(RuleKind.RANGE, "{} > 0")
NON_NEGATIVE = Check(RuleKind.RANGE, "{} >= 0")
TWO_CHARACTERS = Check(RuleKind.LENGTH, "char_length(rtrim({})) = 2")


@dataclass(frozen=True)
class Field:
    """A column. ``default`` is a SQL expression; ``parent`` is the table a foreign key references."""

    name: str
    type: str = "string"
    optional: bool = False
    unique: bool = False
    default: str | None = None
    parent: str | None = None
    check: Check | None = None
    description: str | None = None


@dataclass(frozen=True)
class Rule:
    """An integrity constraint, named after its column unless it spans two.

    ``broken_when`` is a row-level SQL predicate that is true for a violation. Constraints that
    depend on other rows (unique, foreign key) have none; for a primary key it only checks for nulls.
    """

    table: str
    kind: RuleKind
    name: str
    broken_when: str | None = None
    parent: str | None = None

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.name}"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The first field is the primary key.

    ``date_orders`` holds (rule name, earlier column, later column) tuples.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    date_orders: tuple[tuple[str, str, str], ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def natural_key(self) -> str:
        return next(field.name for field in self.fields if field.unique)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def parents(self) -> set[str]:
        return {field.parent for field in self.fields if field.parent}

    @cached_property
    def rules(self) -> tuple[Rule, ...]:
        rules = [Rule(self.name, RuleKind.PRIMARY_KEY, self.key, f"{self.key} IS NULL")]
        for field in self.fields:
            if field.name != self.key and not field.optional:
                rules.append(
                    Rule(
                        self.name,
                        RuleKind.NOT_NULL,
                        field.name,
                        f"{field.name} IS NULL",
                    )
                )
            if field.unique:
                rules.append(Rule(self.name, RuleKind.UNIQUE, field.name))
            if field.parent:
                rules.append(
                    Rule(
                        self.name, RuleKind.FOREIGN_KEY, field.name, parent=field.parent
                    )
                )
            if field.check:
                violation_sql = f"NOT ({field.check.condition.format(field.name)})"
                rules.append(
                    Rule(self.name, field.check.kind, field.name, violation_sql)
                )
        for name, earlier, later in self.date_orders:
            rules.append(
                Rule(self.name, RuleKind.DATE_ORDER, name, f"{earlier} > {later}")
            )
        return tuple(rules)


PROVINCE = Table(
    "dim_province",
    "Provinces, each within an autonomous community.",
    (
        Field("province_id", ID_TYPE, description="Key of the province."),
        Field("province_name", unique=True),
        Field("autonomous_community"),
    ),
)

CALENDAR = Table(
    "dim_calendar",
    "One row per day.",
    (
        Field(
            "date_key",
            ID_TYPE,
            check=between(19000101, 29991231),
            description="The day written as the number YYYYMMDD.",
        ),
        Field("date_value", "date", unique=True),
        Field("day_of_month", "smallint", check=between(1, 31)),
        Field("month", "smallint", check=between(1, 12)),
        Field("year", "smallint", check=between(1900, 2100)),
        Field("day_name"),
        Field("month_name"),
        Field("is_weekend", "boolean", default="false"),
    ),
)

CHANNEL = Table(
    "dim_channel",
    "Sales channels through which bookings are made.",
    (Field("channel_id", ID_TYPE), Field("channel_name", unique=True)),
)

PAYMENT_METHOD = Table(
    "dim_payment_method",
    "Ways to pay for a booking.",
    (Field("payment_method_id", ID_TYPE), Field("method_name", unique=True)),
)

PROMO = Table(
    "dim_promo",
    "Promotion codes; a booking uses at most one.",
    (
        Field("promo_id", ID_TYPE),
        Field("code", unique=True),
        Field("discount_type", check=one_of("percent", "fixed")),
        Field("discount_value", "decimal(10,2)", check=POSITIVE),
        Field("description", optional=True),
    ),
)

BRANCH = Table(
    "dim_branch",
    "Places where motorcycles are picked up and returned.",
    (
        Field("branch_id", ID_TYPE),
        Field("branch_name", unique=True),
        Field("city"),
        Field(
            "province_id",
            ID_TYPE,
            parent="dim_province",
            description="Where the branch lies.",
        ),
        Field("address"),
        Field("timezone", default="'Europe/Madrid'"),
    ),
)

MOTORCYCLE = Table(
    "dim_motorcycle",
    "The fleet: each motorcycle's specification and present state.",
    (
        Field("motorcycle_id", ID_TYPE),
        Field("plate", unique=True),
        Field("brand"),
        Field("model"),
        Field("category", check=one_of("scooter", "manual")),
        Field("engine_cc", "int", check=POSITIVE),
        Field("model_year", "smallint", check=between(1990, 2100)),
        Field("color"),
        Field("has_gps", "boolean", default="false"),
        Field(
            "status",
            default="'available'",
            check=one_of("available", "maintenance", "unavailable"),
        ),
    ),
)

CUSTOMER = Table(
    "dim_customer",
    "Customer accounts, current values only.",
    (
        Field("customer_id", ID_TYPE),
        Field("first_name"),
        Field("last_name"),
        Field("email", unique=True),
        Field("phone", optional=True),
        Field("nationality", check=TWO_CHARACTERS),
        Field("is_tourist", "boolean", default="false"),
        Field(
            "created_date_key",
            ID_TYPE,
            parent="dim_calendar",
            description="The sign-up day.",
        ),
    ),
)

RENTAL = Table(
    "fact_rental",
    "One row per booking of one motorcycle.",
    (
        Field("rental_id", ID_TYPE),
        Field("booking_reference", unique=True),
        Field("customer_id", ID_TYPE, parent="dim_customer"),
        Field("motorcycle_id", ID_TYPE, parent="dim_motorcycle"),
        Field("branch_pickup_id", ID_TYPE, parent="dim_branch"),
        Field("branch_return_id", ID_TYPE, parent="dim_branch"),
        Field("channel_id", ID_TYPE, parent="dim_channel"),
        Field("payment_method_id", ID_TYPE, parent="dim_payment_method"),
        Field(
            "promo_id",
            ID_TYPE,
            optional=True,
            parent="dim_promo",
            description="Null when no promotion was used.",
        ),
        Field("booking_date_key", ID_TYPE, parent="dim_calendar"),
        Field("pickup_date_key", ID_TYPE, parent="dim_calendar"),
        Field("return_date_key", ID_TYPE, parent="dim_calendar"),
        Field("rental_days", "int", check=POSITIVE),
        Field("daily_rate", MONEY_TYPE, check=NON_NEGATIVE),
        Field("subtotal", MONEY_TYPE, check=NON_NEGATIVE),
        Field("discount_amount", MONEY_TYPE, default="0", check=NON_NEGATIVE),
        Field("tax_amount", MONEY_TYPE, default="0", check=NON_NEGATIVE),
        Field(
            "total_amount",
            MONEY_TYPE,
            check=NON_NEGATIVE,
            description="Discounted subtotal plus VAT, without damages and fines.",
        ),
        Field("deposit_amount", MONEY_TYPE, default="0", check=NON_NEGATIVE),
        Field(
            "deposit_status",
            default="'held'",
            check=one_of("held", "released", "partially_used"),
        ),
        Field(
            "damage_fee",
            MONEY_TYPE,
            default="0",
            check=NON_NEGATIVE,
            description="Charged for damage, on top of the total.",
        ),
        Field(
            "traffic_fines",
            MONEY_TYPE,
            default="0",
            check=NON_NEGATIVE,
            description="Fines passed on to the customer, on top of the total.",
        ),
        Field("status", check=one_of("active", "completed", "cancelled", "no_show")),
        Field("created_at", "timestamp_ntz", default=CURRENT_TIMESTAMP_SQL),
    ),
    date_orders=(
        ("booking_after_pickup", "booking_date_key", "pickup_date_key"),
        ("pickup_after_return", "pickup_date_key", "return_date_key"),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
STAR_TABLES = {
    table.name: table
    for table in (
        PROVINCE,
        CALENDAR,
        CHANNEL,
        PAYMENT_METHOD,
        PROMO,
        BRANCH,
        MOTORCYCLE,
        CUSTOMER,
        RENTAL,
    )
}

RULES = tuple(rule for table in STAR_TABLES.values() for rule in table.rules)

# Unvalidated inputs to the load jobs: CSV exports, manual entries and the booking change log.
RAW_INPUTS = {
    "csv_lines": {
        "line_id": ID_TYPE,
        "delivery_id": ID_TYPE,
        "table_name": "string",
        "line_text": "string",
    },
    "manual_rows": {
        "entry_id": ID_TYPE,
        "table_name": "string",
        "cells": "array<struct<column_name:string,literal:string>>",
        "entered_at": "timestamp_ntz",
    },
    "rental_changes": {
        "change_id": ID_TYPE,
        "op": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **RENTAL.types,
    },
}

DECLARED_TYPES = {name: table.types for name, table in STAR_TABLES.items()} | RAW_INPUTS


def get_rules_by_kind(kind: RuleKind) -> list[Rule]:
    """Return the rules of the given kind across all tables."""
    return [rule for rule in RULES if rule.kind == kind]


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())
