"""Declarative table specs: one description drives decoding, storage and every check."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


@dataclass(frozen=True)
class TableSpec:
    """A captured source table.

    ``columns`` lists (name, kind) in table order; kind is ``text``, ``money`` or ``instant``.
    ``replace_key`` is the warehouse key under which a later version replaces an earlier one;
    ``time_column`` decides the storage month.
    """

    name: str
    topic: str
    columns: tuple[tuple[str, str], ...]
    replace_key: tuple[str, ...]
    time_column: str
    statuses: tuple[str, ...] = ()
    uuid_columns: tuple[str, ...] = ()
    widths: tuple[tuple[str, int], ...] = ()
    money_column: str | None = None
    unique_keys: tuple[str, ...] = ("id",)
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def spark_type(self, column: str) -> T.DataType:
        kind = dict(self.columns)[column]
        return {"text": T.StringType(), "money": MONEY, "instant": T.TimestampType()}[kind]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.spark_type(c)) for c in self.column_names])


USERS = TableSpec(
    name="users",
    topic="postgres.main.users",
    columns=(
        ("id", "text"),
        ("user_name", "text"),
        ("user_surname", "text"),
        ("status", "text"),
        ("registration_dt", "instant"),
    ),
    replace_key=("registration_dt", "id"),
    time_column="registration_dt",
    statuses=("ACTIVE", "BLOCKED", "TERMINATED"),
    uuid_columns=("id",),
)

BANK_ACCOUNTS = TableSpec(
    name="bank_accounts",
    topic="postgres.main.bank_accounts",
    columns=(
        ("id", "text"),
        ("bank_id", "text"),
        ("user_id", "text"),
        ("currency_code", "text"),
        ("account", "text"),
        ("balance", "money"),
        ("status", "text"),
        ("update_dt", "instant"),
        ("registration_dt", "instant"),
    ),
    replace_key=("registration_dt", "id"),
    time_column="registration_dt",
    statuses=("ACTIVE", "BLOCKED", "TERMINATED"),
    uuid_columns=("id", "user_id"),
    widths=(("bank_id", 5), ("currency_code", 3), ("account", 20)),
    money_column="balance",
    unique_keys=("id", "account"),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    topic="postgres.main.transactions",
    columns=(
        ("id", "text"),
        ("originator", "text"),
        ("beneficiary", "text"),
        ("amount", "money"),
        ("status", "text"),
        ("transaction_dt", "instant"),
    ),
    replace_key=("transaction_dt", "id"),
    time_column="transaction_dt",
    statuses=("SUCCESSFUL", "FAILED"),
    uuid_columns=("id", "originator", "beneficiary"),
    money_column="amount",
)

ALL_SPECS = (USERS, BANK_ACCOUNTS, TRANSACTIONS)


def spec_for(name: str) -> TableSpec:
    """Look a spec up by table name or by topic."""
    for spec in ALL_SPECS:
        if name in (spec.name, spec.topic):
            return spec
    raise KeyError(f"unknown table {name!r}")


def envelope_after_fields() -> list[tuple[str, T.DataType]]:
    """Union of the after-image fields of all captured tables, instants kept as raw text.

    One schema for all topics lets a mixed dump be parsed in a single pass.
    """
    seen: dict[str, T.DataType] = {}
    for spec in ALL_SPECS:
        for col, kind in spec.columns:
            seen.setdefault(col, MONEY if kind == "money" else T.StringType())
    return list(seen.items())
