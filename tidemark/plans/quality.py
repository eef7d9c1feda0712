"""Validation jobs over the current warehouse tables and the landed dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import constraints as C
from tidemark.operators.latest import latest_rows
from tidemark.plans.common import decoded, table_path
from tidemark.sources.dimension_files import bank_load, load_currencies
from tidemark.session import scratch_dir, shared_dir
from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS, USERS, TableSpec


def current_with_money_source(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """Latest rows per replace key, carrying the source text of money that did not fit."""
    cols = spec.column_names + (["money_raw"] if spec.money_column else [])
    return latest_rows(decoded(spark, tables_dir, spec), list(spec.replace_key), cols)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "dimension_files"))


def _tables(spark: SparkSession, tables_dir: str, materialise: bool = False) -> dict[str, DataFrame]:
    """The current tables; materialised once (checkpointed to the shared folder) when many checks read them."""
    tables = {s.name: current_with_money_source(spark, tables_dir, s) for s in (USERS, BANK_ACCOUNTS, TRANSACTIONS)}
    if materialise:
        shared_dir(spark)
        tables = {k: v.checkpoint(eager=True) for k, v in tables.items()}
    return tables


def _specs():
    return (USERS, BANK_ACCOUNTS, TRANSACTIONS)


def _not_null(t):
    out = None
    for s in _specs():
        d = C.check_not_null(t[s.name], s)
        out = d if out is None else out.unionByName(d)
    return out


def _enum(t):
    out = None
    for s in _specs():
        d = C.check_enum_domain(t[s.name], s)
        out = d if out is None else out.unionByName(d)
    return out


def _formats(t):
    return C.check_column_formats(t["bank_accounts"], BANK_ACCOUNTS).unionByName(C.check_column_formats(t["transactions"], TRANSACTIONS))


def _unique(t, files):
    currencies = load_currencies(files)
    banks = bank_load(files, "latest")
    parts = [
        C.check_unique_keys(t["users"], "users", "id"),
        C.check_unique_keys(t["bank_accounts"], "bank_accounts", "id"),
        C.check_unique_keys(t["bank_accounts"], "bank_accounts", "account"),
        C.check_unique_keys(t["transactions"], "transactions", "id"),
        C.check_unique_keys(currencies, "currencies", "alpha_code"),
        C.check_unique_keys(banks, "banks", "mfo"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _foreign(t, files):
    banks = bank_load(files, "first")
    currencies = load_currencies(files)
    acc, tx = t["bank_accounts"], t["transactions"]
    return (
        C.check_foreign_key(acc, "bank_accounts", "bank_id", banks, "mfo")
        .unionByName(C.check_foreign_key(acc, "bank_accounts", "user_id", t["users"], "id"))
        .unionByName(C.check_foreign_key(acc, "bank_accounts", "currency_code", currencies, "alpha_code"))
        .unionByName(C.check_foreign_key(tx, "transactions", "originator", acc, "id"))
        .unionByName(C.check_foreign_key(tx, "transactions", "beneficiary", acc, "id"))
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null values in the current users, accounts and transactions (all columns are required)."""
    return _not_null(_tables(spark, tables_dir))


def check_enum_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses outside the declared enums, compared exactly."""
    return _enum(_tables(spark, tables_dir))


def check_amount_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with a negative amount."""
    return C.check_amount_non_negative(current_with_money_source(spark, tables_dir, TRANSACTIONS))


def check_column_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed identifiers, wrong code widths and money that did not fit decimal(19,4)."""
    return _formats(_tables(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary keys and account numbers, and repeated codes in the latest dimension loads."""
    return _unique(_tables(spark, tables_dir), _files(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphans of the five foreign keys (the current tables are materialised once and read twice)."""
    return _foreign(_tables(spark, tables_dir, materialise=True), _files(spark, tables_dir))


def validate_warehouse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One validation run: every check's violating rows are written under ``out_dir``/<check>,
    then counted per check and table. If a check fails, the others still run, and then an error names those that failed.

    The current tables are checkpointed once, so the checks share one decode of the dump.
    """
    out_dir = out_dir or scratch_dir(spark, "validation")
    t = _tables(spark, tables_dir, materialise=True)
    files = _files(spark, tables_dir)
    tx = t["transactions"]
    checks = {
        "check_not_null": lambda: _not_null(t),
        "check_enum_domain": lambda: _enum(t),
        "check_amount_non_negative": lambda: C.check_amount_non_negative(tx).withColumn("table_name", F.lit("transactions")),
        "check_column_formats": lambda: _formats(t),
        "check_unique_keys": lambda: _unique(t, files),
        "check_foreign_keys": lambda: _foreign(t, files).withColumn("table_name", F.split(F.col("fk_name"), r"\.").getItem(0)),
    }
    written, failures = C.write_violations(checks, out_dir)
    if failures:
        spark.createDataFrame(sorted(failures.items()), "check_name string, error string").write.mode("overwrite").parquet(f"{out_dir}/_failed_checks")
        raise RuntimeError("checks failed: " + "; ".join(f"{name} ({error})" for name, error in sorted(failures.items())))
    counts = None
    for name in written:
        found = spark.read.parquet(f"{out_dir}/{name}")
        c = found.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "table_name", "violations")
        counts = c if counts is None else counts.unionByName(c)
    return counts
