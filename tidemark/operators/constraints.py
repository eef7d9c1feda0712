"""Table-wide constraint checks: the source database's row-by-row rules, run over whole tables.

Each check returns the violating rows. ``write_violations`` writes a set of them, isolating failures
so one broken check does not stop the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import UUID_PATTERN
from tidemark.specs import TableSpec

NULL_KEY = "<null>"


def check_not_null(table: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, row_key, column_name, violations) for every null value; one pass over the table."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.column_names]))
    rows = table.select(F.coalesce(F.col("id"), F.lit(NULL_KEY)).alias("row_key"), F.explode(missing).alias("column_name"))
    return rows.groupBy("row_key", "column_name").agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(spec.name).alias("table_name"), "row_key", "column_name", "violations"
    )


def check_enum_domain(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose status is outside the spec's enum (exact comparison; nulls are not reported)."""
    bad = table.where(F.col("status").isNotNull() & ~F.col("status").isin(*spec.statuses))
    return bad.select(F.lit(spec.name).alias("table_name"), "id", F.col(spec.time_column).alias("row_time"), "status")


def check_amount_non_negative(transactions: DataFrame) -> DataFrame:
    """Transactions with a negative amount; zero passes, nulls are left to the not-null check."""
    return transactions.where(F.col("amount") < 0).select("id", "transaction_dt", "amount")


def check_column_formats(table: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, id, column_name, rule, value) for malformed ids, wrong code widths and money out of range.

    Rows of one id that break the same rule give one row, with the smallest of their values.
    """
    checks = []
    for c in spec.uuid_columns:
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).rlike(UUID_PATTERN), F.struct(F.lit(c).alias("column_name"), F.lit("uuid").alias("rule"), F.col(c).alias("value"))))
    rules = {"bank_id": "bank_id_width", "currency_code": "currency_width", "account": "account_width"}
    for c, width in spec.widths:
        checks.append(F.when(F.col(c).isNotNull() & (F.char_length(F.col(c)) != width), F.struct(F.lit(c).alias("column_name"), F.lit(rules.get(c, f"{c}_width")).alias("rule"), F.col(c).alias("value"))))
    if spec.money_column is not None:
        m = spec.money_column
        checks.append(F.when(F.col(m).isNull() & F.col("money_raw").isNotNull(), F.struct(F.lit(m).alias("column_name"), F.lit("money_range").alias("rule"), F.col("money_raw").alias("value"))))
    found = table.select("id", F.explode(F.array_compact(F.array(*checks))).alias("v"))
    found = found.groupBy("id", "v.column_name", "v.rule").agg(F.min("v.value").alias("value"))
    return found.select(F.lit(spec.name).alias("table_name"), "id", "column_name", "rule", "value")


def check_unique_keys(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null key values held by more than one row."""
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_name"), "key_value", "rows")
    )


ORPHAN_BROADCAST_LIMIT = 1_000_000


def check_foreign_key(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent (exact match).

    The child's distinct values are checked first (partial aggregation collapses a value held by
    a third of the rows), so the anti join runs on distinct values only. The orphan values are
    then counted: a bounded set is broadcast to pick the violating child rows without shuffling
    the child table; a larger one is joined with a shuffle.
    """
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    orphans = values.join(keys, F.col("_v") == F.col("_pk"), "left_anti")
    side = F.broadcast(orphans) if orphans.count() <= ORPHAN_BROADCAST_LIMIT else orphans
    found = child.join(side, F.col(column) == F.col("_v"), "left_semi")
    return found.select(F.lit(f"{child_table}.{column}").alias("fk_name"), F.col("id").alias("child_id"), F.col(column).alias("missing_value")).distinct()


def write_violations(checks: dict[str, Callable[[], DataFrame]], out_dir: str) -> tuple[list[str], dict[str, str]]:
    """Write each named check's violating rows (tagged with the check name) to ``out_dir``/<name>.

    Returns the names written and the errors of checks that failed; a failure does not stop
    the remaining checks.
    """
    written, errors = [], {}
    for name, build in checks.items():
        try:
            build().withColumn("check_name", F.lit(name)).write.mode("overwrite").parquet(f"{out_dir}/{name}")
            written.append(name)
        except Exception as exc:  # one broken check must not stop the others
            errors[name] = f"{type(exc).__name__}: {exc}"
    return written, errors
