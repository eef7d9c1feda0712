"""Warehouse namespaces and typed tables in the session catalog.

The source, staging and warehouse namespaces are databases; the three replicated tables are
Parquet tables partitioned by month over the version folders the replication jobs write, and
the two dimensions are unpartitioned Parquet tables. Declaring them lets SQL users query the
warehouse by name while the jobs keep writing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.analytics import csv_load_currencies, upsert_dimensions
from tidemark.plans.warehouse import version_schema
from tidemark.session import scratch_dir
from tidemark.specs import ALL_SPECS, TableSpec

NAMESPACES = ("source", "staging", "warehouse")
_SQL_TYPES = {"text": "STRING", "money": "DECIMAL(19,4)", "instant": "TIMESTAMP"}
DIMENSIONS = {
    "banks": (("mfo", "STRING"), ("name", "STRING"), ("branch", "STRING")),
    "currencies": (("alpha_code", "STRING"), ("numeric_code", "STRING"), ("currency", "STRING")),
}


def _version_columns(spec: TableSpec) -> str:
    cols = [f"`{c}` {_SQL_TYPES[k]}" for c, k in spec.columns] + ["`partition` INT", "`offset` BIGINT"]
    if spec.money_column is not None:
        cols.append("`money_raw` STRING")
    cols += ["`month` INT", "`run` STRING", "`batch_id` BIGINT"]
    return ", ".join(cols)


def _drop_declaration(spark: SparkSession, name: str) -> None:
    """Make room for a new declaration. Files of an external table stay; a managed table would lose its rows, so it is an error."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table with rows of its own; rename it first")
        spark.sql(f"DROP TABLE {name}")


def create_warehouse_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Declare the namespaces and the tables of this warehouse, in place of any other's; returns the qualified names."""
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    names = []
    for spec in ALL_SPECS:
        name = f"warehouse.{spec.name}_versions"
        _drop_declaration(spark, name)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_version_columns(spec)}) USING parquet "
            f"PARTITIONED BY (month, run, batch_id) LOCATION '{warehouse.rstrip('/')}/{spec.name}'"
        )
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        names.append(name)
    for dim, cols in DIMENSIONS.items():
        name = f"warehouse.{dim}"
        _drop_declaration(spark, name)
        cols_sql = ", ".join(f"`{c}` {t}" for c, t in cols)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols_sql}) USING parquet LOCATION '{warehouse.rstrip('/')}/{dim}'")
        names.append(name)
    return names


def fill_dimensions(spark: SparkSession, tables_dir: str, warehouse: str) -> None:
    """Store the merged bank lists and the currency list where the catalog declares them."""
    for dim, rows in (("banks", upsert_dimensions(spark, tables_dir)), ("currencies", csv_load_currencies(spark, tables_dir))):
        rows.select(*(column for column, _ in DIMENSIONS[dim])).write.parquet(f"{warehouse.rstrip('/')}/{dim}")


def warehouse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a fresh warehouse, declare its tables in the catalog, and list rows and months per table."""
    from tidemark.plans.streams import backfill_warehouse

    warehouse = f"{scratch_dir(spark, 'catalog')}/warehouse"
    backfill_warehouse(spark, tables_dir, warehouse)
    fill_dimensions(spark, tables_dir, warehouse)
    out = None
    for name in create_warehouse_tables(spark, warehouse):
        if not name.endswith("_versions"):
            continue
        t = spark.table(name)
        c = t.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("month").alias("months")).select(F.lit(name).alias("table_name"), "rows", "months")
        out = c if out is None else out.unionByName(c)
    return out


def check_schema(spark: SparkSession, spec: TableSpec, name: str) -> bool:
    """Whether a catalog table has the version columns of ``spec`` in order."""
    return [f.name for f in spark.table(name).schema.fields] == [f.name for f in version_schema(spec).fields]
