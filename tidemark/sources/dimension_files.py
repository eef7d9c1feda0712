"""Landed dimension CSV files (bank list, currency list), loaded from a files table.

The files table has one row per landed file: (path, loaded_dt, content bytes). Lines are
exploded and parsed with Spark's CSV parser, so many files load in parallel and no file is
handled by a Python loop. Columns are taken by position and kept as text exactly: codes keep
their leading zeros, names keep trailing and no-break spaces. A leading byte-order mark is
dropped; doubled quotes inside quoted fields stand for one quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANK_COLUMNS = ("mfo", "name", "branch")
CURRENCY_COLUMNS = ("currency", "alpha_code", "numeric_code")
BANKS_PREFIX = "landing/banks/"
CURRENCIES_PREFIX = "landing/currencies/"

_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def files_under(files: DataFrame, prefix: str) -> DataFrame:
    return files.where(F.col("path").startswith(prefix))


def parse_csv_files(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per data line of each file: path, loaded_dt, line_no (from 1) and the columns as text."""
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    lines = files.select("path", "loaded_dt", F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line"))
    data = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    schema = ", ".join(f"`c{i}` string" for i in range(len(columns)))
    parsed = data.select("path", "loaded_dt", F.col("line_no").cast("int").alias("line_no"), F.from_csv(F.col("line"), schema, _CSV_OPTIONS).alias("r"))
    return parsed.select("path", "loaded_dt", "line_no", *[F.col("r")[f"c{i}"].alias(c) for i, c in enumerate(columns)])


def load_banks(files: DataFrame) -> DataFrame:
    """Every bank file: path, loaded_dt, line_no, mfo, name, branch."""
    return parse_csv_files(files_under(files, BANKS_PREFIX), BANK_COLUMNS)


def load_currencies(files: DataFrame) -> DataFrame:
    """The currency file(s): line_no, alpha_code, numeric_code, currency (file order differs from table order)."""
    rows = parse_csv_files(files_under(files, CURRENCIES_PREFIX), CURRENCY_COLUMNS)
    return rows.select("path", "loaded_dt", "line_no", "alpha_code", "numeric_code", "currency")


def bank_load(files: DataFrame, which: str) -> DataFrame:
    """The rows of the first (``"first"``) or latest (``"latest"``) bank file by loaded_dt.

    Picking the file is an aggregate over file metadata (one row per file), joined back.
    """
    banks = files_under(files, BANKS_PREFIX).select("path", "loaded_dt")
    pick = F.min if which == "first" else F.max
    chosen = banks.agg(pick(F.struct("loaded_dt", "path")).alias("_f")).select(F.col("_f.path").alias("path"))
    return load_banks(files_under(files, BANKS_PREFIX).join(F.broadcast(chosen), "path", "left_semi"))
