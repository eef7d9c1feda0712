"""Turning sign-ups into users and accounts, with the source database's column defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.accounts import (
    ACCOUNT_NUMBER_LOW,
    ACCOUNT_NUMBER_SPAN,
    format_account_number,
    random_amount_between,
)
from tidemark.functions.ids import uuid_v4, uuid_v7
from tidemark.functions.names import split_full_name
from tidemark.operators.sampling import assign_uniform, dense_index

# A multiplier coprime to the account-number span, so position -> number is a bijection.
_ACCOUNT_SCRAMBLE = 7_919_000_003


def register_users(signups: DataFrame, seed: int) -> DataFrame:
    """ACTIVE users from typed full names: first and second tokens, registration time = submission time.

    Null, empty or blank names give no user; repeated submissions stay separate users.
    """
    first, second = split_full_name(F.col("full_name"))
    named = signups.select("signup_id", first.alias("user_name"), second.alias("user_surname"), "submitted_dt").where(F.col("user_name").isNotNull())
    return named.select(
        "signup_id",
        uuid_v7(F.col("submitted_dt"), seed, F.col("signup_id")).alias("id"),
        "user_name",
        "user_surname",
        F.lit("ACTIVE").alias("status"),
        F.col("submitted_dt").alias("registration_dt"),
    )


def apply_transaction_defaults(rows: DataFrame, now: Column, seed: int, status: str = "SUCCESSFUL") -> DataFrame:
    """Fill the columns a new transaction omits: a version 7 id per row, the given status, transaction_dt = now.

    Columns present in the input keep their values, nulls included. Exact repeats are separate
    rows and get separate ids: the random part mixes in the row's position in the scan, which
    needs no grouping (a group of copies may be huge) and is stable when a task is retried.
    """
    present = rows.columns
    df = rows.withColumn("_row", F.monotonically_increasing_id())
    if "id" not in present:
        df = df.withColumn("id", uuid_v7(now, seed, F.col("request_id"), F.col("_row")))
    if "status" not in present:
        df = df.withColumn("status", F.lit(status))
    if "transaction_dt" not in present:
        df = df.withColumn("transaction_dt", now)
    return df.select("request_id", "id", "originator", "beneficiary", F.col("amount").cast("decimal(19,4)").alias("amount"), "status", "transaction_dt")


def open_accounts(users: DataFrame, banks: DataFrame, now: Column, seed: int) -> DataFrame:
    """One ACTIVE UZS account per user: a uniformly drawn bank, a unique account number and a random opening balance."""
    with_bank = assign_uniform(users.select(F.col("id").alias("user_id")), ["user_id"], banks, "mfo", seed)
    numbered = dense_index(with_bank, [F.xxhash64(F.lit(seed), F.col("user_id")), F.col("user_id")], name="_n")
    scrambled = (F.col("_n") - 1).cast("decimal(19,0)") * F.lit(_ACCOUNT_SCRAMBLE).cast("decimal(11,0)") + F.lit(seed)  # beyond a long from a billion users on
    n = F.lit(ACCOUNT_NUMBER_LOW) + F.pmod(scrambled, F.lit(ACCOUNT_NUMBER_SPAN)).cast("long")
    return numbered.select(
        uuid_v4(seed, F.col("user_id")).alias("id"),
        F.col("mfo").alias("bank_id"),
        "user_id",
        F.lit("UZS").alias("currency_code"),
        format_account_number(n).alias("account"),
        random_amount_between(10_000.00, 20_000_000.00, seed, F.col("user_id")).alias("balance"),
        F.lit("ACTIVE").alias("status"),
        now.alias("update_dt"),
        now.alias("registration_dt"),
    )
