"""Account opening and transfer posting jobs over the source table dumps, plus the small
column functions they are built from, each run over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.accounts import account_number_from_id, bounded_random_amount as draw_amount, format_account_number as account_number
from tidemark.functions.ids import uuid_v4, uuid_v7
from tidemark.functions.names import split_full_name as split_name
from tidemark.operators import ledger, registration, sampling
from tidemark.operators.capture import encode_changes as encode, snapshot_to_changes as snapshot_events, table_diff
from tidemark.plans.common import instant_literal, table_path
from tidemark.session import prepare_writes, scratch_dir
from tidemark.sources.dimension_files import bank_load
from tidemark.specs import BANK_ACCOUNTS

NOW = "2025-07-02T00:00:00Z"
OPENING_DUMP = "2025-01-01T00:00:00Z"
MID_YEAR_DUMP = "2025-07-01T00:00:00Z"
SEED = 20250702


def account_dump(spark: SparkSession, tables_dir: str, dump_dt: str = MID_YEAR_DUMP) -> DataFrame:
    """The source account table as read at ``dump_dt`` (nine columns)."""
    d = spark.read.parquet(table_path(tables_dir, "account_dumps"))
    return d.where(F.col("dump_dt") == instant_literal(dump_dt)).select(*BANK_ACCOUNTS.column_names)


def transfer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer requests, exact repeats once (copies share request_id)."""
    return spark.read.parquet(table_path(tables_dir, "transfer_requests")).dropDuplicates(["request_id"])


def signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "signup_names"))


def dimension_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "dimension_files"))


def debit_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mid-year accounts after subtracting each request's amount from its originator."""
    return ledger.debit_accounts(account_dump(spark, tables_dir), transfer_requests(spark, tables_dir), instant_literal(NOW))


def credit_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mid-year accounts after adding each request's amount to its beneficiary."""
    return ledger.credit_accounts(account_dump(spark, tables_dir), transfer_requests(spark, tables_dir), instant_literal(NOW))


def post_transfers_to(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Post the day's transfer requests against the mid-year accounts and store the results.

    New balances of all accounts are written to ``out_dir``/accounts; the SUCCESSFUL
    transactions are appended to ``out_dir``/transactions. Both derive from one posted set.
    """
    prepare_writes(spark)
    balances, transactions = ledger.post_transfers(account_dump(spark, tables_dir), transfer_requests(spark, tables_dir), instant_literal(NOW), SEED)
    accounts_out, transactions_out = f"{out_dir}/accounts", f"{out_dir}/transactions"
    balances.write.mode("overwrite").parquet(accounts_out)
    transactions.write.mode("append").parquet(transactions_out)
    return accounts_out, transactions_out


def post_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New balances of all mid-year accounts after posting the day's transfer requests (as stored)."""
    accounts_out, _ = post_transfers_to(spark, tables_dir, scratch_dir(spark, "posting"))
    return spark.read.parquet(accounts_out)


def posted_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SUCCESSFUL transaction rows a posting run appends, one per posted request."""
    _balances, transactions = ledger.post_transfers(account_dump(spark, tables_dir), transfer_requests(spark, tables_dir), instant_literal(NOW), SEED)
    return transactions


def draft_transfers(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """n random transfers pairing two independent account samples; amount at most the originator's balance."""
    accounts = account_dump(spark, tables_dir).select("id", "balance")
    orig = sampling.sample_n(accounts, n, seed, ["id"], purpose="originator")
    bene = sampling.sample_n(accounts.select("id"), n, seed, ["id"], purpose="beneficiary")
    o = sampling.dense_index(orig.withColumn("_h", sampling.random_order_key(seed, "originator", F.col("id"))), ["_h", "id"], name="pair_no")
    b = sampling.dense_index(bene.withColumn("_h", sampling.random_order_key(seed, "beneficiary", F.col("id"))), ["_h", "id"], name="pair_no")
    pairs = o.select("pair_no", F.col("id").alias("originator"), "balance").join(b.select("pair_no", F.col("id").alias("beneficiary")), "pair_no")
    return pairs.select("pair_no", "originator", "beneficiary", draw_amount(F.col("balance"), seed, F.col("pair_no"), F.col("originator")).alias("amount"))


def pair_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups in submission order paired with mid-year accounts in registration order."""
    left, right = sampling.pair_by_position(
        signups(spark, tables_dir).select("signup_id", "submitted_dt"), ["submitted_dt", "signup_id"],
        account_dump(spark, tables_dir).select("id", "registration_dt"), ["registration_dt", "id"],
    )
    return left.join(right, "position").select("position", "signup_id", F.col("id").alias("account_id"))


def assign_random_dimension(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each sign-up gets one bank code drawn uniformly with replacement from the first bank list."""
    banks = bank_load(dimension_files(spark, tables_dir), "first")
    return sampling.assign_uniform(signups(spark, tables_dir).select("signup_id"), ["signup_id"], banks, "mfo", seed).select("signup_id", "mfo")


def register_users(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """ACTIVE users with version 7 ids from the typed sign-up names."""
    return registration.register_users(signups(spark, tables_dir), seed)


def open_accounts(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """One ACTIVE UZS account per newly registered user."""
    users = registration.register_users(signups(spark, tables_dir), seed)
    banks = bank_load(dimension_files(spark, tables_dir), "first")
    return registration.open_accounts(users, banks, instant_literal(NOW), seed)


def apply_column_defaults(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Transfer requests as new transactions: omitted id and time filled by their defaults, repeats kept."""
    rows = spark.read.parquet(table_path(tables_dir, "transfer_requests")).select("request_id", "originator", "beneficiary", "amount")
    return registration.apply_transaction_defaults(rows, instant_literal(NOW), seed)


def surrogate_uuids(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A time-ordered user id and a random account id per sign-up."""
    s = signups(spark, tables_dir)
    return s.select("signup_id", uuid_v7(F.col("submitted_dt"), seed, F.col("signup_id")).alias("user_id"), uuid_v4(seed, F.col("signup_id")).alias("account_id"))


def split_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and second whitespace-separated tokens of each typed name."""
    first, second = split_name(F.col("full_name"))
    return signups(spark, tables_dir).select("signup_id", first.alias("user_name"), second.alias("user_surname"))


def format_account_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 20-character account number per sign-up id."""
    return signups(spark, tables_dir).select("signup_id", account_number(account_number_from_id(F.col("signup_id"))).alias("account"))


def bounded_random_amount(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A uniform amount between zero and each mid-year account's balance."""
    a = account_dump(spark, tables_dir)
    return a.select("id", "balance", draw_amount(F.col("balance"), seed, F.col("id")).alias("amount"))


def sample_n_rows(spark: SparkSession, tables_dir: str, n: int = 500, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) mid-year accounts drawn uniformly without replacement."""
    a = account_dump(spark, tables_dir).select("id", "balance", "status", "registration_dt")
    return sampling.sample_n(a, n, seed, ["id"])


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The first bank list in a seeded random order with positions."""
    banks = bank_load(dimension_files(spark, tables_dir), "first").select("mfo", "name", "branch", "line_no")
    return sampling.shuffle_with_position(banks, seed, ["line_no"]).select("position", "mfo", "name", "branch")


def snapshot_to_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opening account dump as snapshot read events."""
    return snapshot_events(account_dump(spark, tables_dir, OPENING_DUMP), BANK_ACCOUNTS)


def table_diff_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update and delete events between the two account dumps (before and after structs)."""
    return table_diff(account_dump(spark, tables_dir, OPENING_DUMP), account_dump(spark, tables_dir, MID_YEAR_DUMP), BANK_ACCOUNTS)


def table_diff_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The diff events flattened to before/after columns."""
    e = table_diff_events(spark, tables_dir)
    return e.select(
        "op",
        "id",
        F.col("before.balance").alias("before_balance"),
        F.col("after.balance").alias("after_balance"),
        F.col("before.status").alias("before_status"),
        F.col("after.status").alias("after_status"),
        F.col("before.registration_dt").alias("before_registration_dt"),
        F.col("after.registration_dt").alias("after_registration_dt"),
        F.col("after.bank_id").alias("after_bank_id"),
        F.col("after.user_id").alias("after_user_id"),
        F.col("after.currency_code").alias("after_currency_code"),
        F.col("after.account").alias("after_account"),
        F.col("after.update_dt").alias("after_update_dt"),
    )


def encode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump diff published as capture-format key/value messages."""
    return encode(table_diff_events(spark, tables_dir), BANK_ACCOUNTS)
