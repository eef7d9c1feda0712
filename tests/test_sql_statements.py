"""The Spark jobs against the DuckDB statements of what they return."""

import duckdb
import pytest

from tests.test_replication import norm
from tidemark.plans import analytics, sql_statements, replication

CASES = [
    ("decode_bank_accounts", replication.decode_bank_accounts, sql_statements.DECODED_BANK_ACCOUNTS_SQL),
    ("decode_transactions", replication.decode_transactions, sql_statements.DECODED_TRANSACTIONS_SQL),
    ("decode_users", replication.decode_users, sql_statements.DECODED_USERS_SQL),
    ("upsert_bank_accounts", replication.upsert_bank_accounts, sql_statements.CURRENT_BANK_ACCOUNTS_SQL),
    ("upsert_bank_accounts_by_id", replication.upsert_bank_accounts_by_id, sql_statements.CURRENT_BANK_ACCOUNTS_BY_ID_SQL),
    ("upsert_users", replication.upsert_users, sql_statements.CURRENT_USERS_SQL),
    ("dedup_transactions", replication.dedup_transactions, sql_statements.CURRENT_TRANSACTIONS_SQL),
    ("daily_transaction_totals", analytics.daily_transaction_totals, sql_statements.DAILY_TRANSACTION_TOTALS_SQL),
    ("monthly_account_turnover", analytics.monthly_account_turnover, sql_statements.MONTHLY_ACCOUNT_TURNOVER_SQL),
    ("top_beneficiaries", analytics.top_beneficiaries, sql_statements.TOP_BENEFICIARIES_SQL),
    ("registration_cohort_retention", analytics.registration_cohort_retention, sql_statements.COHORT_RETENTION_SQL),
    ("quarantine_rejected_messages", replication.quarantine_rejected_messages, sql_statements.REJECTED_MESSAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, sf):
    from collections import Counter

    from tests.conftest import data_root

    folder = f"{data_root()}/{sf}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW cdc_messages AS SELECT * FROM read_parquet('{folder}/cdc_messages.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    want = Counter(tuple(norm(v) for v in row) for row in rel.fetchall())
    df = job(spark, folder)
    assert df.columns == cols
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    assert got == want
