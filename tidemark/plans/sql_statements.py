"""DuckDB SQL stating what some jobs return, over the input tables registered as views under
their names (``cdc_messages`` ...). Used as an independent check of the Spark jobs: it reads
the raw JSON by its own route (DuckDB's JSON functions, one path lookup per field)."""

# Every message once, its text, and its outcome.
_MESSAGES = """
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
  FROM cdc_messages
),
txt AS (
  SELECT *, try(decode(value)) AS t FROM msg
),
classified AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'tombstone'
      WHEN t IS NULL OR NOT coalesce(json_valid(t), false) OR json_type(t) <> 'OBJECT' THEN 'malformed'
      WHEN NOT json_exists(t, '$.payload') THEN 'no_payload'
      WHEN coalesce(json_type(t, '$.payload'), 'NULL') <> 'OBJECT' THEN 'no_after'
      WHEN json_extract_string(t, '$.payload.op') = 'd' THEN 'deleted'
      WHEN coalesce(json_type(t, '$.payload.after'), 'NULL') <> 'OBJECT' THEN 'no_after'
      ELSE 'accepted'
    END AS outcome
  FROM txt
)
"""


def _instant(field: str) -> str:
    s = f"json_extract_string(t, '$.payload.after.{field}')"
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
    zoned = f"CASE WHEN regexp_matches({s}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {s} ELSE {s} || 'Z' END"
    return f"CASE WHEN regexp_full_match({s}, '{pattern}') THEN (try_cast({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END"


def _money(field: str) -> str:
    x = f"round(try_cast(json_extract(t, '$.payload.after.{field}')::VARCHAR AS DECIMAL(38,10)), 4)"
    return f"CASE WHEN abs({x}) < 1000000000000000 THEN CAST({x} AS DECIMAL(19,4)) END"


def _text(field: str) -> str:
    return f"json_extract_string(t, '$.payload.after.{field}')"


def _month(expr: str) -> str:
    return f"CAST(year({expr}) * 100 + month({expr}) AS INTEGER)"


_ACCOUNT_COLUMNS = ", ".join(
    [
        f"{_text('id')} AS id", f"{_text('bank_id')} AS bank_id", f"{_text('user_id')} AS user_id",
        f"{_text('currency_code')} AS currency_code", f"{_text('account')} AS account",
        f"{_money('balance')} AS balance", f"{_text('status')} AS status",
        f"{_instant('update_dt')} AS update_dt", f"{_instant('registration_dt')} AS registration_dt",
    ]
)
_TRANSACTION_COLUMNS = ", ".join(
    [
        f"{_text('id')} AS id", f"{_text('originator')} AS originator", f"{_text('beneficiary')} AS beneficiary",
        f"{_money('amount')} AS amount", f"{_text('status')} AS status", f"{_instant('transaction_dt')} AS transaction_dt",
    ]
)
_USER_COLUMNS = ", ".join(
    [
        f"{_text('id')} AS id", f"{_text('user_name')} AS user_name", f"{_text('user_surname')} AS user_surname",
        f"{_text('status')} AS status", f"{_instant('registration_dt')} AS registration_dt",
    ]
)


def _decoded(topic: str, columns: str, time_column: str) -> str:
    return (
        _MESSAGES
        + f""", decoded AS (
  SELECT {columns}, "partition", "offset" FROM classified
  WHERE topic = '{topic}' AND outcome = 'accepted'
)
"""
    )


# Accepted account images, one per (partition, offset), with their UTC month.
DECODED_BANK_ACCOUNTS_SQL = _decoded("postgres.main.bank_accounts", _ACCOUNT_COLUMNS, "registration_dt") + (
    "SELECT id, bank_id, user_id, currency_code, account, balance, status, update_dt, registration_dt, "
    + _month("registration_dt")
    + ' AS month, "partition", "offset" FROM decoded'
)

DECODED_TRANSACTIONS_SQL = _decoded("postgres.main.transactions", _TRANSACTION_COLUMNS, "transaction_dt") + (
    "SELECT id, originator, beneficiary, amount, status, transaction_dt, " + _month("transaction_dt") + ' AS month, "partition", "offset" FROM decoded'
)

DECODED_USERS_SQL = _decoded("postgres.main.users", _USER_COLUMNS, "registration_dt") + (
    "SELECT id, user_name, user_surname, status, registration_dt, " + _month("registration_dt") + ' AS month, "partition", "offset" FROM decoded'
)


# Current state of every account: the image of highest offset per (registration_dt, id).
CURRENT_BANK_ACCOUNTS_SQL = _decoded("postgres.main.bank_accounts", _ACCOUNT_COLUMNS, "registration_dt") + (
    'SELECT id, bank_id, user_id, currency_code, account, balance, status, update_dt, registration_dt FROM decoded '
    'QUALIFY row_number() OVER (PARTITION BY registration_dt, id ORDER BY "offset" DESC, "partition" DESC) = 1'
)

CURRENT_BANK_ACCOUNTS_BY_ID_SQL = _decoded("postgres.main.bank_accounts", _ACCOUNT_COLUMNS, "registration_dt") + (
    'SELECT id, bank_id, user_id, currency_code, account, balance, status, update_dt, registration_dt FROM decoded '
    'QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1'
)

CURRENT_USERS_SQL = _decoded("postgres.main.users", _USER_COLUMNS, "registration_dt") + (
    'SELECT id, user_name, user_surname, status, registration_dt FROM decoded '
    'QUALIFY row_number() OVER (PARTITION BY registration_dt, id ORDER BY "offset" DESC, "partition" DESC) = 1'
)

CURRENT_TRANSACTIONS_SQL = _decoded("postgres.main.transactions", _TRANSACTION_COLUMNS, "transaction_dt") + (
    'SELECT id, originator, beneficiary, amount, status, transaction_dt FROM decoded '
    'QUALIFY row_number() OVER (PARTITION BY transaction_dt, id ORDER BY "offset" DESC, "partition" DESC) = 1'
)

_CURRENT_TX_CTE = CURRENT_TRANSACTIONS_SQL.replace("SELECT id, originator, beneficiary, amount, status, transaction_dt FROM decoded", ", tx AS (SELECT id, originator, beneficiary, amount, status, transaction_dt FROM decoded", 1) + ")\n"

# Transactions and amount per UTC day and status of the current transactions.
DAILY_TRANSACTION_TOTALS_SQL = _CURRENT_TX_CTE + (
    "SELECT CAST(transaction_dt AS DATE) AS day, status, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(19,4)) AS amount_total "
    "FROM tx GROUP BY ALL"
)

# Successful money sent and received per account and month; a self-transfer counts once.
MONTHLY_ACCOUNT_TURNOVER_SQL = _CURRENT_TX_CTE + (
    ", legs AS (SELECT originator AS account_id, transaction_dt, amount AS sent, CASE WHEN originator = beneficiary THEN amount END AS received FROM tx "
    "WHERE status = 'SUCCESSFUL' AND transaction_dt IS NOT NULL "
    "UNION ALL SELECT beneficiary, transaction_dt, NULL, amount FROM tx "
    "WHERE status = 'SUCCESSFUL' AND transaction_dt IS NOT NULL AND beneficiary IS DISTINCT FROM originator) "
    "SELECT account_id, " + _month("transaction_dt") + " AS month, CAST(coalesce(sum(sent), 0) AS DECIMAL(19,4)) AS sent, "
    "CAST(coalesce(sum(received), 0) AS DECIMAL(19,4)) AS received, count(*) AS transfers FROM legs WHERE account_id IS NOT NULL GROUP BY ALL"
)

# The ten largest receivers of successful transfers.
TOP_BENEFICIARIES_SQL = _CURRENT_TX_CTE + (
    ", per AS (SELECT beneficiary, CAST(coalesce(sum(amount), 0) AS DECIMAL(19,4)) AS received, count(*) AS transfers FROM tx "
    "WHERE status = 'SUCCESSFUL' AND beneficiary IS NOT NULL GROUP BY beneficiary) "
    "SELECT CAST(row_number() OVER (ORDER BY received DESC, beneficiary) AS INTEGER) AS rank, beneficiary, received, transfers FROM per "
    "ORDER BY received DESC, beneficiary LIMIT 10"
)

# Messages that cannot become a row, with the reason.
REJECTED_MESSAGES_SQL = _MESSAGES + (
    "SELECT topic, \"partition\", \"offset\", outcome AS reason, t AS raw FROM classified WHERE outcome IN ('malformed', 'no_payload', 'no_after')"
)

COHORT_RETENTION_SQL = f"""
WITH members AS (
  SELECT id, year(registration_dt) * 100 + month(registration_dt) AS cohort
  FROM (SELECT DISTINCT ON (id) id, registration_dt FROM ({DECODED_USERS_SQL}) ORDER BY id, "offset" DESC)
  WHERE id IS NOT NULL AND registration_dt IS NOT NULL
),
sent AS (
  SELECT m.cohort, year(t.transaction_dt) * 100 + month(t.transaction_dt) AS month, m.id
  FROM ({CURRENT_TRANSACTIONS_SQL}) t
  JOIN ({CURRENT_BANK_ACCOUNTS_BY_ID_SQL}) a ON a.id = t.originator
  JOIN members m ON m.id = a.user_id
  WHERE t.status = 'SUCCESSFUL' AND t.transaction_dt IS NOT NULL
)
SELECT cohort, month, (SELECT count(*) FROM members m WHERE m.cohort = sent.cohort) AS cohort_users,
  count(DISTINCT id) AS active_users, count(*) AS transfers
FROM sent GROUP BY cohort, month
"""
