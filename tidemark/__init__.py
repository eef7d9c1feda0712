"""tidemark: keep an analytical warehouse in step with an operational payments database.

Change events captured from the source tables (users, bank accounts, transactions) arrive as
Kafka-shaped rows holding JSON. tidemark decodes them once with a declared schema, stores every
accepted version in month-partitioned Parquet, and resolves the latest row per replace key at
read time. Around that core sit dimension CSV loads, table-wide constraint checks, set-based
ledger jobs, reports and Structured Streaming replication.
"""

from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS, USERS, TableSpec, spec_for

__all__ = ["BANK_ACCOUNTS", "TRANSACTIONS", "USERS", "TableSpec", "spec_for"]
