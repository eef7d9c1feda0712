"""Ledger postings, seeded sampling and sign-up jobs on the given tables, against plain-Python results."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.functions.names import name_tokens
from tidemark.operators import sampling
from tidemark.plans import ledger_jobs

MID = dt.datetime(2025, 7, 1)
NOW = dt.datetime(2025, 7, 2)


def accounts(folder):
    rows = pq.read_table(f"{folder}/account_dumps.parquet").to_pylist()
    return {r["id"]: r for r in rows if r["dump_dt"].replace(tzinfo=None) == MID}


def requests(folder):
    seen, out = set(), []
    for r in pq.read_table(f"{folder}/transfer_requests.parquet").to_pylist():
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_debit_and_credit(spark, folder):
    accts, reqs = accounts(folder), requests(folder)
    for job, side, sign in [(ledger_jobs.debit_accounts, "originator", -1), (ledger_jobs.credit_accounts, "beneficiary", 1)]:
        delta, touched = defaultdict(Decimal), set()
        for r in reqs:
            if r[side] in accts:
                touched.add(r[side])
                delta[r[side]] += r["amount"] or Decimal(0)
        got = {r.id: (r.balance, r.update_dt) for r in job(spark, folder).collect()}
        assert set(got) == set(accts)
        for i, a in accts.items():
            if i in touched:
                assert got[i] == (a["balance"] + sign * delta[i], NOW)
            else:
                assert got[i] == (a["balance"], a["update_dt"].replace(tzinfo=None))


def test_post_transfers_conserves_total(spark, folder):
    accts, reqs = accounts(folder), requests(folder)
    posted = [r for r in reqs if r["originator"] in accts and r["beneficiary"] in accts and r["amount"] is not None]
    bal = {i: a["balance"] for i, a in accts.items()}
    count = Counter()
    for r in posted:
        bal[r["originator"]] -= r["amount"]
        bal[r["beneficiary"]] += r["amount"]
        count.update({r["originator"], r["beneficiary"]})
    got = {r.id: r for r in ledger_jobs.post_transfers(spark, folder).collect()}
    assert {i: g.balance for i, g in got.items()} == bal
    assert {i: g.posted for i, g in got.items() if g.posted} == dict(count)
    assert sum(g.balance for g in got.values()) == sum(a["balance"] for a in accts.values())
    tx = ledger_jobs.posted_transactions(spark, folder)
    assert tx.count() == len(posted) and tx.select("id").distinct().count() == len(posted)


def test_sample_is_exact_and_partition_independent(spark, folder):
    a = ledger_jobs.account_dump(spark, folder).select("id", "balance", "status", "registration_dt")
    n = a.count()
    s1 = {r.id for r in sampling.sample_n(a, 50, 7, ["id"]).collect()}
    s2 = {r.id for r in sampling.sample_n(a.repartition(5).orderBy(F.rand(3)), 50, 7, ["id"]).collect()}
    assert s1 == s2 and len(s1) == min(50, n)
    assert len({r.id for r in sampling.sample_n(a, 10 * n, 7, ["id"]).collect()}) == n


def test_shuffle_positions_form_a_permutation(spark, folder):
    rows = ledger_jobs.shuffle_rows(spark, folder).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    again = {(r.mfo, r.name): r.position for r in ledger_jobs.shuffle_rows(spark, folder).collect()}
    assert again == {(r.mfo, r.name): r.position for r in rows}


def test_dense_index_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"))
    rows = sampling.dense_index(df, ["k"], partitions=5).collect()
    assert sorted((r.k, r.position) for r in rows) == [(i, i + 1) for i in range(1000)]


def test_pair_by_position(spark, folder):
    signups = sorted(pq.read_table(f"{folder}/signup_names.parquet").to_pylist(), key=lambda r: (r["submitted_dt"], r["signup_id"]))
    accts = sorted(accounts(folder).values(), key=lambda r: (r["registration_dt"], r["id"]))
    expected = [(i + 1, s["signup_id"], a["id"]) for i, (s, a) in enumerate(zip(signups, accts))]
    got = sorted((r.position, r.signup_id, r.account_id) for r in ledger_jobs.pair_by_position(spark, folder).collect())
    assert got == expected


def test_draft_transfers(spark, folder):
    accts = accounts(folder)
    rows = ledger_jobs.draft_transfers(spark, folder, n=100).collect()
    assert len(rows) == min(100, len(accts))
    assert len({r.originator for r in rows}) == len(rows) and len({r.beneficiary for r in rows}) == len(rows)
    for r in rows:
        cap = max(accts[r.originator]["balance"], Decimal(0))
        assert Decimal(0) <= r.amount <= cap


def test_bounded_random_amount_is_uniform(spark, folder):
    rows = ledger_jobs.bounded_random_amount(spark, folder).collect()
    ratios = sorted(float(r.amount / r.balance) for r in rows if r.balance > 0)
    for r in rows:
        assert (r.amount == 0) if r.balance <= 0 else (0 <= r.amount <= r.balance)
    n = len(ratios)
    d = max(max((i + 1) / n - x, x - i / n) for i, x in enumerate(ratios))
    assert d < 1.95 / math.sqrt(n)  # Kolmogorov-Smirnov at the 0.001 level


def test_assign_random_dimension_is_uniform(spark, folder):
    rows = ledger_jobs.assign_random_dimension(spark, folder).collect()
    files = pq.read_table(f"{folder}/dimension_files.parquet").to_pylist()
    first = min((f for f in files if f["path"].startswith("landing/banks/")), key=lambda f: f["loaded_dt"])
    from tests.brute import csv_rows

    banks = {r[0] for r in csv_rows(first["content"])}
    assert {r.mfo for r in rows} <= banks
    assert len(rows) == pq.read_table(f"{folder}/signup_names.parquet").num_rows


def test_chi_square_of_assignment(spark):
    # Ten independent seeds: the summed statistic is chi-square with 10 * 39 degrees of freedom.
    rows = spark.range(0, 20000).select(F.col("id").alias("signup_id"))
    choices = spark.range(0, 40).select(F.format_string("%05d", F.col("id")).alias("mfo"))
    expected, total = 20000 / 40, 0.0
    for seed in range(1, 11):
        got = Counter(r.mfo for r in sampling.assign_uniform(rows, ["signup_id"], choices, "mfo", seed).collect())
        assert sum(got.values()) == 20000
        total += sum((got.get(f"{i:05d}", 0) - expected) ** 2 / expected for i in range(40))
    assert total < 476.0  # 0.001 level for 390 degrees of freedom


def test_names_and_users(spark, folder):
    signups = pq.read_table(f"{folder}/signup_names.parquet").to_pylist()
    got = {r.signup_id: (r.user_name, r.user_surname) for r in ledger_jobs.split_full_name(spark, folder).collect()}
    for s in signups:
        tokens = (s["full_name"] or "").split()
        assert got[s["signup_id"]] == ((tokens + [None, None])[0], (tokens + [None, None])[1])
    users = ledger_jobs.register_users(spark, folder).collect()
    assert len(users) == sum(1 for s in signups if (s["full_name"] or "").split())
    ids = [u.id for u in users]
    assert len(set(ids)) == len(ids)
    v7 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(v7.match(i) for i in ids)
    for u in users:
        millis = int(u.id.replace("-", "")[:12], 16)
        assert millis == int(u.registration_dt.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) // 1


def test_name_tokens_on_odd_spacing(spark):
    # made-up names with tabs, no-break spaces and titles
    names = ["Dr. Ada Stone", "Ada", "\t Lin   Wu　Jr ", "   ", "", None]
    got = [r.t for r in spark.createDataFrame([(n,) for n in names], "n string").select(name_tokens(F.col("n")).alias("t")).collect()]
    assert got[:5] == [n.split() for n in names[:5]]


def test_surrogate_uuids_and_accounts(spark, folder):
    rows = ledger_jobs.surrogate_uuids(spark, folder).collect()
    v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(v4.match(r.account_id) for r in rows)
    ids = [r.user_id for r in rows] + [r.account_id for r in rows]
    assert len(set(ids)) == len(ids)
    accts = ledger_jobs.open_accounts(spark, folder).collect()
    numbers = [a.account for a in accts]
    assert len(set(numbers)) == len(numbers)
    assert all(re.match(r"^20208[1-9][0-9]{11}001$", n) for n in numbers)
    assert all(Decimal("10000") <= a.balance <= Decimal("20000000") and a.balance == a.balance.quantize(Decimal("0.01")) for a in accts)
    fmt = {r.signup_id: r.account for r in ledger_jobs.format_account_number(spark, folder).collect()}
    assert all(v == "20208" + str(100000000000 + k % 900000000000) + "001" for k, v in fmt.items())


def test_apply_column_defaults_keeps_repeats_distinct(spark, folder):
    rows = ledger_jobs.apply_column_defaults(spark, folder).collect()
    assert len(rows) == pq.read_table(f"{folder}/transfer_requests.parquet").num_rows
    assert len({r.id for r in rows}) == len(rows)
    assert all(r.status == "SUCCESSFUL" and r.transaction_dt == NOW for r in rows)


def test_large_sample_path_matches_top_n(spark):
    df = spark.range(0, 3000, 1, 6).select(F.col("id").cast("string").alias("id"))
    small = {r.id for r in sampling.sample_n(df, 2500, 3, ["id"]).collect()}
    saved = sampling.TOP_N_LIMIT
    sampling.TOP_N_LIMIT = 10
    try:
        large = {r.id for r in sampling.sample_n(df, 2500, 3, ["id"]).collect()}
    finally:
        sampling.TOP_N_LIMIT = saved
    assert small == large and len(small) == 2500


def test_account_numbers_of_billions_of_users(spark, monkeypatch):
    """Made-up positions far beyond those that fit a long when scrambled."""
    from tidemark.operators import registration

    far = [1, 2, 1_200_000_000, 5_000_000_000, 800_000_000_000]
    users = spark.createDataFrame([(str(i),) for i in range(5)], "id string")
    banks = spark.createDataFrame([("00001",)], "mfo string")
    position = F.element_at(F.array(*[F.lit(n).cast("long") for n in far]), F.col("user_id").cast("int") + 1)
    monkeypatch.setattr(registration, "dense_index", lambda df, order, name: df.withColumn(name, position))
    got = {r.user_id: r.account for r in registration.open_accounts(users, banks, F.current_timestamp(), 7).collect()}
    expected = [100_000_000_000 + ((n - 1) * 7_919_000_003 + 7) % 900_000_000_000 for n in far]
    assert got == {str(i): f"20208{n}001" for i, n in enumerate(expected)}
