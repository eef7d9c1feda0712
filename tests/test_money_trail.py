"""Money traced from blocked accounts, against a search over all chains in plain Python, and single steps of the money-flow rank."""

import pytest

from tests import brute
from tidemark.operators.graph import earliest_arrivals, rank_step, weighted_pagerank
from tidemark.plans import network


def arrivals(transfers, sources):
    """Follow transfers in order of time: per account, all (time, hops) at which money arrives with fewer hops than before."""
    found, waiting = {}, []
    for at, src, dst in sorted(transfers):
        if waiting and waiting[0][0] < at:
            for time, account, hops in waiting:
                found.setdefault(account, []).append((time, hops))
            waiting = []
        before = 0 if src in sources else min((hops for _, hops in found.get(src, ())), default=None)
        if before is not None and dst not in sources:
            waiting.append((at, dst, before + 1))
    for time, account, hops in waiting:
        found.setdefault(account, []).append((time, hops))
    return {account: (min(t for t, _ in times), min(h for _, h in times)) for account, times in found.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trail_from_blocked_accounts(spark, folder, request):
    tables = request.getfixturevalue(folder)
    blocked = {row["id"] for row in brute.decode(tables, "bank_accounts") if row["status"] == "BLOCKED"} - {None}
    sent = [(t["transaction_dt"], t["originator"], t["beneficiary"]) for t in brute.current(tables, "transactions") if t["status"] == "SUCCESSFUL"]
    expected = arrivals([t for t in sent if None not in t], blocked)
    got = network.trace_money_from_blocked_accounts(spark, tables).collect()
    plain = lambda time: time.replace(tzinfo=None)
    assert {r.account_id: (plain(r.reached_dt), r.hops) for r in got} == {a: (plain(t), h) for a, (t, h) in expected.items()}
    assert len(got) == len(expected)


def test_early_detours_and_late_short_ways(spark):
    """Made-up transfers: d is reached early over b and c, and late by a single one; e only by the early way; equal times don't connect."""
    transfers = [("s", "b", 1), ("b", "c", 2), ("c", "d", 3), ("d", "e", 4), ("s", "d", 9), ("b", "f", 1), ("e", "s", 5), ("d", "d", 3), (None, "x", 1), ("s", None, 1)]
    got = earliest_arrivals(spark.createDataFrame(transfers, "src string, dst string, at long"), spark.createDataFrame([("s",), ("s",), (None,)], "v string"))
    assert {tuple(r) for r in got.collect()} == {("b", 1, 1), ("c", 2, 2), ("d", 3, 1), ("e", 4, 4)}
    nobody = earliest_arrivals(spark.createDataFrame(transfers, "src string, dst string, at long"), spark.createDataFrame([], "v string"))
    assert nobody.count() == 0


def test_rank_step_shuffles_numbers_and_broadcasts_nothing(spark):
    flows = spark.createDataFrame([(0, 1, 0.25), (0, 2, 0.75), (1, 2, 1.0)], "from long, to long, p double")
    ranks = spark.createDataFrame([(0, False, 0.5), (1, False, 0.25), (2, True, 0.25)], "n long, dangling boolean, rank double")
    step = rank_step(flows, ranks, 0.125, 0.5)
    assert {tuple(row) for row in step.collect()} == {(0, False, 0.125, 0.375), (1, False, 0.1875, 0.0625), (2, True, 0.4375, 0.1875)}
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()


def test_ranks_by_account_name(spark):
    """Made-up accounts: a pays b and c, b pays c, c pays nobody, and an account outside of the vertices pays c."""
    edges = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 2.0), ("x", "c", 5.0)], "src string, dst string, w double")
    got = {row.v: row.rank for row in weighted_pagerank(spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "v string"), edges).collect()}
    rank = {v: 1 / 3 for v in "abc"}
    for _ in range(300):
        base = 0.05 + 0.85 * rank["c"] / 3
        rank = {"a": base, "b": base + 0.85 * rank["a"] / 4, "c": base + 0.85 * (rank["a"] * 3 / 4 + rank["b"])}
    assert got == pytest.approx(rank, abs=1e-10)
