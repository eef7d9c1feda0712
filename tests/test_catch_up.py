"""Jobs that catch up with a topic read many landed files in a micro-batch."""

import glob
from collections import Counter
from os.path import dirname

import pytest

from tidemark.plans import streams

JOBS = [
    "stream_catch_up_once",
    "stream_daily_transaction_totals",
    "stream_overdraft_alerts",
    "stream_replicate_all_tables",
    "stream_replicate_any_envelope",
    "compact_partitions",
]


@pytest.mark.parametrize("job", JOBS)
def test_landed_files_are_read_together(spark, sf001, monkeypatch, job):
    folders, scratch_dir = [], streams.scratch_dir
    monkeypatch.setattr(streams, "scratch_dir", lambda *args: folders.append(scratch_dir(*args)) or folders[-1])
    getattr(streams, job)(spark, sf001)
    work = folders[0].removeprefix("file:")
    assert len(glob.glob(f"{work}/landing/*/*.parquet")) > len(glob.glob(f"{work}/landing/*"))
    batches = Counter(dirname(commit) for commit in glob.glob(f"{work}/**/commits/[0-9]*", recursive=True))
    assert batches and set(batches.values()) == {1}
