"""The command line finds every job, and resumes a streaming job from its state folder."""

from __future__ import annotations

import os

import pytest

from changeflow import __main__ as cli

from .logs import record, write_log


@pytest.fixture
def one_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return spark


def test_jobs_are_listed_without_helpers():
    found = cli.jobs()
    assert {"word_count", "deleted_user_erasure", "preference_counts_stream_incremental"} <= set(found)
    assert not {"final_profiles", "follow", "records"} & set(found)


def test_a_streaming_job_goes_on_from_its_state(one_session, scratch):
    log, state = os.path.join(scratch, "line_log.parquet"), os.path.join(scratch, "state")
    for run, count in enumerate([2, 4]):
        write_log(log, f"part{run}", [record(2 * run + i, None, "a", seconds=i) for i in range(2)])
        out = os.path.join(scratch, f"out{run}")
        assert cli.main(["word_count_stream", scratch, "--state", state, "--out", out]) == 0
        assert [tuple(r) for r in one_session.read.parquet(out).collect()] == [("a", count)]


def test_batch_jobs_take_no_state(one_session, scratch):
    with pytest.raises(SystemExit):
        cli.main(["word_count", scratch, "--state", scratch])
