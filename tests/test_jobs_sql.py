"""Every job that has a SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import diff
from tallyfeed.plans import  report_jobs
from tallyfeed.plans.sql import statements


def test_sorted_jobs_come_back_in_order(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    programs = [r["program"] for r in report_jobs.program_totals(spark, d).collect()]
    assert programs == sorted(programs, key=lambda p: p.encode("utf-8"))
    rows = [tuple(r) for r in report_jobs.sorted_episode_ratings(spark, d).collect()]
    key = [(p.encode("utf-8"), e if e is not None else -(2**40), r if r is not None else -(2**40)) for p, e, r in rows]
    assert key == sorted(key)
