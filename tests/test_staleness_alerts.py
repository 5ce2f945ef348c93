"""One alert per outage, raised while it lasts, whatever the micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from formtable.streaming.staleness_alerts import stream_staleness_alerts
from formtable.streaming.staleness_alerts_sql import STREAM_STALENESS_ALERTS_SQL
from tests.compare import assert_same, duck

START = dt.datetime(2025, 1, 1)
GOOD, BAD = '{"matches":[]}', '{"matches":'
# Made-up attempts: (day, competition, body), in files as they land. Competition 1 is fetched exactly seven days later,
# then falls silent; 2 never has a usable body until day 9; 3 recovers after an outage; 4 keeps the clock going.
FILES = [[(0, 1, GOOD), (0, 2, BAD), (1, 3, GOOD), (1, 4, GOOD)], [(7, 1, GOOD), (7, 4, GOOD), (8.5, 3, BAD)],
         [(9, 2, GOOD), (10, 3, GOOD), (13, 4, GOOD)], [(14, 4, GOOD), (17.5, 4, GOOD)]]
# What is raised after each file: (competition, since day, last usable fetch as (day, competition)).
ALERTS = [[(2, 0, None)], [(3, 8, (1, 3))], [], [(1, 14, (7, 1)), (2, 16, (9, 2)), (3, 17, (10, 3))]]


def at(day):
    return START + dt.timedelta(days=day)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(stream_staleness_alerts(spark, tables_dir), duck(tables_dir), STREAM_STALENESS_ALERTS_SQL)
