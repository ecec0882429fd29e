"""Sessions and bursts over deliveries that arrive one by one, across restarts, against plain loops over all rows."""

from __future__ import annotations

import os
import random

import pytest

from ratelens.jobs import streams
from ratelens.streaming import jobs, sittings

DAY = 86400
ARRIVALS = "arrival_id bigint, delivery_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"


def made_up_deliveries(seed: int, n_deliveries: int = 5, n: int = 300, spread: int = 400, users: int = 60) -> list[list[tuple]]:
    """Made-up weekly deliveries; some rows come weeks late, some too late, and some were sent before."""
    rng = random.Random(seed)
    out: list[list[tuple]] = []
    for d in range(1, n_deliveries + 1):
        rows = []
        for i in range(n):
            late = rng.choice((0, 0, 0, 0, 10, 29, 33, 60)) * DAY
            ts = d * 14 * DAY + 600 * rng.randrange(spread) + rng.choice((0, 0, 1, 599)) - late
            rows.append((d * 1000 + i, d, rng.randrange(users), rng.randrange(9), rng.choice((4.0, 4.0, 3.5, None)), rng.choice((ts, ts, ts, ts, ts, None, 0))))
        rows += [(d * 1000 + n + i, d, *r[2:]) for i, r in enumerate(rng.sample(out[-1], 20) if out else [])]
        out.append(rows)
    return out


def timely(deliveries):
    latest, rows = None, []
    for delivery in deliveries:
        rated = [r for r in delivery if r[4] is not None]
        rows += [r for r in rated if r[5] and (latest is None or r[5] >= latest - 30 * DAY)]
        latest = max([latest or -(2**63), *[r[5] for r in rated if r[5] is not None]])
    return rows


def sessions(rows, gap=1800):
    out = []
    for user in {r[2] for r in rows}:
        run: list[tuple] = []
        for r in [*sorted((r for r in rows if r[2] == user), key=lambda r: r[5]), None]:
            if run and (r is None or r[5] - run[-1][5] > gap):
                out.append((user, run[0][5], run[-1][5], len(run), len({x[3] for x in run})))
                run = []
            run.append(r)
    return sorted(out)


def bursts(rows):
    """For each user with a burst, every time that ends one."""
    ends: dict[int, set[int]] = {}
    for r in rows:
        if len({x[3] for x in rows if x[2] == r[2] and 0 <= r[5] - x[5] <= 600}) >= 3:
            ends.setdefault(r[2], set()).add(r[5])
    return ends


def deliver(spark, tables, delivery):
    spark.createDataFrame(delivery, ARRIVALS).coalesce(1).write.mode("append").parquet(f"{tables}/rating_arrivals.parquet")


@pytest.mark.parametrize("at_once", [1, 3])
def test_sessions_after_every_restart(spark, scratch, at_once):
    deliveries = made_up_deliveries(at_once)
    tables, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    for n in range(0, len(deliveries), at_once):
        some = deliveries[n : n + at_once]
        deliver(spark, tables, random.Random(n).sample([r for d in some for r in d], sum(map(len, some))))
        found = sorted(tuple(r) for r in streams.stream_rating_sessions(spark, tables, work).collect())
        assert found == sessions(timely(deliveries[: n + at_once]))
    # What is settled is not kept any longer.
    kept = spark.read.parquet(f"{work}/result/open").where(f"batch_id = {-(-len(deliveries) // at_once) - 1}")
    assert 0 < kept.count() < 0.7 * len(timely(deliveries))


def test_each_user_is_reported_once(spark, scratch):
    deliveries = made_up_deliveries(7, n=250, spread=20, users=12)
    tables, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    reported: dict[int, int] = {}
    for n, delivery in enumerate(deliveries, 1):
        deliver(spark, tables, delivery)
        rows = streams.stream_rating_bursts(spark, tables, work).collect()
        found = {r.user_id: r.burst_ts for r in rows}
        possible = bursts(timely(deliveries[:n]))
        assert len(rows) == len(found) and set(found) == set(possible)
        assert all(ts in possible[user] for user, ts in found.items())
        assert found.items() >= reported.items()
        reported = found
    assert 5 < len(reported) < 12


def test_users_share_states(spark, scratch, monkeypatch):
    """However many users there are, the number of states, and of calls for them, stays the same."""
    monkeypatch.setattr(sittings, "USER_GROUPS", 4)
    [made_up] = made_up_deliveries(3, n_deliveries=1, n=900, spread=6)
    delivery = [(*r[:2], None if r[2] == 5 else r[2], *r[3:5], r[5] and r[5] + 100 * DAY) for r in made_up]
    table, result = os.path.join(scratch, "timely"), os.path.join(scratch, "result")
    rows = timely([delivery])
    spark.createDataFrame(rows, ARRIVALS).select("user_id", "movie_id", "ts").write.parquet(table)
    query = sittings.rating_bursts_stream(jobs.table_stream(spark, table), result, os.path.join(scratch, "checkpoint"))
    jobs.run_until_drained(query)
    found = spark.read.parquet(result).collect()
    possible = bursts(rows)
    assert sorted((r.user_id is None, r.user_id or 0) for r in found) == sorted((u is None, u or 0) for u in possible)
    assert all(r.burst_ts in possible[r.user_id] for r in found) and None in possible and 5 < len(possible) < 60
    assert 0 < query.lastProgress.stateOperators[0].numRowsTotal <= 5
