"""Activity sessions and the storage report on small hand-made inputs."""

import datetime as dt

from tripstar.operators.sessions import activity_sessions


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last >= gap:
                out.append((k, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last + gap, n))
    return sorted(out)


def test_sessions_across_hour_buckets_and_late_rows(spark):
    # Made-up pickups: bursts that cross hour boundaries, exact 30-minute gaps and a late bridge.
    base = dt.datetime(2024, 1, 1, 0, 0)
    mins = [0, 10, 29, 59, 89, 119, 150, 180, 300, 329, 359, 389, 420, 450, 480, 1000, 1029, 1059]
    events = [(1, base + dt.timedelta(minutes=m)) for m in mins]
    events += [(2, base + dt.timedelta(minutes=m, seconds=s)) for m in range(0, 600, 7) for s in (0, 31)]
    events += [(3, base + dt.timedelta(minutes=m)) for m in (0, 30, 60, 45)]
    df = spark.createDataFrame(events, "pu_location_id int, pickup_time timestamp_ntz")
    got = sorted(tuple(r) for r in activity_sessions(df, "pu_location_id", "pickup_time", 30).collect())
    assert got == _brute_sessions(events, dt.timedelta(minutes=30))
