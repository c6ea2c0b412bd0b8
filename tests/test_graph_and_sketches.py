"""Graph ranks, hop distances and approximate reports against exact answers."""

from collections import deque

import numpy as np
from pyspark.sql import functions as F

from tripstar.operators.analytics import approx_distinct_routes, approx_duration_quantiles, heavy_routes
from tripstar.operators.graph import flow_rank, hop_distance
from tripstar.plans.reports import _clean, clean_with_measures
from tripstar.sources import tables


def _edges(spark, data_dir):
    rows = _clean(spark, data_dir).groupBy("pu_location_id", "do_location_id").count().collect()
    return [(r[0], r[1], r[2]) for r in rows]


def test_flow_rank_matches_power_iteration(spark, sf0001):
    edges = _edges(spark, sf0001)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, c in edges:
        if a != b:
            m[idx[a], idx[b]] += c
    out = m.sum(1)
    pr = np.full(n, 1 / n)
    for _ in range(5000):
        flow = (pr[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(0)
        new = 0.15 / n + 0.85 * (flow + pr[out == 0].sum() / n)
        done = np.abs(new - pr).max() < 1e-16
        pr = new
        if done:
            break
    got = {r.location_id: r.rank for r in flow_rank(_clean(spark, sf0001)).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - pr[idx[v]]) / pr[idx[v]] for v in nodes) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_hop_distance_matches_breadth_first_search(spark, sf0001):
    edges = _edges(spark, sf0001)
    adj = {}
    for a, b, _ in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
    start = max(adj, key=lambda z: len(adj[z]))
    want = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    got = {r.location_id: r.hops for r in hop_distance(_clean(spark, sf0001), start).collect()}
    assert got == want


def test_hop_distance_of_an_unused_zone(spark, sf0001):
    got = hop_distance(_clean(spark, sf0001), 99999).collect()
    assert [(r.location_id, r.hops) for r in got] == [(99999, 0)]


def test_approx_distinct_routes_within_five_percent(spark, sf001):
    clean = _clean(spark, sf001)
    exact = {r[0]: r[1] for r in clean.groupBy("year_month").agg(
        F.count_distinct("pu_location_id", "do_location_id")).collect()}
    for r in approx_distinct_routes(clean).collect():
        assert abs(r.distinct_routes - exact[r.year_month]) <= 0.05 * exact[r.year_month]


def test_duration_quantiles_within_rank_error(spark, sf001):
    trips = clean_with_measures(spark, sf001)
    lookup = tables.read_zone_lookup(spark, sf001)
    got = {(r.year_month, r.start_borough): r for r in approx_duration_quantiles(trips, lookup).collect()}
    from tripstar.operators.zones import zone_boroughs
    b = zone_boroughs(lookup).select(F.col("location_id").alias("pu_location_id"),
                                     F.col("borough").alias("start_borough"))
    groups = {}
    for r in trips.join(b, "pu_location_id", "left").select("year_month", "start_borough",
                                                            "trip_duration_sec").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(groups) == set(got)
    for key, values in groups.items():
        n = len(values)
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_routes_exact_counts(spark, sf001):
    clean = _clean(spark, sf001)
    got = {(r.year_month, r.pu_location_id, r.do_location_id): r.estimated_trips
           for r in heavy_routes(clean).collect()}
    counts = clean.groupBy("year_month", "pu_location_id", "do_location_id").count().collect()
    totals = {}
    for r in counts:
        totals[r[0]] = totals.get(r[0], 0) + r[3]
    for r in counts:
        key = (r[0], r[1], r[2])
        if r[3] >= 0.01 * totals[r[0]]:
            assert got[key] == r[3]
        if r[3] < 0.009 * totals[r[0]]:
            assert key not in got
