"""The sampled failing share stays within its stated statistical bound."""

import math

from pyspark.sql import functions as F

from tripstar.operators import cleaning
from tripstar.sources import tables


def test_sampled_share_within_bound(spark, sf001):
    trips = tables.read_trips(spark, sf001)
    boxes = tables.read_zone_boxes(spark, sf001)
    flagged = cleaning.flag_rules(cleaning.normalize_types(trips), boxes)
    truth = {r[0]: (r[1], r[2]) for r in flagged.groupBy("file_month").agg(
        F.count(F.lit(1)), F.avg(F.when(F.col("is_clean"), 0.0).otherwise(1.0))).collect()}
    for seed in (1, 42):
        for r in cleaning.sampled_fail_share(trips, boxes, 0.01, seed).collect():
            rows, p = truth[r.year_month]
            m = r.sampled_rows
            assert abs(m - 0.01 * rows) <= 4 * math.sqrt(0.01 * rows)
            if m:
                assert abs(r.estimated_fail_share - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m
            else:
                assert r.estimated_fail_share is None
