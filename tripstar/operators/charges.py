"""What riders were charged, by component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators import cleaning

COMPONENTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
              "improvement_surcharge", "congestion_surcharge"]


def monthly_charge_statement(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per monthly file: charges by component, refunds, and what the cleaning keeps out of the warehouse.

    Every delivered record counts once, clean or not; a missing amount counts as 0.
    """
    def amount(c: str):
        return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))

    total, refund = amount("total_amount"), amount("total_amount") < 0
    sums = (cleaning.flag_rules(cleaning.deduplicate(cleaning.normalize_types(trips)), boxes)
            .groupBy(F.col("file_month").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum(total).alias("charged"),
                 *(F.sum(amount(c)).alias(c) for c in COMPONENTS),
                 F.count_if(refund).alias("refund_records"),
                 F.sum(F.when(refund, total).otherwise(0.0)).alias("refunded"),
                 F.sum(F.when(F.col("is_clean"), total).otherwise(0.0)).alias("warehouse_revenue")))
    explained = sum((F.col(c) for c in COMPONENTS[1:]), F.col(COMPONENTS[0]))
    return sums.select("year_month", "records", "charged", *COMPONENTS,
                       F.round(F.col("charged") - explained, 2).alias("unexplained"), "refund_records", "refunded",
                       "warehouse_revenue", F.round(F.col("charged") - F.col("warehouse_revenue"), 2).alias("left_out"))
