"""Arrival audits over the raw appraisal feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date

LATE_AFTER_DAYS = 60


def intake_rows(raw: DataFrame) -> DataFrame:
    """Per raw row: arrival day, order id and whether it arrived late."""
    eff = F.to_date(parse_date(F.col("subject.effective_date")))
    day = F.to_date(F.col("received_at"))
    return raw.select(day.alias("day"), "order_id",
                      (F.datediff(day, eff) > LATE_AFTER_DAYS).alias("late"))


def daily_intake(raw: DataFrame) -> DataFrame:
    """Per calendar day of arrival: rows, distinct orders, late rows."""
    return intake_rows(raw).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_if(F.col("late")).alias("n_late"))
