"""Alerts on topics whose share of negative posts departs from that of the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.formats import hour_floor
from postpulse.functions.text import explode_elements

ALERTS_CHANNEL = "alerts"
#: Standard errors between the two shares from which an hour raises an alert.
ALERT_FROM = 3.0
HOURS_BEFORE = 24


def term_hours(posts: DataFrame) -> DataFrame:
    """term_id, hour, n_posts, n_negative of enriched posts; a post with the sign -1 is taken off again."""
    rows = explode_elements(posts.select(F.col("categories.id").alias("ids"), hour_floor(F.col("created_at")).alias("hour"),
                                         (F.col("sentiment_ml") == "NEGATIVE").alias("negative"), "sign"),
                            "ids", "hour", "negative", "sign", alias="term_id")
    return rows.groupBy("term_id", "hour").agg(
        F.sum("sign").alias("n_posts"), F.coalesce(F.sum(F.when(F.col("negative"), F.col("sign"))), F.lit(0)).alias("n_negative"))


def sentiment_shifts(hours: DataFrame, alert_from: float = ALERT_FROM) -> DataFrame:
    """Compare every hour of a term (rows as of ``term_hours``, which may be in parts) with the 24 hours before it.

    z is the difference of the two negative shares in standard errors; null when
    the day before has no posts, or when all posts or none are negative.
    """
    whole = (hours.groupBy("term_id", "hour").agg(F.sum("n_posts").alias("n_posts"), F.sum("n_negative").alias("n_negative"))
             .where("n_posts > 0"))
    day = Window.partitionBy("term_id").orderBy(F.unix_seconds("hour")).rangeBetween(-3600 * HOURS_BEFORE, -3600)
    before = [F.coalesce(F.sum(c).over(day), F.lit(0)).alias(f"{c}_before") for c in ("n_posts", "n_negative")]
    counted = whole.select("*", *before).withColumnRenamed("n_posts_before", "n_before")
    n, n_before = F.col("n_posts"), F.col("n_before")
    p = (F.col("n_negative") + F.col("n_negative_before")) / (n + n_before)
    shift = F.try_divide("n_negative", "n_posts") - F.try_divide("n_negative_before", "n_before")
    z = F.when((n_before > 0) & (p > 0) & (p < 1), shift / F.sqrt(p * (1 - p) * (F.lit(1) / n + F.try_divide(F.lit(1), n_before))))
    return (counted.withColumn("z", z).withColumn("alert", F.coalesce(F.abs("z") >= alert_from, F.lit(False)))
            .select("term_id", "hour", "n_posts", "n_negative", "n_before", "n_negative_before", "z", "alert"))


def alert_messages(shifts: DataFrame, channel: str = ALERTS_CHANNEL) -> DataFrame:
    """channel, term_id, hour, payload: one JSON message for each term and hour with an alert."""
    payload = F.to_json(F.struct("term_id", "hour", "n_posts", "n_negative", "n_before", "n_negative_before", "z"))
    return shifts.where("alert").select(F.lit(channel).alias("channel"), "term_id", "hour", payload.alias("payload"))
