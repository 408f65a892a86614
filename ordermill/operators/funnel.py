"""The sales funnel of the web shop: visitors who view, then click, then purchase, within one day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from ordermill.functions.dates import timestamp_to_date
from ordermill.functions.money import percent_of
from ordermill.operators.joins import lookup
from ordermill.scratch import materialize

_VISITOR_KEY = ["day", "user_id"]


def daily_funnel(events: DataFrame) -> DataFrame:
    """For each day with a viewer, count the users who reached each step strictly after the previous one.

    A visitor's events are never sorted or collected. The result depends only on the first view, the first click after
    it and the last purchase. All three are aggregates, so a bot with millions of events doesn't cause task skew.
    """
    events = events.dropna(subset=["user_id", "ts"]).withColumn(
        "day", timestamp_to_date("ts")
    )
    viewers = materialize(
        events.filter(col("event_type").isin("view", "purchase"))
        .groupBy(_VISITOR_KEY)
        .agg(
            F.min(_event_timestamp("view")).alias("first_view"),
            F.max(_event_timestamp("purchase")).alias("last_purchase"),
        )
        .dropna(subset="first_view")
    )
    clickers = (
        lookup(
            events.filter(col("event_type") == "click"), viewers, _VISITOR_KEY, "inner"
        )
        .filter(col("ts") > col("first_view"))
        .groupBy(_VISITOR_KEY)
        .agg(bool_or(col("ts") < col("last_purchase")).alias("bought"))
    )
    return (
        clickers.select("day", lit(True).alias("clicked"), "bought")
        .union(viewers.select("day", lit(False), lit(False)))
        .groupBy("day")
        .agg(
            count_if(~col("clicked")).alias("viewers"),
            count_if("clicked").alias("clickers"),
            count_if("bought").alias("buyers"),
        )
        .withColumn("conversion", percent_of(col("buyers"), col("viewers")))
    )


def _event_timestamp(event_type: str) -> Column:
    return when(col("event_type") == event_type, col("ts"))
