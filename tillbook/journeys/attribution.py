"""Attribution of purchases to the mediums of the sessions that preceded them.

Joining purchases to touches on the user ID would cause a many-to-many explosion for high-volume
devices. Instead, both are combined into one timeline per user and matched with running aggregates.
The work scales linearly, and long timelines are split across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import (
    PURCHASE,
    SESSION_START,
    event_name_in,
    not_deleted,
    touch_medium,
)
from tillbook.functions.days import DAY_MICROS, month_start, parse_day
from tillbook.functions.measures import coalesce_not_set
from tillbook.functions.money import amount, to_cents, total
from tillbook.operators.joins import salted_join
from tillbook.operators.projection import select_with_pushdown_barrier
from tillbook.operators.running import (
    with_covering_span_sums,
    with_preceding_aggregates,
)
from tillbook.scratch import materialize

# The medium for direct traffic and for purchases with no preceding touch.
DIRECT = "(none)"


def _build_timeline(events: DataFrame) -> DataFrame:
    """Extract touches and purchases in one scan, collapsing duplicates into a ``copies`` count.

    A touch has a ``touch_medium``; a purchase has a ``report_month``, a medium and a ``value``.
    """
    is_purchase = event_name_in(PURCHASE) & not_deleted()
    timeline_events = select_with_pushdown_barrier(
        events.filter(event_name_in(SESSION_START, PURCHASE)),
        USER,
        F.col("event_timestamp").alias("instant"),
        F.when(F.col(USER).isNotNull(), touch_medium()).alias("touch_medium"),
        F.when(is_purchase, month_start(parse_day("event_date"))).alias("report_month"),
        F.when(is_purchase, coalesce_not_set("traffic_source.medium")).alias(
            "traffic_source_medium"
        ),
        "event_value_in_usd",
    )
    return (
        timeline_events.filter("touch_medium IS NOT NULL OR report_month IS NOT NULL")
        .groupBy(
            USER, "instant", "touch_medium", "report_month", "traffic_source_medium"
        )
        .agg(
            F.count("*").alias("copies"),
            total(amount("event_value_in_usd")).alias("value"),
        )
    )


def attribute_last_click(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Aggregate purchases by month, first-touch medium and last non-direct click medium."""
    timeline = _build_timeline(events).filter(~F.col("touch_medium").eqNullSafe(DIRECT))
    # The minimum of this sort key is the latest touch, with ties broken by the smallest medium.
    sort_key = F.struct((-F.col("instant")).alias("negated_instant"), "touch_medium")
    last_touch = {"last": F.when(F.col("touch_medium").isNotNull(), sort_key)}
    # A touch has a null report_month, so it sorts before a purchase with the same timestamp.
    with_last_touch = with_preceding_aggregates(
        timeline, [USER], ["instant", "report_month"], minima=last_touch
    )
    in_lookback = (
        F.col("instant") + F.col("last.negated_instant") <= lookback_days * DAY_MICROS
    )
    credited_medium = F.when(in_lookback, F.col("last.touch_medium")).otherwise(DIRECT)
    return (
        with_last_touch.filter("report_month IS NOT NULL")
        .groupBy(
            "report_month",
            "traffic_source_medium",
            credited_medium.alias("last_click_medium"),
        )
        .agg(
            F.sum("copies").alias("purchases"),
            to_cents(total("value")).alias("value_usd"),
        )
    )


def attribute_linear(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Split monthly purchases and value equally across each user's touches in the lookback window.

    The first pass counts the touches in each purchase's window to determine its share per touch.
    The second pass sums, for each touch, the shares of all purchases whose window contains it.
    """
    event_ts = F.col("instant")
    lookback_micros = lookback_days * DAY_MICROS
    timeline = _build_timeline(events).withColumn("value", F.zeroifnull("value.rough"))
    timeline = materialize(timeline, "timeline")
    touches = timeline.filter("touch_medium IS NOT NULL").select(
        USER, "instant", "touch_medium", "copies"
    )
    purchases = timeline.filter("report_month IS NOT NULL").drop("touch_medium")

    touch_spans = touches.withColumn("start", event_ts)
    with_touch_counts = with_covering_span_sums(
        purchases, touch_spans, [USER], {"touches": F.col("copies")}, lookback_micros
    )
    purchases = materialize(with_touch_counts, "purchases")
    purchase_spans = purchases.filter("touches > 0").withColumn(
        "start", event_ts - lookback_micros
    )

    # Shares are summed per purchase month, so replicate each touch for every candidate month.
    month_bounds = purchase_spans.groupBy(USER, "report_month").agg(
        F.min("start").alias("start"), F.max(event_ts).alias("end")
    )
    monthly_touches = salted_join(touches, month_bounds, [USER]).filter(
        "instant BETWEEN start AND end"
    )
    shares = {
        "served": F.lit(1),
        "purchase_share": F.col("copies") / F.col("touches"),
        "value_share": F.col("value") / F.col("touches"),
    }
    partition_keys = [USER, "report_month"]
    touch_shares = with_covering_span_sums(
        monthly_touches.drop("start", "end"),
        purchase_spans,
        partition_keys,
        shares,
        lookback_micros,
    )
    touch_credits = touch_shares.filter("served > 0").select(
        "report_month",
        "touch_medium",
        (F.col("copies") * F.col("purchase_share")).alias("purchases"),
        (F.col("copies") * F.col("value_share")).alias("value"),
    )
    direct_credits = purchases.filter("touches = 0").select(
        "report_month", F.lit(DIRECT), "copies", "value"
    )
    return (
        touch_credits.union(direct_credits)
        .groupBy("report_month", "touch_medium")
        .agg(
            F.sum("purchases").alias("credited_purchases"),
            F.sum("value").alias("credited_value_usd"),
        )
    )
