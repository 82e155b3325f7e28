"""Screen name history per author, as a type 2 slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from trendstream.operators.running import max_before, row_position, with_running
from trendstream.scratch import materialize


def build_name_history(posts: DataFrame) -> DataFrame:
    """Return one row per author and run of consecutive deliveries with the same screen name.

    Deliveries are deduplicated and ordered by arrival, and those without a name are skipped.
    Names are compared exactly. Each name change closes the previous period, and a sentinel row
    with a null name closes each author's last period.
    """
    named_posts = posts.filter(col("screen_name") != "")
    deliveries = named_posts.select(
        "user_id", "received_at", "post_id", "screen_name"
    ).distinct()
    with_sentinels = deliveries.unionByName(
        named_posts.select("user_id").distinct(), allowMissingColumns=True
    )
    arrival_order = [col("screen_name").isNull(), "received_at", "post_id"]
    previous_delivery = max_before(struct(*arrival_order, "screen_name"))
    with_previous = with_running(
        materialize(with_sentinels),
        ["user_id"],
        arrival_order,
        place=row_position(),
        before=previous_delivery,
    )

    changes = with_previous.withColumn("previous_name", col("before.screen_name")).drop(
        "before"
    )
    changes = materialize(
        changes.filter(~col("screen_name").eqNullSafe(col("previous_name")))
    )
    previous_change = max_before(
        struct("place", "screen_name", "previous_name", "received_at")
    )
    periods = with_running(
        changes,
        ["user_id"],
        ["place"],
        change_no=row_position(),
        opening=previous_change,
    )
    return periods.filter(col("change_no") > 1).select(
        "user_id",
        (col("change_no") - 1).alias("period_no"),
        "opening.screen_name",
        "opening.previous_name",
        col("opening.received_at").alias("valid_from"),
        col("received_at").alias("valid_to"),
        (col("place") - col("opening.place")).alias("deliveries"),
    )
