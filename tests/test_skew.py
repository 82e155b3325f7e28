"""Tests for the skew-handling operators that distribute hot keys across tasks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sha1, when

from tests.support import assert_rows_equal, configured, physical_plan
from trendstream.operators.ranking import take_first_rows, top_k
from trendstream.operators.running import (
    max_before,
    row_position,
    running_sum,
    with_running,
)
from trendstream.operators.sizing import broadcast_if_small
from trendstream.operators.skew import (
    MAX_GROUP_ROWS_CONF,
    SLICE_COLUMN,
    join_skewed,
    split_hot_groups,
    with_slices,
)

pytestmark = pytest.mark.usefixtures("many_slices")


def test_only_groups_above_threshold_are_hot(spark):
    keys = ["hot"] * 21 + [None] * 30 + ["full"] * 20 + ["single"]
    df = spark.createDataFrame([[key] for key in keys], "key string")
    small_df, hot_df, total_rows = split_hot_groups(df, ["key"])
    assert_rows_equal(small_df.groupBy("key").count(), [("full", 20), ("single", 1)])
    assert_rows_equal(hot_df.groupBy("key").count(), [("hot", 21), (None, 30)])
    assert total_rows == len(keys)
    assert split_hot_groups(small_df, ["key"]).hot is None


@pytest.mark.parametrize(
    "limit", ["20", "100", "1000"], ids=["all hot", "some hot", "none hot"]
)
def test_running_aggregates_accumulate_across_slices(spark, limit):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    rows = [
        (rng.choice(keys), position, rng.randrange(-9, 9)) for position in range(600)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), -r[1])), key=lambda r: r[0]
    ):
        group = list(group)
        values = [row[2] for row in group]
        running = zip(
            range(1, 601), accumulate(values), [None, *accumulate(values, max)]
        )
        expected += [row + aggregates for row, aggregates in zip(group, running)]

    df = spark.createDataFrame(rows, "key string, place int, value bigint")
    columns = {
        "n": row_position(),
        "sum": running_sum("value"),
        "best": max_before("value"),
    }
    with configured(spark, {MAX_GROUP_ROWS_CONF: limit}):
        assert_rows_equal(
            with_running(df, ["key"], [desc("place")], **columns), expected
        )


def test_duplicate_rows_are_split_across_slices_and_numbered_consecutively(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        lit("same").alias("key")
    )
    slice_sizes = [
        row[1]
        for row in with_slices(duplicates_df, ["key"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert max(slice_sizes) <= 1000
    numbered_df = with_running(duplicates_df, [], ["key"], n=row_position())
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 4001))


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=12).select(
        join_key, sha1(F.hex("id")).alias("load")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_join_conf):
        joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in physical_plan(joined_df)


def test_broadcasts_lookup_only_when_known_to_be_small(spark):
    def is_broadcast(lookup_df) -> bool:
        return "Broadcast" in physical_plan(
            spark.range(9).join(broadcast_if_small(lookup_df), "id")
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast(spark.range(1000))
        assert not is_broadcast(spark.range(10**7))
        assert not is_broadcast(spark.createDataFrame([[1]], "id bigint"))


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(None,), (1,)], "key int")
    lookup_df = spark.createDataFrame(
        [(None, "x"), (1, "y")], "key bigint, found string"
    )
    assert_rows_equal(
        join_skewed(df, lookup_df, "key", "left"), [(None, None), (1, "y")]
    )


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert "row_number(), 3, Partial" in physical_plan(top_k(df, 3, ["key"], ["id"]))


@pytest.mark.parametrize("n", [1, 25, 1500, 5000])
def test_take_first_rows_applies_exact_limit_with_ties_and_duplicates(spark, n):
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(9)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "time int, id int")
    expected = [
        (*row, position) for position, row in enumerate(sorted(rows)[:n], start=1)
    ]
    assert_rows_equal(take_first_rows(df, n, ["time", "id"]), expected)
