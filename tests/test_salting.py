"""Tests that a salted join matches a regular join and distributes a hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from hazeflow.operators.salting import salted_join

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def unaided(spark):
    """Yield a session with AQE and automatic broadcast joins disabled so they cannot mask skew."""
    for name, value in NO_AQE_OR_BROADCAST_CONF.items():
        spark.conf.set(name, value)
    yield spark
    for name in NO_AQE_OR_BROADCAST_CONF:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_distributes_hot_key_across_partitions(unaided, how):
    skewed_df = unaided.range(4000).selectExpr(
        "id", "nullif(if(id < 3600, 0, id), 3999) AS key"
    )
    lookup_df = unaided.range(0, 4000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", how).select(
        "*", F.spark_partition_id()
    )
    actual = joined_df.collect()
    assert {row[:-1] for row in actual} == set(
        map(tuple, skewed_df.join(lookup_df, "key", how).collect())
    )
    assert len({row.id for row in actual}) == len(actual)
    assert len({row[-1] for row in actual if row.key == 0}) >= 4
