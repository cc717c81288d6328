"""Test checkpointing with cleanup of upstream shuffle files."""

from gridharvest.llm.tasks import checkpoint_and_cleanup
from gridharvest.session import overridden


def test_no_stage_remains_active_after_checkpointing_join_with_empty_side(spark):
    # Use a derived join key; otherwise Spark would push this filter down to the slow side and skip the sleep.
    empty_df = (
        spark.range(4, numPartitions=2)
        .filter("xxhash64(id) = 0")
        .selectExpr("id + 1 AS id")
    )
    slow_df = spark.range(2, numPartitions=2).filter(
        "reflect('java.lang.Thread', 'sleep', 4000 + id) IS NOT NULL"
    )
    tracker = spark.sparkContext.statusTracker()
    initial_stage_ids = set(tracker.getActiveStageIds())
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = checkpoint_and_cleanup(empty_df.join(slow_df, "id"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert set(tracker.getActiveStageIds()) <= initial_stage_ids
    assert joined_df.collect() == []
