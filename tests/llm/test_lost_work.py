"""Tests that query results are unchanged after a simulated executor loss."""

import pytest

from hailgrid.llm import frames, queries
from hailgrid.session import changed_settings
from hailgrid.workspace import materialize

SHUFFLE_QUERIES = [
    queries.packed_pieces,
    queries.near_copy_groups,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.exact_copy_groups,
    queries.page_texts,
    queries.deduplicated_passages,
]
# Small inputs would otherwise run in single-task stages, making partial shuffle loss impossible.
MULTI_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_shuffle_outputs(spark) -> dict[int, int]:
    """Return the number of available map outputs for each shuffle ID."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    shuffle_ids = map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
    return {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }


def simulate_executor_loss(spark, first_shuffle_id: int) -> None:
    """Drop all cached blocks and one map output of each shuffle from `first_shuffle_id` onward."""
    spark_env = spark._jsc.sc().env()
    block_manager = spark_env.blockManager()
    statuses = spark_env.mapOutputTracker().shuffleStatuses()
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
    for shuffle_id, n_outputs in count_shuffle_outputs(spark).items():
        if (
            shuffle_id >= first_shuffle_id
            and n_outputs
            and (status := statuses.get(shuffle_id)).isDefined()
        ):
            status.get().removeMapOutput(0, block_manager.blockManagerId())


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_recomputes_same_result_after_executor_loss(
    spark, small_dir, monkeypatch, query
):
    first_shuffle_id = max(count_shuffle_outputs(spark), default=-1) + 1

    def materialize_with_executor_loss(df):
        materialized_df = materialize(df)
        simulate_executor_loss(spark, first_shuffle_id)
        return materialized_df

    monkeypatch.setattr(frames, "materialize", materialize_with_executor_loss)
    with changed_settings(spark, MULTI_TASK_SETTINGS):
        result_df = query(spark, small_dir)
        expected = sorted(result_df.collect())
        simulate_executor_loss(spark, first_shuffle_id)
        counts_after_loss = count_shuffle_outputs(spark)
        assert sorted(result_df.collect()) == expected
    assert any(
        count > counts_after_loss[n]
        for n, count in count_shuffle_outputs(spark).items()
        if n in counts_after_loss
    )
