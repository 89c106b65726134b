"""Physical plans: partial aggregation, pruned scans, no Python in the hot path."""

import pytest

from ticklens.plans import history


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["moving_avg_close", "moving_avg_open", "top_profit", "window_volume",
                                  "window_top_volume", "pane_rollup", "minute_panes"])
def test_history_plans_aggregate_map_side_and_prune_columns(spark, sf001, name):
    text = plan(getattr(history, name)(spark, sf001))
    assert "partial_" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "ReadSchema: struct<symbol:string,event_time:timestamp" in text
    assert "high:double" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, sf001):
    text = plan(history.moving_avg_close(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(close)" in text


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan(history.window_top_volume(spark, sf001))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("query", [history.top_volume, history.quiet_symbols, history.volume_leader_changes,
                                   
                                   ])
def test_input_is_scanned_once(spark, sf001, query):
    # Intermediates feeding several branches are checkpointed, so the final
    # plan reads the table at most once (the rest comes from the checkpoint).
    text = plan(query(spark, sf001))
    assert text.count("Scan parquet") <= 1
