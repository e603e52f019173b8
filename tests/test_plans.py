"""Physical plans: pushed filters, pruned scans, no Python in report plans, distributed top-k."""

import contextlib
import io
from estatelens.plans import changefeed, reports


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_top_segments_use_take_ordered(spark, sf001):
    plan = _plan(reports.top_city_state_segments(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<price:double,city:string,state:string>" in plan
    assert "EvalPython" not in plan


def test_change_history_reads_only_needed_columns(spark, sf001):
    plan = _plan(changefeed.dedupe_listing_changes(spark, sf001).select("change_id", "n_copies"))
    assert "EvalPython" not in plan
    plan = _plan(changefeed.late_change_counts(spark, sf001))
    assert "ReadSchema: struct<change_id:bigint,changed_at:timestamp_ntz,received_at:timestamp_ntz>" in plan
