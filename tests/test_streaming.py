"""Streams resume after a stop without losing or double counting records."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.sales import sales_trend_by_grain
from shelfwise.plans.views import dashboard_scorecard
from shelfwise.sources.tables import read_table, read_views
from shelfwise.streaming import compaction, totals
from tests.compare import same_rows


def _land(df, folder, parts):
    slots = sorted(r[0] for r in df.select(F.date_trunc("quarter", "loaded_at")).distinct().collect())
    for i, slot in enumerate(slots[:parts] if parts else slots):
        df.where(F.date_trunc("quarter", "loaded_at") == F.lit(slot)).coalesce(1).write.parquet(f"{folder}/p{i:03d}")
    return len(slots)


def test_weekly_totals_resume_and_match_batch(spark, small_dir, tmp_path):
    sales = read_table(spark, small_dir, "weekly_sales")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    total_slots = _land(sales, landing, 5)
    totals.start_weekly_totals(spark, f"{landing}/*", out, ckpt, files_per_batch=2).awaitTermination()
    # The rest lands while the job is stopped; a restart picks up only new files.
    slots = sorted(r[0] for r in sales.select(F.date_trunc("quarter", "loaded_at")).distinct().collect())
    for i, slot in enumerate(slots[5:], start=5):
        sales.where(F.date_trunc("quarter", "loaded_at") == F.lit(slot)).coalesce(1).write.parquet(f"{landing}/p{i:03d}")
    totals.start_weekly_totals(spark, f"{landing}/*", out, ckpt, files_per_batch=2).awaitTermination()
    totals.start_weekly_totals(spark, f"{landing}/*", out, ckpt, files_per_batch=2).awaitTermination()
    live = totals.weekly_totals(spark, out)
    batch = sales_trend_by_grain(spark, small_dir).where("grain = 'week'").select(
        F.col("period").alias("week_start"), F.col("total").alias("b_total"), F.col("n_rows").alias("b_rows"))
    diff = live.join(batch, "week_start", "full_outer").where(
        F.col("total").isNull() | F.col("b_total").isNull() | (F.abs(F.col("total") - F.col("b_total")) > 1e-6)
        | (F.col("n_rows") != F.col("b_rows")))
    assert total_slots > 5 and diff.count() == 0
    assert len(os.listdir(f"{out}/weekly")) >= 2


def test_merged_batches_count_once(spark, small_dir, tmp_path, monkeypatch):
    """The live cards equal the batch job's, though a run stops while it merges and batches are read from snapshots."""
    monkeypatch.setattr(compaction, "COMPACT_EVERY", 3)
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    batches = _land(read_table(spark, small_dir, "weekly_sales"), landing, None)
    views = read_views(spark, small_dir)
    run = lambda: totals.start_view_scorecard(spark, f"{landing}/*", views, out, ckpt, files_per_batch=1).awaitTermination()

    def stop(parts):
        # Half of a snapshot with wrong sums, as a lost run leaves it: not marked as complete.
        parts.write.parquet(f"{out}/daily_merged/6-lost")
        os.remove(f"{out}/daily_merged/6-lost/_SUCCESS")
        raise RuntimeError("stopped while merging")

    merge = totals.merge_daily_partials
    monkeypatch.setattr(totals, "merge_daily_partials", lambda parts: stop(parts) if os.path.exists(f"{out}/daily/batch=5") else merge(parts))
    with pytest.raises(Exception, match="stopped while merging"):
        run()
    monkeypatch.setattr(totals, "merge_daily_partials", merge)
    run()
    assert batches > 9 and len(os.listdir(f"{out}/daily")) == batches
    read = {os.path.basename(os.path.dirname(f)) for f in totals.read_partials(spark, out, "daily", totals.DAILY).inputFiles()}
    assert len(read) <= 4 and "6-lost" not in read  # a snapshot and at most three batches
    same_rows(totals.view_scorecard(spark, views, out), dashboard_scorecard(spark, small_dir))
