"""The snapshot's sections equal the standalone jobs they summarise."""

import json
import math

import pytest

from shelfwise.plans import views
from shelfwise.plans.dashboard import dashboard_snapshot, dashboard_snapshot_sections

SECTIONS = {
    "cards": (views.dashboard_scorecard, ["metric", "comparison"]),
    "trend": (views.view_sales_trend, ["period"]),
    "cumulative": (views.view_cumulative_chart, ["period", "member"]),
    "box": (views.sales_box_summary, []),
    "top_stores": (views.top_ten_stores, ["rank"]),
    "correlations": (views.numeric_correlations, ["col_x", "col_y"]),
    "export": (views.selection_order_stats, []),
}


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.fixture(scope="module")
def snapshot(spark, small_dir):
    rows = dashboard_snapshot(spark, small_dir).collect()
    out = {}
    for r in rows:
        out.setdefault(r["section"], []).append((r["view_id"], json.loads(r["item"])))
    return out


@pytest.mark.parametrize("section", sorted(SECTIONS))
def test_section_matches_job(spark, small_dir, snapshot, section):
    job, key = SECTIONS[section]
    want = {}
    for r in job(spark, small_dir).collect():
        d = r.asDict()
        want[(d["view_id"], *[str(d[k]) for k in key])] = d
    got = {}
    for view_id, item in snapshot[section]:
        got[(view_id, *[str(item.get(k)) for k in key])] = item
    assert set(got) == set(want)
    for k, item in got.items():
        for col, value in want[k].items():
            if col == "view_id" or value is None and col not in item:
                continue
            g = item.get(col)
            if hasattr(value, "isoformat"):
                value = value.isoformat()
            assert _close(g, value), (section, k, col, g, value)


def test_every_cell_is_that_of_its_job(spark, odd_dir):
    """Items are written here row by row, from the standalone jobs' results."""
    want, bins = {}, {}

    def add(section, job, item, value):
        for r in job(spark, odd_dir).collect():
            want[r["view_id"], section, item(r)] = r[value]

    for c in ("value", "previous", "pct"):
        add("cards", views.dashboard_scorecard, lambda r, c=c: f"{r['metric']}/{r['comparison']}/{c}", c)
    add("top_product", views.top_product, lambda r: r["product"], "total")
    add("top_store", views.top_store, lambda r: str(r["store"]), "total")
    add("trend", views.view_sales_trend, lambda r: r["period"].isoformat(), "total")
    add("categories", views.category_ranking, lambda r: r["category"], "total")
    add("stores", views.top_ten_stores, lambda r: str(r["store"]), "total")
    add("outliers", views.sales_box_outliers, lambda r: str(r["record_id"]), "amount")
    add("correlations", views.numeric_correlations, lambda r: f"{r['col_x']}/{r['col_y']}", "r")
    add("cumulative", views.view_cumulative_chart, lambda r: r["period"].isoformat() + ("" if r["member"] is None else f"/{r['member']}"), "band_hi")
    add("export", views.selection_order_stats, lambda r: "rows", "orders")
    for r in views.sales_box_summary(spark, odd_dir).collect():
        want |= {(r["view_id"], "box", c): r[c] for c in ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi")}
    for r in sorted(views.order_value_distribution(spark, odd_dir).collect(), key=lambda r: r["lo"]):
        k = bins[r["view_id"]] = bins.get(r["view_id"], 0) + 1
        want |= {(r["view_id"], "histogram", f"{k}/{c}"): r[c] for c in ("lo", "hi", "n")}
    rows = dashboard_snapshot_sections(spark, odd_dir).collect()
    got = {(r["view_id"], r["section"], r["item"]): r["value"] for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    assert {s for _, s, _ in got} == {s for _, s, _ in want} and len({s for _, s, _ in got}) == 12
    for key, value in got.items():
        assert value is None and want[key] is None or _close(float(value), float(want[key])), key


def test_selected_rows_carry_no_lists(spark, small_dir):
    from shelfwise.plans.dashboard import _tables

    selected = _tables(spark, small_dir)["selected"]
    assert "drilled" in selected.columns and not any(kind.startswith("array") for _, kind in selected.dtypes)
