"""The training report and the coded what-if scenarios, against the jobs that they gather."""

from shelfwise.plans import profiles, training


def test_training_report_holds_every_figure(spark, small_dir):
    cells = {(r["section"], r["item"], r["measure"]): (r["value"], r["text_value"]) for r in training.model_training_report(spark, small_dir).collect()}
    assert len(cells) == 434
    for r in profiles.table_profile(spark, small_dir).collect():
        assert cells["table_profile", r["column_name"], "dtype"] == (None, r["dtype"])
        assert cells["table_profile", r["column_name"], "non_null"] == (r["non_null"], None)
    bins = profiles.sales_histogram(spark, small_dir).collect()
    assert sum(cells["sales_histogram", str(r["bin"]), "n"][0] for r in bins) == sum(r["n"] for r in bins)
