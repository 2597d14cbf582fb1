from shelfwise.operators.rankings import top_member


def _leaders(spark, rows):
    totals = spark.createDataFrame(rows, "view_id long, store long, total double")
    return {r["view_id"]: (r["store"], r["total"]) for r in top_member(totals, ["view_id"], "store").collect()}


def test_leader_ties_negatives_and_missing_totals(spark):
    rows = [
        (1, 7, 5.0), (1, 3, 5.0), (1, 9, 4.0),  # a tie goes to the smaller member
        (2, 1, -4.0), (2, 2, -1.0),
        (3, 5, None), (3, 4, None),
        (4, 1, None), (4, 2, -9.0),
        (5, None, 8.0), (5, 6, 8.0),
    ]
    assert _leaders(spark, rows) == {1: (3, 5.0), 2: (2, -1.0), 3: (4, None), 4: (2, -9.0), 5: (6, 8.0)}


def test_no_totals_no_leaders(spark):
    assert _leaders(spark, []) == {}
