import re

from shelfwise.ml.features import encode, sorted_codes


def test_text_codes_join_without_exchanging_rows(spark):
    rows = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "record_id long, product string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        coded = encode(rows, sorted_codes(rows.where("product IS NOT NULL"), ["product"]), ["product"])
        assert "SortMergeJoin" not in coded._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["record_id"], r["product_code"]) for r in coded.collect()) == [(1, 1), (2, 0), (3, None), (4, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
