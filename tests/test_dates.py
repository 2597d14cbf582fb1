import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import parse_sale_date, period_start, shift_months

D = dt.date


def test_day_first_parsing(spark):
    cases = [
        ("08-01-2021", D(2021, 1, 8)), ("08/01/2021", D(2021, 1, 8)), ("8.1.2021", D(2021, 1, 8)),
        ("8-1-2021", D(2021, 1, 8)), ("2021-01-08", D(2021, 1, 8)), ("01/29/2021", D(2021, 1, 29)),
        ("02/03/2021", D(2021, 3, 2)), ("05-02-2010", D(2010, 2, 5)), ("19.02.2010", D(2010, 2, 19)),
        ("02-19-2010", D(2010, 2, 19)), ("31-02-2022", None), ("n/a", None), ("week 14", None), ("", None),
        (None, None), (" 08-01-2021", None), ("08-01-2021 ", None), ("08-01-21", None), ("2021/1/8", D(2021, 1, 8)),
        ("29-02-2023", None), ("29-02-2024", D(2024, 2, 29)), ("08-01-2021\n", None),
    ]
    df = spark.createDataFrame(cases, "raw string, want date")
    got = df.select("raw", "want", parse_sale_date("raw").alias("got")).collect()
    for r in got:
        assert r["got"] == r["want"], r


def test_period_starts(spark):
    df = spark.createDataFrame([(D(2024, 1, 7),), (D(2024, 1, 8),), (D(2024, 5, 17),)], "d date")
    rows = df.select(
        period_start("d", "day").alias("day"), period_start("d", "week").alias("week"),
        period_start("d", "month").alias("month"), period_start("d", "quarter").alias("quarter"),
        period_start("d", "year").alias("year"),
    ).collect()
    assert rows[0]["week"] == D(2024, 1, 1) and rows[1]["week"] == D(2024, 1, 8)
    assert rows[2]["day"] == D(2024, 5, 17) and rows[2]["month"] == D(2024, 5, 1)
    assert rows[2]["quarter"] == D(2024, 4, 1) and rows[2]["year"] == D(2024, 1, 1)


def test_month_shifts_clamp_to_month_end(spark):
    df = spark.createDataFrame([(D(2024, 2, 29),), (D(2024, 3, 31),)], "a date")
    r = df.select(
        shift_months("a", -1).alias("mom"), shift_months("a", -12).alias("ya"),
        shift_months(shift_months("a", -12), 1).alias("ya1"),
    ).collect()
    assert (r[0]["mom"], r[0]["ya"], r[0]["ya1"]) == (D(2024, 1, 29), D(2023, 2, 28), D(2023, 3, 28))
    assert r[1]["mom"] == D(2024, 2, 29)


def test_grain_from_column(spark):
    from shelfwise.functions import period_start_by

    df = spark.createDataFrame([(D(2024, 5, 17), g) for g in ("day", "week", "month", "quarter", "year")],
                               "d date, g string")
    got = [r[0] for r in df.select(period_start_by("d", "g")).collect()]
    assert got == [D(2024, 5, 17), D(2024, 5, 13), D(2024, 5, 1), D(2024, 4, 1), D(2024, 1, 1)]
    assert df.select(F.lit(1)).count() == 5
