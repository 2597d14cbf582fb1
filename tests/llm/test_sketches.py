from pyspark.sql import functions as F

from shelfwise.llm import sketches
from shelfwise.llm.documents import computed_once


def _counts(spark, left, right):
    both = sketches.with_sketch(sketches.with_sketch(spark.createDataFrame([(left, right)], "l string, r string"), "l", "a"), "r", "b")
    c = sketches.overlap(F.col("a"), F.col("b"))
    both = both.withColumn("c", computed_once(c)).withColumn("text", computed_once(sketches.encoded(F.col("a"))))
    c = F.col("c")
    return both.select(sketches.likeness(c), sketches.containment(c), "text", "a", sketches.decoded(F.col("text")), "b", sketches.merged(F.col("a"), F.col("b"))).first()


def test_short_text_in_a_long_one(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    short = " ".join(f"w{i}" for i in range(5000, 7000))
    alike, held, text, sketch, read, other, union = _counts(spark, short, long)
    assert held == 1.0 and 0.07 < alike < 0.13
    assert read == sketch and len(text) == 16 * len(sketch) and union == other


def test_odd_texts(spark):
    assert _counts(spark, None, "")[:3] == (1.0, None, "")
    assert _counts(spark, "one two", "one\n two ")[0] == 1.0 and _counts(spark, "one two", "two one")[0] == 0.0
    assert _counts(spark, "", "one two")[0] == 0.0
