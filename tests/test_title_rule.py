"""The single-pass page-line test agrees with the title pattern on any line."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkrank.functions.patterns import has_title, is_page_capture, title_capture

PIECES = ["<title>", "</title>", "<title></title>", " ", "\r", "\u0085", " ", "A", "é", "<", ">", "/"]


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=200, max_size=200))
def test_capture_rule_equals_pattern(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    checked = df.select(
        has_title(F.col("value")).alias("by_pattern"),
        is_page_capture(F.col("value"), title_capture(F.col("value"))).alias("by_capture"),
    )
    assert checked.filter(F.col("by_pattern") != F.col("by_capture")).count() == 0
