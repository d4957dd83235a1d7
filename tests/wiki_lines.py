"""Dump lines and tables of them, made up for the tests."""


def dump_of(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "value string")


def page(title, body):
    return f"<page><title>{title}</title><text>{body}</text></page>"
