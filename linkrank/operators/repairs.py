"""Finding the page that a link without a page most likely means."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.sources.storage import materialize

#: U+0000 to U+0020 and every character with the Unicode property White_Space.
BLANKS = "".join(map(chr, [*range(0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def likely_title(title: str) -> str:
    """The spelling under which titles are compared: no section, composed, trimmed, first letter in upper case."""
    text = unicodedata.normalize("NFC", title.split("#", 1)[0]).strip(BLANKS)
    first = text[:1].upper()
    return first + text[1:] if len(first) == 1 else text


@F.pandas_udf(T.StringType())
def _likely_titles(titles: pd.Series) -> pd.Series:
    return titles.map(likely_title)


def link_repairs(in_degrees: DataFrame) -> DataFrame:
    """(title, page, in_degree) per ghost and existing page that `likely_title` spells alike.

    A ghost like several pages has a row for each. Titles of which nothing is
    left are like no other. Spark has no function for Unicode forms, so the
    distinct titles pass through Python once, in Arrow batches.
    """
    spelt = materialize(in_degrees.withColumn("likely", _likely_titles("title")).filter("likely != ''"))
    pages = spelt.filter("is_page").select("likely", F.col("title").alias("page"))
    return spelt.filter("NOT is_page").join(pages, "likely").select("title", "page", "in_degree")
