"""Column expressions that read pages and links out of dump lines.

All matching runs in the JVM through Spark's regular-expression functions, which
use Java's regex engine. Its `.` stops at line feed, carriage return, U+0085,
U+2028 and U+2029, so a page whose text element is broken by one of those has no
body, exactly as line-oriented Java readers of the dump format see it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dump format: a page title (greedy, first opening tag to last reachable
# closing tag), the first text element (shortest; the capture starts with the
# element's attributes) and a wiki link (shortest, non-overlapping).
TITLE_PATTERN = r"<title>(.*)</title>"
BODY_PATTERN = r"<text(.*?)</text>"
LINK_PATTERN = r"\[\[(.*?)\]\]"

# A text element that closes itself, such as <text bytes="0" />.
SELF_CLOSING_TEXT_PATTERN = r"<text[^>]*/>"

# Resolving a link mention: keep what precedes its last "[[", then what
# precedes its last "|". DOTALL so that no character ends the match early.
NESTED_CUT_PATTERN = r"(?s)^(.*)\[\[.*$"
PIPE_CUT_PATTERN = r"(?s)^(.*)\|.*$"

# Titles and link targets lose the code points U+0000 to U+0020 at both ends,
# the characters Java's String.trim removes. U+00A0 and other spaces stay.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove code points U+0000..U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def has_title(c: Column | str) -> Column:
    """True when the line carries a title element, even an empty one."""
    return _col(c).rlike(TITLE_PATTERN)


def is_page_capture(line: Column | str, capture: Column | str) -> Column:
    """has_title(line), given the line's title_capture, without a second regex pass.

    The first match of the title pattern captures '' only when it is the
    literal "<title></title>", and any line holding that literal has a match,
    so a line has a title element exactly when its capture is non-empty or it
    contains "<title></title>".
    """
    return (_col(capture) != "") | _col(line).contains("<title></title>")


def title_capture(c: Column | str) -> Column:
    """The untrimmed title of a page line ('' when there is none)."""
    return F.regexp_extract(_col(c), TITLE_PATTERN, 1)


def body_capture(c: Column | str) -> Column:
    """The first text element's capture, attributes included; '' when absent."""
    return F.regexp_extract(_col(c), BODY_PATTERN, 1)


def link_mentions(c: Column | str) -> Column:
    """Array of every link mention of a body, in text order."""
    return F.regexp_extract_all(_col(c), F.lit(LINK_PATTERN), 1)


def raw_target(mention: Column | str) -> Column:
    """Cut a mention to the title it points at, still padded."""
    unnested = F.regexp_replace(_col(mention), NESTED_CUT_PATTERN, "$1")
    return F.regexp_replace(unnested, PIPE_CUT_PATTERN, "$1")


def text_unclosed(c: Column | str) -> Column:
    """True when a line opens a text element that is neither closed nor self-closing."""
    line = _col(c)
    return (
        line.contains("<text")
        & ~line.rlike(BODY_PATTERN)
        & ~line.rlike(SELF_CLOSING_TEXT_PATTERN)
    )
