"""Link and page extraction on hand-made lines with known answers."""

import pytest
from wiki_lines import dump_of, page

from linkrank.operators.edges import edges_by_rule
from linkrank.operators.extract import dump_links, link_mentions, page_bodies, page_titles
from linkrank.operators.graph import adjacency, pages_of
from linkrank.operators.quarantine import dump_quarantine

NBSP = "\u00a0"
LS = "\u2028"

# (body, outlinks of page A under the default rule, raw rule, mixed rule)
LINK_CASES = [
    ("[[C]] [[B]]", ["C", "B"], None, None),
    ("[[B|label]]", ["B"], None, None),
    ("[[File:x|thumb|cap]]", ["File:x|thumb"], None, None),
    ("[[B|see [[C]] too]]", ["B"], None, None),
    ("[[B [[C|c]] ]]", ["B"], None, None),
    ("[[B]][[B]]", ["B"], None, None),
    ("[[A]]", [], None, None),
    ("[[ A ]]", [], ["A"], ["A"]),
    ("[[B]][[ B]]", ["B"], ["B", "B"], ["B", "B"]),
    ("[[ B]][[B]]", ["B"], ["B", "B"], None),
    ("[[ B]][[ B]]", ["B"], None, ["B", "B"]),
    ("[[]] [[|x]]", [""], None, None),
    ("[[b]][[B]][[B#s]]", ["b", "B", "B#s"], None, None),
    ("[[R&amp;D]]", ["R&amp;D"], None, None),
    ("[[B", [], None, None),
    ("[[\tB]]", ["B"], None, None),
    (f"[[{NBSP}B]]", [f"{NBSP}B"], None, None),
    (f"x{LS}[[B]]", [], None, None),
    ("[[x[[y[[z]][[y]]", ["x[[y", "y"], None, None),
    ("[[B]|x]]", ["B]"], None, None),
]


def _outlinks(spark, lines, rule):
    dump = dump_of(spark, lines)
    edges = edges_by_rule(dump_links(dump), rule)
    rows = edges.filter("src = 'A'").collect()
    return [r.dst for r in sorted(rows, key=lambda r: (r.pos, r.dst))]


@pytest.mark.parametrize("body,want,raw,mixed", LINK_CASES)
def test_link_rules(spark, body, want, raw, mixed):
    lines = [page("A", body)]
    assert _outlinks(spark, lines, "default") == want
    assert _outlinks(spark, lines, "raw") == (raw if raw is not None else want)
    assert _outlinks(spark, lines, "mixed") == (mixed if mixed is not None else want)


PAGE_CASES = [
    (["<mediawiki>", "", "<text>[[B]]</text>"], {}),
    (["<title>A</title><text />"], {"A": []}),
    (["<title> A </title><text>[[A]][[B]]</text>"], {"A": ["B"]}),
    (["<title></title><text>[[B]]</text>"], {"": ["B"]}),
    (["<title>A</title><title>B</title>"], {"A</title><title>B": []}),
    (["<title>A</title><comment>[[Z]]</comment><text>[[B]]</text><text>[[C]]</text>"], {"A": ["B"]}),
    (["<title>A</title><text>[[B]]", "[[C]]</text>"], {"A": []}),
    (["<title>A</title><text>[[C]]</text>", "<title>A</title><text>[[B]]</text>"], {"A": ["B", "C"]}),
]


@pytest.mark.parametrize("lines,want", PAGE_CASES)
def test_pages_and_adjacency(spark, lines, want):
    dump = dump_of(spark, lines)
    edges = edges_by_rule(dump_links(dump), "default")
    table = adjacency(pages_of(dump), edges).collect()
    assert {r.title: list(r.outlinks) for r in table} == want
    assert all(r.n_outlinks == len(r.outlinks) for r in table)


def test_titles_trim_only_control_and_space(spark):
    dump = dump_of(spark, [f"<title>\t{NBSP}A \x01</title>", "<TITLE>B</TITLE>"])
    rows = page_titles(dump).collect()
    assert [(r.title, r.raw_title) for r in rows] == [(f"{NBSP}A", f"\t{NBSP}A \x01")]


def test_body_starts_with_attributes_and_is_never_null(spark):
    dump = dump_of(spark, [
        '<title>A</title><text bytes="3" xml:space="preserve">[[B]]</text>',
        '<title>B</title><text bytes="0" />',
        f"<title>C</title><text>x{LS}[[D]]</text>",
    ])
    bodies = {r.title: r.body for r in page_bodies(dump).collect()}
    assert bodies == {"A": ' bytes="3" xml:space="preserve">[[B]]', "B": "", "C": ""}


def test_mentions_positions_in_text_order(spark):
    dump = dump_of(spark, [page("A", "[[B]][[C|x]] [[B]]")])
    rows = link_mentions(page_bodies(dump)).collect()
    assert [(r.pos, r.mention) for r in rows] == [(0, "B"), (1, "C|x"), (2, "B")]


def test_repeated_line_changes_no_edge(spark):
    line = page("A", "[[ B]][[C]]")
    once = edges_by_rule(dump_links(dump_of(spark, [line])), "mixed").collect()
    twice = edges_by_rule(dump_links(dump_of(spark, [line, line])), "mixed").collect()
    assert sorted(once) == sorted(twice)


def test_quarantine_reasons(spark):
    lines = [
        "   ",
        "",
        "<mediawiki>",
        "<title>A</title><text>[[B]]",
        "<title>B</title><text bytes=\"0\" />",
        page("C", "[[D]]"),
        "<title>E</title>",
    ]
    got = {(r.value, r.reason) for r in dump_quarantine(dump_of(spark, lines)).collect()}
    assert got == {
        ("   ", "blank"),
        ("", "blank"),
        ("<mediawiki>", "no_title"),
        ("<title>A</title><text>[[B]]", "unclosed_text"),
    }
