"""The command-line jobs end to end on a small text dump."""

import os

from wiki_lines import dump_of, page

from linkrank.cli import main
from linkrank.sources.state import read_snapshots

LINES = [page("A", "[[B]][[C]]"), page("B", "[[C]][[X]]"), page("C", "[[A]]"), page("D", "[[C]]")]


def test_rank_converge_and_resume(spark, scratch, capsys):
    source = os.path.join(scratch, "dump")
    dump_of(spark, LINES).coalesce(1).write.text(source)

    assert main(["rank", "10", source, os.path.join(scratch, "ranked")], spark) == 0
    assert "ranked 5 titles" in capsys.readouterr().out

    state = os.path.join(scratch, "state")
    out = os.path.join(scratch, "settled")
    assert main(["converge", "0.5", source, out, "--state", state, "--sep", "\t\t"], spark) == 0
    assert "settled: True" in capsys.readouterr().out
    rounds = sorted(r.iteration for r in read_snapshots(spark, state).select("iteration").distinct().collect())

    more = os.path.join(scratch, "more")
    assert main(["resume", state, more, "--rounds", "2"], spark) == 0
    assert f"resumed to round {rounds[-1] + 2}" in capsys.readouterr().out
