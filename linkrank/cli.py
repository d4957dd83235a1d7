"""Command-line jobs, for spark-submit or `python -m linkrank`.

    linkrank rank     ROUNDS INPUT OUTPUT [--alpha A] [--quoted]
    linkrank converge ALPHA  INPUT OUTPUT [--state PATH] [--sep S] [--max-rounds K]
    linkrank resume   STATE  OUTPUT [--rounds R | --until-settled] [--alpha A]

`rank` writes (title,rank) lines after a fixed number of rounds; `converge`
stores the graph and every round, ranks until no vertex moves by more than
0.5 percent or the round cap, and writes title<TAB>rank lines; `resume`
continues a stored run. The session's spark.checkpoint.dir must name a
folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkrank.plans import jobs
from linkrank.plans import state as state_jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkrank", description="Rank the pages of a wiki dump.")
    sub = parser.add_subparsers(dest="command", required=True)

    rank = sub.add_parser("rank", help="rank for a fixed number of rounds")
    rank.add_argument("rounds", type=int)
    rank.add_argument("input")
    rank.add_argument("output")
    rank.add_argument("--alpha", type=float, default=0.15, help="jump probability")
    rank.add_argument("--quoted", action="store_true", help="write ('title', rank) lines")
    rank.add_argument("--format", choices=["text", "parquet"], default=None)

    converge = sub.add_parser("converge", help="rank until no vertex moves")
    converge.add_argument("alpha", type=float)
    converge.add_argument("input")
    converge.add_argument("output")
    converge.add_argument("--state", default=None, help="folder for the stored graph and rounds")
    converge.add_argument("--sep", default="\t", help="separator between title and rank")
    converge.add_argument("--max-rounds", type=int, default=10)
    converge.add_argument("--tolerance-pct", type=float, default=0.5)
    converge.add_argument("--format", choices=["text", "parquet"], default=None)

    resume = sub.add_parser("resume", help="continue a stored run")
    resume.add_argument("state")
    resume.add_argument("output", help="folder for the new rounds")
    resume.add_argument("--rounds", type=int, default=1)
    resume.add_argument("--until-settled", action="store_true")
    resume.add_argument("--alpha", type=float, default=0.15)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    session = spark or SparkSession.builder.appName(f"linkrank-{args.command}").getOrCreate()
    if args.command == "rank":
        result = jobs.dump_to_ranking(
            session, args.input, args.output, args.rounds, args.alpha, args.quoted, args.format
        )
        print(f"ranked {result.count()} titles into {args.output}")
    elif args.command == "converge":
        result = jobs.dump_to_ranking_converged(
            session, args.input, args.output, args.alpha, args.state, args.sep,
            args.tolerance_pct, args.max_rounds, args.format,
        )
        first = result.select("rounds", "converged").first()
        rounds, settled = (first["rounds"], first["converged"]) if first else (0, False)
        print(f"ranked {result.count()} titles in {rounds} rounds, settled: {settled}")
    else:
        if args.until_settled:
            result = state_jobs.rank_resume_converged(session, args.state, args.output, args.alpha)
        else:
            result = state_jobs.rank_resume(session, args.state, args.output, args.rounds, args.alpha)
        last = result.select("iteration").first()
        print(f"resumed to round {last['iteration'] if last else 'none'}; rounds written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
