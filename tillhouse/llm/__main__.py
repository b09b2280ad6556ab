"""Run a text job or convert web archives: ``python -m tillhouse.llm JOB SOURCE TARGET``."""

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.llm.warc import convert_arc
from tillhouse.session import build_session

TABLE_JOBS = (
    queries.document_languages,
    queries.document_quality,
    queries.document_toxicity,
    queries.document_likelihoods,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm")
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    for job in (*TABLE_JOBS, convert_arc):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument("target", help="the new folder to write")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    if args.job is convert_arc:
        convert_arc(build_session(), args.source, args.target)
    else:
        args.job(build_session(), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
