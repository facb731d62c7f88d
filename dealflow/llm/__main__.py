"""Run one corpus job with its production settings and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from dealflow.llm import jobs
from dealflow.session import build_session
from dealflow.sources.scratch import temporary_steps

JOBS = (
    jobs.quality_verdicts,
    jobs.license_labels,
    jobs.shared_line_report,
    jobs.near_duplicate_classes,
    jobs.mix_plan,
    jobs.piece_ids,
    jobs.sentence_token_counts,
    jobs.formatted_conversations,
    jobs.archived_pages,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m dealflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.partition("\n")[0]
        )
        job_parser.add_argument("data", help="the folder of the corpus tables")
        job_parser.add_argument("output", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with temporary_steps():
        args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
