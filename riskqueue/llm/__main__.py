"""Run a corpus job on a directory of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from riskqueue.llm import jobs
from riskqueue.session import build_session
from riskqueue.sources.tables import write_table

JOBS = (
    jobs.near_duplicates,
    jobs.language_model_scores,
    jobs.identify_languages,
    jobs.archive_pages,
    jobs.personal_data_spans,
    jobs.quality_verdicts,
    jobs.shard_documents,
    jobs.benchmark_contamination,
    jobs.pack_documents,
    jobs.license_matches,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`, write its result and show the first rows."""
    parser = argparse.ArgumentParser(prog="riskqueue.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="the folder for all results"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    accepts_output_dir = "output_dir" in inspect.signature(options.job).parameters
    job_kwargs = {"output_dir": options.output} if accepts_output_dir else {}
    result_df = options.job(build_session(), options.data, **job_kwargs)
    write_table(result_df, options.output, options.job.__name__).show(truncate=40)


if __name__ == "__main__":
    main()
