"""Command-line interface: run the club feed in batch or streaming mode, generate test data, or run a job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from feedmill.catalog import jobs
from feedmill.clubs.feed import CHAMPIONSHIPS, build_club_feed
from feedmill.operators.feed import Feed
from feedmill.plans.ingest.normalize import run_feed
from feedmill.plans.ingest.run_audit import audit_run
from feedmill.plans.ingest.runs import DamagedRun, FeedRun, current_run
from feedmill.plans.ingest.volume_feed import DEFAULT_RECORD_COUNT, generate_feed
from feedmill.session import build_session
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import working_data
from feedmill.streaming.file_ingest import FileIngest
from feedmill.streaming.ingested import OUT_OF_SYNC_STATES

logger = logging.getLogger("feedmill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, printing results to stdout and logging progress. Return exit code 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except Exception:
        logger.exception("the command failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument("input", help="a JSON Lines file, folder or glob")
    run_parser.add_argument(
        "output", nargs="?", help="by default the folder that holds the input"
    )

    ingest_parser = add_command("ingest", _cmd_ingest)
    ingest_parser.add_argument("input", help="the folder in which files arrive")
    ingest_parser.add_argument("output")
    ingest_parser.add_argument(
        "--amend",
        action="store_true",
        help="correct the table once for changed and unread files",
    )
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often, as '1 minute'",
    )
    mode_group.add_argument(
        "--publish",
        action="store_true",
        help="then publish one run that accounts for every file",
    )

    for subparser in (run_parser, ingest_parser):
        subparser.add_argument(
            "--skip",
            action="append",
            default=[],
            help="a pattern of hidden names to leave out",
        )
        subparser.add_argument(
            "--ordered",
            action="store_true",
            help="write each CSV in input order, with one header",
        )
        subparser.add_argument(
            "--championship",
            action="append",
            help="keep this instead of Série A and B; repeatable",
        )

    for subparser in (
        add_command("current", _current),
        add_command("verify", _cmd_verify),
    ):
        subparser.add_argument("output", help="the output folder of earlier runs")

    generate_parser = add_command("generate", _cmd_generate)
    generate_parser.add_argument("output")
    generate_parser.add_argument("--records", type=int, default=DEFAULT_RECORD_COUNT)
    generate_parser.add_argument("--seed", type=int, default=0)

    job_parser = add_command("job", _cmd_job)
    job_parser.add_argument("name", choices=sorted(jobs()), metavar="name")
    job_parser.add_argument("data_dir", help="the folder of input tables")
    job_parser.add_argument(
        "--output",
        help="store the result here as Parquet, instead of showing its first rows",
    )
    job_parser.add_argument(
        "--keep-work",
        action="store_true",
        help="keep the tables and files that the job wrote on the way",
    )

    add_command("jobs", _cmd_list_jobs)
    return parser


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Convert JSON Lines into a clubs CSV, a players CSV and masked dead letters, and print the run report."""
    run = run_feed(
        build_session(),
        arguments.input,
        arguments.output,
        _build_feed(arguments),
        ordered=arguments.ordered,
        skip=arguments.skip,
        on_written=lambda name: logger.info("staged %s", name),
    )
    _print_report(run.folder, run.report())


def _cmd_ingest(arguments: argparse.Namespace) -> None:
    """Incrementally ingest new files from a directory and print the cumulative report."""
    ingest = FileIngest(
        build_session(),
        arguments.input,
        arguments.output,
        _build_feed(arguments),
        skip=arguments.skip,
    )
    if arguments.amend:
        logger.info("amended the rows of %d files", ingest.catch_up())
    if arguments.every:
        if hidden_file_count := ingest.overlooked().count():
            logger.warning(
                "%d file(s) wait under hidden names and are not ingested until they are renamed",
                hidden_file_count,
            )
        ingest.guarded().start(processingTime=arguments.every).awaitTermination()
    elif not arguments.amend:
        ingest.guarded().catch_up()
    if arguments.publish:
        run = ingest.committed().publish(arguments.output, ordered=arguments.ordered)
        _print_report(run.folder, run.report())
    else:
        committed = ingest.committed()
        for state, file_count in sorted(
            committed.audit().groupBy("state").count().collect()
        ):
            if state in OUT_OF_SYNC_STATES:
                logger.warning(
                    "%d file(s) are %s and not counted as they are now; --publish reads them",
                    file_count,
                    state,
                )
        _print_report(ingest.table.folder, committed.report())


def _current(arguments: argparse.Namespace) -> None:
    """Print the path, layout and row counts of an output directory's current run, and any unfinished runs."""
    run = _get_published_run(arguments.output)
    unfinished_runs = Publication(run.spark, arguments.output).unfinished()
    print(
        json.dumps(
            {"folder": run.folder, **run.manifest, "unfinished_runs": unfinished_runs}
        )
    )


def _cmd_verify(arguments: argparse.Namespace) -> None:
    """Audit an output directory's current run, print expected and actual values, and fail on any mismatch."""
    checks = (
        audit_run(_get_published_run(arguments.output))
        .orderBy("output", "measure")
        .collect()
    )
    print(json.dumps([check.asDict() for check in checks]))
    if failed_checks := [
        f"{check.measure} of {check.output}" for check in checks if not check.holds
    ]:
        raise DamagedRun(f"not as published: {', '.join(failed_checks)}")


def _cmd_generate(arguments: argparse.Namespace) -> None:
    """Write a synthetic club feed for load testing."""
    generate_feed(build_session(), arguments.output, arguments.records, arguments.seed)


def _cmd_job(arguments: argparse.Namespace) -> None:
    """Run a job on a directory of input tables, output the result, then clean up its working directories."""
    spark = build_session()
    with nullcontext() if arguments.keep_work else working_data(spark):
        result = jobs()[arguments.name](spark, arguments.data_dir)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show()


def _cmd_list_jobs(arguments: argparse.Namespace) -> None:
    """List the available jobs with a summary of each."""
    for name, function in sorted(jobs().items()):
        print(f"{name:<30}{inspect.getdoc(function).splitlines()[0]}")


def _get_published_run(output_dir: str) -> FeedRun:
    run = current_run(build_session(), output_dir)
    if run is None:
        raise FileNotFoundError(f"nothing is published in {output_dir}")
    return run


def _build_feed(arguments: argparse.Namespace) -> Feed:
    return build_club_feed(arguments.championship or CHAMPIONSHIPS)


def _print_report(folder: str, report: DataFrame) -> None:
    print(json.dumps({"folder": folder, **report.first().asDict()}))
