"""Command-line interface for running sources, jobs and streams by name."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rentspark.jobs import JOBS, STREAMS, run_job
from rentspark.plans.loading.catalogue import SOURCES, run_sources
from rentspark.plans.loading.exports import compact_landed_files
from rentspark.plans.loading.targets import SINKS
from rentspark.session import ConfigurationError, get_application_session
from rentspark.streaming.writers import AVAILABLE_NOW


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ConfigurationError as error:
        parser.error(str(error))


def _list_sources(options: argparse.Namespace) -> None:
    for name, source in SOURCES.items():
        print(
            f"{name:18} {source.description}: {' > '.join([*source.stages, source.sink])}"
        )


def _run_sources(options: argparse.Namespace) -> None:
    overrides = (options.sink, dict(options.stage), dict(options.set))
    sources = {name: SOURCES[name].overridden(*overrides) for name in options.sources}
    for name, stored_df in run_sources(
        get_application_session(), sources, options.input, options.output, sources
    ).items():
        print(f"{name}: {stored_df.count()} rows stored")


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:27} {job.__doc__.splitlines()[0]}")


def _run_jobs(options: argparse.Namespace) -> None:
    for name in options.jobs:
        result = run_job(get_application_session(), name, options.input, options.output)
        print(f"{name}: {result.read().count()} rows in {result.folders[0]}")


def _run_stream(options: argparse.Namespace) -> None:
    trigger = (
        AVAILABLE_NOW
        if options.once
        else {"processingTime": f"{options.every} seconds"}
    )
    STREAMS[options.stream](
        get_application_session(), options.input, options.output, trigger
    ).query.awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    print(
        f"{compact_landed_files(get_application_session(), options.input, options.output).count()} files compacted"
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_priority(text: str) -> tuple[str, int | None]:
    stage, priority = _parse_assignment(text)
    return stage, None if priority == "off" else int(priority)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentspark", description="Load and study landed rental offers with Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--input", required=True, help="folder to read from")
    io_parser.add_argument(
        "--output",
        required=True,
        help="folder for tables, quarantines, feeds and reports",
    )

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_sources, "show the sources with their stages and sinks")
    run_parser = add_command(
        "run",
        _run_sources,
        "run sources through their stages into their sinks",
        io_parser,
    )
    run_parser.add_argument("sources", nargs="+", choices=SOURCES, metavar="SOURCE")
    run_parser.add_argument(
        "--sink", choices=SINKS, help="use this sink instead of each source's own"
    )
    run_parser.add_argument(
        "--stage",
        action="append",
        default=[],
        type=_parse_priority,
        metavar="NAME=PRIORITY|off",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="SETTING=VALUE",
    )

    add_command("jobs", _list_jobs, "show the jobs and what they do")
    job_parser = add_command(
        "job", _run_jobs, "run jobs and keep their results", io_parser
    )
    job_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")

    stream_parser = add_command(
        "stream", _run_stream, "follow the input as it lands", io_parser
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--every", type=int, default=10, metavar="SECONDS", help="time between batches"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="work off what has landed, then stop"
    )

    add_command(
        "compact",
        _compact,
        "turn a folder of DAY/FETCH_ID.html files into a table",
        io_parser,
    )
    return parser
