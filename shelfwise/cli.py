"""Command-line interface: ``python -m shelfwise list`` and ``python -m shelfwise run JOB ...``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import date

from shelfwise.config import Rules
from shelfwise.jobs import Job, discover_jobs
from shelfwise.session import build_session
from shelfwise.sources.tables import WRITE_OPTIONS, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, or run one and write its result."""
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    job = jobs[args.job]
    cli_options = {"out_dir": args.out, "run_date": args.run_date, "rules": args.rules}
    job_params = inspect.signature(job).parameters
    options = {name: value for name, value in cli_options.items() if name in job_params}
    path = f"{args.out}/results/{args.job}"
    write_table(
        job(build_session(args.master), args.data, **options), path, args.format
    )
    print(f"Wrote {path}")


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Replenishment jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs, metavar="JOB", help="a name shown by 'list'")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", required=True, help="folder for this job's tables and result"
    )
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    run.add_argument(
        "--rules", type=_read_rules, default=Rules(), help="TOML file of buying rules"
    )
    run.add_argument(
        "--format", choices=WRITE_OPTIONS, default="parquet", help="of the result"
    )
    run.add_argument("--master", help="Spark master, unless spark-submit names one")
    return parser


def _read_rules(path: str) -> Rules:
    try:
        with open(path, "rb") as file:
            return Rules.from_mapping(tomllib.load(file))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
