"""Command-line interface: run a built-in job, or sweep, analyse and compare your own files."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sweepframe.functions.histories import Tolerance
from sweepframe.jobs import all_jobs
from sweepframe.models.experiments import experiments_from_specs, standard_spec
from sweepframe.operators.comparisons import STANDARD_COMPARISONS, find_comparisons
from sweepframe.operators.ordering import DEFAULT_SEED
from sweepframe.problems import PROBLEMS
from sweepframe.session import build_session
from sweepframe.sources.files import read_sample_csv, read_whole_files
from sweepframe.sources.outputs import Output
from sweepframe.workflows import run_sweep, write_analysis, write_comparisons


def _run_named_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = all_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, options.data, output_dir=options.output)
        if accepts_output_dir
        else job(spark, options.data)
    )
    return Output(spark, f"{options.output}/result").publish(result)


def _run_sweep_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables, specs = {}, {}
    for problem in PROBLEMS:
        samples_path = getattr(options, problem.name)
        spec_path = getattr(options, f"{problem.name}_spec")
        if samples_path:
            tables[problem] = read_sample_csv(
                spark, samples_path, problem.values, problem.key
            )
            specs[problem] = (
                spec_path.read_text(encoding="utf-8")
                if spec_path
                else standard_spec(problem)
            )
    return run_sweep(
        tables, specs, options.output, options.seed, options.max_steps, options.explore
    )


def _read_result_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read result files and save their metadata. For a sweep's ``results`` directory, use only the latest version."""
    *_, latest_path = (
        options.results,
        *Output(spark, options.results).versions().values(),
    )
    files = read_whole_files(spark, latest_path)
    Output(spark, f"{options.output}/files").write(files.drop("body"))
    return files


def _run_analyse_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_analysis(
        _read_result_files(spark, options),
        options.output,
        Tolerance(options.tolerance, options.floor),
    )


def _run_compare_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    spec_paths = {
        problem: getattr(options, f"{problem.name}_spec") for problem in PROBLEMS
    }
    comparisons = STANDARD_COMPARISONS
    if specs := {
        problem: path.read_text(encoding="utf-8")
        for problem, path in spec_paths.items()
        if path
    }:
        comparisons = find_comparisons(
            experiment.grid_point for experiment in experiments_from_specs(spark, specs)
        )
    tolerance = Tolerance(options.tolerance, options.floor)
    return write_comparisons(
        _read_result_files(spark, options), options.output, comparisons, tolerance
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sweepframe", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made jobs")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine, with this many cores"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
        return subparser

    run = add_command("run", _run_named_job, "run a ready-made job and save its result")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder that holds the input tables")

    sweep = add_command(
        "sweep",
        _run_sweep_command,
        "train and test a hyperparameter grid on CSV samples",
    )
    for problem in PROBLEMS:
        sweep.add_argument(
            f"--{problem.name}",
            metavar="CSV",
            help=f"columns in order: {', '.join(problem.values)}",
        )
        sweep.add_argument(
            f"--{problem.name}-spec",
            metavar="JSON",
            type=Path,
            help="default: the standard grid",
        )
    sweep.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sweep.add_argument(
        "--max-steps",
        type=int,
        help="grow batches to keep an epoch within so many updates",
    )
    sweep.add_argument(
        "--explore",
        action="store_true",
        help="also write exploratory tables of the train rows",
    )

    analyse = add_command(
        "analyse", _run_analyse_command, "rank the optimizers and architectures of runs"
    )
    compare = add_command(
        "compare", _run_compare_command, "compare runs that differ in one factor"
    )
    for report in (analyse, compare):
        report.add_argument("results", help="a JSON result file, or a folder of them")
        report.add_argument(
            "--tolerance",
            type=float,
            default=Tolerance().relative,
            help="of convergence, as a share",
        )
        report.add_argument(
            "--floor",
            type=float,
            default=Tolerance().floor,
            help="least absolute tolerance",
        )
    for problem in PROBLEMS:
        compare.add_argument(
            f"--{problem.name}-spec",
            metavar="JSON",
            type=Path,
            help="compare this spec's levels",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    if options.command == "sweep" and not any(
        getattr(options, problem.name) for problem in PROBLEMS
    ):
        parser.error("a sweep needs the samples of at least one problem")
    options.action(build_session(options.local_cores), options).show(
        options.show, truncate=40
    )
