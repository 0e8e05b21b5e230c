"""Workflows that run the three stages of a study on any input tables: sweep, analysis and comparison.

The stages exchange data through result files. The analysis and comparison reports take one row per
file, with its ``file_id`` and its JSON ``body``.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.functions.histories import Tolerance
from sweepframe.functions.levels import GRID_COLUMNS
from sweepframe.models.batching import StepBudget
from sweepframe.models.catalog import networks_to_df
from sweepframe.models.experiments import (
    Experiment,
    experiments_from_specs,
    run_experiments,
)
from sweepframe.models.training import finite_or_none
from sweepframe.operators import comparisons, leaderboards, profiles, run_facts
from sweepframe.operators.exploration import get_exploratory_table_builders
from sweepframe.operators.ordering import DEFAULT_SEED
from sweepframe.operators.preparation import PreparedDataset
from sweepframe.problems import Problem
from sweepframe.runtime import materialize, create_local_dataframe
from sweepframe.sources.csv_text import parse_sample_lines
from sweepframe.sources.outputs import Output, publish_tables, write_tables
from sweepframe.sources.results import (
    RECORD_FIELDS,
    SUMMARY_FIELDS,
    damaged_files,
    explode_file_records,
    parse_result_files,
)

SIZE_COLUMNS = ("train_rows", "test_rows", "batch_rows")
SCORE_COLUMNS = ("best_epoch", "best_val_loss", "test_loss", "test_metric")

_COLUMN_TYPES = (
    RECORD_FIELDS
    | dict.fromkeys(SIZE_COLUMNS, "bigint")
    | {"run_no": "int", "setting": "string"}
)


def records_to_dataframe(
    spark: SparkSession, records: Iterable[dict], columns: Sequence[str]
) -> DataFrame:
    """Build a DataFrame from the given fields of completed run records, replacing non-finite floats with null."""

    def sanitize_value(value: object) -> object:
        return finite_or_none(value) if isinstance(value, float) else value

    rows = [[sanitize_value(record[name]) for name in columns] for record in records]
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
    )


def write_data_report(
    dataset: PreparedDataset, folder: str, explore: bool = False
) -> None:
    """Write a dataset's ``row_counts`` from data preparation, along with its ``missing_values`` and ``statistics``.

    If ``explore`` is set, also write the exploratory tables for the training split.
    """
    builders = {
        "row_counts": dataset.row_counts,
        "missing_values": lambda: profiles.missing_values(
            dataset.cleaned, dataset.problem.values
        ),
        "statistics": lambda: profiles.describe(
            dataset.cleaned, dataset.problem.values
        ),
    }
    publish_tables(
        dataset.rows.sparkSession,
        folder,
        builders | (get_exploratory_table_builders(dataset) if explore else {}),
    )


def run_sweep(
    tables: Mapping[Problem, DataFrame],
    specs: Mapping[Problem, str],
    folder: str,
    seed: int = DEFAULT_SEED,
    max_steps: StepBudget = None,
    explore: bool = False,
) -> DataFrame:
    """Validate the specs, train and test every grid point, and return one row per run.

    Writes ``summary`` (CSV), ``results`` (a result file), the trained ``networks``, whose ids are
    the run numbers, and a report from :func:`write_data_report` under ``data/<problem>``. Batch sizes
    follow the specs unless ``max_steps`` limits the number of updates per epoch.
    """
    spark = next(iter(tables.values())).sparkSession
    return _execute_sweep(
        tables, experiments_from_specs(spark, specs), folder, seed, max_steps, explore
    )


def sweep_csv_files(
    files_df: DataFrame,
    problem: Problem,
    spec: str,
    folder: str,
    seed: int = DEFAULT_SEED,
    max_steps: StepBudget = None,
) -> DataFrame:
    """Run a sweep like :func:`run_sweep`, with exploration, on raw CSV files with a ``file_id`` and a ``body``.

    Malformed lines are quarantined in ``bad_lines`` and do not fail the job.
    """
    experiments = experiments_from_specs(files_df.sparkSession, {problem: spec})
    lines_df = materialize(parse_sample_lines(files_df, problem))
    bad_lines_df = lines_df.filter("status = 'bad'").drop("status", *problem.values)
    write_tables(files_df.sparkSession, folder, {"bad_lines": bad_lines_df})
    samples_df = lines_df.filter("status = 'good'").withColumn(
        problem.key, F.xxhash64("file_id", "line_no")
    )
    return _execute_sweep(
        {problem: samples_df}, experiments, folder, seed, max_steps, explore=True
    )


def _execute_sweep(
    tables: Mapping[Problem, DataFrame],
    experiments: Sequence[Experiment],
    folder: str,
    seed: int,
    max_steps: StepBudget,
    explore: bool,
) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    results = run_experiments(tables, experiments, seed, max_steps)
    records = [
        {"run_no": run_no, **result.record()}
        for run_no, result in enumerate(results, 1)
    ]
    networks = [
        result.saved_network(run_no) for run_no, result in enumerate(results, 1)
    ]

    Output(spark, f"{folder}/summary", "csv").write(
        records_to_dataframe(spark, records, SUMMARY_FIELDS).coalesce(1)
    )
    Output(spark, f"{folder}/results", "text").write(
        create_local_dataframe(spark, [(json.dumps(records),)], "body string")
    )
    Output(spark, f"{folder}/networks").write(networks_to_df(spark, networks))
    for name, dataset in {
        result.data.problem.name: result.data for result in results
    }.items():
        write_data_report(dataset, f"{folder}/data/{name}", explore)
    return records_to_dataframe(
        spark,
        records,
        (
            "run_no",
            *GRID_COLUMNS,
            "train_rows",
            "batch_rows",
            "epochs_ran",
            *SCORE_COLUMNS,
        ),
    )


def write_analysis(
    files_df: DataFrame, folder: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Rank the optimizers and architectures in each result file, and return the summaries.

    Writes ``summaries`` (per problem and combined), each file's ``answers``, human-readable
    ``pages`` that combine the two, and ``damaged_files``.
    """
    spark = files_df.sparkSession
    parsed_df = materialize(
        run_facts.condense_records(parse_result_files(files_df), tolerance)
    )
    summaries_df = Output(spark, f"{folder}/summaries").publish(
        leaderboards.summarize_files(explode_file_records(parsed_df))
    )
    tables = {
        "answers": leaderboards.build_file_answers(summaries_df),
        "pages": leaderboards.render_file_pages(summaries_df),
        "damaged_files": damaged_files(parsed_df),
    }
    write_tables(spark, folder, tables)
    return summaries_df


def write_comparisons(
    files_df: DataFrame,
    folder: str,
    requested_comparisons: Sequence[
        comparisons.Comparison
    ] = comparisons.STANDARD_COMPARISONS,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Run the requested matched comparisons within each result file, and return the compared runs.

    Writes ``compared_runs``, their ``loss_curves``, the ``verdicts`` with their settings and metrics,
    ``mismatches`` (comparisons with a missing or duplicate run), and ``damaged_files``.
    """
    spark = files_df.sparkSession
    parsed_df = materialize(
        comparisons.build_file_lineups(
            parse_result_files(files_df), requested_comparisons, tolerance
        )
    )
    lineups_df = comparisons.explode_file_lineups(parsed_df)
    runs_df = comparisons.explode_matched_runs(lineups_df)
    keys = ["file_id", "comparison", "position"]
    compared_df = runs_df.select(
        *keys,
        "epochs_ran",
        *comparisons.CRITERIA,
        "is_fastest",
        "lowest_train",
        "lowest_val",
    )
    tables = {
        "compared_runs": compared_df,
        "loss_curves": run_facts.curves(runs_df, keys),
        "verdicts": comparisons.build_detailed_verdicts(lineups_df),
        "mismatches": comparisons.find_mismatches(lineups_df),
        "damaged_files": damaged_files(parsed_df),
    }
    write_tables(spark, folder, tables)
    return Output(spark, f"{folder}/compared_runs").latest(compared_df.schema)
