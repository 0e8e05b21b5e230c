"""Test raw CSV and JSON spec parsing against Python's csv and json modules."""

import csv
import json
import re
from collections import Counter
from itertools import pairwise, product

from sweepframe.functions.levels import GRID_COLUMNS
from sweepframe.plans.datasets import ingest
from sweepframe.plans.runs import specs
from tests.helpers import assert_same_rows, load_table, published, to_tuples

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MOMENTUM_ALIASES = ("momentum", "momentumsgd", "momentum_sgd")
UPDATE_RULE_BY_OPTIMIZER = {"sgd": "sgd", "adabelief": "adabelief"} | dict.fromkeys(
    MOMENTUM_ALIASES, "momentum"
)


def load_csv_files(data_dir):
    """Yield the ID and parsed rows of each non-empty CSV file, with null fields as None."""
    for file in load_table(data_dir, "scan_files"):
        if file["body"]:
            reader = csv.reader(file["body"].splitlines(), skipinitialspace=True)
            rows = [[field.strip() for field in row] for row in reader]
            yield file["file_id"], [
                [None if field in ("", "NA", "NaN") else field for field in row]
                for row in rows
            ]


def test_loading_csv_accounts_for_every_line(spark, data_dir, tmp_path):
    valid_counts = Counter()
    bad_lines = []
    skipped_count = 0
    for file_id, lines in load_csv_files(data_dir):
        for line_no, line in enumerate(lines, 1):
            if line_no == 1 or not line:
                skipped_count += 1
            elif (
                len(line) == 5
                and all(DECIMAL_PATTERN.fullmatch(x or "0") for x in line)
                and float(line[4] or 0) in (0, 1)
            ):
                valid_counts[
                    *(x and float(x) for x in line[:4]), line[4] and int(float(line[4]))
                ] += 1
            else:
                bad_lines.append((file_id, line_no))

    cleaned_df = ingest.load_and_clean_csv(spark, data_dir, str(tmp_path))
    assert_same_rows(
        cleaned_df, [(*values, count) for values, count in valid_counts.items()]
    )
    assert_same_rows(
        published(spark, tmp_path, "bad_lines").select("file_id", "line_no"), bad_lines
    )
    status_counts = +Counter(
        good=valid_counts.total(), bad=len(bad_lines), skipped=skipped_count
    )
    assert_same_rows(published(spark, tmp_path, "line_counts"), status_counts.items())
    assert to_tuples(published(spark, tmp_path, "row_counts")) == [
        (
            valid_counts.total(),
            len(valid_counts),
            valid_counts.total() - len(valid_counts),
        )
    ]
    assert (
        published(spark, tmp_path, "missing_values").count()
        == published(spark, tmp_path, "statistics").count()
        == 5
    )


def test_inferred_column_types(spark, data_dir):
    expected = []
    for file_id, (header, *lines) in load_csv_files(data_dir):
        for column_index, name in enumerate(header):
            fields = [line[column_index] for line in lines if len(line) == len(header)]
            non_null_fields = [field for field in fields if field]
            if not fields or not all(map(DECIMAL_PATTERN.fullmatch, non_null_fields)):
                data_type = "string"
            else:
                data_type = (
                    "integer"
                    if all(field and field.lstrip("+-").isdigit() for field in fields)
                    else "double"
                )
            expected.append(
                (file_id, column_index + 1, name, data_type, len(non_null_fields))
            )
    assert_same_rows(ingest.infer_csv_types(spark, data_dir), expected)


def is_valid(spec):
    def is_valid_count(value, minimum=1):
        return type(value) is int and value >= minimum

    def is_non_empty(value, expected_type):
        return type(value) is expected_type and len(value) > 0

    def is_valid_layer(layer):
        has_supported_activation = layer["activation"].lower() in (
            "relu",
            "sigmoid",
            "tanh",
            "linear",
        )
        return (
            layer["type"].lower() == "dense"
            and is_valid_count(layer["units"])
            and has_supported_activation
        )

    losses_by_task = {
        "classification": ("bce", "binary_crossentropy", "binary_cross_entropy"),
        "regression": ("mse",),
    }
    experiments = spec["experiments"]
    preprocessing = spec["preprocessing"]
    architectures = spec["architectures"]
    return (
        spec["loss"].lower() in losses_by_task[spec["task_type"]]
        and all(
            map(
                is_valid_count,
                (
                    spec["input_dimension"],
                    experiments["epochs"],
                    experiments["patience"],
                ),
            )
        )
        and {
            type(flag)
            for flag in (
                preprocessing["enabled"],
                preprocessing["scale_features"],
                experiments["early_stopping"],
            )
        }
        == {bool}
        and is_non_empty(architectures, dict)
        and all(
            is_non_empty(layers, list) and all(map(is_valid_layer, layers))
            for layers in architectures.values()
        )
        and all(
            is_non_empty(experiments[name], list)
            for name in ("optimizers", "learning_rates", "batch_sizes")
        )
        and type(experiments["min_delta"]) in (int, float)
        and experiments["min_delta"] >= 0
        and is_valid_count(experiments["min_epochs_before_early_stop"], minimum=0)
        and experiments["min_epochs_before_early_stop"] <= experiments["epochs"]
    )


def load_valid_specs(data_dir):
    for file in load_table(data_dir, "spec_files"):
        try:
            spec = json.loads(file["body"], parse_constant=int)
            valid = is_valid(spec)
        except (ValueError, TypeError, KeyError, AttributeError):
            valid = False
        if valid:
            yield file, spec


def expand_hyperparameter_grid(file, spec):
    experiments = spec["experiments"]
    grid = product(
        spec["architectures"].items(),
        experiments["optimizers"],
        experiments["learning_rates"],
        experiments["batch_sizes"],
    )
    for run_number, ((name, layers), optimizer, learning_rate, batch_size) in enumerate(
        grid, 1
    ):
        optimizer = optimizer if type(optimizer) is str else None
        learning_rate = (
            float(learning_rate) if type(learning_rate) in (int, float) else None
        )
        batch_size = (
            batch_size
            if type(batch_size) is int and -(2**31) <= batch_size < 2**31
            else None
        )
        run_key = (
            file["sweep_id"],
            file["problem_name"],
            name,
            optimizer,
            learning_rate,
            batch_size,
        )
        yield file["spec_id"], run_number, *run_key, UPDATE_RULE_BY_OPTIMIZER.get(
            str(optimizer).lower()
        ), len(layers) - 1


def get_layer_shapes(spec, layers):
    return list(
        pairwise([spec["input_dimension"], *(layer["units"] for layer in layers)])
    )


def test_spec_validation(spark, data_dir, tmp_path):
    valid_ids = {file["spec_id"] for file, _ in load_valid_specs(data_dir)}
    spec_ids = [file["spec_id"] for file in load_table(data_dir, "spec_files")]
    actual_df = specs.validate_specs(spark, data_dir, str(tmp_path)).selectExpr(
        "spec_id", "valid", "reason IS NULL"
    )
    assert_same_rows(
        actual_df,
        [(spec_id, spec_id in valid_ids, spec_id in valid_ids) for spec_id in spec_ids],
    )
    assert published(spark, tmp_path, "rejected").count() == len(spec_ids) - len(
        valid_ids
    )


def test_grid_runs_are_numbered_in_spec_order(spark, data_dir):
    expected = [
        row
        for file, spec in load_valid_specs(data_dir)
        for row in expand_hyperparameter_grid(file, spec)
    ]
    assert_same_rows(specs.experiment_grid(spark, data_dir), expected, rel=0, abs=0)


def test_preflight(spark, data_dir):
    expected = []
    for file, spec in load_valid_specs(data_dir):
        experiments, architectures, run_count = (
            spec["experiments"],
            spec["architectures"].values(),
            len(list(expand_hyperparameter_grid(file, spec))),
        )
        max_weight_count = max(
            sum(inputs * units for inputs, units in get_layer_shapes(spec, layers))
            for layers in architectures
        )
        flags = (
            spec["input_dimension"]
            == {"classification": 4, "regression": 8}[file["problem_name"]],
            all(
                str(name).lower() in UPDATE_RULE_BY_OPTIMIZER
                for name in experiments["optimizers"]
            ),
            all(type(size) is int and size >= 1 for size in experiments["batch_sizes"]),
            all(layers[-1]["units"] == 1 for layers in architectures),
        )
        expected.append(
            (
                file["spec_id"],
                run_count,
                run_count * experiments["epochs"],
                max_weight_count,
                *flags,
            )
        )
    assert_same_rows(specs.spec_preflight(spark, data_dir), expected)


def test_architecture_layers(spark, data_dir):
    expected = [
        (
            file["spec_id"],
            name,
            k + 1,
            inputs,
            units,
            layers[k]["activation"].lower(),
            inputs * units,
        )
        for file, spec in load_valid_specs(data_dir)
        for name, layers in spec["architectures"].items()
        for k, (inputs, units) in enumerate(get_layer_shapes(spec, layers))
    ]
    assert_same_rows(specs.architecture_layers(spark, data_dir), expected)


def test_pending_runs(spark, data_dir):
    finished_keys, started_keys = (
        {
            tuple(row[name] for name in ("sweep_id", *GRID_COLUMNS))
            for row in load_table(data_dir, table)
        }
        for table in ("run_records", "run_starts")
    )
    spec_id_by_key = {}
    for file, spec in sorted(
        load_valid_specs(data_dir), key=lambda pair: pair[0]["spec_id"]
    ):
        for row in expand_hyperparameter_grid(file, spec):
            spec_id_by_key.setdefault(row[2:8], file["spec_id"])
    expected = [
        (*key, spec_id_by_key[key], key in started_keys)
        for key in spec_id_by_key.keys() - finished_keys
        if None not in key
    ]
    assert_same_rows(specs.pending_runs(spark, data_dir), expected)
