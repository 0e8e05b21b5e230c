"""Small input tables with many edge cases. All data, including the malformed files, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import count, product

from sweepframe.functions.levels import GRID_COLUMNS
from sweepframe.models.experiments import standard_spec
from sweepframe.problems import CLASSIFICATION, PROBLEMS, REGRESSION
from tests.helpers import INF, NAN

_EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -0.0)
_EDGE_CASE_NAMES = (
    "SGD",
    "a1",
    "très profond",
    ' padded, "quoted" ',
    "two\nlines",
    "back\\slash",
    "",
)
_GRID = list(
    product(
        ("classification", "regression"),
        ("A1", "A2"),
        ("sgd", "momentum", "adabelief"),
        (0.1, 0.001),
        (16, 64),
    )
)


def _random_number(rng, edge_case_rate=0.04):
    return (
        rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < edge_case_rate
        else rng.randrange(-300, 300) / 64
    )


def _random_timestamp(rng):
    return datetime(2025, 3, 1) + timedelta(
        hours=12 * rng.randrange(4), microseconds=-rng.randrange(2)
    )


def _add_duplicates(rng, rows):
    """Add many copies of the first row and duplicate a sample with NaN replaced by null, then assign row IDs."""

    def nan_to_null(row):
        return {name: None if value is NAN else value for name, value in row.items()}

    rows = (
        rows
        + [rows[0]] * (len(rows) // 2)
        + [nan_to_null(row) for row in rng.sample(rows, len(rows) // 5)]
    )
    return [
        row | {"row_id": key}
        for row, key in zip(rows, rng.sample(range(-50, 10**4), len(rows)), strict=True)
    ]


def _generate_scans(rng):
    rows = []
    for _ in range(300):
        row = {name: _random_number(rng) for name in CLASSIFICATION.features}
        row["scanner_id"] = rng.choice([1, 1, 2, 2, 3, None])
        row["class_label"] = (
            rng.choice([None, -1]) if rng.random() < 0.1 else int((row["f1"] or 0) > 0)
        )
        rows.append(row | {"f4": 0.1} if row["scanner_id"] == 3 else row)
    zero_rows = [
        dict.fromkeys(CLASSIFICATION.features, zero) | {"class_label": 0}
        for zero in (0.0, -0.0)
    ]
    singleton_rows = [
        {
            "scanner_id": 8,
            "f1": -900.0,
            "f2": 1.0,
            "f3": 1.0,
            "f4": 1.0,
            "class_label": 1,
        },
        {"scanner_id": 9},
    ]
    return _add_duplicates(rng, rows + zero_rows + singleton_rows)


def _generate_buildings(rng):
    rows = [
        {name: _random_number(rng, 0.02) for name in REGRESSION.values}
        | {"orientation": 0.1}
        for _ in range(120)
    ]
    return _add_duplicates(
        rng, rows + [row | {"cooling_load": 99.0} for row in rows[:5]]
    )


def _generate_delivery(rng, buildings):
    designs = rng.choices(buildings, k=20) + 2 * _generate_buildings(rng)[:20]
    columns = [f"x{i}" for i in range(1, 9)] + ["y1", "y2"]
    rows = [
        {"row_id": key, "sent_at": _random_timestamp(rng)}
        | dict(zip(columns, map(design.get, REGRESSION.values), strict=True))
        for key, design in enumerate(designs)
    ]
    return rows[:-6], rows[4:] + [rows[10]] * 30


def _history(rng, length):
    loss = rng.choice([0.5, 1.0, 200.0])
    trend = rng.choice(["flat", "falling", "falling", "noisy", "noisy", "broken"])
    history = []
    for _ in range(length):
        loss += {
            "falling": -loss / rng.choice([4, 256]),
            "noisy": rng.randrange(-3, 4) / 4096,
        }.get(trend, 0)
        history.append(
            rng.choice([NAN, NAN, INF, -INF, loss]) if trend == "broken" else loss
        )
    return history


def _generate_settings(rng, point):
    return dict(zip(GRID_COLUMNS, point, strict=True)) | {
        "epochs": rng.choice([30, 40]),
        "patience": rng.choice([1, 3, 10]),
        "min_delta": rng.choice([0.0, 1 / 4096, 0.001]),
        "min_epochs_before_early_stop": rng.choice([0, 2, 20]),
    }


def _generate_record(rng, point):
    length = rng.choice([1, 2, 5, 30])
    return _generate_settings(rng, point) | {
        "early_stopping": rng.random() < 0.5,
        "test_loss": _random_number(rng, 0.3),
        "test_metric": _random_number(rng, 0.3),
        **{
            f"{name}_history": _history(rng, length)
            for name in ("train_loss", "val_loss", "val_metric")
        },
        "preprocessing_enabled": True,
        "scale_features": rng.random() < 0.5,
    }


def _generate_sweep(rng):
    edge_case_points = [
        (point[0], rng.choice(_EDGE_CASE_NAMES), rng.choice(_EDGE_CASE_NAMES), 0.5, 7)
        for point in rng.sample(_GRID, 5)
    ]
    return [
        _generate_record(rng, point)
        for point in rng.sample(_GRID, 46) + rng.sample(_GRID, 2) + edge_case_points
    ]


def _generate_run_records(rng):
    diverged_runs = [
        _generate_record(rng, point)
        | {"train_loss_history": [NAN], "val_loss_history": [NAN]}
        for point in _GRID
    ]
    tied_runs = [
        diverged_runs[0]
        | dict(zip(GRID_COLUMNS, point, strict=True))
        | {"val_loss_history": [1.0]}
        for point in _GRID
    ]
    sweeps = [
        _generate_sweep(rng),
        _generate_sweep(rng),
        _generate_sweep(rng),
        diverged_runs[:9],
        tied_runs[::-1],
        _generate_sweep(rng)[:1],
    ]
    run_ids = count(1)
    return [
        record
        | {
            "run_id": next(run_ids),
            "sweep_id": sweep_id,
            "finished_at": _random_timestamp(rng),
        }
        for sweep_id, records in enumerate(sweeps)
        for record in records
    ]


def _generate_result_files(rng):
    valid_bodies = [
        json.dumps(_generate_sweep(rng), indent=indent, ensure_ascii=bool(indent))
        for indent in (None, 1, None, 2)
    ]
    record = _generate_record(rng, _GRID[0])
    minimal_record = {
        name: record[name] for name in (*GRID_COLUMNS, "train_loss_history")
    } | {"val_loss_history": [NAN]}
    edge_cases = [
        [],
        [minimal_record | {"remark": {"any": [1]}}],
        record,
        [record, None],
        [record, record | {"val_loss_history": []}],
    ]
    bodies = [
        *valid_bodies,
        *valid_bodies,
        valid_bodies[0],
        *map(json.dumps, edge_cases),
        valid_bodies[1][:-200],
        valid_bodies[1] + "]",
        "",
        None,
        None,
    ]
    return [
        {
            "file_id": key,
            "sweep_id": key // 4 % 2,
            "written_at": _random_timestamp(rng),
            "body": body,
        }
        for key, body in enumerate(bodies)
    ]


def _generate_spec_files(rng):
    """Fuzz the standard specs by replacing one value with any JSON type, deleting it, or corrupting the text."""
    replacements = [
        None,
        True,
        0,
        1,
        4.0,
        -1,
        2**40,
        "4",
        "true",
        "MSE",
        "Dense",
        "TANH",
        " relu",
        [],
        {},
        [0],
        [{}],
    ]
    replacements += [
        ["Momentum_SGD", "sgd", "sgd", 3],
        [1, 1e-3, "0.1", None],
        [16, 16.0, 2**31],
    ]

    def find_mutation_targets(value):
        members = (
            value.items()
            if isinstance(value, dict)
            else enumerate(value) if isinstance(value, list) else ()
        )
        return [
            target
            for key, member in members
            for target in [(value, key), *find_mutation_targets(member)]
        ]

    bodies = []
    for _ in range(500):
        spec = json.loads(standard_spec(rng.choice(PROBLEMS), learning_rates=[0.1]))
        spec["architectures"] = {
            "très": spec["architectures"]["A1"][1:],
            "A1": spec["architectures"]["A1"],
        }
        container, key = rng.choice(find_mutation_targets(spec))
        container[key] = rng.choice(replacements)
        if rng.random() < 0.1:
            del container[key]
        bodies.append(json.dumps(spec, ensure_ascii=rng.random() < 0.5))
    valid = standard_spec(CLASSIFICATION)
    bodies += [
        valid,
        f" {valid}\n",
        f"[{valid}]",
        valid + "}",
        valid + valid,
        valid[:-1] + ",}",
        valid[:-9],
        "",
        "null",
        None,
    ]
    bodies += [
        valid.replace('"', "'"),
        valid.replace("0.0001", "NaN"),
        valid.replace('"epochs": 100', '"epochs": 1e2'),
    ]
    return [
        {
            "spec_id": key,
            "sweep_id": key % 8,
            "problem_name": rng.choice(PROBLEMS).name,
            "body": body,
        }
        for key, body in enumerate(bodies)
    ]


def _generate_scan_files(rng):
    integer_fields = ["1", "-2", "+3", "0"]
    valid_fields = integer_fields + [
        "1.5",
        "-0.0",
        ".5",
        "5.",
        "1e3",
        "1.5E-2",
        '"7"',
        " 7 ",
        ' "7" ',
        "",
        "NA",
        "NaN",
        '""',
        "  ",
    ]
    invalid_fields = [
        '"1,5"',
        "1,5",
        "word",
        "Infinity",
        "nan",
        "0x1F",
        "1d",
        "1e",
        "1 2",
        "٣",
    ]

    def generate_csv(choices, n_rows):
        rows = [
            [
                *rng.choices(choices, k=4),
                rng.choice(["0", "1", "1", "1.0", "2", "", '"0"']),
            ]
            for _ in range(n_rows)
        ]
        lines = [",".join(row) for row in rows] + rng.sample(
            ["", " ", "1,2,3", "f1,f2,f3,f4,class"], min(n_rows, 2)
        )
        line_sep = rng.choice(["\n", "\r\n"])
        return line_sep.join(
            ["f1,f2,f3,f4,class", *rng.sample(lines, len(lines))]
        ) + rng.choice(["", line_sep])

    bodies = [
        generate_csv(choices, n_rows)
        for choices in (integer_fields, valid_fields, 6 * valid_fields + invalid_fields)
        for n_rows in (0, 1, 3, 3, 3, 80)
    ]
    return [
        {"file_id": key, "body": text}
        for key, text in enumerate([*bodies, bodies[-1], None])
    ]


def _generate_live_runs(rng):
    run_starts = [
        _generate_settings(rng, rng.choice(_GRID))
        | {
            "run_id": 1000 + key,
            "sweep_id": key % 8,
            "started_at": _random_timestamp(rng),
        }
        for key in range(40)
    ]
    epoch_logs = []
    for run_id in [*range(1003, 1043), *range(1003, 1043, 5)]:
        length = rng.choice([1, 4, 30])
        drop_rate = rng.choice([0, 0, 0.3])
        for epoch, losses in enumerate(
            zip(_history(rng, length), _history(rng, length), strict=True), 1
        ):
            train_loss, val_loss = (
                None if rng.random() < 0.1 else loss for loss in losses
            )
            entry = {
                "run_id": run_id,
                "epoch": epoch * (700 if run_id % 10 == 4 else 1),
                "train_loss": train_loss,
            }
            if rng.random() >= drop_rate:
                epoch_logs.append(
                    entry
                    | {
                        "log_id": len(epoch_logs),
                        "val_loss": val_loss,
                        "logged_at": _random_timestamp(rng),
                    }
                )
    epoch_logs += rng.choices(epoch_logs, k=100)
    return run_starts, rng.sample(epoch_logs, len(epoch_logs))


def _generate_predictions(rng):
    rows = [
        {
            "prediction_id": key,
            "run_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 9999, rng.randrange(100)]),
            "split": rng.choice(["val", "test"]),
            "y_true": rng.choice([0.0, 1.0, _random_number(rng, 0.5)]),
            "y_pred": rng.choice(
                [0.0, 0.5, 1.0, rng.random(), _random_number(rng, 0.5)]
            ),
            "scored_at": _random_timestamp(rng),
        }
        for key in range(300)
    ]
    return rows + rng.choices(rows, k=50) + [rows[0]] * 150


def _generate_networks(rng):
    def random_matrix(inputs, units, scale, signed=True):
        return [
            [rng.uniform(-signed, 1) * scale for _ in range(units)]
            for _ in range(inputs)
        ]

    configs = [
        (0, ["sigmoid"]),
        (0, ["relu", "relu"]),
        (7, ["tanh", "linear"]),
        (7, []),
        (3, ["relu"]),
    ]
    rows = []
    for problem, (steps, hidden) in product(PROBLEMS, configs):
        n_features = len(problem.features)
        sizes = [n_features, *[3] * len(hidden), 1]
        activations = [*hidden, "sigmoid" if problem is CLASSIFICATION else "linear"]
        layers = [
            {
                "activation": activation,
                "w": random_matrix(*shape, 9.0 if steps == 3 else 0.4),
                "m": random_matrix(*shape, 0.01 * bool(steps)),
                "s": random_matrix(*shape, 0.001 * bool(steps), signed=False),
            }
            for activation, *shape in zip(
                activations, sizes[:-1], sizes[1:], strict=True
            )
        ]
        scaler = {
            "feature_mean": random_matrix(1, n_features, 1.0)[0],
            "feature_std": [2.0] * n_features,
        }
        metadata = {
            "network_id": 50 - len(rows),
            "problem_name": problem.name,
            "architecture": "-".join(hidden),
        }
        rows.append(metadata | scaler | {"steps_done": steps, "layers": layers})
    return rows


def generate_tables(seed=1):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    buildings = _generate_buildings(rng)
    features, targets = _generate_delivery(rng, buildings)
    run_starts, epoch_logs = _generate_live_runs(rng)
    return {
        "banknote_scans": _generate_scans(rng),
        "buildings": buildings,
        "building_features": features,
        "building_targets": targets,
        "scan_files": _generate_scan_files(rng),
        "spec_files": _generate_spec_files(rng),
        "run_records": _generate_run_records(rng),
        "result_files": _generate_result_files(rng),
        "run_starts": run_starts,
        "epoch_logs": epoch_logs,
        "prediction_logs": _generate_predictions(rng),
        "networks": _generate_networks(rng),
    }
