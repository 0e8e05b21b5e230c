"""Registry of built-in jobs and the reference SQL for their results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from sweepframe.plans.datasets import ingest, preparation, profiling
from sweepframe.plans.networks import experiments, fitting, scoring
from sweepframe.plans.runs import analysis, logs, records, specs
from sweepframe.streaming import runs, samples

_BATCH_MODULES = (
    ingest,
    preparation,
    profiling,
    scoring,
    fitting,
    experiments,
    specs,
    records,
    analysis,
    logs,
)
_STREAM_MODULES = (samples, runs)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def all_jobs() -> dict[str, Callable]:
    """Return all jobs (the public functions of the job modules), keyed by name."""
    return {
        name: member
        for module in (*_BATCH_MODULES, *_STREAM_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_duckdb_statements() -> dict[str, str]:
    """Load the DuckDB query over the input tables for each job that has a SQL equivalent.

    The SQL files are stored next to the jobs. A ``{{name}}`` placeholder expands to ``name.sql`` as a subquery.
    """
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in all_jobs() if name in templates}
