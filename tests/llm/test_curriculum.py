"""Test source mixing: targets against iterative budget reallocation, and positions against schedule integrals."""

import random
from collections import Counter

import numpy as np
import pytest

from sweepframe.llm.curriculum import MixConfig, mix_sources, named_schedules, plan_mix
from sweepframe.llm.jobs import STANDARD_MIX
from sweepframe.operators import joins
from tests.helpers import to_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    index_by_key,
    make_dataframe,
    spaced_words,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_budget_allocation(sizes, weights, budget, epochs):
    targets, uncapped = {}, set(sizes)
    while True:
        words_per_weight = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        capped = {
            name
            for name in uncapped
            if words_per_weight * weights[name] > epochs * sizes[name]
        }
        if not capped:
            return targets | {
                name: words_per_weight * weights[name] for name in uncapped
            }
        targets |= {name: epochs * sizes[name] for name in capped}
        uncapped -= capped


def test_plan_meets_reallocated_targets_regardless_of_partitioning(
    spark, monkeypatch, session_setting
):
    rng = random.Random(0)
    doc_counts = {
        "hot": 400,
        "Z": 30,
        "a": 120,
        "é": 5,
        "": 200,
        "😀": 150,
        "\uffee": 90,
        None: 160,
    }
    source_names = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "word\t" * rng.randrange(60), name) for n, name in enumerate(source_names)
    ]
    rows += [(5000, None, "a"), (5001, "", "hollow"), (5002, "long " * 3000, "hot")]
    docs = make_dataframe(spark, [*rows, rows[0], (None, "no id", "a")], DOCS_SCHEMA)
    plan = index_by_key(plan_mix(docs, STANDARD_MIX))

    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, name in rows:
        size = len(spaced_words(text))
        assert plan[doc_id].size == size and plan[doc_id].taken in (0, size, 2 * size)
        sizes[name] += size
        sampled_words[name] += plan[doc_id].taken
        max_doc_sizes[name] = max(max_doc_sizes[name], size)
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_budget_allocation(
        sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted_sources)}, 1.5, 2
    )
    for doc_id, _, name in rows:
        assert (plan[doc_id].source_size, plan[doc_id].target) == (
            sizes[name],
            pytest.approx(targets[name]),
        )
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in sizes
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session_setting("spark.sql.shuffle.partitions", 17)
    assert index_by_key(plan_mix(docs.repartition(3), STANDARD_MIX)) == plan


def test_mixed_stream_follows_source_schedules(spark):
    schedules = {
        "rising": (0, 4),
        "falling": (3, 1),
        "pausing": (2, 0, 0, 2),
        "unused": (0,),
    }
    docs = make_dataframe(
        spark,
        [(n, "word", [*schedules, "steady"][n % 5]) for n in range(5000)],
        DOCS_SCHEMA,
    )
    stream = mix_sources(
        docs, MixConfig(named_schedules(schedules), budget=0.8), position="moment"
    ).collect()
    assert [row.moment for row in stream] == sorted(row.moment for row in stream)
    assert max(Counter(row.doc_id for row in stream).values()) == 2

    positions = (np.arange(6000) + 0.5) / 6000
    weights = {
        name: np.interp(positions, np.linspace(0, 1, len(knots)), knots)
        for name, knots in schedules.items()
    }
    weights["steady"] = np.ones(len(positions))
    words_per_weight = 4000 / sum(weights.values()).sum()
    for cutoff in (0.1, 0.35, 0.6, 0.85, 1):
        cumulative_counts = Counter(
            row.source for row in stream if row.moment <= cutoff
        )
        for name, weight in weights.items():
            assert cumulative_counts[name] == pytest.approx(
                words_per_weight * weight[positions < cutoff].sum(), abs=0.6
            )


def test_oversized_budget_repeats_documents_up_to_max_epochs(spark):
    docs = make_dataframe(
        spark, [(1, "a b", "x"), (2, "c", None), (3, None, "x")], DOCS_SCHEMA
    )
    stream = mix_sources(docs, MixConfig(budget=9, max_epochs=3))
    assert [row.doc_id for row in stream.collect()] == [1, 2] * 3
    assert_columns_preserved(stream, docs)
    assert to_tuples(mix_sources(docs.limit(0), MixConfig())) == []


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(
            make_dataframe(spark, [], DOCS_SCHEMA),
            MixConfig(named_schedules({"x": (1, -1)})),
        )
