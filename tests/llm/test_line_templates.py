"""Tests for template mining, using hand-written pages and a reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

from sweepframe.llm.line_templates import (
    TemplateRule,
    drop_template_lines,
    find_recurring_lines,
)
from sweepframe.operators import joins
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    index_by_key,
    make_dataframe,
    generate_words,
)


def reference_line_templates(rows, rule):
    def parse_fields(line):
        tokens = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in line.split()
        ]
        return [
            ((len(tokens), *tokens[: rule.depth]), position, token)
            for position, token in enumerate(tokens)
        ]

    def extract_template(line):
        literal_supports = sorted(
            (support[field] for field in parse_fields(line) if field[2] != "<*>"),
            reverse=True,
        )
        if not literal_supports:
            return " ".join(line.split())
        line_support = literal_supports[
            math.ceil(rule.similarity * len(literal_supports)) - 1
        ]
        min_support = max(rule.min_documents, line_support // 2 + 1)
        return line_support >= min_support and " ".join(
            field[2] if support[field] >= min_support else "<*>"
            for field in parse_fields(line)
        )

    lines = [
        (doc_id, line_no, line)
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    ]
    support = Counter(
        field
        for _, line in {(doc_id, line) for doc_id, _, line in lines}
        for field in parse_fields(line)
    )
    locations = defaultdict(list)
    for doc_id, line_no, line in lines:
        locations[extract_template(line)].append((doc_id, line_no))
    doc_freq = {
        template: len(dict(locs)) for template, locs in locations.items() if template
    }
    return [
        (*loc, template, n)
        for template, n in doc_freq.items()
        if n >= rule.min_documents
        for loc in locations[template]
    ]


def test_drops_templates_with_variable_fields_and_preserves_prose(spark):
    # Synthetic page boilerplate, names and email addresses.
    bodies = [f"It was the {' '.join(generate_words(n, 9))}" for n in range(12)]
    page_template = "Page {0} of 12\r\n{1}\n\nThis story was filed by {2} in the archive\nMail u{0}@example.com today"
    rows = [
        (n, page_template.format(n, body, "ann" if n < 5 else generate_words(n, 1)[0]))
        for n, body in enumerate(bodies)
    ]
    long_text = (
        "\n".join(" ".join(generate_words(-n, 8)) for n in range(20, 9000))
        + "\n"
        + "wide " * 100_000
    )
    rows += [(20, None), (21, ""), (22, "Page 3 of 9"), (23, "again and again\n" * 9)]
    rows += [(24, long_text + "\nPage 1 of 1")]
    docs = make_dataframe(spark, [*rows, *[rows[-2]] * 5, (None, "no id")])

    cleaned_df = drop_template_lines(docs, dropped="dropped")
    actual = {
        doc_id: (row.text, row.dropped)
        for doc_id, row in index_by_key(cleaned_df).items()
    }
    assert actual == {n: (body + "\n", [0, 3, 4]) for n, body in enumerate(bodies)} | {
        20: (None, []),
        21: ("", []),
        22: ("", [0]),
        23: (rows[-2][1], []),
        24: (long_text, [8981]),
    }
    assert_columns_preserved(cleaned_df.drop("dropped"), docs)


def test_templates_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(5)
    rule = TemplateRule(depth=2, similarity=0.75, min_documents=3)

    def generate_line():
        tokens = ["a", "b", "c", "d", "e", "7", "x9"]
        return " ".join(rng.choices(tokens, [20, 8, 4, 2, 1, 4, 1], k=rng.randrange(8)))

    rows = [(n, "\n".join(generate_line() for _ in range(6))) for n in range(120)]
    expected = reference_line_templates(rows, rule)
    assert 100 < len(expected) < 600
    assert_same_rows(find_recurring_lines(make_dataframe(spark, rows), rule), expected)


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(drop_template_lines(make_dataframe(spark, []))) == []
