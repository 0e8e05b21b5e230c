"""Tests for licence matching and inheritance, using a synthetic file tree."""

import math
import textwrap
from collections import Counter
from statistics import mean

import pytest

from sweepframe.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from sweepframe.llm.licenses import scan_licenses
from sweepframe.operators import joins
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import index_by_key, make_dataframe, plain_words, generate_words

FILES_SCHEMA = "doc_id long, path string, text string"
BODY = " ".join(generate_words(0, 200))


def get_longest_template(license_id):
    return max(
        (template for spdx, template in TEMPLATES if spdx == license_id), key=len
    )


def test_detects_every_template_in_a_rewrapped_comment(spark):
    headers = (
        "\n".join(f" * {line}" for line in textwrap.wrap(template.upper(), 50))
        for _, template in TEMPLATES
    )
    rows = [
        (n, f"{n}.c", f"/*\n{header}\n */\n{BODY}") for n, header in enumerate(headers)
    ]
    actual = index_by_key(scan_licenses(make_dataframe(spark, rows, FILES_SCHEMA)))
    assert [(actual[n].license, actual[n].cosine) for n in range(len(rows))] == [
        (spdx, 1.0) for spdx, _ in TEMPLATES
    ]


def test_matches_reworded_notices_but_not_incidental_mentions(spark):
    customized_bsd = get_longest_template("BSD-3-Clause").replace(
        "the copyright holder", "Acme"
    )
    cases = {
        "This project is released under the MIT license": "MIT",
        "Copyright 2020 Ann Other. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Content is available under CC BY-SA 4.0": "CC-BY-SA-4.0",
        f"All rights reserved.\n\n{customized_bsd}": "BSD-3-Clause",
        f"{BODY}\n" * 3000 + "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "You may not use the public road without a license.": None,
        "The version of the work is 2.0": None,
        "the\nof the\nlicense": None,
    }
    actual = index_by_key(
        scan_licenses(
            make_dataframe(
                spark, [(n, None, text) for n, text in enumerate(cases)], FILES_SCHEMA
            )
        )
    )
    assert [actual[n].license for n in range(len(cases))] == list(cases.values())


def test_score_equals_tf_idf_cosine_similarity(spark):
    templates = [("A", "share this work freely freely"), ("B", "keep this work secret")]
    text = "Share, share this work freely today"
    doc_freq = Counter(
        word for _, template in templates for word in set(template.split())
    )
    idf = {word: 1 + math.log(2 / count) for word, count in doc_freq.items()}
    idf["today"] = mean(
        idf[word] for _, template in templates for word in template.split()
    )

    def vectorize(document):
        return {
            word: (1 + math.log(n)) * idf[word]
            for word, n in Counter(plain_words(document)).items()
        }

    a, b = vectorize(text), vectorize(templates[0][1])
    cosine = (
        sum(a[word] * b.get(word, 0) for word in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )
    actual = scan_licenses(
        make_dataframe(spark, [(1, "x", text)], FILES_SCHEMA), templates
    ).first()
    assert (actual.license, actual.cosine) == ("A", pytest.approx(cosine, abs=1e-6))


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_files_inherit_from_the_nearest_license_file(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    file_tree = [
        (
            1,
            "a/LICENSE",
            f"Copyright 2020 Ann Other\n\n{get_longest_template('MIT')}",
            "MIT",
            "declared",
            1,
        ),
        (2, "a/src/deep/x.py", BODY, "MIT", "inherited", 1),
        (3, "/a//y.py", None, "MIT", "inherited", 1),
        (4, "a/z.py", "# SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "declared", 4),
        (
            5,
            "a/lib/COPYING.txt",
            get_longest_template("GPL-2.0"),
            "GPL-2.0",
            "declared",
            5,
        ),
        (6, "a/lib/licence.md", get_longest_template("ISC"), "ISC", "declared", 6),
        (7, "a/lib/sub/x.c", "", "GPL-2.0", "inherited", 5),
        (8, "a/odd/LICENSE", BODY, "NOASSERTION", "declared", 8),
        (9, "a/odd/x.c", BODY, "NOASSERTION", "inherited", 8),
        (10, "a/library/licensed.c", BODY, "MIT", "inherited", 1),
        (11, "ab/x.c", BODY, "Unlicense", "inherited", 12),
        (
            12,
            "UNLICENSE",
            get_longest_template("Unlicense"),
            "Unlicense",
            "declared",
            12,
        ),
        (13, None, BODY, None, None, None),
    ]
    rows = [row[:3] for row in file_tree]
    result_df = scan_licenses(
        make_dataframe(spark, [*rows, rows[0], (None, "a/b", "")], FILES_SCHEMA)
    )
    assert_same_rows(
        result_df.drop("path", "cosine"), [(row[0], *row[3:]) for row in file_tree]
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(scan_licenses(make_dataframe(spark, [], FILES_SCHEMA))) == []
