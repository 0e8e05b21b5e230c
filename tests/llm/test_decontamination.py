"""Test suffix-array decontamination against a brute-force comparison of all position pairs."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sweepframe.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_suffix_array,
)
from tests.helpers import to_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    index_by_key,
    make_dataframe,
    plain_words,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def find_maximal_matches(text, items, window):
    words, matches = plain_words(text), []
    for item_id, item in ((item_id, plain_words(item)) for item_id, item in set(items)):
        for doc_pos, item_pos in (
            (i, j) for i in range(len(words)) for j in range(len(item))
        ):
            if doc_pos and item_pos and words[doc_pos - 1] == item[item_pos - 1]:
                continue
            pairs = zip(words[doc_pos : doc_pos + len(item)], item[item_pos:])
            length = [*(a == b for a, b in pairs), False].index(False)
            if length >= min(window, len(item)):
                matches.append(
                    (doc_pos, length, "" if item_id is None else str(item_id), item_pos)
                )
    return sorted(matches)


@given(st.lists(st.sampled_from((0, 1, 1, 1, 2, 2**30)), max_size=200))
@settings(deadline=None)
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int32)).tolist() == expected


@pytest.mark.parametrize("benchmark_bytes", [1 << 20, 200])
def test_finds_all_matches_with_lengths_and_offsets(spark, benchmark_bytes):
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice(("a", "A", "b", "é", "c9")) + rng.choice((" ", ", ", "\n"))
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(size))
        for item_id, size in enumerate((2, 3, 5, 9, 30, 30, 60), 7)
    ]
    items += [
        items[0],
        (8, generate_text(12)),
        (None, "b c9 b b"),
        (20, None),
        (21, "?!"),
        (22, "a " * 12),
        (23, "unseen"),
    ]
    rows = [(n, generate_text(rng.randrange(90))) for n in range(40)] + [
        (40, None),
        (41, ""),
        (42, "a " * 300),
    ]
    report = index_by_key(
        find_contamination(
            make_dataframe(spark, rows),
            make_dataframe(spark, items, ITEMS_SCHEMA),
            5,
            benchmark_bytes,
        )
    )
    assert len(report) == len(rows)
    for doc_id, text in rows:
        row, expected, words = (
            report[doc_id],
            find_maximal_matches(text, items, 5),
            plain_words(text),
        )
        assert [tuple(match)[:4] for match in row.matches] == expected
        assert row.n_hit == len(
            {
                pos
                for start, length, *_ in expected
                for pos in range(start, start + length)
            }
        )
        assert row.item_ids == sorted({match[2] for match in expected})
        assert (row.n_words, row.longest_match) == (
            len(words),
            max((match[1] for match in expected), default=0),
        )
        for match in row.matches:
            passage = text.encode()[match.start_byte : match.stop_byte].decode()
            assert (
                plain_words(passage) == words[match.word : match.word + match.n_words]
            )


def test_matches_at_end_of_long_document_but_not_across_documents(spark):
    item = generate_words("item", 12)
    texts = [
        " ".join(generate_words(1, 500_000) + item[2:]),
        " ".join(item[:6]),
        " ".join(item[6:]),
        " ".join(item[:9]),
        None,
    ]
    docs = make_dataframe(
        spark, [*enumerate(texts), (3, texts[3]), (None, "no id")]
    ).coalesce(1)
    decontaminated = drop_contaminated(
        docs, make_dataframe(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    )
    assert sorted(row.doc_id for row in decontaminated.collect()) == [1, 2, 3, 4]
    assert_columns_preserved(decontaminated, docs)


def test_empty_tables(spark):
    docs = make_dataframe(spark, [(1, "some words")])
    items = make_dataframe(spark, [(1, "words")], ITEMS_SCHEMA)
    assert to_tuples(find_contamination(docs, items.limit(0))) == [(1, 2, 0, [], 0, [])]
    assert to_tuples(find_contamination(docs.limit(0), items)) == []
