"""Tests for URL parsing, filter rules, word segmentation and naive Bayes. All URLs are synthetic."""

import math
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sweepframe.llm.jobs import URL_RULES
from sweepframe.llm.segmentation import find_best_segmentation
from sweepframe.llm.url_filter import filter_urls, build_lexicon
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import index_by_key, make_dataframe

PAGES = "page_id long, url string"
LEXICON = "word string, count long"


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
@settings(deadline=None)
def test_viterbi_finds_maximum_likelihood_segmentation(name, counts):
    total = sum(counts.values())

    def likelihood(words):
        return math.prod(
            counts.get(word, 10.0 ** -len(word)) / (total + 2) for word in words
        )

    splits = (
        offsets
        for size in range(len(name))
        for offsets in combinations(range(1, len(name)), size)
    )
    max_likelihood = max(
        likelihood(name[a:b] for a, b in pairwise([0, *offsets, len(name)]))
        for offsets in splits
    )
    words = find_best_segmentation(
        name,
        [(start, *entry) for start in range(len(name)) for entry in counts.items()],
        total,
    )
    assert "".join(words) == name and likelihood(words) == pytest.approx(
        max_likelihood, rel=1e-9, abs=0
    )


def test_applies_longest_matching_rule_and_allows_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.COM/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://É.net:80/es/\nx": ("É.net:80", "/es/\nx", None, "allow"),
        f"http://{'ab' * 2000}.org#/": ("ab" * 2000 + ".org", "", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, "")]
    result_df = filter_urls(
        make_dataframe(spark, rows, PAGES),
        make_dataframe(spark, [], LEXICON),
        URL_RULES,
    )
    assert_same_rows(
        result_df.drop("host_words", "log_odds"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


def test_seed_words_match_only_whole_words_in_segmented_hostnames(spark):
    lexicon = build_lexicon(
        make_dataframe(
            spark,
            [
                (
                    1,
                    "Cheap, best and free: (news) of roads, spills. See cheappills.com "
                    * 50,
                )
            ],
        )
    )
    hosts = [
        "cheappills",
        "bestpills",
        "freecasino",
        "bestcasino",
        "roadsnews",
        "spillsnews",
        "bestnews",
        "freeroads",
    ]
    pages = make_dataframe(
        spark, [(n, f"https://{host}.org/") for n, host in enumerate(hosts)], PAGES
    )
    actual = index_by_key(filter_urls(pages, lexicon), "page_id")
    assert [actual[n].verdict for n in range(8)] == ["block"] * 4 + ["allow"] * 4
    assert [actual[n].host_words for n in (0, 4)] == [
        ["cheap", "pills", "org"],
        ["roads", "news", "org"],
    ]


def test_log_odds_match_naive_bayes_formula_and_large_site_counts_once(spark):
    examples = [
        ("win cash", "now", True),
        ("cash prize", "win", True),
        ("city library", "books", False),
    ]
    examples += [("city news", "now", False), ("book club", "news", False)]
    unlabelled = [("prize win", "today", None), ("library club", "now", None)]
    pages = [*unlabelled, *examples, *[examples[2]] * 50]
    rows = [
        (n, f"http://{host.replace(' ', '')}/{path}/{n}", label)
        for n, (host, path, label) in enumerate(pages)
    ]
    lexicon = make_dataframe(
        spark,
        [(word, 1000) for host, _, _ in examples for word in host.split()],
        LEXICON,
    )
    actual = index_by_key(
        filter_urls(
            make_dataframe(spark, rows, f"{PAGES}, bad boolean"), lexicon, blocked="bad"
        ),
        "page_id",
    )

    block_counts, allow_counts = (
        Counter(
            " ".join(f"{a} {b}" for a, b, label in examples if label == target).split()
        )
        for target in (1, 0)
    )
    vocab_size = len(block_counts | allow_counts)
    for page_id, (host, path, _) in enumerate(unlabelled):
        words = [
            word
            for word in [*host.split(), path]
            if word in block_counts | allow_counts
        ]
        ratios = (
            (block_counts[word] + 1)
            / (block_counts.total() + vocab_size)
            * (allow_counts.total() + vocab_size)
            / (allow_counts[word] + 1)
            for word in words
        )
        assert actual[page_id].log_odds == pytest.approx(
            math.log(2 / 3 * math.prod(ratios))
        )
    assert [actual[n].verdict for n in (0, 1)] == ["block", "allow"]


def test_empty_input_returns_no_rows(spark):
    assert (
        to_tuples(
            filter_urls(
                make_dataframe(spark, [], PAGES),
                build_lexicon(make_dataframe(spark, [])),
            )
        )
        == []
    )
