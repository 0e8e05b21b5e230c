"""Classify URLs with allow/block rules, falling back to a model over host and path words.

Hostnames are split into words by ``segmentation``. A multinomial naive Bayes model over host and
path words then gives the log odds that a URL should be blocked. The model is trained on the input
URLs, using their labels if provided and weak labels from seed word matches otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.blocks import count_words
from sweepframe.llm.frames import materialize_lookup, scratch_tables
from sweepframe.llm.segmentation import segment_names
from sweepframe.llm.urls import Rule, extract_host, match_longest_rule, extract_path
from sweepframe.runtime import materialize, create_local_dataframe

# Words that indicate gambling, adult, drug sales, piracy, advertising and spam sites.
SEED_WORDS = (
    *("casino", "bets", "betting", "poker", "slots", "jackpot", "roulette", "lottery"),
    *("adult", "porn", "xxx", "escort", "nude", "erotic"),
    *("pills", "viagra", "cialis", "steroids"),
    *("warez", "keygen", "torrent", "replica"),
    *(
        "ads",
        "adserver",
        "clickbait",
        "backlinks",
        "payday",
        "spam",
        "phishing",
        "malware",
    ),
)

# Words that are common in hostnames but rare in prose.
HOST_WORDS = (
    "www",
    "com",
    "net",
    "org",
    "edu",
    "gov",
    "info",
    "blog",
    "shop",
    "mail",
    "wiki",
    "online",
)

_LETTERS_PATTERN = r"\p{L}+"


def build_lexicon(texts_df: DataFrame) -> DataFrame:
    """Count the alphabetic words in the ``text`` column, excluding URLs and other compound tokens."""
    word = F.regexp_extract(
        F.col("word").cast("string"), rf"^\p{{P}}*({_LETTERS_PATTERN})\p{{P}}*$", 1
    )
    return (
        count_words(texts_df)
        .select(F.lower(word).alias("word"), "count")
        .filter("word != ''")
    )


def filter_urls(
    pages_df: DataFrame,
    lexicon_df: DataFrame,
    rules: Sequence[Rule] = (),
    blocked: str | Column | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify each row's ``url`` as ``allow`` or ``block``.

    The output columns are ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``log_odds``.
    ``lexicon_df`` has ``word`` and ``count`` columns, as returned by :func:`build_lexicon`; seed and host words
    are added as high-frequency entries. ``blocked`` is a boolean label column, null where unknown. Training
    examples are deduplicated by host, path words and label so that one large site cannot dominate the model.

    The longest matching rule determines the verdict. Without a match, a URL is blocked if its log odds are
    positive, so ties are allowed. A null URL, or one without ``://``, has an empty host and path and log odds
    of 0, and is allowed. If the training data has only one class, all URLs not blocked by a rule are allowed.
    Long URLs are not truncated. Each input row produces one output row, even if its ID is null or duplicated,
    and empty input produces empty output. Other input columns are ignored regardless of their names.
    """
    spark = pages_df.sparkSession
    urls_df = pages_df.select(
        "page_id",
        extract_host("url"),
        extract_path("url"),
        F.lit(None) if blocked is None else blocked,
    )
    urls_df = urls_df.toDF("page_id", "host", "path", "label").withColumn(
        "label", F.col("label").cast("boolean")
    )
    with scratch_tables(spark) as store:
        urls_df = store(
            urls_df.withColumn(
                "path_words", F.array_join(_extract_alpha_tokens("path"), " ")
            )
        )
        lexicon_df = store(lexicon_df.select("word", F.col("count").cast("long")))
        pseudocount = max((lexicon_df.agg(F.sum("count")).first()[0] or 0) // 1000, 100)
        seeds_df = create_local_dataframe(
            spark,
            ((word, pseudocount) for word in (*seed_words, *HOST_WORDS)),
            "word string, count long",
        )
        hosts_df = _segment_hosts(
            store(urls_df.select("host").distinct()), lexicon_df.unionByName(seeds_df)
        )

        examples_df = (
            urls_df.select("host", "path_words", "label")
            .distinct()
            .join(materialize_lookup(hosts_df), "host")
        )
        examples_df = examples_df.withColumn(
            "words",
            F.concat(
                _extract_alpha_tokens("host_words"), _extract_alpha_tokens("path_words")
            ),
        )
        if blocked is None:
            examples_df = examples_df.withColumn(
                "label", F.exists("words", lambda word: word.isin(*seed_words))
            )
        scores_df = _score_naive_bayes(
            store(examples_df), ["host", "path_words", "host_words"]
        )

        rule = match_longest_rule(F.col("host"), F.col("path"), rules)
        verdict = F.coalesce(
            rule["verdict"], F.when(F.col("log_odds") > 0, "block").otherwise("allow")
        )
        return materialize(
            urls_df.join(materialize_lookup(scores_df), ["host", "path_words"]).select(
                "page_id",
                "host",
                "path",
                rule["rule"].alias("rule"),
                verdict.alias("verdict"),
                _extract_alpha_tokens("host_words").alias("host_words"),
                "log_odds",
            )
        )


def _extract_alpha_tokens(col_name: str) -> Column:
    return F.regexp_extract_all(F.lower(col_name), F.lit(_LETTERS_PATTERN), 0)


def _segment_hosts(hosts_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Segment each ``host`` into a space-separated ``host_words`` string."""
    names_df = hosts_df.select(
        "host", F.posexplode_outer(_extract_alpha_tokens("host")).alias("place", "name")
    )
    segmented_df = segment_names(names_df, lexicon_df).withColumn(
        "words", F.array_join("words", " ")
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    joined_df = names_df.join(materialize_lookup(segmented_df), "name", "left")
    return joined_df.groupBy("host").agg(
        F.array_join(ordered_words, " ").alias("host_words")
    )


def _score_naive_bayes(examples_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Fit naive Bayes with add-one smoothing on the labeled rows and return ``log_odds`` for every key."""
    labeled_df = examples_df.filter("label IS NOT NULL")
    class_count_exprs = [
        F.count_if("label").alias("blocked"),
        F.count_if(~F.col("label")).alias("allowed"),
    ]
    class_counts = labeled_df.agg(*class_count_exprs).first()
    word_counts_df = materialize(
        labeled_df.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*class_count_exprs)
    )
    vocab_size, blocked_total, allowed_total = word_counts_df.agg(
        F.count("*"), F.sum("blocked"), F.sum("allowed")
    ).first()
    distinct_df = examples_df.drop("label").distinct()
    if not (class_counts.blocked and class_counts.allowed and vocab_size):
        return distinct_df.select(*key_cols, F.lit(0.0).alias("log_odds"))
    log_likelihood_ratio = (
        F.log1p("blocked")
        - F.log1p("allowed")
        + math.log((allowed_total + vocab_size) / (blocked_total + vocab_size))
    )
    weights_df = materialize_lookup(
        word_counts_df.select("word", log_likelihood_ratio.alias("evidence"))
    )
    weighted_df = distinct_df.select(
        *key_cols, F.explode_outer("words").alias("word")
    ).join(weights_df, "word", "left")
    log_odds = math.log(class_counts.blocked / class_counts.allowed) + F.coalesce(
        F.sum("evidence"), F.lit(0.0)
    )
    rounded_log_odds = F.when(F.count("word") > 0, F.round(log_odds, 9)).otherwise(0.0)
    return weighted_df.groupBy(*key_cols).agg(rounded_log_odds.alias("log_odds"))
