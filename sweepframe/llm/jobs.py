"""Predefined jobs that run each corpus operator on its full input table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.llm.context_mixing import train_context_model
from sweepframe.llm.curriculum import MixConfig, cycled_schedules, plan_mix
from sweepframe.llm.decontamination import find_contamination
from sweepframe.llm.frames import new_scratch_path
from sweepframe.llm.jaccard import SimilarityConfig, jaccard_join
from sweepframe.llm.line_templates import drop_template_lines
from sweepframe.llm.maxscore import quantize, top_k
from sweepframe.llm.quality import score_quality
from sweepframe.llm.tables import read_corpus_table
from sweepframe.llm.text_scores import score_texts
from sweepframe.llm.token_files import read_token_checksums, write_tokens
from sweepframe.llm.tokenizing import tokenizer_path
from sweepframe.llm.url_filter import filter_urls, build_lexicon
from sweepframe.llm.urls import Rule

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Source weights start equal and then diverge, averaging 3, 1, 2, 3, 1, 2 and so on over the full run.
STANDARD_MIX = MixConfig(
    cycled_schedules((2, 4), (2, 0), (2, 2)), budget=1.5, max_epochs=2
)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard index of at least 0.85."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(4, Fraction(85, 100)),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, segmenting hostnames with a lexicon built from the page text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    page_texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    return filter_urls(pages, build_lexicon(page_texts), URL_RULES)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams shared with benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host="source", path="lang")


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in id order, then read back a checksum for each document."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        output_path,
        tokenizer_path(),
        end_id=0,
    )
    return read_token_checksums(spark, output_path)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and word-count models, holding out 10% of documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(docs, train_context_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the standard curriculum and return the number of words sampled per document, ordered by first use."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), STANDARD_MIX)
    position_cols = [
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ]
    summary = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *position_cols
    )
    return summary.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the boilerplate lines whose template recurs across documents."""
    cleaned = drop_template_lines(
        read_corpus_table(spark, data_dir, "documents"), dropped="dropped"
    )
    return cleaned.select(
        "doc_id", "text", F.size("dropped").cast("long").alias("n_dropped")
    )
