"""Pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix sources, tokenize.

Each stage takes a session, the previous stage's output documents, and the directory of input
tables. Intermediate results are written to Parquet in the shared directory, so losing an executor
only requires recomputing part of the current stage.

Texts are never truncated, and ties are broken by the smallest id. Each of the first four stages
drops rows with a null id, deduplicates by id, and preserves all columns regardless of their names.
The quality and source mix stages drop texts that are null or contain no words, and treat a null
source as a separate source. The last stage writes every input row. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sweepframe.llm.curriculum import mix_sources
from sweepframe.llm.decontamination import drop_contaminated
from sweepframe.llm.frames import new_scratch_path, scratch_tables, stored_order_keys
from sweepframe.llm.jaccard import SimilarityConfig, drop_near_duplicates
from sweepframe.llm.jobs import STANDARD_MIX
from sweepframe.llm.quality import drop_low_quality
from sweepframe.llm.tables import read_corpus_table
from sweepframe.llm.token_files import read_token_checksums, write_tokens
from sweepframe.llm.tokenizing import tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the first of each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def arrange_for_training(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to meet the per-source targets, and sort them into training order."""
    return mix_sources(docs, STANDARD_MIX)


def export_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return each row's ``start``, length and checksum.

    Documents read from Parquet keep their file and row order. Other inputs are ordered by id.
    """
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    write_tokens(
        docs, token_dir, tokenizer_path(), end_id=0, order=stored_order_keys(docs)
    )
    return read_token_checksums(spark, token_dir)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mix", arrange_for_training),
    ("token_files", export_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing the token files to ``output_dir`` or a new directory."""
    *filter_stages, (_, export) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as write_scratch_table:
        for _, stage in filter_stages:
            docs = write_scratch_table(stage(spark, docs, sf_dir))
        return export(spark, docs, sf_dir, output_dir)
