"""Remove boilerplate lines with log-parser-style template mining, using only DataFrame operations.

A fixed-depth parse tree groups lines by token count and then by their leading tokens. Within a leaf,
a token's support is the number of documents with the same token at the same position. High-support
tokens form the constant part of a template, and the rest are replaced with the wildcard ``<*>``.
Unlike with an online parser, the result does not depend on row order.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.frames import (
    materialize_lookup,
    deduplicate_by_key,
    scratch_tables,
    temp_column_name,
)
from sweepframe.runtime import materialize

WILDCARD = "<*>"

# Tokens that are always treated as variables: anything containing a digit, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"
_LINE_KEYS = ["leaf", "spelling"]


@dataclass(frozen=True)
class TemplateRule:
    """Template mining settings. A template is recurring if it appears in at least ``min_documents`` documents.

    Lines with the same template share their first ``depth`` tokens. ``similarity`` is the minimum
    fraction of their tokens that the template retains, excluding those masked as variables. A line
    containing only variables matches only its exact duplicates.
    """

    depth: int = 3
    similarity: float = 0.6
    min_documents: int = 5


def find_recurring_lines(
    docs: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``doc_id``, 0-based ``line_no``, ``template`` and ``n_documents`` for lines with a recurring template."""
    with scratch_tables(docs.sparkSession) as store:
        matched_lines, templates = _mine_templates(
            deduplicate_by_key(docs), rule, store
        )
        with_templates = matched_lines.join(
            materialize_lookup(templates), "template_id"
        )
        return materialize(
            with_templates.select("doc_id", "line_no", "template", "n_documents")
        )


def drop_template_lines(
    docs: DataFrame, rule: TemplateRule = TemplateRule(), dropped: str | None = None
) -> DataFrame:
    """Remove the lines found by :func:`find_recurring_lines` from the ``text`` of every document containing them.

    Lines are split on line feeds. All documents and their other columns are preserved. If ``dropped``
    is set, it names an output column for the removed line numbers. Duplicate documents are counted
    separately, so deduplicate them first.

    Null texts and blank lines are preserved, and a text with all its lines removed becomes empty.
    Repeats within one document do not make a template recurring. Long texts and lines are not
    truncated. Rows with a null id are dropped, rows are deduplicated by id, and empty input returns an
    empty result. Other column names cannot collide, but the column named by ``dropped`` is overwritten.
    """
    docs = deduplicate_by_key(docs)
    with scratch_tables(docs.sparkSession) as store:
        matched_lines, _ = _mine_templates(docs, rule, store)
    key_col = temp_column_name("key")
    line_nos_col = temp_column_name("numbers")
    lines_to_drop = matched_lines.groupBy(F.col("doc_id").alias(key_col)).agg(
        F.sort_array(F.collect_list("line_no")).alias(line_nos_col)
    )

    def remove_matched_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos_col
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Wrap the lines in a one-element array so the text is split once rather than once per line.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), remove_matched_lines)[0]
    updates = {
        "text": F.when(F.col(line_nos_col).isNotNull(), cleaned_text).otherwise(
            F.col("text")
        )
    }
    if dropped:
        updates[dropped] = F.coalesce(line_nos_col, F.array())
    return (
        docs.join(
            materialize_lookup(lines_to_drop), F.col("doc_id") == F.col(key_col), "left"
        )
        .withColumns(updates)
        .drop(key_col, line_nos_col)
    )


def _tokenize_line(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def _mask_variable_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _mine_templates(
    docs: DataFrame, rule: TemplateRule, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return matched line locations and their recurring templates. The templates still read lazily from ``store``."""
    if rule.depth < 1 or not 0 < rule.similarity <= 1 or rule.min_documents < 2:
        raise ValueError(
            "depth must be at least 1, similarity above 0 and at most 1, and min_documents at least 2"
        )
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.withColumn(
        "tokens", F.explode(F.array(_tokenize_line(F.col("line"))))
    ).filter(F.size("tokens") > 0)
    leaf = F.xxhash64(
        F.size("tokens"), _mask_variable_tokens(F.slice("tokens", 1, rule.depth))
    )
    keyed_lines = store(
        tokenized.select(
            "doc_id",
            "line_no",
            leaf.alias("leaf"),
            F.xxhash64("line").alias("spelling"),
        )
    )
    frequent_leaves = (
        keyed_lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= rule.min_documents)
        .select("leaf")
    )
    candidates = store(keyed_lines.join(materialize_lookup(frequent_leaves), "leaf"))

    # Deduplicate so that only one occurrence of each distinct line in a frequent leaf is fetched and tokenized.
    per_document = candidates.groupBy(*_LINE_KEYS, "doc_id").agg(
        F.min("line_no").alias("line_no")
    )
    first_occurrences = per_document.groupBy(*_LINE_KEYS).agg(
        F.count("*").alias("documents"),
        F.min("doc_id").alias("doc_id"),
        F.min_by("line_no", "doc_id").alias("line_no"),
    )
    distinct_lines = store(
        lines.join(materialize_lookup(first_occurrences), ["doc_id", "line_no"]).select(
            *_LINE_KEYS, "documents", "line"
        )
    )
    line_templates = store(
        _infer_templates(distinct_lines, rule).withColumn(
            "template_id", F.xxhash64("template")
        )
    )

    occurrences = store(
        candidates.join(
            materialize_lookup(line_templates.drop("template")), _LINE_KEYS
        ).drop(*_LINE_KEYS)
    )
    doc_counts = occurrences.groupBy("template_id").agg(
        F.countDistinct("doc_id").alias("n_documents")
    )
    recurring = materialize_lookup(
        doc_counts.filter(F.col("n_documents") >= rule.min_documents)
    )
    # Any number of distinct lines can share a template, so deduplicate before the join.
    templates = (
        line_templates.drop(*_LINE_KEYS).distinct().join(recurring, "template_id")
    )
    return (
        materialize(occurrences.join(recurring, "template_id", "left_semi")),
        templates,
    )


def _infer_templates(distinct_lines: DataFrame, rule: TemplateRule) -> DataFrame:
    """Infer the ``template`` of each distinct line, omitting lines that have none.

    A line's ``quorum`` is the support reached by the top ``similarity`` fraction of its tokens. A token
    is constant if its support exceeds half the quorum, so even fields with recurring values become wildcards.
    """
    masked = distinct_lines.withColumn(
        "tokens", _mask_variable_tokens(_tokenize_line(F.col("line")))
    )
    line_tokens = masked.select(
        *_LINE_KEYS,
        "documents",
        F.posexplode_outer("tokens").alias("position", "token"),
    )
    token_support = (
        line_tokens.filter(F.col("token") != WILDCARD)
        .groupBy("leaf", "position", "token")
        .agg(F.sum("documents").alias("support"))
        .filter(F.col("support") >= rule.min_documents)
    )
    with_support = line_tokens.join(
        materialize_lookup(token_support), ["leaf", "position", "token"], "left"
    ).withColumn(
        "support", F.when(F.col("token") != WILDCARD, F.coalesce("support", F.lit(0)))
    )
    per_line = with_support.groupBy(*_LINE_KEYS).agg(
        F.expr(
            f"percentile_disc({rule.similarity}) WITHIN GROUP (ORDER BY support DESC)"
        ).alias("quorum"),
        F.sort_array(F.collect_list(F.struct("position", "token", "support"))).alias(
            "fields"
        ),
    )
    tokens = F.transform(
        "fields",
        lambda field: F.when(
            2 * field.support > F.col("quorum"), field.token
        ).otherwise(WILDCARD),
    )
    inferred = per_line.filter("quorum > 0").select(
        *_LINE_KEYS, F.array_join(tokens, " ").alias("template")
    )
    variable_only_lines = masked.filter(
        F.forall("tokens", lambda token: token == WILDCARD)
    )
    literal_template = F.array_join(_tokenize_line(F.col("line")), " ")
    return inferred.unionByName(
        variable_only_lines.select(*_LINE_KEYS, literal_template.alias("template"))
    )
