"""Detect the license of each file in a tree, either declared or inherited from the nearest license file.

Passages are matched against license templates by the cosine similarity of their sparse TF-IDF vectors.
A file's passages are its candidate headers, at any position: each line, paragraph and run of paragraphs
made up mostly of words in the template vocabulary. A license file is also matched in full, and its
license applies to its directory and all subdirectories.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.blocks import (
    NON_ALPHANUMERIC,
    WordBlock,
    split_by_size,
    append_suffix,
    map_blocks,
    lengths_to_offsets,
    lookup_indices,
    ranges,
    split_words,
    unpack_segments,
)
from sweepframe.llm.frames import materialize_lookup, deduplicate_by_key, scratch_tables
from sweepframe.llm.license_templates import TEMPLATES
from sweepframe.runtime import materialize

LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-._][^/]*)?$"
UNKNOWN_LICENSE = "NOASSERTION"

_PASSAGE_BATCH_SIZE = 1024


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Detect the ``license`` of each ``doc_id`` from its ``path`` and ``text``.

    The result also includes ``path``, the match's ``cosine`` similarity, its ``origin`` (``declared`` or
    ``inherited``) and the id of the declaring file (``declared_in``). The match columns are null if no
    license is found. Among passages that meet ``min_cosine``, the one with the highest dot product is
    selected, with ties broken by template order. An unmatched license file declares ``NOASSERTION``,
    overriding licenses in parent directories. If a directory has several license files, the closest
    match is used, with ties broken by smallest id.

    A null or empty text declares no license, and a null path inherits none. Long texts are not
    truncated. Rows with a null id are dropped, rows are deduplicated by id, and empty input returns an
    empty result. Other columns are ignored, regardless of their names.
    """
    files = deduplicate_by_key(files).select(
        F.col("doc_id").cast("long"), "path", "text"
    )
    files = files.withColumn(
        "is_license",
        F.coalesce(F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)),
    )
    schema = (
        "doc_id long, path string, is_license boolean, license string, cosine double"
    )
    with scratch_tables(files.sparkSession) as store:
        scanned = store(
            map_blocks(
                files, partial(_scan_blocks, tuple(templates), min_cosine), schema
            )
        )
        directory = F.array_join(
            F.array_remove(F.split(F.regexp_extract("path", "(?s)^(.*)/", 1), "/"), ""),
            "/",
        )
        scanned = scanned.withColumn("directory", directory)
        is_declared = F.col("license").isNotNull()
        origin = F.when(is_declared, "declared").when(
            F.col("nearest_license").isNotNull(), "inherited"
        )
        return materialize(
            scanned.join(
                materialize_lookup(_find_nearest_licenses(scanned)), "directory", "left"
            ).select(
                "doc_id",
                "path",
                F.coalesce("license", "nearest_license").alias("license"),
                F.when(is_declared, F.col("cosine"))
                .otherwise(F.col("nearest_cosine"))
                .alias("cosine"),
                origin.alias("origin"),
                F.when(is_declared, F.col("doc_id"))
                .otherwise(F.col("nearest_doc_id"))
                .alias("declared_in"),
            )
        )


def _find_nearest_licenses(scanned: DataFrame) -> DataFrame:
    """Find the nearest license file in each ``directory`` or its ancestors, joining directories rather than files."""
    declaration = F.struct(
        *(
            F.col(name).alias(f"nearest_{name}")
            for name in ("license", "cosine", "doc_id")
        )
    )
    # The root is an ancestor of every directory, so this join key is always skewed.
    declarations = materialize_lookup(
        scanned.where("is_license")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.min_by(
                declaration, F.struct(-F.coalesce("cosine", F.lit(0.0)), "doc_id")
            ).alias("declaration")
        )
        .select("ancestor", "declaration.*")
    )
    path_segments = F.array_remove(F.split("directory", "/"), "")
    ancestors = (
        scanned.select("directory")
        .distinct()
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.array_size(path_segments)))
        )
        .withColumn(
            "ancestor", F.array_join(F.slice(path_segments, 1, F.col("depth")), "/")
        )
    )
    deepest = F.max_by(F.struct(*declarations.columns[1:]), "depth").alias("best")
    nearest = ancestors.join(declarations, "ancestor").groupBy("directory").agg(deepest)
    return nearest.select("directory", "best.*")


class _TemplateMatcher:
    """Match passages to L2-normalized TF-IDF template vectors. Out-of-vocabulary words get the mean token IDF."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.names = np.array([name for name, _ in templates], object)
        words = split_words(
            pa.array([text.encode() for _, text in templates], pa.binary()),
            NON_ALPHANUMERIC,
        )
        self.vocabulary = words.vocabulary
        counts = np.zeros((len(templates), len(self.vocabulary)))
        np.add.at(counts, (words.rows, words.ids), 1)
        # Count all templates of a license as one document so that its name keeps a high IDF.
        in_license = np.array(
            [counts[self.names == name].any(axis=0) for name in dict(templates)]
        )
        idf = 1 + np.log(len(in_license) / in_license.sum(axis=0))
        self.idf = np.append(idf, idf[words.ids].mean())
        vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
        self.vectors = vectors.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)

    def best(
        self, words: WordBlock, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return each passage's best template index, dot product and cosine similarity, stacked as three rows."""
        passage_ids = np.repeat(np.arange(len(starts)), stops - starts)
        flat_indices, counts = np.unique(
            passage_ids * len(terms) + words.ids[ranges(starts, stops - starts)],
            return_counts=True,
        )
        passage_ids = flat_indices // len(terms)
        terms = terms[flat_indices % len(terms)]
        weights = (1 + np.log(counts)) * self.idf[terms]
        used_terms, columns = np.unique(terms[terms >= 0], return_inverse=True)
        passage_vectors = np.zeros((len(starts), len(used_terms)))
        passage_vectors[passage_ids[terms >= 0], columns] = weights[terms >= 0]
        dot_products = (passage_vectors @ self.vectors[used_terms]).round(9)
        norms = np.sqrt(np.bincount(passage_ids, weights**2))
        return np.stack(
            [
                dot_products.argmax(axis=1),
                dot_products.max(axis=1),
                dot_products.max(axis=1) / norms,
            ]
        )


def _find_header_spans(
    texts: pa.Array, words: WordBlock, in_vocab: np.ndarray
) -> np.ndarray:
    """Return start and stop word offsets of each line, paragraph and run of paragraphs that is mostly in-vocabulary."""
    newlines = np.flatnonzero(
        unpack_segments(append_suffix(texts, b"\n"))[0] == ord("\n")
    )
    line_bounds, newline_counts = np.unique(
        np.append(words.spans[:, 0].searchsorted(newlines), 0), return_counts=True
    )
    paragraph_bounds = np.union1d(line_bounds[newline_counts > 1], words.offsets)
    in_vocab_cumsum = lengths_to_offsets(in_vocab)
    spans = []
    for bounds in (line_bounds, paragraph_bounds):
        mostly_in_vocab = 2 * np.diff(in_vocab_cumsum[bounds]) > np.diff(bounds)
        starts = bounds[:-1][mostly_in_vocab]
        stops = bounds[1:][mostly_in_vocab]
        inner_bounds = np.setdiff1d(np.intersect1d(starts, stops), words.offsets)
        spans += [
            (starts, stops),
            (
                starts[~np.isin(starts, inner_bounds)],
                stops[~np.isin(stops, inner_bounds)],
            ),
        ]
    return np.concatenate(spans, axis=1)


def _scan_blocks(
    templates: Sequence[tuple[str, str]],
    min_cosine: float,
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matcher = _TemplateMatcher(templates)
    for block in blocks:
        words = split_words(block["text"], NON_ALPHANUMERIC)
        terms = lookup_indices(words.vocabulary, matcher.vocabulary)
        is_license = block["is_license"].to_numpy(zero_copy_only=False)
        file_spans = np.stack([words.offsets[:-1], words.offsets[1:]])[
            :, is_license & (words.counts > 0)
        ]
        starts, stops = np.unique(
            np.hstack(
                [
                    _find_header_spans(block["text"], words, (terms >= 0)[words.ids]),
                    file_spans,
                ]
            ),
            axis=1,
        )
        batch_bounds = split_by_size(np.ones(len(starts), int), _PASSAGE_BATCH_SIZE)
        matches = (
            matcher.best(words, terms, starts[lo:hi], stops[lo:hi])
            for lo, hi in batch_bounds
        )
        template_index, dot_product, cosine = np.hstack([np.empty((3, 0)), *matches])

        ranked = np.lexsort((-cosine, template_index, -dot_product))
        ranked = ranked[cosine[ranked] >= min_cosine]
        rows, first_indices = np.unique(
            words.offsets.searchsorted(starts[ranked], "right") - 1, return_index=True
        )
        names = np.where(is_license, UNKNOWN_LICENSE, None)
        cosines = np.full(len(block), np.nan)
        best_matches = ranked[first_indices]
        names[rows], cosines[rows] = matcher.names[
            template_index[best_matches].astype(int)
        ], cosine[best_matches].round(6)
        with_license = block.drop_columns("text").append_column(
            "license", pa.array(names, pa.string())
        )
        yield with_license.append_column("cosine", pa.array(cosines, from_pandas=True))
