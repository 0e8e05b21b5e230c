"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Similar sets have similar sizes, so each pair is assigned to the size band of its smaller set, and
the sets in a band are compared in tiles of bounded size. Each shingle toggles one bit of its set's
signature. Shared shingles cancel out under XOR, so the Hamming distance between two signatures gives
an upper bound on the overlap. Exact intersections are computed only for pairs that pass this filter.

Tiling whole bands would be quadratic in the corpus size, so tiles are built within candidate groups
that are guaranteed to contain every matching pair. The shingle hash space is split into more ranges
(parts) than two matching sets can differ in, so they must be identical in at least one. The first
pass groups sets that share a part and shuffles only their signatures. The second pass verifies each
connected component of the remaining candidates using the full shingle sets.

Tiling a large cluster of near-duplicates would also be quadratic. Its core (see ``cores``) is linked
by aggregation instead, and is tiled only against the non-core members.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from sweepframe.llm.blocks import (
    map_blocks,
    lengths_to_offsets,
    segment_sums,
    splitmix64,
    split_words,
    unpack_segments,
)
from sweepframe.llm.components import connected_components
from sweepframe.llm.cores import find_cores
from sweepframe.llm.frames import (
    materialize_lookup,
    deduplicate_by_key,
    scratch_tables,
    exclude_ids,
)
from sweepframe.runtime import materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint string, signature binary, parts array<long>"
_TILE_KEYS = ("group", "band", "first_block", "second_block")
_BLOCK_SHINGLES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when the Jaccard index of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    def reached(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the threshold, using exact integer arithmetic."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            size_sums - overlap
        )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
) -> DataFrame:
    """Link similar documents and return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Words are runs of non-whitespace with ASCII letters lowercased, and shingles are compared by 64-bit
    hash. ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the
    other documents that match directly, including exact duplicates. Each tile compares two blocks of
    about ``block_rows`` rows.

    A text shorter than the shingle width produces one shingle. A null or wordless text produces none
    and matches nothing. Long texts are not truncated. The threshold is inclusive. Rows with a null id
    are dropped, rows are deduplicated by id, and empty input returns an empty result.
    Other columns are ignored, regardless of their names.
    """
    return _similarity_join(
        deduplicate_by_key(docs), similarity, block_rows, count_links=True
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, preserving all columns."""
    docs = deduplicate_by_key(docs)
    joined = _similarity_join(docs, similarity, block_rows, count_links=False)
    return exclude_ids(docs, joined.filter("doc_id != component_id"))


def _similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int, count_links: bool
) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            map_blocks(docs, partial(_sketch_blocks, similarity), _SKETCH_SCHEMA)
        )
        with_canonical = _with_canonical_ids(sketches)
        distinct_sets = with_canonical.filter("doc_id = original AND n_shingles > 0")

        def compare_members(members: DataFrame, count_links: bool) -> DataFrame:
            members = store(members)
            cores = find_cores(
                members, similarity.threshold, crowd=block_rows, mutual=count_links
            )
            tiles = _tiles(members, cores, similarity, block_rows).groupBy(*_TILE_KEYS)
            tile_links = tiles.applyInArrow(
                _make_tile_linker(similarity, count_links),
                "doc_id long, root long, links long",
            )
            return tile_links.unionByName(_link_core_members(cores))

        candidate_groups = materialize_lookup(_group_candidates(distinct_sets))
        candidate_links = compare_members(
            distinct_sets.select("doc_id", "n_shingles", "signature", "copies").join(
                candidate_groups, "doc_id"
            ),
            False,
        )
        clusters = connected_components(candidate_links.select("doc_id", "root")).toDF(
            "doc_id", "group"
        )
        candidates = materialize_lookup(
            distinct_sets.select("doc_id", "copies").join(clusters, "doc_id")
        )
        schema = "doc_id long, copies long, group long, n_shingles long, signature binary, shingles binary"
        shingled = map_blocks(
            docs.join(candidates, "doc_id"),
            partial(_shingle_blocks, similarity),
            schema,
        )
        verified_links = materialize(compare_members(shingled, count_links))

        components = connected_components(verified_links.select("doc_id", "root")).toDF(
            "original", "component_id"
        )
        degrees = verified_links.groupBy(F.col("doc_id").alias("original")).agg(
            F.sum("links").alias("links")
        )
        with_components = with_canonical.join(
            materialize_lookup(components.join(degrees, "original")), "original", "left"
        )
        return materialize(
            with_components.select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "original").alias("component_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            )
        )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add the smallest id (``original``) and the count (``copies``) of the documents with the same shingle set."""
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    duplicates = by_fingerprint.agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    return sketches.join(
        materialize_lookup(duplicates), "fingerprint", "left"
    ).withColumns(
        {
            "original": F.coalesce("original", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def _group_candidates(distinct_sets: DataFrame) -> DataFrame:
    """Assign sets sharing a part hash to a ``group`` keyed by their smallest id; most parts yield the same group."""
    parts = distinct_sets.select("doc_id", F.explode("parts").alias("part"))
    shared_parts = (
        parts.groupBy("part")
        .agg(F.min("doc_id").alias("group"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    # AQE can split a skewed join key only if the join does not share its shuffle with the aggregation.
    return (
        parts.join(materialize(shared_parts.drop("sets")).hint("merge"), "part")
        .select("group", "doc_id")
        .distinct()
    )


def _size_band(size: Column) -> Column:
    """Return the size band, defined as the bit length of ``size``."""
    return F.length(F.bin(size))


def _link_core_members(cores: DataFrame) -> DataFrame:
    """Link all members of each core to one another, using the same output schema as the tile linker."""
    totals = cores.groupBy("group").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
    )
    linked = cores.join(materialize_lookup(totals), "group").filter(
        "documents > copies"
    )
    return linked.selectExpr("doc_id", "root", "documents - copies AS links")


def _tiles(
    members: DataFrame, cores: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Hash-partition each group's size bands into blocks, and replicate each member to its block's tiles.

    Core blocks are numbered after the non-core (rim) blocks, and no tile pairs two core blocks.
    Rows are repartitioned by tile, since after a shuffle join Spark would leave a whole band in one task.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    min_match_size = F.expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    flagged = members.join(
        cores.select("group", "doc_id", F.lit(True).alias("core")),
        ["group", "doc_id"],
        "left",
    )
    banded = flagged.withColumn(
        "band",
        F.explode(
            F.sequence(_size_band(min_match_size), _size_band(F.col("n_shingles")))
        ),
    )
    in_core = F.col("core").isNotNull()
    rim_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")

    def count_blocks(condition: Column) -> Column:
        total_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / block_rows, total_shingles / _BLOCK_SHINGLES
            )
        )

    has_pairs = (
        (F.count("*") > 1)
        & (_size_band(F.min("n_shingles")) == F.col("band"))
        & ~F.every(in_core)
    )
    bands = banded.groupBy("group", "band").agg(
        count_blocks(~in_core).alias("rim_blocks"),
        count_blocks(in_core).alias("core_blocks"),
        has_pairs.alias("has_pairs"),
    )
    id_hash = F.xxhash64("doc_id")
    block = F.when(in_core, rim_blocks + F.pmod(id_hash, core_blocks)).otherwise(
        F.pmod(id_hash, rim_blocks)
    )
    n_paired_blocks = F.when(in_core, rim_blocks).otherwise(rim_blocks + core_blocks)
    return (
        banded.join(
            materialize_lookup(bands.filter("has_pairs").drop("has_pairs")),
            ["group", "band"],
        )
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )
        .drop("core", "rim_blocks", "core_blocks", "other")
        .repartition(*_TILE_KEYS)
    )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words = split_words(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]
    # Zero padding completes a short text's only shingle and prevents shingles from spanning two texts.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        shingles = (
            shingles * 0x9E3779B97F4A7C15 + padded[position : position + len(shingles)]
        )
    shingles = splitmix64(shingles)
    for row, (start, count) in enumerate(
        zip(words.offsets.tolist(), words.counts.tolist())
    ):
        padded_start = start + row * width
        hashes = np.sort(
            shingles[
                padded_start : padded_start + max(count - width + 1, min(count, 1))
            ]
        )
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _signature_words(band: int) -> int:
    return max(1, (1 << band) // 64)


def _bitmap_signature(shingles: np.ndarray) -> bytes:
    """Build a bitmap with one to two bits per shingle. Its power-of-two width can be XOR-folded to any lower band."""
    n_bits = 64 * _signature_words(len(shingles).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _max_symmetric_difference(size: int, threshold: Fraction) -> int:
    """Return the maximum symmetric difference of two matching sets when the smaller has ``size`` shingles."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


@cache
def _band_parts(band: int, differences: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower hash bound and salt of each part in a band. Extra parts let a set skip its sparsest ones."""
    n_parts = differences + differences // 6 + 1
    part_ids = np.arange(n_parts, dtype=np.uint64)
    return part_ids * np.uint64((2**64 - 1) // n_parts), splitmix64(
        part_ids + (band << 48)
    )


def _part_hashes(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hash a set's largest parts in each band where it can match, taking one more than a match can differ in.

    Two matching sets rank their identical parts in the same order, so both select the top-ranked one.
    """
    size = len(shingles)
    if size == 0:
        return shingles
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(shingles, out=prefix_sums[1:])
    min_match_size = -(-size * threshold.numerator // threshold.denominator)
    hashes = []
    for band in range(min_match_size.bit_length(), size.bit_length() + 1):
        max_size = (1 << band) - 1
        lower_bounds, salts = _band_parts(
            band, _max_symmetric_difference(max_size, threshold)
        )
        offsets = np.concatenate([shingles.searchsorted(lower_bounds), [size]])
        top_parts = (offsets[:-1] - offsets[1:]).argsort(kind="stable")[
            : _max_symmetric_difference(min(size, max_size), threshold) + 1
        ]
        hashes.append(
            prefix_sums[offsets[top_parts + 1]]
            - prefix_sums[offsets[top_parts]]
            + salts[top_parts]
        )
    return np.concatenate(hashes)


def _sketch_blocks(
    similarity: SimilarityConfig, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        shingle_sets = list(_shingle_sets(block["text"], similarity.shingle_words))
        parts = [
            _part_hashes(shingles, similarity.threshold) for shingles in shingle_sets
        ]
        offsets = lengths_to_offsets(list(map(len, parts)))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "fingerprint": list(map(xxh3_128_hexdigest, shingle_sets)),
                "signature": list(map(_bitmap_signature, shingle_sets)),
                "parts": pa.ListArray.from_arrays(
                    offsets, np.concatenate(parts).view(np.int64)
                ),
            }
        )


def _shingle_blocks(
    similarity: SimilarityConfig, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        shingle_sets = list(_shingle_sets(block["text"], similarity.shingle_words))
        yield pa.record_batch(
            {name: block[name] for name in ("doc_id", "copies", "group")}
            | {
                "n_shingles": list(map(len, shingle_sets)),
                "signature": list(map(_bitmap_signature, shingle_sets)),
                "shingles": [shingles.tobytes() for shingles in shingle_sets],
            }
        )


def _intersection_sizes(
    shingle_sets: pa.Array, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the sorted set at ``row`` with each candidate set."""
    row_hashes = np.frombuffer(shingle_sets[row].as_py(), np.uint64)
    other_hashes, offsets = unpack_segments(shingle_sets.take(candidates), np.uint64)
    return segment_sums(
        row_hashes.take(row_hashes.searchsorted(other_hashes), mode="clip")
        == other_hashes,
        offsets,
    )


def _make_tile_linker(
    similarity: SimilarityConfig, count_links: bool
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Build a function that applies the bitmap filter to a tile, then verifies pairs exactly if shingles are present.

    Individual pairs are never emitted. Each linked set produces one row, whose ``root`` identifies its
    connected component within the tile. Already connected pairs are skipped unless ``count_links`` is set.
    """

    def link_tile(key, tile):
        _, band, first_block, second_block = (scalar.as_py() for scalar in key)
        tile = tile.take(np.argsort(tile["n_shingles"].to_numpy()))
        ids, sizes, copies, block_ids = (
            tile[name].to_numpy()
            for name in ("doc_id", "n_shingles", "copies", "block")
        )
        shingle_sets = (
            tile["shingles"].combine_chunks()
            if "shingles" in tile.column_names
            else None
        )
        full_signatures = (
            np.frombuffer(signature, np.uint64)
            for signature in tile["signature"].to_pylist()
        )
        signatures = np.array(
            [
                np.bitwise_xor.reduce(bits.reshape(-1, _signature_words(band)))
                for bits in full_signatures
            ]
        )
        candidate_stops = sizes.searchsorted(
            sizes + _max_symmetric_difference(sizes, similarity.threshold), "right"
        )
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for row in range(sizes.searchsorted(1 << band)):
            candidates = np.arange(row + 1, candidate_stops[row])
            if first_block != second_block:
                candidates = candidates[block_ids[candidates] != block_ids[row]]
            if not count_links:
                candidates = candidates[roots[candidates] != roots[row]]
            size_sums = sizes[candidates] + sizes[row]
            hamming_distances = np.bitwise_count(
                signatures[candidates] ^ signatures[row]
            ).sum(axis=1, dtype=np.int64)
            candidates = candidates[
                similarity.reached((size_sums - hamming_distances) // 2, size_sums)
            ]
            if shingle_sets is not None and len(candidates):
                candidates = candidates[
                    similarity.reached(
                        _intersection_sizes(shingle_sets, row, candidates),
                        sizes[candidates] + sizes[row],
                    )
                ]
            if len(candidates):
                link_counts[row] += copies[candidates].sum()
                link_counts[candidates] += copies[row]
                roots[np.bincount(roots[candidates], minlength=len(ids))[roots] > 0] = (
                    roots[row]
                )
        is_linked = link_counts > 0
        return pa.table(
            {
                "doc_id": ids[is_linked],
                "root": ids[roots[is_linked]],
                "links": link_counts[is_linked],
            }
        )

    return link_tile
