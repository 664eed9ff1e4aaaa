"""Near-duplicate detection with SimHash fingerprints and a grid range join on segment popcounts.

Each fingerprint is split into segments and embedded as a vector of their popcounts. Flipping one bit changes one count
by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance. The coordinates are
split across ``max_distance // 2 + 1`` grids; points within ``max_distance`` are at most one step apart in one of them.
Each point is therefore assigned to its home cell in every grid and replicated to the cells one step above. Candidate
pairs that share a cell are filtered by the full lower bound and then by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    isnull,
    struct,
)
from xxhash import xxh64_intdigest

from duecourse.llm.batches import (
    concat_ranges,
    lengths_to_offsets,
    find_run_offsets,
    iter_text_chunks,
    rebatch_by_group,
)
from duecourse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
    union_sets,
)
from duecourse.llm.documents import filter_by_row_keys, row_key, sanitize_text
from duecourse.llm.groups import skew_join_groups
from duecourse.operators.rows import repartition_evenly
from duecourse.storage.scratch import materialize
from duecourse.storage.shipping import ship_package

SHINGLE_SEED = 42
BLOCK_POINTS = 200_000
VOTES_PER_BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its word shingle hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [fingerprint(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )

    return fingerprints(text.cast("binary"))


@dataclass(frozen=True)
class GridJoin:
    """Range join on fingerprints. ``segment_bits`` and ``tile_points`` affect performance only, not the result."""

    max_distance: int = 3
    segment_bits: int = 2
    tile_points: int = 32_768

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.max_distance < 128 // self.segment_bits
        ):
            raise ValueError(
                "segments have 2, 4 or 8 bits, and there must be one for every two bits of distance"
            )

    def _cells(self, fingerprints_df: DataFrame) -> DataFrame:
        """Assign each fingerprint to its home cells (``resident`` is true) and to the cells one step above.

        A cell id packs the grid index followed by that grid's popcounts, each at its segment's bit offset.
        """
        width = self.segment_bits
        num_grids = max(2, self.max_distance // 2 + 1)
        home_exprs = []
        for grid, offsets in enumerate(
            np.array_split(np.arange(0, 64, width), num_grids)
        ):
            lsb_mask = sum(1 << int(offset) for offset in offsets - offsets[0])
            counts = [
                f"(shiftrightunsigned(fingerprint, {offsets[0] + bit}) & {lsb_mask})"
                for bit in range(width)
            ]
            home_exprs.append(
                f"named_struct('home', {grid << 40}L + {' + '.join(counts)}, 'axes', {len(offsets)})"
            )
        return (
            fingerprints_df.selectExpr(
                "fingerprint", f"inline(array({', '.join(home_exprs)}))"
            )
            .selectExpr(
                "fingerprint", "home", "explode(sequence(-1, axes - 1)) AS axis"
            )
            .filter(
                f"axis < 0 OR (shiftright(home, axis * {width}) & {(1 << width) - 1}) < {width}"
            )
            .selectExpr(
                f"home + if(axis < 0, 0, shiftleft(1L, axis * {width})) AS cell",
                "axis < 0 AS resident",
                "fingerprint",
            )
        )

    def tiles(self, fingerprints_df: DataFrame) -> DataFrame:
        """Assign points to cells and tiles. Skewed cells are sliced, with a tile per slice pair to cover all pairs."""
        points_df = self._cells(
            repartition_evenly(fingerprints_df.select("fingerprint").distinct())
        )
        slice_counts_df = points_df.groupBy("cell").agg(
            ceil(count("*") / self.tile_points).alias("slices")
        )
        skewed_cells_df = materialize(
            slice_counts_df.filter("slices > 1"), "crowded-cells"
        )
        sliced_df = points_df.join(skewed_cells_df, "cell", "left").fillna(
            {"slices": 1}
        )
        paired_df = sliced_df.selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        return paired_df.selectExpr(
            *points_df.columns,
            "least(own, other) * slices + greatest(own, other) AS tile",
        )

    def unary_counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Unary-encode each segment's popcount, so the codes' Hamming distance is the counts' Manhattan distance."""
        embeddings = np.zeros_like(fingerprints)
        one = np.uint64(1)
        for offset in range(0, 64, self.segment_bits):
            counts = np.bitwise_count(
                fingerprints >> offset & (1 << self.segment_bits) - 1
            )
            embeddings |= (one << counts) - one << offset
        return embeddings

    def _link_block(self, block: dict[str, np.ndarray]) -> pa.RecordBatch:
        """Find near-duplicate edges within each tile, keeping only those that merge separate components.

        Each vectorised step compares the i-th resident point of every tile with all points in that tile. Tiles are
        sorted by descending resident count, so those with an i-th resident always form a prefix.
        """
        bounds = find_run_offsets(block["cell"], block["tile"])
        resident_counts = np.add.reduceat(
            block["resident"], bounds[:-1], dtype=np.int64
        )
        order = np.argsort(-resident_counts, kind="stable")
        sizes = np.diff(bounds)[order]
        fingerprints = block["fingerprint"][concat_ranges(bounds[order], sizes)]
        starts = lengths_to_offsets(sizes)
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(fingerprints))
        embeddings = self.unary_counts(bits)
        for i, n_tiles in enumerate(
            len(resident_counts) - np.bincount(resident_counts).cumsum()[:-1]
        ):
            lower_bounds = (
                np.repeat(embeddings[starts[:n_tiles] + i], sizes[:n_tiles])
                ^ embeddings[: starts[n_tiles]]
            )
            candidates = np.flatnonzero(
                np.bitwise_count(lower_bounds) <= self.max_distance
            )
            residents = starts[np.searchsorted(starts, candidates, "right") - 1] + i
            is_match = (
                np.bitwise_count(bits[candidates] ^ bits[residents])
                <= self.max_distance
            )
            roots = union_sets(roots, candidates[is_match], residents[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(bits)))
        return contract_to_stars(
            fingerprints[non_roots], fingerprints[roots[non_roots]]
        )

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return edges (node, parent) between distinct fingerprints.

        They form the same connected components as the full set of pairs within ``max_distance``.
        """

        def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                self._link_block,
                rebatch_by_group(batches, ["cell", "tile"], BLOCK_POINTS),
            )

        ship_package(fingerprints_df.sparkSession)
        tiles_df = self.tiles(fingerprints_df).repartition("cell", "tile")
        return tiles_df.sortWithinPartitions(
            "cell", "tile", desc("resident")
        ).mapInArrow(link_tiles, EDGE_SCHEMA)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and materialize the row_key and fingerprint of each row."""
    ship_package(documents.sparkSession)
    signed = documents.select(
        row_key(),
        fingerprint_column(sanitize_text(), shingle_words).alias("fingerprint"),
    )
    return materialize(signed, "fingerprints")


def _cluster_fingerprints(signed: DataFrame, grid_join: GridJoin) -> DataFrame:
    """Return each distinct fingerprint's component (``group``), row count (``rows``) and lowest-id row (``first``)."""
    first_row = F.min(struct(isnull("row_key.doc_id").alias("lacks_id"), "row_key"))
    points_df = signed.groupBy("fingerprint").agg(
        count("*").alias("rows"), first_row.alias("first")
    )
    roots_df = connected_components(grid_join.links(signed)).withColumnRenamed(
        "node", "fingerprint"
    )
    group = coalesce("parent", "fingerprint").alias("group")
    return points_df.join(roots_df, "fingerprint", "left").select(
        *points_df.columns, group
    )


def find_near_duplicate_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row.

    The component_id is the smallest doc_id reachable through fingerprints that differ in at most ``max_distance``
    bits. Null, empty and blank texts all have fingerprint 0. Rows with a null id are linked like any other but never
    supply the component_id. Sharing a doc_id does not link rows.
    """
    grid_join = GridJoin(max_distance)
    signed = _compute_fingerprints(documents, shingle_words)
    points_df = _cluster_fingerprints(signed, grid_join).withColumn(
        "first", col("first.row_key.doc_id")
    )
    points_df = materialize(points_df, "grouped-fingerprints")
    components_df = points_df.groupBy("group").agg(
        F.min("first").alias("component_id"), count("*").alias("points")
    )
    ids_df = skew_join_groups(points_df, components_df, "group", "points").select(
        "fingerprint", "rows", "component_id"
    )
    return skew_join_groups(signed, ids_df, "fingerprint", "rows").select(
        "row_key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Only one row is kept on ties."""
    grid_join = GridJoin(max_distance)
    signed = _compute_fingerprints(documents, shingle_words)
    keys_df = (
        _cluster_fingerprints(signed, grid_join)
        .groupBy("group")
        .agg(F.min("first")["row_key"].alias("row_key"))
    )
    return filter_by_row_keys(documents, signed, keys_df)
