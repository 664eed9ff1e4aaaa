"""Tests for SimHash near-duplicate grouping, using brute-force pairwise comparison as the reference."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from duecourse.llm import queries, simhash
from duecourse.llm.components import connected_components
from duecourse.llm.simhash import GridJoin, drop_near_duplicates
from duecourse.session import session_defaults
from duecourse.sources.tables import inline_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_texts
from tests.support import assert_rows_equal

SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def reference_fingerprint(text):
    words = re.findall(
        rb"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text).encode(),
    )
    shingle_starts = range(max(1, len(words) - 2)) if words else ()
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Label each fingerprint with the lowest index in its connected component."""
    bits = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        (
            min_labels := np.where(adjacency, labels, len(bits)).min(
                axis=1, initial=len(bits)
            )
        )
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_fingerprint_chains():
    """Generate fingerprint chains that flip one to six bits per step, plus a dense cluster and boundary values."""
    rng = Random(8)
    fingerprints = {0, 7, 2**63, 2**64 - 1, 2**64 - 8}
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                bits := bits
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    return sorted(fingerprints | {bits ^ rng.getrandbits(18) for _ in range(300)})


def make_fingerprint_df(spark, fingerprints):
    return inline_table(
        spark,
        np.array(fingerprints, np.uint64).view(np.int64)[:, None].tolist(),
        "fingerprint long",
    )


def test_components_match_brute_force(spark, corpus_dir):
    rows = read_texts(corpus_dir)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = brute_force_components(fingerprints, 3)
    component_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        component_ids.setdefault(label, doc_id)
    expected = [
        (row[0], f"{bits:016x}", component_ids.get(label))
        for row, bits, label in zip(rows, fingerprints, labels)
    ]
    assert_rows_equal(queries.near_copy_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "join",
    [GridJoin(), GridJoin(3, 2, 16), GridJoin(1, 4), GridJoin(5, 8, 64)],
    ids=str,
)
def test_grid_join_components_match_brute_force(spark, monkeypatch, join):
    monkeypatch.setattr(simhash, "BLOCK_POINTS", 500)
    fingerprints = generate_fingerprint_chains()
    with session_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        roots = connected_components(
            join.links(make_fingerprint_df(spark, fingerprints))
        ).collect()
    parents = {node % 2**64: parent % 2**64 for node, parent in roots}
    label_by_root = {}
    labels = [
        label_by_root.setdefault(parents.get(bits, bits), i)
        for i, bits in enumerate(fingerprints)
    ]
    assert labels == brute_force_components(fingerprints, join.max_distance)


def test_skewed_cell_is_split_into_bounded_tiles(spark):
    skewed_df = make_fingerprint_df(spark, range(2000))
    tile_sizes_df = (
        GridJoin(tile_points=100).tiles(skewed_df).groupBy("cell", "tile").count()
    )
    assert tile_sizes_df.groupBy().max("count").first()[0] < 300


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_embedding_distance_equals_manhattan_distance_of_segment_counts(segment_bits):
    left, right = np.random.default_rng(9).integers(0, 2**64, (2, 500), np.uint64)
    counts = [
        np.unpackbits(bits.view(np.uint8)).reshape(500, -1, segment_bits).sum(2, int)
        for bits in (left, right)
    ]
    embed = GridJoin(segment_bits=segment_bits).unary_counts
    lower_bound = np.bitwise_count(embed(left) ^ embed(right))
    assert (lower_bound == np.abs(counts[0] - counts[1]).sum(axis=1)).all()
    assert (lower_bound <= np.bitwise_count(left ^ right)).all()


def test_connected_components_resolves_long_chain_and_large_star_across_tasks(spark):
    chain = Random(10).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(2000, 4000)),
        (5000, 5000),
    ]
    with session_defaults(spark, SMALL_TASK_SETTINGS):
        roots_df = connected_components(
            inline_table(spark, edges, "node long, parent long"), block_links=100
        )
    assert_rows_equal(
        roots_df,
        [
            *((node, 0) for node in range(1, 1000)),
            *((n, 2000) for n in (*range(2001, 4000), 9999)),
        ],
    )


def test_keeps_one_full_row_per_near_duplicate_group(spark):
    text = generate_text(Random(11), 5000)
    rows = [
        *EDGE_CASE_ROWS,
        (21, text + " and one more"),
        (20, text),
        (None, text.upper().replace("É", "é")),
    ]
    dropped_rows = [
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        (5, "one"),
        (None, "two words"),
        (None, None),
        rows[-3],
        rows[-1],
    ]
    expected = [row for row in dict.fromkeys(rows) if row not in dropped_rows]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )
