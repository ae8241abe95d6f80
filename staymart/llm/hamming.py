"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints differ in at most `r` bits if and only if some variant lies within `ceil(r / 2)`
bits of one and `floor(r / 2)` bits of the other. Each fingerprint therefore emits its Hamming ball
of half the radius, variants are hash-partitioned into cells, and fingerprints that share a variant
are linked.

The hash is an XOR fold, so a bit-flip mask changes every fingerprint's cell by the same XOR offset
(the `route` column). All variants with the same offset are shuffled as a single row, which the
receiving task expands. At radius 3, a few dozen rows represent all 2,081 variants.
"""

from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, shiftrightunsigned

from staymart.llm.tasks import group_bounds, prepare_executors

# A larger radius would need a half-radius ball of at least 679,121 variants.
MAX_RADIUS = 6
_MIN_CELL_BITS = 8
# The number of cells grows until the expected variant count per cell is within this limit.
_VARIANTS_PER_CELL = 1 << 23
_VARIANT_BATCH_SIZE = 1 << 18


@cache
def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most `radius` set bits."""
    bit_sets = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    parts = (values.view(np.uint64) >> shift for shift in range(0, 64, bits))
    return reduce(np.bitwise_xor, parts).view(np.int64) & ((1 << bits) - 1)


def _xor_fold_column(name: str, bits: int) -> Column:
    parts = (shiftrightunsigned(name, shift) for shift in range(0, 64, bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
        (1 << bits) - 1
    )


@cache
def _group_masks_by_cell_offset(radius: int, bits: int) -> dict[int, np.ndarray]:
    """Group the masks of a Hamming ball by the XOR offset they apply to the cell id."""
    offsets = _xor_fold(_hamming_ball_masks(radius), bits)
    return {
        offset: _hamming_ball_masks(radius)[offsets == offset]
        for offset in np.unique(offsets).tolist()
    }


def _iter_variant_batches(
    fingerprints: np.ndarray, offsets: np.ndarray, masks: dict[int, np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fingerprints and, per fingerprint, a row of its variants in this cell."""
    for offset in sorted(masks.keys() & set(offsets.tolist())):
        group = fingerprints[offsets == offset]
        step = max(1, _VARIANT_BATCH_SIZE // len(masks[offset]))
        for start in range(0, len(group), step):
            batch = group[start : start + step]
            yield batch, batch[:, None] ^ masks[offset]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, leaving each entry of `roots` at its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _find_cell_edges(
    cell: int, fingerprints: np.ndarray, radius: int, bits: int
) -> pa.Table:
    """Return a spanning forest of this cell's collisions, emitting at most one edge per input.

    A variant's hub is the smallest fingerprint within `radius // 2` bits of it. Every other
    fingerprint that emits the variant is within `radius` of the hub, which avoids an all-pairs
    comparison.
    """
    fingerprints = np.sort(fingerprints)
    offsets = _xor_fold(fingerprints, bits) ^ cell
    roots = np.arange(len(fingerprints))
    inner_batches = list(
        _iter_variant_batches(
            fingerprints, offsets, _group_masks_by_cell_offset(radius // 2, bits)
        )
    )
    if inner_batches:
        sources = np.concatenate(
            [np.repeat(batch, rows.shape[1]) for batch, rows in inner_batches]
        )
        variants = np.concatenate([rows.ravel() for _, rows in inner_batches])
        order = np.argsort(variants)
        starts = group_bounds(variants[order])[:-1]
        hubs = np.minimum.reduceat(sources[order], starts)
        index = pd.Index(variants[order[starts]])
        for batch, rows in _iter_variant_batches(
            fingerprints,
            offsets,
            _group_masks_by_cell_offset(radius - radius // 2, bits),
        ):
            hub_indices = index.get_indexer(rows.ravel())
            hits = np.flatnonzero(hub_indices >= 0)
            left = batch[hits // rows.shape[1]]
            right = hubs[hub_indices[hits]]
            is_edge = (left != right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= radius
            )
            _union_sets(
                roots, *np.searchsorted(fingerprints, [left[is_edge], right[is_edge]])
            )
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table({"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]})


def find_spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components at Hamming distance <= `radius`.

    The `fingerprint` column must hold distinct, non-null longs. The input is scanned twice.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    prepare_executors(fingerprints.sparkSession)
    half_radius = radius - radius // 2
    num_cells = (
        fingerprints.count()
        * len(_hamming_ball_masks(half_radius))
        // _VARIANTS_PER_CELL
    )
    bits = max(_MIN_CELL_BITS, num_cells.bit_length())

    def find_edges(key: tuple, rows: pa.Table) -> pa.Table:
        return _find_cell_edges(
            key[0].as_py(), rows["fingerprint"].to_numpy(), radius, bits
        )

    exploded = fingerprints.withColumn(
        "route", explode(lit(list(_group_masks_by_cell_offset(half_radius, bits))))
    )
    cell = _xor_fold_column("fingerprint", bits).bitwiseXOR(col("route")).alias("cell")
    return (
        exploded.select(cell, "fingerprint")
        .groupBy("cell")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
