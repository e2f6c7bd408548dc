"""Vector compression using product quantisation (PQ) with exact integer arithmetic.

Based on Jégou et al., "Product Quantization for Nearest Neighbor Search" (2011). Each vector is
split into equal-length subvectors, and each subvector is encoded as the index of the nearest
centroid in its subspace's codebook. Codebooks are trained on all vectors with k-means (Lloyd's
algorithm). Integer arithmetic makes the result independent of row order and partitioning.

Each task sorts its vectors into `VectorBlocks`, which are materialised once and scanned in every
iteration. Only per-centroid aggregates are shuffled, so duplicate vectors cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, asc_nulls_last, col, forall, mode

from scanledger.llm.arrays import TextBuffer, binary_array, counts_to_offsets
from scanledger.llm.frames import named, materialize, with_arrow_columns
from scanledger.llm.vector_blocks import VectorBlocks, hilbert_order

# Scaled components at or above this magnitude are treated as infinite.
MAX_MAGNITUDE = 1 << 52

# Number of vector components a task buffers before sorting.
SLAB_COMPONENTS = 1 << 22

_BLOCKS_SCHEMA = ", ".join(
    ["part int", *(f"{name} binary" for name in VectorBlocks._fields)]
)


@dataclass(frozen=True)
class Quantiser:
    """PQ settings. Components map to floor(`scale` * x); `block_size` does not affect results."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    block_size: int = 32

    def __post_init__(self) -> None:
        if not (1 <= self.entries <= 256 and 1 <= self.block_size <= 1024):
            raise ValueError(
                "a codebook has 1 to 256 entries, and a block 1 to 1024 points"
            )

    def is_usable(self, vector: Column) -> Column:
        """Check that a vector is non-empty, splits evenly and has only finite, non-null values."""
        is_finite = forall(
            vector, lambda x: F.abs(x.cast("double")) < MAX_MAGNITUDE / self.scale
        )
        return (
            (array_size(vector) > 0)
            & (array_size(vector) % self.parts == 0)
            & is_finite
        )

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale valid, equal-length vectors to integers shaped (subspace, vector, component)."""
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        return (
            scaled.reshape(len(vectors), self.parts, -1)
            .swapaxes(0, 1)
            .astype(np.int64, "C")
        )


@dataclass(frozen=True)
class Codebooks:
    """Trained integer centroids, stored in `entries` with shape (subspace, centroid, component)."""

    method: Quantiser
    entries: np.ndarray

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def can_encode(self, vector: Column) -> Column:
        return self.method.is_usable(vector) & (array_size(vector) == self.dimension)


def fit_codebooks(
    df: DataFrame,
    method: Quantiser = Quantiser(),
    vector: str = "embedding",
    vec_id: str = "vec_id",
) -> Codebooks:
    """Train codebooks on all valid vectors of the most common dimension, including duplicates.

    Centroids are initialised from the vectors with the lowest ids, or from all vectors if there are
    too few. Null ids sort last, and id ties are broken by vector. Each iteration assigns every
    subvector to its nearest centroid (lowest index on ties), then sets each centroid to the floored
    mean of its cluster. Centroids of empty clusters are unchanged.

    If two dimensions are equally common, the larger is used. Returns empty codebooks if there are
    no valid vectors. Other columns are ignored.
    """
    df = df.select(named(vec_id).alias("id"), named(vector).alias("vector"))
    df = df.filter(method.is_usable(col("vector")))
    (dimension,) = df.agg(-mode(-array_size("vector"), deterministic=True)).first()
    if dimension is None:
        return Codebooks(method, np.zeros((method.parts, 0, 0), np.int64))
    df = df.filter(array_size("vector") == dimension)
    seeds = df.orderBy(asc_nulls_last("id"), "vector").take(method.entries)
    centroids = method.cut(pa.array([seed.vector for seed in seeds]))

    blocks = materialize(
        df.drop("id").mapInArrow(
            partial(_sort_into_blocks, method=method), _BLOCKS_SCHEMA
        )
    )
    for _ in range(method.rounds):
        centroids = _update_centroids(blocks, centroids)
    return Codebooks(method, centroids)


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector: str = "embedding"
) -> DataFrame:
    """Add `code` (a one-byte nearest-centroid index per subspace) and `error` (squared error).

    Drops rows whose vector is null, does not match the codebook dimension, or has a null or
    non-finite component. Ties go to the lowest centroid index, and `error` is null on 64-bit
    overflow. Duplicates are preserved, and empty input gives empty output. Other columns pass
    through, including nulls, unless their names collide with the output columns.
    """
    quantiser = codebooks.method

    def encode(vectors: pa.Array) -> tuple[pa.Array, list[int | None]]:
        codes = np.zeros((len(vectors), quantiser.parts), np.uint8)
        errors = np.zeros(len(vectors), object)
        for subspace, points in enumerate(quantiser.cut(vectors)):
            order = hilbert_order(points)
            assignments = VectorBlocks.of(points[order], quantiser.block_size).assign(
                codebooks.entries[subspace]
            )
            codes[order, subspace], distances = (
                values.ravel()[: len(order)] for values in assignments
            )
            errors[order] += distances
        packed = binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * quantiser.parts
        )
        return packed, [error if error < 1 << 63 else None for error in errors]

    valid_df = df.filter(codebooks.can_encode(named(vector)))
    return with_arrow_columns(
        valid_df, encode, "code binary, error long", named(vector), chunk_bytes=None
    )


def decode_vectors(
    df: DataFrame, codebooks: Codebooks, code: str = "code"
) -> DataFrame:
    """Add `decoded`, the reconstructed vector in its original scale. Null codes decode to null."""
    n_subspaces = codebooks.method.parts
    scale = codebooks.method.scale

    def decode(column: pa.Array) -> list[pa.Array]:
        codes = TextBuffer.of(column)
        values = (
            codebooks.entries[
                np.arange(n_subspaces), codes.data.reshape(-1, n_subspaces)
            ].ravel()
            / scale
        )
        offsets = counts_to_offsets(
            np.diff(codes.bounds) // n_subspaces * codebooks.dimension
        )
        return [pa.ListArray.from_arrays(offsets, values, mask=column.is_null())]

    return with_arrow_columns(df, decode, "decoded array<double>", named(code))


def _sort_into_blocks(
    batches: Iterator[pa.RecordBatch], method: Quantiser
) -> Iterator[pa.RecordBatch]:
    for vectors in _coalesce_batches(batches):
        for subspace, points in enumerate(method.cut(vectors)):
            blocks = VectorBlocks.of(points[hilbert_order(points)], method.block_size)
            block_offsets = np.arange(len(blocks.counts) + 1)
            columns = {
                name: binary_array(array.ravel(), block_offsets * array[0].size).cast(
                    pa.binary()
                )
                for name, array in blocks._asdict().items()
            }
            yield pa.record_batch(
                {"part": np.full(len(blocks.counts), subspace, np.int32), **columns}
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Combine batches, since sorting more points together gives tighter bounding boxes."""
    buffer, n_components = [], 0
    for batch in batches:
        buffer.append(batch["vector"])
        n_components += len(batch["vector"].flatten())
        if n_components >= SLAB_COMPONENTS:
            yield pa.concat_arrays(buffer)
            buffer, n_components = [], 0
    if n_components:
        yield pa.concat_arrays(buffer)


def _deserialize_blocks(batch: pa.RecordBatch, subspace_dim: int) -> VectorBlocks:
    counts, low, high, sums, points = (
        TextBuffer.of(batch[name]).data.view(np.int64).reshape(len(batch), -1)
        for name in VectorBlocks._fields
    )
    return VectorBlocks(
        counts.ravel(), low, high, sums, points.reshape(len(batch), -1, subspace_dim)
    )


def _update_centroids(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, collecting only per-centroid sums and counts to the driver."""
    n_subspaces, n_centroids, subspace_dim = entries.shape
    shape = n_subspaces, n_centroids, subspace_dim + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            subspaces = batch["part"].to_numpy()
            for subspace in np.unique(subspaces):
                subspace_blocks = _deserialize_blocks(
                    batch.filter(subspaces == subspace), subspace_dim
                )
                totals[subspace] += subspace_blocks.totals(entries[subspace])
        values = pa.array(totals.ravel().tolist(), pa.decimal128(38))
        yield pa.record_batch({"cell": np.arange(totals.size), "total": values})

    partial_totals = blocks.mapInArrow(
        aggregate_partition, "cell long, total decimal(38, 0)"
    )
    cell_totals = sorted(partial_totals.groupBy("cell").sum("total").collect())
    totals = np.array([int(total) for _, total in cell_totals], object).reshape(shape)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries).astype(np.int64)
