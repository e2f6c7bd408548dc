"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Each distinct text is indexed under every (coordinate, value) pair of its signature. Two texts are
candidates if they collide in enough posting lists, and are linked if their full shingle sets verify
the match. Two filters keep collision counting cheap (Li, Lu and Lu, "Efficient Merging and
Filtering Algorithms for Approximate String Searches", 2008):

- Prefix: with a text's posting lists sorted shortest first, every candidate appears in one of the
  first few.
- Skip: long lists are never scanned. They are probed for the current candidates, and a candidate
  is pruned as soon as the remaining lists cannot bring it to the threshold.

A cluster of near duplicates would still take quadratic time, so the join runs in two passes. The
first compares each text with the most common head (most central text) of its lists, which connects
such a cluster in linear time. The second checks all prefix lists for pairs that are not yet
connected. Both split long lists into tiles of bounded size, and each tile returns a spanning forest
instead of all matching pairs.

Texts generated from the same template also share long lists without being near duplicates. Counting
their shingles shows that most have too many unique ones to be linked with one another.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scanledger.llm.arrays import (
    TextBuffer,
    TokenSpans,
    counts_to_offsets,
    hash_ngrams,
    mix64,
    ranges,
)
from scanledger.llm.frames import (
    content_hash,
    named,
    materialize,
    sanitized_text,
    with_arrow_columns,
)
from scanledger.operators.graphs import connected_components
from scanledger.operators.joins import lookup_join, prefiltered_semi_join

_TILE_KEYS = ["list", "row_block", "column_block"]
_LISTS_PER_PROBE = 16


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for MinHash near-duplicate detection.

    Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent` percent. The false negative probability is at most `miss_chance` for a pair
    exactly at the threshold, and lower for more similar pairs. The block sizes only bound task
    memory; they do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_chance: float = 1e-6
    block_texts: int = 256
    block_bytes: int = 1 << 22

    @property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(probability <= self.miss_chance for probability in cdf), 1)


def find_near_duplicate_groups(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and `kept` per row.

    The full text is split into words on whitespace, with ASCII letters lowercased. A text shorter
    than the shingle size counts as one shingle. Null, empty and blank texts have no shingles, are
    never linked, and are kept. Null ids sort last, so a group's id is null only if all its ids are.
    `kept` flags the text that has the group's id, or just one text if several share that id.
    Duplicate rows get the same result, empty input returns empty output, and other columns are
    ignored. A task needs memory of about 25 times the byte size of its longest text.
    """
    return _assign_duplicate_groups(docs, method, doc_id, text).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` flags as kept, with all their columns.

    Rows with the same id and text are deduplicated.
    """

    def build_dedup_key(text_hash: Column, id_col: Column) -> Column:
        return concat_ws(":", F.hex(text_hash), id_col).alias("identity")

    canonical_docs = _assign_duplicate_groups(docs, method, doc_id, text).filter("kept")
    dedup_key = build_dedup_key(content_hash(sanitized_text(text)), named(doc_id))
    return (
        docs.select(struct("*").alias("row"), dedup_key)
        .dropDuplicates(["identity"])
        .join(
            canonical_docs.select(build_dedup_key(col("key"), col("doc_id"))),
            "identity",
            "left_semi",
        )
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, method: MinHashConfig, doc_id: str, text: str
) -> DataFrame:
    rows = docs.select(
        named(doc_id).alias("doc_id"), sanitized_text(text).alias("text")
    )
    rows = rows.withColumn("key", content_hash(col("text")))
    schema = "n_shingles long, signature array<long>"
    nodes = materialize(
        with_arrow_columns(
            rows,
            lambda column: _compute_signatures(column, method),
            schema,
            col("text"),
        )
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            first("n_shingles").alias("n_shingles"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    distinct_texts = rows.select("key", "text").dropDuplicates(["key"])
    load = greatest(
        lit(1 / method.block_texts), octet_length("text") / method.block_bytes
    )
    texts = materialize(
        _find_candidate_nodes(nodes, method)
        .join(distinct_texts, "key")
        .withColumn("load", load)
    )

    grouped = _with_components(nodes.drop("signature"), _find_components(texts, method))
    canonical_docs = grouped.groupBy("component").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("keeper")
    )
    assignments = lookup_join(grouped, canonical_docs, ["component"]).select(
        "key", "n_shingles", "keeper"
    )
    canonical = col("keeper")
    group_id = when(col("n_shingles") == 0, col("doc_id")).otherwise(canonical.doc_id)
    return lookup_join(rows.drop("text"), assignments, ["key"]).select(
        "doc_id",
        "key",
        "n_shingles",
        group_id.alias("component_id"),
        (group_id.eqNullSafe(col("doc_id")) & (canonical.key == col("key"))).alias(
            "kept"
        ),
    )


def _find_candidate_nodes(nodes: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the nodes that appear in enough shared posting lists to be in a candidate pair.

    `order` holds the coordinates of those lists, shortest list first. `centrality` is their total
    length, which within a group is highest for the text that the others derive from.
    """
    postings = nodes.select("node", posexplode("signature").alias("coordinate", "list"))
    shared_lists = (
        postings.groupBy("list").agg(count("*").alias("length")).filter("length > 1")
    )
    sorted_lists = sort_array(collect_list(struct("length", "coordinate")))
    return (
        lookup_join(postings, shared_lists, ["list"], "inner")
        .groupBy("node")
        .agg(
            sorted_lists.coordinate.alias("order"), F.sum("length").alias("centrality")
        )
        .filter(F.size("order") >= method.min_collisions)
        .join(nodes.select("node", "key", "n_shingles", "signature"), "node")
    )


def _find_components(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the connected `component` of each linked `node`."""
    min_collisions = method.min_collisions

    def find_edges(tiles: DataFrame) -> DataFrame:
        node_attrs = texts.select("node", "centrality", "signature", "order", "text")
        return (
            lookup_join(tiles, node_attrs, ["node"], "inner")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(
                lambda rows: _Tile(rows, min_collisions).links(method), "a long, b long"
            )
        )

    def filter_to_candidates(tiles: DataFrame) -> DataFrame:
        """Prefilter on signatures so a text is shuffled only to tiles where it has a candidate."""
        node_attrs = texts.select("node", "centrality", "signature", "order")
        columns = tiles.columns
        return (
            lookup_join(tiles, node_attrs, ["node"], "inner")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(
                lambda rows: _Tile(rows, min_collisions).candidates().select(columns),
                tiles.schema,
            )
        )

    initial_components = connected_components(find_edges(_build_tiles_by_head(texts)))
    tiles = _tiles_by_prefix(_with_components(texts, initial_components), method)
    return connected_components(
        find_edges(filter_to_candidates(tiles)).union(initial_components)
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(n_blocks_col))


def _build_tiles_by_head(texts: DataFrame) -> DataFrame:
    """Split texts with the same most common list head into blocks, replicating the head to each."""
    list_ids = transform("order", lambda coordinate: col("signature")[coordinate])
    postings = texts.select(
        "node", "load", "centrality", explode(list_ids).alias("list")
    )
    heads = postings.groupBy("list").agg(
        F.max(struct("centrality", "node")).node.alias("head")
    )
    head_assignments = materialize(
        lookup_join(postings, heads, ["list"], "inner")
        .groupBy("node", "load")
        .agg(mode("head", deterministic=True).alias("list"))
        .filter(col("node") != col("list"))
    )
    block_counts = head_assignments.groupBy("list").agg(
        ceil(F.sum("load")).alias("blocks")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    return (
        lookup_join(head_assignments, block_counts, ["list"], "inner")
        .select("list", "node", _block("blocks").alias("block"))
        .union(block_counts.select("list", col("list").alias("node"), block_ids))
        .withColumns({"row_block": col("block"), "column_block": col("block")})
        .withColumns({"component": col("node"), "place": lit(0)})
    )


def _tiles_by_prefix(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    """Build the block pairs of each prefix list, skipping pairs within its largest `party`.

    A `party` is a set of texts that need no pairwise comparison: either one component, or all nodes
    returned by `_find_unlinkable_nodes`.
    """
    prefix = F.slice("order", 1, F.size("order") - method.min_collisions + 1)
    list_ids = transform(prefix, lambda coordinate: col("signature")[coordinate])
    postings = materialize(
        texts.select(
            "node", "component", "load", posexplode(list_ids).alias("place", "list")
        )
    ).withColumn("party", col("component"))
    mixed_lists = _find_mixed_posting_lists(postings)
    if not (oversized_lists := mixed_lists.filter("blocks > 1")).isEmpty():
        members = materialize(
            lookup_join(postings, oversized_lists, ["list"], "left_semi")
            .select("node")
            .distinct()
        )
        unlinkable = _find_unlinkable_nodes(
            prefiltered_semi_join(texts, members, ["node"]), method
        ).withColumn("apart", lit(-1))
        party_id = coalesce("apart", "party")
        postings = materialize(
            lookup_join(postings, unlinkable, ["node"]).withColumn("party", party_id)
        )
        mixed_lists = _find_mixed_posting_lists(postings)

    is_major = col("party") == col("major")
    n_blocks = col("blocks")
    block = when(is_major, n_blocks + _block("major_blocks")).otherwise(
        _block("blocks")
    )
    n_paired_blocks = when(is_major, n_blocks).otherwise(n_blocks + col("major_blocks"))
    return (
        lookup_join(postings, mixed_lists, ["list"], "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn("row_block", least("block", "partner"))
        .withColumn("column_block", greatest("block", "partner"))
        .select(*_TILE_KEYS, "block", "node", "component", "place")
    )


def _find_mixed_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that contain more than one `party`, with their block counts.

    For long lists, the largest party (`major`) is counted separately from the rest.
    """
    is_long = col("total") > 2
    largest = col("largest")
    return materialize(
        postings.groupBy("list", "party")
        .agg(F.sum("load").alias("load"))
        .groupBy("list")
        .agg(
            count("*").alias("parties"),
            F.sum("load").alias("total"),
            F.max(struct("load", "party")).alias("largest"),
        )
        .filter("parties > 1")
        .select(
            "list",
            when(is_long, largest.party).alias("major"),
            when(is_long, ceil(largest.load)).otherwise(0).alias("major_blocks"),
            when(is_long, ceil(col("total") - largest.load))
            .otherwise(1)
            .alias("blocks"),
        )
    )


def _find_unlinkable_nodes(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the nodes of `texts` with too many unique shingles for any two of them to be linked.

    A shingle is unique if it occurs in only one text. For any pair, take the text with fewer unique
    shingles: the intersection excludes its unique shingles, and the union adds at least as many
    from the other text. Jaccard similarity is thus at most (size - n_unique) / (size + n_unique).
    """

    def build_shingle_lists(column: pa.Array) -> list[pa.Array]:
        shingles, counts = _hash_shingles(_tokenize_words(column), method)
        return [
            pa.ListArray.from_arrays(counts_to_offsets(counts), shingles.view(np.int64))
        ]

    shingled = with_arrow_columns(
        texts, build_shingle_lists, "shingles array<long>", col("text")
    )
    size = col("n_shingles")
    n_unique = col("count")
    return materialize(
        shingled.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter("node = last")
        .groupBy("node")
        .count()
        .join(texts.select("node", "n_shingles"), "node")
        .filter(100 * (size - n_unique) < method.percent * (size + n_unique))
        .select("node")
    )


class _Tile:
    """Pairwise comparison of texts within one block of a posting list, or across two blocks."""

    def __init__(self, rows: pa.Table, min_collisions: int):
        self.rows = rows.sort_by([("centrality", "descending"), ("node", "ascending")])
        self.min_collisions = min_collisions
        self.signatures = (
            pc.list_flatten(self.rows["signature"]).to_numpy().reshape(len(rows), -1)
        )
        self.orders, self.places = (
            self.rows["order"].to_numpy(),
            self.rows["place"].to_numpy(),
        )
        self.components = self.rows["component"].to_numpy().copy()
        is_single_block = rows["row_block"][0] == rows["column_block"][0]
        self.sides = (
            np.arange(len(rows)) if is_single_block else self.rows["block"].to_numpy()
        )

    def partners(self, one: int) -> np.ndarray:
        """Return indices of later rows in other components with enough collisions with row `one`."""
        is_eligible = (self.components != self.components[one]) & (
            self.sides != self.sides[one]
        )
        candidates = one + np.flatnonzero(is_eligible[one:])
        order, pos = self.orders[one], self.places[one]
        if pos and len(candidates):
            # Process each pair only once, in the shortest posting list it shares.
            candidates = candidates[self._collisions(one, candidates, order[:pos]) == 0]
        slack = np.full(len(candidates), len(order) - pos - self.min_collisions)
        while pos < len(order) and len(candidates):
            coordinates = order[pos : pos + _LISTS_PER_PROBE]
            slack -= len(coordinates) - self._collisions(one, candidates, coordinates)
            candidates = candidates[slack >= 0]
            slack = slack[slack >= 0]
            pos = pos + len(coordinates)
        return candidates

    def _collisions(
        self, one: int, candidates: np.ndarray, coordinates: np.ndarray
    ) -> np.ndarray:
        values = self.signatures[one, coordinates]
        return (self.signatures[candidates[:, None], coordinates] == values).sum(axis=1)

    def candidates(self) -> pa.Table:
        is_candidate = np.zeros(len(self.rows), bool)
        for i in range(len(self.rows) - 1):
            if len(matches := self.partners(i)):
                is_candidate[i] = is_candidate[matches] = True
        return self.rows.filter(is_candidate)

    def links(self, method: MinHashConfig) -> pa.Table:
        """Verify candidates by exact Jaccard and return (old id, new id) for merged components."""
        shingles, offsets = _build_shingle_sets(
            _tokenize_words(self.rows["text"].combine_chunks()), method
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        last_seen_row = np.full(len(shingles), -1, np.int32)
        for i, row_shingles in enumerate(shingle_sets[:-1]):
            last_seen_row[row_shingles] = i
            for j in self.partners(i):
                min_id, max_id = sorted((self.components[i], self.components[j]))
                if min_id != max_id:
                    overlap = np.count_nonzero(last_seen_row[shingle_sets[j]] == i)
                    if 100 * overlap >= method.percent * (
                        len(row_shingles) + len(shingle_sets[j]) - overlap
                    ):
                        self.components[self.components == max_id] = min_id
        edges = pa.table({"a": self.rows["component"], "b": self.components})
        return edges.filter(pc.not_equal(edges["a"], edges["b"]))


def _tokenize_words(column: pa.Array) -> TokenSpans:
    return TextBuffer.of(pc.ascii_lower(column)).words()


def _build_shingles(
    words: TokenSpans, values: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return word `values` zero-padded after each text, shingle offsets and per-text shingle counts.

    Padding turns a text with fewer than `size` words into one shingle that no longer text contains.
    """
    n_words = words.counts()
    offsets = counts_to_offsets(n_words + size - 1)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[ranges(offsets[:-1], n_words)] = values
    counts = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    return padded, ranges(offsets[:-1], counts), counts


def _build_shingle_sets(
    words: TokenSpans, method: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids (dictionary-encoded, not hashed) and their offsets."""
    size = method.shingle_words
    padded, starts, counts = _build_shingles(words, words.vocabulary()[1] + 1, size)
    shingle_word_ids = padded[starts[:, None] + np.arange(size)]
    shingles = pa.Array.from_buffers(
        pa.binary(size * padded.itemsize),
        len(starts),
        [None, pa.py_buffer(shingle_word_ids)],
    )
    text_prefixes = np.arange(len(counts) + 1) << 32
    shingle_ids = shingles.dictionary_encode().indices.to_numpy()
    packed_keys = np.sort(np.repeat(text_prefixes[:-1], counts) | shingle_ids)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return packed_keys & 0xFFFFFFFF, np.searchsorted(packed_keys, text_prefixes)


def _hash_shingles(
    words: TokenSpans, method: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the shingle count per text."""
    padded, starts, counts = _build_shingles(
        words, words.hashes(), method.shingle_words
    )
    return hash_ngrams(padded, method.shingle_words)[starts], counts


def _compute_signatures(
    column: pa.Array, method: MinHashConfig
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's distinct shingle count and MinHash signature.

    Each signature value is hashed with its coordinate, so it also serves as a posting list id.
    """
    words = _tokenize_words(column)
    shingles, counts = _hash_shingles(words, method)
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    multipliers = mix64(np.arange(method.coordinates)) | 1
    min_hashes = np.column_stack(
        [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
    )
    signatures = pa.LargeListArray.from_arrays(
        counts_to_offsets((counts > 0) * method.coordinates),
        mix64(min_hashes ^ multipliers).ravel().view(np.int64),
    )
    return np.diff(_build_shingle_sets(words, method)[1]), signatures
