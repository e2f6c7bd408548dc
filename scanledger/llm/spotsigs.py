"""Document fingerprints from spot signatures, in built-in functions only.

After Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections" (2008). Common words occur all through running text, and seldom in menus or lists. Each
one anchors a signature: itself and a chain of the content words that follow it. A fingerprint is
the set of a text's signatures. Sets can only be alike if their sizes are, so they are partitioned
by size, and the Jaccard index is computed only for pairs that no bound has ruled out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scanledger.llm.frames import (
    columns_except,
    content_hash,
    let,
    named,
    materialize,
    sanitized_text,
)
from scanledger.operators.graphs import connected_components
from scanledger.operators.joins import lookup_join

# Articles, auxiliaries and the most frequent particles of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    the a an is are was were be been has have had can will do does of to in and that it for with
    der die das den dem des ein eine ist sind war hat wird und zu von mit nicht
    le la les un une du de est sont et que qui pour dans
    el los las una del es son y en por con para
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_POSTING_LIST_KEYS = ["partition", "signature"]
_PARITY_WORDS = 4


@dataclass(frozen=True)
class SpotSigsConfig:
    """A chain takes every `distance`-th content word after an anchor, `chain` of them at most.

    So that lists and other languages are described too, a text's start stands in for an anchor that
    is not there. So does one word in `stand_in`, chosen by its hash, among those that follow `gap`
    words without one. That is one rule for all texts, and an edit changes only signatures near it.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    distance: int = 1
    chain: int = 3
    gap: int = 4
    stand_in: int = 3

    def signatures(self, text: Column) -> Column:
        """The sorted, distinct 64-bit signatures of a whole text. Case and punctuation are ignored.

        A text without words has its own hash as its only signature, and a null text is empty, so no
        set is empty.
        """
        text = coalesce(text, lit(""))

        def of_words(words: Column) -> Column:
            places = transform(
                words, lambda word, at: when(word.isin(*self.anchors), at)
            )
            content = F.filter(words, lambda word: ~word.isin(*self.anchors))
            # A word may be huge and stand in any number of chains, so it is hashed just once.
            hashes = transform(content, lambda word: xxhash64(word))
            both = struct(
                array_compact(places).alias("places"), hashes.alias("content")
            )
            return let(
                both, lambda both: self._chains(words, both.places, both.content)
            )

        found = let(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), of_words)
        return sort_array(array_distinct(coalesce(found, array(xxhash64(text)))))

    def _chains(self, words: Column, places: Column, content: Column) -> Column:
        def signature(anchor: Column, first: Column) -> Column:
            steps = range(self.distance - 1, self.distance * self.chain, self.distance)
            return xxhash64(anchor, *(get(content, first + step) for step in steps))

        def stand_ins(end: Column, n: Column) -> Column:
            """Those in the stretch that ends before the n-th anchor, or with the text."""
            first = coalesce(get(places, n - 1), lit(-1)) + self.gap + 1
            far = when(first < end, sequence(first, end - 1)).otherwise(array())
            chosen = F.filter(
                far, lambda at: crc32(get(words, at)) % self.stand_in == 0
            )
            return transform(
                chosen, lambda at: signature(get(content, at - n), at - n + 1)
            )

        # Of the words before the n-th anchor, n are anchors and the rest is content.
        spots = transform(places, lambda at, n: signature(get(words, at), at - n))
        others = flatten(transform(concat(places, array(F.size(words))), stand_ins))
        opening = when(~get(places, 0).eqNullSafe(0), signature(lit("^"), lit(0)))
        return when(
            F.size(words) > 0, concat(array_compact(array(opening)), spots, others)
        )


def with_signatures(
    docs: DataFrame,
    method: SpotSigsConfig = SpotSigsConfig(),
    text: str = "text",
    into: str = "signatures",
) -> DataFrame:
    """Add the signatures of each whole text as the column `into`, replacing any of that name.

    Equal texts get equal sets, and a null text gets that of the empty one. Repeated rows stay, no
    rows give no rows, and other columns pass through, nulls included.
    """
    return docs.select(
        *columns_except(docs, into), method.signatures(sanitized_text(text)).alias(into)
    )


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text, for storing or exchanging: hexadecimal numbers and commas."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), ",")


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard index of two sets of signatures, from 0 to 1."""
    total = F.size(one) + F.size(other)
    return let(
        F.size(array_intersect(one, other)), lambda common: common / (total - common)
    )


def size_partition(size: Column, threshold: float) -> Column:
    """Sets with a likeness of `threshold` or more are in the same partition or in adjacent ones."""
    return floor(log(size) / math.log(1.001 / threshold))


def is_match(one: Column, other: Column, threshold: float = 0.75) -> Column:
    """Whether the likeness reaches `threshold`. Sets too unequal in size are not intersected."""
    may_match = _passes_size_filter(F.size(one), F.size(other), threshold)
    return when(may_match, jaccard_similarity(one, other) >= threshold).otherwise(False)


def compare_revisions(
    rows: DataFrame, method: SpotSigsConfig = SpotSigsConfig(), threshold: float = 0.75
) -> DataFrame:
    """How near each `text` is to its `edited_text`, and for scale to the `next` document.

    `rows` come from `with_signatures` and `with_successor`. Each gives one row, with its `doc_id`,
    both fingerprints and the edited text's digest. Null texts are empty, and other columns are
    ignored.
    """
    own = col("signatures")
    edited = col("edited")
    following = col("next.signatures")
    return with_signatures(rows, method, "edited_text", into="edited").select(
        "doc_id",
        length(sanitized_text("text")).cast("long").alias("n_chars"),
        sha2(sanitized_text("edited_text"), 256).alias("edited_sha256"),
        fingerprint(own).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"),
        jaccard_similarity(own, edited).alias("near_edited"),
        jaccard_similarity(own, following).alias("near_next"),
        size_partition(F.size(own), threshold).alias("size_partition"),
        is_match(own, following, threshold).alias("matches_next"),
    )


def match_documents(
    docs: DataFrame,
    method: SpotSigsConfig = SpotSigsConfig(),
    threshold: float = 0.75,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row: `doc_id`, `n_signatures`, and `class_id`, the least id that matches lead to.

    Equal fingerprints are merged first. Each set is then compared with the first set of its index
    lists, which unites groups of near copies in linear work. Only sets outside a list's largest
    class are compared with the rest of that list, so no match is lost and few pairs are made.

    Null and empty texts form one class. Null ids are passed over in naming a class, repeated rows
    get the same answer, no rows give no rows, and other columns are ignored.
    """
    signed = materialize(
        docs.select(
            named(doc_id).alias("doc_id"),
            method.signatures(sanitized_text(text)).alias("set"),
        )
        .withColumn("node", content_hash(fingerprint(col("set"))))
        .withColumn("size", F.size("set"))
    )
    sets = materialize(signed.select("node", "size", "set").dropDuplicates(["node"]))
    index = materialize(_build_prefix_index(sets, threshold))

    def matches(pairs: DataFrame) -> DataFrame:
        for side in ("node", "other"):
            theirs = sets.select(
                col("node").alias(side), col("set").alias(f"{side}_set")
            )
            pairs = lookup_join(pairs, theirs, [side], "inner")
        alike = is_match(col("node_set"), col("other_set"), threshold)
        return pairs.filter(alike).select("node", "other")

    heads = index.groupBy(*_POSTING_LIST_KEYS).agg(F.min("node").alias("other"))
    stars = (
        lookup_join(index, heads, _POSTING_LIST_KEYS)
        .groupBy("node")
        .agg(F.min("other").alias("other"))
    )
    united = connected_components(matches(stars.filter("node != other")))
    pairs = _unconnected_pairs(materialize(_with_components(index, united)), threshold)
    classes = _with_components(
        signed.drop("set"), connected_components(matches(pairs).union(united))
    )
    names = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return lookup_join(classes, names, ["component"]).select(
        "doc_id", col("size").cast("long").alias("n_signatures"), "class_id"
    )


def _passes_size_filter(one: Column, other: Column, threshold: float) -> Column:
    return least(one, other) / greatest(one, other) >= threshold


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(rows, components, ["node"])
    return joined.withColumn("component", coalesce("component", "node"))


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set under so many of its rarest signatures that any match shares one, in two partitions.

    Signatures that no other set has are the rarest of all, so they use up the prefix unlisted.
    `n_after` counts the set's signatures that are commoner than the one listed, and `parity` is a
    bitmap in which each shared signature has flipped one bit.
    """
    postings = sets.select("node", "size", explode("set").alias("signature"))
    shared = postings.groupBy("signature").agg(count("*").alias("n")).filter("n > 1")
    rarest = sort_array(collect_list(struct("n", "signature"))).signature
    word = pmod(shiftright("signature", 6), _PARITY_WORDS)
    bit = expr("shiftleft(1L, int(signature & 63))")
    parity = array(
        [bit_xor(when(word == n, bit).otherwise(0)) for n in range(_PARITY_WORDS)]
    )
    prefix = col("n_shared") - ceil(col("size") * threshold - 1e-9).cast("int") + 1
    listed = posexplode(F.slice("rarest", 1, greatest(prefix, lit(0))))
    own = size_partition(col("size"), threshold)
    return (
        lookup_join(postings, shared, ["signature"], "inner")
        .groupBy("node", "size")
        .agg(
            rarest.alias("rarest"),
            F.size(rarest).alias("n_shared"),
            parity.alias("parity"),
        )
        .select(
            "node", "size", "n_shared", "parity", listed.alias("place", "signature")
        )
        .withColumn("n_after", col("n_shared") - col("place") - 1)
        .withColumn("partition", explode(array(own, own + 1)))
        .drop("place")
    )


def _unconnected_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """The pairs of different classes that their sizes, bitmaps and prefixes do not rule out.

    Two sets have in common what their prefixes share, and at most the shorter of what follows the
    last of that (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    They differ in at least as many signatures as their bitmaps do in bits, which the join tests.
    """
    largest = (
        index.groupBy(*_POSTING_LIST_KEYS, "component")
        .count()
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(F.max(struct("count", "component")).component.alias("largest"))
    )
    outsiders = lookup_join(index, largest, _POSTING_LIST_KEYS).filter(
        "component != largest"
    )
    others = index.select(
        *_POSTING_LIST_KEYS,
        struct(*index.drop(*_POSTING_LIST_KEYS).columns).alias("their"),
    )
    their, size = col("their"), col("size")
    once = (their.component == col("largest")) | (their.component < col("component"))
    is_home = col("partition") == size_partition(
        greatest(size, their["size"]), threshold
    )
    needed = (size + their["size"]) * threshold / (1 + threshold) - 1e-9
    flipped = sum(
        bit_count(col("parity")[n].bitwiseXOR(their.parity[n]))
        for n in range(_PARITY_WORDS)
    )
    nodes = least("node", their.node).alias("node"), greatest("node", their.node).alias(
        "other"
    )
    return (
        lookup_join(others, outsiders, _POSTING_LIST_KEYS, "inner")
        .filter(once & is_home & _passes_size_filter(size, their["size"], threshold))
        .filter(col("n_shared") + their.n_shared - flipped >= 2 * needed)
        .groupBy(*nodes, needed.alias("needed"))
        .agg((count("*") + F.min(least("n_after", their.n_after))).alias("most"))
        .filter("most >= needed")
        .select("node", "other")
    )
