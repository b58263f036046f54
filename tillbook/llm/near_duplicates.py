"""Near-duplicate detection with ProbMinHash signatures, LSH banding and exact verification.

Two texts match if their probability Jaccard similarity on weighted word shingles reaches a
threshold. Matches are the edges of a graph, and each connected component is a duplicate class. The
job never materializes a table of candidate pairs:

1. Exact duplicates are collapsed into one text.
2. Texts with an identical signature band share a bucket. Texts that share no bucket are pruned, as
   are those with too many unique shingles, such as texts that only have boilerplate in common.
3. Buckets with the same largest component mostly overlap, so they are merged into a candidate group
   (the ``circle`` column). Groups are split into tiles of bounded size, where a pair is verified
   only if it is not yet connected. A near-duplicate cluster of any size thus takes linear time.
4. If a group spans several tiles, the texts still outside their bucket's largest component (the
   ``outsider`` column) are compared with all their possible matches in a second tiled pass, so that
   no match is lost.

A text's novelty is the weight of its unique shingles divided by the weight of its shared shingles.
The similarity of two texts is at most 1 / (1 + the sum of their novelties). At least one text in
every matching pair is therefore ``central``: it has at most half the novelty the threshold allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import probminhash
from tillbook.llm.batches import RaggedArray, map_slices, iter_slices, sanitize_text
from tillbook.operators.components import connected_components
from tillbook.operators.joins import salted_join, split_by_key_bitmap
from tillbook.scratch import Store, materialize, workspace

# Target text size for each side of a tile. Every text counts as at least MIN_TEXT_BYTES, which
# limits a side to about a thousand texts.
TILE_BYTES = 2**22
MIN_TEXT_BYTES = 2**12

# Skip pairs whose signature agreement is more than this many standard deviations below expected.
PREFILTER_STDDEVS = 4.5

# (left, right) predicates that together cover every pair of an ``outsider`` and a possible match.
PAIRINGS = (
    ("outsider", "central"),
    ("outsider AND central", "NOT outsider AND NOT central"),
)

# The largest groups above this size are salted in joins; AQE handles any remaining skew.
HOT_GROUP_ROWS = 200
MAX_SALTED_GROUPS = 500


@dataclass(frozen=True)
class Settings:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair of similarity s shares a bucket with probability 1 - (1 - s ** band_size) ** bands. The
    defaults miss fewer than one in 10,000 pairs at the threshold, and far fewer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    @property
    def signature_size(self) -> int:
        """The signature length in bytes."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """The minimum number of equal signature bytes required to verify a pair."""
        expected = self.signature_size * self.threshold
        return expected - PREFILTER_STDDEVS * math.sqrt(expected * (1 - self.threshold))

    @property
    def least_similarity(self) -> float:
        """The threshold minus a floating-point tolerance, so pairs exactly on it still match."""
        return self.threshold - 1e-9

    @property
    def most_novelty(self) -> float:
        """The maximum combined novelty of two matching texts."""
        return 1 / self.least_similarity - 1


def classes(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its class) and ``class_size``.

    Case and whitespace differences are ignored. Texts shorter than one shingle match only if all
    their words are equal, so null, empty and blank texts form one class. Repeated rows count as
    ordinary duplicates. ``class_id`` is null only if every id in the class is null.
    """
    with workspace(documents.sparkSession) as store:
        sketches = store(_compute_sketches(documents, settings), "sketches")
        duplicates = _find_duplicate_texts(documents, sketches, settings, store)
        joined = salted_join(
            sketches.drop("signature"), duplicates, ["fingerprint"], "left"
        )
        labelled = joined.select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )
        return materialize(labelled, "classes")


def deduplicate(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep the row with the lowest id in each class (see ``classes``), preserving all columns.

    Null ids sort last, and ties on id are broken by text fingerprint. Among rows with the same id
    and text, an arbitrary one is kept.
    """
    with workspace(documents.sparkSession) as store:
        sketches = store(_compute_sketches(documents, settings), "sketches")
        duplicates = materialize(
            _find_duplicate_texts(documents, sketches, settings, store), "copies"
        )
    rows = documents.select(
        F.struct("*").alias("row"), _fingerprint().alias("fingerprint")
    )
    candidates, unique = split_by_key_bitmap(rows, duplicates, ["fingerprint"])
    joined = salted_join(
        materialize(candidates, "suspected"), duplicates, ["fingerprint"], "left"
    )
    retained = joined.filter("leads IS NULL OR leads AND row.doc_id <=> class_id")
    return unique.select("row.*").union(
        retained.dropDuplicates(["fingerprint"]).select("row.*")
    )


def _fingerprint() -> Column:
    return F.substring(F.unhex(F.sha2(sanitize_text(), 256)), 1, 16)


def _compute_sketches(documents: DataFrame, settings: Settings) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles = probminhash.weighted_shingles(texts, settings.shingle_words)
        rows = probminhash.compute_signatures(shingles, settings.signature_size)
        return RaggedArray.sized(
            rows.ravel(), np.full(len(rows), settings.signature_size)
        ).binary()

    signature = map_slices(compute_signatures, sanitize_text(), "binary").alias(
        "signature"
    )
    return documents.select("doc_id", _fingerprint().alias("fingerprint"), signature)


def _find_duplicate_texts(
    documents: DataFrame, sketches: DataFrame, settings: Settings, store: Store
) -> DataFrame:
    """Return the ``fingerprint`` and class of each distinct text whose class has multiple rows.

    The ``leads`` column marks the representative text of each class.
    """
    texts = sketches.groupBy("fingerprint", "signature").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    texts = store(texts.withColumn("node", F.monotonically_increasing_id()), "texts")
    members = _shared_buckets(texts, settings, store)
    profiles = _candidate_profiles(documents, texts, members, settings, store)
    members = members.join(profiles.select("node", "central"), "node")
    components = _find_components(members, profiles.drop("central"), settings, store)

    grouped = texts.drop("signature").join(components, "node", "left")
    grouped = grouped.filter("component IS NOT NULL OR copies > 1")
    grouped = store(
        grouped.withColumn("component", F.coalesce("component", "node")), "grouped"
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")
    class_stats = grouped.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(sort_key)["fingerprint"].alias("leader"),
    )
    is_leader = (F.col("fingerprint") == F.col("leader")).alias("leads")
    labelled = salted_join(grouped, class_stats, ["component"])
    return store(
        labelled.select("fingerprint", "class_id", "class_size", is_leader), "copies"
    )


def _shared_buckets(texts: DataFrame, settings: Settings, store: Store) -> DataFrame:
    """Return ``bucket`` and ``node`` for each member of an LSH bucket with multiple texts."""

    def hash_band(band: Column) -> Column:
        start = band * settings.band_size + 1
        return F.xxhash64(band, F.substring("signature", start, settings.band_size))

    band_hashes = F.transform(
        F.sequence(F.lit(0), F.lit(settings.bands - 1)), hash_band
    )
    banded = texts.select("node", F.explode(band_hashes).alias("bucket"))
    shared_buckets = store(
        banded.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    return store(
        _salted_group_join(banded, shared_buckets, "bucket").drop("count"), "members"
    )


def _candidate_profiles(
    documents: DataFrame,
    texts: DataFrame,
    members: DataFrame,
    settings: Settings,
    store: Store,
) -> DataFrame:
    """Return ``node``, ``text``, ``signature`` and ``central`` for members that may still match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                shingles = probminhash.weighted_shingles(
                    batch["text"][chunk], settings.shingle_words
                )
                yield pa.record_batch(
                    {
                        "node": batch["node"][chunk].take(shingles.hashes.owners()),
                        "shingle": shingles.hashes.values.view(np.int64),
                        "share": shingles.shares(),
                    }
                )

    candidates = store(texts.join(members, "node", "semi"), "wanted")
    candidate_texts = store(_with_text(candidates, documents), "fetched")
    unique_shares = (
        candidate_texts.select("node", "text")
        .mapInArrow(explode_shingles, "node long, shingle long, share double")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("share").alias("share"),
        )
        .filter("n = 1")
        .groupBy("node")
        .agg(F.sum("share").alias("own"))
    )
    unique_share = F.zeroifnull("own")
    limit = (1 - unique_share) * settings.most_novelty
    profiles = candidate_texts.join(unique_shares, "node", "left").filter(
        unique_share <= limit
    )
    return store(
        profiles.withColumn("central", unique_share <= limit / 2).drop("own"),
        "profiles",
    )


def _with_text(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Fetch each text from its lowest-id document to avoid shuffling its duplicates."""

    def join_key(fingerprint: Column, id_col: str) -> Column:
        return F.struct(
            fingerprint.alias("fingerprint"), F.col(id_col).alias("id")
        ).alias("origin")

    lookup = texts.select(
        "node", "signature", join_key(F.col("fingerprint"), "first_id")
    )
    rows = documents.select(
        sanitize_text().alias("text"), join_key(_fingerprint(), "doc_id")
    )
    prefiltered, _ = split_by_key_bitmap(rows, lookup, ["origin"])
    return prefiltered.dropDuplicates(["origin"]).join(lookup, "origin").drop("origin")


def _find_components(
    members: DataFrame, profiles: DataFrame, settings: Settings, store: Store
) -> DataFrame:
    """Return ``node`` and ``component`` for every text with at least one match."""
    members = store(members.withColumn("component", F.col("node")), "members")
    buckets = _unresolved_buckets(members, store)
    groups, group_sizes = _build_candidate_groups(buckets, profiles, store)
    edges = store(_verify_candidates(groups, _intra_block_tiles(), settings), "links")
    components = connected_components(edges)

    multi_block_groups = group_sizes.filter("blocks > 1")
    if multi_block_groups.isEmpty():
        return components
    members = (
        _salted_group_join(buckets.drop("component"), multi_block_groups, "circle")
        .join(components, "node", "left")
        .select(
            "bucket",
            "node",
            "central",
            F.coalesce("component", "node").alias("component"),
        )
    )
    groups, _ = _build_candidate_groups(
        _unresolved_buckets(store(members, "members"), store), profiles, store
    )
    return connected_components(
        edges.union(_verify_candidates(groups, _cross_block_tiles(), settings))
    )


def _unresolved_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Return the members of buckets whose components may still merge.

    The ``circle`` column holds each bucket's largest component, which is its candidate group id.
    """
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"), F.bool_or("central").alias("has_centre"))
        .groupBy("bucket")
        .agg(
            F.min(F.struct(-F.col("n"), "component"))["component"].alias("circle"),
            F.sum("n").alias("count"),
            ((F.count("*") > 1) & F.bool_or("has_centre")).alias("is_open"),
        )
        .filter("is_open")
    )
    unresolved = _salted_group_join(members, store(bucket_stats, "leaders"), "bucket")
    return store(
        unresolved.select("bucket", "circle", "node", "component", "central"), "open"
    )


def _build_candidate_groups(
    buckets: DataFrame, profiles: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate group's texts and its block counts, in total and per pairing side."""
    texts = buckets.drop("bucket").distinct().join(profiles, "node")
    weight = F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES)) / TILE_BYTES
    is_outsider = F.col("component") != F.col("circle")
    texts = store(
        texts.withColumns({"weight": weight, "outsider": is_outsider}), "circles"
    )

    def count_blocks(condition: str) -> Column:
        return F.ceil(F.sum(F.when(F.expr(condition), F.col("weight")).otherwise(0)))

    group_sizes = texts.groupBy("circle").agg(
        F.count("*").alias("count"),
        count_blocks("true").alias("blocks"),
        F.array(*(F.array(*map(count_blocks, pairing)) for pairing in PAIRINGS)).alias(
            "grids"
        ),
    )
    group_sizes = store(group_sizes, "sizes")
    return _salted_group_join(texts, group_sizes, "circle"), group_sizes


def _salted_group_join(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join materialized rows to ``groups``, salting the keys with the largest ``count``."""
    hot_groups = (
        groups.filter(F.col("count") > HOT_GROUP_ROWS)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_GROUPS)
    )
    hot_key_hashes = [row[0] for row in hot_groups.select(F.xxhash64(key)).collect()]
    return salted_join(rows, groups, [key], hot=hot_key_hashes)


def _place(tile: tuple[Column | int, ...], seeks: bool, sought: bool) -> Column:
    """Assign a text to a tile, where probes (``seeks``) are compared with targets (``sought``)."""
    key = F.array(*(F.lit(index).cast("long") for index in tile))
    return F.struct(
        key.alias("tile"), F.lit(seeks).alias("seeks"), F.lit(sought).alias("sought")
    )


def _block_id(num_blocks: Column, seed: int) -> Column:
    return F.pmod(
        F.xxhash64("node", "circle", F.lit(seed)), F.greatest(num_blocks, F.lit(1))
    )


def _intra_block_tiles() -> Column:
    """Build tile assignments that self-join each block.

    Multi-block groups are hash-partitioned with two seeds so that their blocks overlap.
    """
    num_blocks = F.col("blocks")
    tiles = F.array(
        *(_place((seed, _block_id(num_blocks, seed)), True, True) for seed in (0, 1))
    )
    return F.slice(tiles, 1, F.least(num_blocks, F.lit(2)).cast("int"))


def _cross_block_tiles() -> Column:
    """Build tile assignments that cross-join the left and right blocks of each pairing."""

    def tiles_for_side(grid: int, side: int) -> Column:
        block = _block_id(F.col("grids")[grid][side], side)
        num_other_blocks = F.col("grids")[grid][1 - side]

        def assign_tile(other_block: Column) -> Column:
            tile = (grid, other_block, block) if side else (grid, block, other_block)
            return _place(tile, seeks=not side, sought=bool(side))

        is_eligible = F.expr(PAIRINGS[grid][side]) & (num_other_blocks > 0)
        other_blocks = F.when(
            is_eligible, F.sequence(F.lit(0), num_other_blocks - 1)
        ).otherwise(F.array())
        return F.transform(other_blocks, assign_tile)

    return F.concat(
        *(
            tiles_for_side(grid, side)
            for grid in range(len(PAIRINGS))
            for side in (0, 1)
        )
    )


def _verify_candidates(
    groups: DataFrame, assignments: Column, settings: Settings
) -> DataFrame:
    """Verify the candidate pairs in each tile and return a spanning forest of its matches."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for tile in batch[0]
                for edge in _spanning_links(tile.values, settings)
            ]
            nodes, neighbours = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": nodes, "neighbour": neighbours})

    entry = F.struct("node", "component", "seeks", "sought", "signature", "text")
    return (
        groups.select("*", F.inline(assignments))
        .repartition("circle", "tile")
        .groupBy("circle", "tile")
        .agg(F.collect_list(entry).alias("entries"))
        .select("entries")
        .mapInArrow(verify_tiles, "node long, neighbour long")
    )


def _spanning_links(
    tile: pa.StructArray, settings: Settings
) -> Iterator[tuple[int, int]]:
    nodes, labels, is_probe, is_target = (
        tile.field(name).to_numpy(zero_copy_only=False, writable=True)
        for name in ("node", "component", "seeks", "sought")
    )
    signatures = RaggedArray.of(tile.field("signature")).values.reshape(len(tile), -1)
    shingles = probminhash.weighted_shingles(tile.field("text"), settings.shingle_words)
    upper_bounds = probminhash.SimilarityUpperBounds(shingles)
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(is_target & (labels != labels[probe]))
        if not len(targets):
            continue
        byte_matches = signatures[targets] == signatures[probe]
        is_close = byte_matches.sum(axis=1, dtype=np.uint16) >= settings.least_agreement
        band_matches = (
            byte_matches[is_close]
            .reshape(-1, settings.bands, settings.band_size)
            .all(axis=2)
        )
        targets = targets[is_close][band_matches.any(axis=1)]
        for target in targets[
            upper_bounds.between(probe, targets) >= settings.least_similarity
        ]:
            if labels[target] == labels[probe]:
                continue
            if (
                probminhash.similarity(shingles, probe, target)
                >= settings.least_similarity
            ):
                labels[labels == labels[target]] = labels[probe]
                yield nodes[probe], nodes[target]
