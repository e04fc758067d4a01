"""Near-duplicate detection by self-joining a corpus on the Jaccard similarity of word n-grams.

Exact duplicates are counted and collapsed first. Texts that share a MinHash band hash (an LSH
*bucket*) are candidates, and candidates are verified on their full n-gram sets.

Candidate pairs are never enumerated. Texts that share buckets are grouped into *blocks* of bounded
size, and a *tile* is either one block or the texts of two blocks that share a bucket. Every
candidate pair belongs to exactly one tile, however many bands it shares. A tile is verified with
one matrix product, and a large group of near duplicates is spread over many tiles.

Counting links requires every tile. Dropping near duplicates does not: a large group is first
connected through one of its blocks, and texts that are already connected are not compared again.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from roadledger.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    map_batches,
    map_texts,
    valid_utf8_text,
    slices,
)
from roadledger.llm.corpus import doc_sort_key, unique_column_name, text_or_empty
from roadledger.llm.minhash import (
    Banding,
    build_ngram_sets,
    hash_ngrams,
    find_similar_sets,
)
from roadledger.operators.components import connected_components
from roadledger.operators.joins import skew_join
from roadledger.operators.ordered import top_n_per_group
from roadledger.operators.sizing import broadcast_if_small, materialise_compacted
from roadledger.storage import materialise


class SimilarityConfig(NamedTuple):
    """Match criteria and blocking settings for the similarity join.

    ``recall`` is the probability of finding a pair exactly at the ``threshold``; it is higher for
    more similar pairs. A block holds about ``block_texts`` texts or ``block_bytes`` bytes.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 1024
    block_bytes: int = 2 << 20


class _VerifiedPairs(NamedTuple):
    """The verified pairs of a tile, as indexes into its ``members``."""

    members: pa.StructArray
    one: np.ndarray
    other: np.ndarray
    jaccard: np.ndarray


def find_similarity_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and the number of ``links`` for each row.

    Two rows are linked if their texts are equal or similar. A cluster is a connected component of
    those links, identified by its minimum id, which is null only if all its ids are. A text shorter
    than one n-gram is similar only to texts with the same words, so all null, empty and blank texts
    form one cluster. Duplicate rows are linked to each other.
    """
    signatures, texts = _compute_signatures(docs, config)
    clusters = _build_clusters(
        texts,
        _compute_star_edges(docs, texts, _assign_all_tiles(texts, config), config),
    )
    return skew_join(
        signatures.select("doc_id", "key"), clusters, ["key"], "left"
    ).select(
        "doc_id",
        coalesce("first.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("links", lit(0)).alias("links"),
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for each pair of distinct, similar texts.

    Each text is identified by its minimum id, and the smaller id comes first. The result has one
    row per pair and can be large; ``find_similarity_clusters`` counts links without listing them.
    """

    def build_pair_columns(links: _VerifiedPairs) -> list[pa.Array]:
        ids = links.members.field("doc_id").cast(pa.int64())
        return [ids.take(links.one), ids.take(links.other), pa.array(links.jaccard)]

    _, texts = _compute_signatures(docs, config)
    tiles = _tiles(docs, texts, _assign_all_tiles(texts, config))
    pairs = _verify_candidates(
        tiles, config, build_pair_columns, one="long", other="long", jaccard="double"
    )
    ids = array_sort(array("one", "other"))
    return pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id, unchanged, per ``find_similarity_clusters`` cluster."""
    _, texts = _compute_signatures(docs, config)
    key = col("key")
    row_col = unique_column_name(docs, "row")
    clusters = _build_clusters(texts, _compute_spanning_edges(docs, texts, config))
    duplicate_keys = clusters.filter(key != col("first.key")).select(key)
    keyed = docs.select(_text_hash_key().alias("key"), struct("*").alias(row_col))
    deduplicated = top_n_per_group(
        keyed, ["key"], [col(row_col)["doc_id"].asc_nulls_last()]
    )
    # Keys are no longer skewed, so the join can reuse the shuffle from exact deduplication.
    return deduplicated.join(duplicate_keys, "key", "left_anti").select(f"{row_col}.*")


def _text_hash_key() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text ``key``, and each key's ``buckets``, ``copies`` and minimum id."""
    banding = Banding.for_recall(config.threshold, config.recall, config.max_hashes)

    def compute_buckets(texts: pa.Array) -> pa.Array:
        hashes = banding.buckets(*hash_ngrams(texts, config.words))
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * banding.bands
        return pa.ListArray.from_arrays(offsets, hashes.ravel())

    hashed = docs.select(
        "doc_id",
        _text_hash_key().alias("key"),
        octet_length(text_or_empty()).alias("bytes"),
        map_texts(compute_buckets, "array<bigint>").alias("buckets"),
    )
    signatures = materialise(hashed, "signatures")
    texts = signatures.groupBy("key", "bytes", "buckets").agg(
        count("*").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    # The handle is only a routing key. A hash collision just sends both texts to the same tiles.
    return signatures, materialise_compacted(
        texts.withColumn("handle", xxhash64("key")), "texts"
    )


def _find_candidates(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``handle`` of each text in each shared ``bucket``, and those texts' blocks."""
    members = texts.select("handle", "bytes", explode("buckets").alias("bucket"))
    bucket_stats = struct(count("*").alias("size"), F.min("handle").alias("home"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(bucket_stats.alias("crowd"))
        .filter(col("crowd.size") > 1)
    )
    members = materialise_compacted(
        skew_join(members, shared_buckets, ["bucket"]), "candidates"
    )

    # A text's largest bucket sets its blocking key (``home``), so most of a group gets one key.
    blocking_keys = members.groupBy("handle").agg(
        F.max("crowd")["home"].alias("home"), F.max("bytes").alias("bytes")
    )
    return members.select("bucket", "handle"), _assign_blocks(blocking_keys, config)


def _assign_blocks(blocking_keys: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add each text's ``block`` and the number of ``blocks`` for its blocking key (``home``)."""
    effective_bytes = greatest("bytes", lit(config.block_bytes // config.block_texts))
    block_counts = blocking_keys.groupBy("home").agg(
        ceil(F.sum(effective_bytes) / config.block_bytes).alias("blocks")
    )
    block_id = _home_block_id(pmod("handle", "blocks"))
    blocks = skew_join(blocking_keys, block_counts, ["home"]).withColumn(
        "block", block_id
    )
    return materialise_compacted(blocks, "blocks")


def _home_block_id(number: Column) -> Column:
    return xxhash64("home", number.cast("long"))


def _assign_all_tiles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    return _assign_tiles(*_find_candidates(texts, config))


def _assign_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each candidate's ``handle`` and ``block`` with all blocks (``other``) in its buckets."""
    member_blocks = members.join(blocks.select("handle", "block"), "handle")
    bucket_blocks = member_blocks.select(
        "bucket", col("block").alias("other")
    ).distinct()
    return skew_join(member_blocks, bucket_blocks, ["bucket"])


def _assign_first_block_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each blocking key's first block with all its blocks, giving about two rows per text."""
    last_index = when(pmod("handle", "blocks") == 0, col("blocks") - 1).otherwise(0)
    numbered = blocks.withColumn("number", explode(sequence(lit(0), last_index)))
    return numbered.withColumn("other", _home_block_id(col("number")))


def _assign_unconnected_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Like ``_assign_tiles``, but never generate tiles within a ``connected`` blocking key."""
    member_blocks = members.join(blocks, "handle")
    bucket_blocks = (
        member_blocks.select("bucket", "home", "block")
        .toDF("bucket", "visited", "other")
        .distinct()
    )
    key_pairs = skew_join(
        member_blocks, bucket_blocks.drop("other").distinct(), ["bucket"]
    )
    unconnected = key_pairs.filter(~col("connected") | (col("home") != col("visited")))
    return skew_join(unconnected, bucket_blocks, ["bucket", "visited"])


def _tiles(docs: DataFrame, texts: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return each tile's ``members``, including their texts, and its total ``bytes``."""
    meetings = meetings.select("handle", "block", "other").distinct()
    meetings = materialise_compacted(meetings, "meetings")
    keyed_texts = docs.select(_text_hash_key().alias("key"), "text").withColumn(
        "handle", xxhash64("key")
    )
    handles = broadcast_if_small(meetings.select("handle").distinct())
    candidate_texts = skew_join(
        keyed_texts, handles, ["handle"], "left_semi"
    ).dropDuplicates(["handle", "key"])
    side = (col("block") > col("other")).alias("side")
    member = struct("key", "doc_id", "copies", side, valid_utf8_text().alias("text"))
    return (
        meetings.join(texts.drop("buckets"), "handle")
        .join(candidate_texts, ["handle", "key"])
        .groupBy(least("block", "other"), greatest("block", "other"))
        .agg(collect_list(member).alias("members"), F.sum("bytes").alias("bytes"))
        .filter(size("members") > 1)
        .select("members", "bytes")
    )


def _verify_candidates(
    tiles: DataFrame,
    config: SimilarityConfig,
    build_columns: Callable[[_VerifiedPairs], list[pa.Array]],
    **column_types: str,
) -> DataFrame:
    """Apply ``build_columns`` to each tile's verified pairs; ``column_types`` sets the schema."""

    def verify_tiles(member_lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
        members = member_lists.flatten()
        offsets = sizes_to_offsets(member_lists.value_lengths().to_numpy())
        ngram_sets = build_ngram_sets(members.field("text"), config.words)
        sides = np.array(members.field("side"))
        for tile in map(slice, offsets[:-1], offsets[1:]):
            matches = find_similar_sets(ngram_sets[tile], sides[tile], config.threshold)
            if len(matches[0]):
                yield pa.record_batch(
                    build_columns(_VerifiedPairs(members[tile], *matches)),
                    list(column_types),
                )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch["bytes"].to_numpy(), SLICE_BYTES):
                if results := list(verify_tiles(batch["members"][chunk])):
                    yield pa.concat_batches(results)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return map_batches(tiles, verify_batches, schema)


def _build_tile_star_edges(links: _VerifiedPairs) -> list[pa.Array]:
    """Return the key, star centre key and linked row count of each linked member of a tile."""
    src = np.r_[links.one, links.other]
    dst = np.r_[links.other, links.one]
    keys = links.members.field("key")
    copies = links.members.field("copies").to_numpy()
    link_counts = np.bincount(src, copies[dst], len(keys)).astype(np.int64)
    centre = np.arange(len(keys))
    while (centre[src] != centre[dst]).any():
        np.minimum.at(centre, src, centre[dst])
        centre = centre[centre]
    linked = np.flatnonzero(link_counts)
    return [keys.take(linked), keys.take(centre[linked]), pa.array(link_counts[linked])]


def _compute_star_edges(
    docs: DataFrame, texts: DataFrame, meetings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Materialise star edges (``key``, ``centre``, ``rows``) for the tiles in ``meetings``."""
    tiles = _tiles(docs, texts, meetings)
    edges = _verify_candidates(
        tiles,
        config,
        _build_tile_star_edges,
        key="binary",
        centre="binary",
        rows="long",
    )
    return materialise_compacted(edges, "stars")


def _compute_spanning_edges(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return star edges that span every cluster. Their link counts may be incomplete."""
    members, blocks = _find_candidates(texts, config)
    multi_block_groups = blocks.filter(col("blocks") > 1)
    if multi_block_groups.isEmpty():
        return _compute_star_edges(docs, texts, _assign_tiles(members, blocks), config)
    initial_edges = _compute_star_edges(
        docs, texts, _assign_first_block_tiles(multi_block_groups), config
    )
    components = connected_components(initial_edges.select("key", "centre"))
    component_lookup = components.select(xxhash64("node").alias("handle"), "component")
    # Give each component found so far its own blocking key.
    is_connected = col("component").isNotNull()
    blocking_key = when(
        is_connected, xxhash64("component", lit("connected"))
    ).otherwise(col("home"))
    blocking_keys = blocks.join(component_lookup, "handle", "left").select(
        "handle", "bytes", blocking_key.alias("home"), is_connected.alias("connected")
    )
    remaining_tiles = _assign_unconnected_tiles(
        members, _assign_blocks(blocking_keys, config)
    )
    return initial_edges.union(
        _compute_star_edges(docs, texts, remaining_tiles, config)
    )


def _build_clusters(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each linked ``key`` with its ``links``, ``class_size`` and cluster's ``first`` row."""
    components = connected_components(edges.select("key", "centre")).toDF(
        "key", "component"
    )
    link_counts = edges.groupBy("key").agg(F.sum("rows").alias("partners"))
    linked = (
        texts.join(link_counts, "key", "left")
        .join(components, "key", "left")
        .select(
            "key",
            "doc_id",
            "copies",
            coalesce("component", "key").alias("component"),
            (coalesce("partners", lit(0)) + col("copies") - 1).alias("links"),
        )
    )
    linked = materialise_compacted(linked.filter(col("links") > 0), "linked-texts")
    clusters = linked.groupBy("component").agg(
        F.min(doc_sort_key("key")).alias("first"), F.sum("copies").alias("class_size")
    )
    return skew_join(linked, clusters, ["component"]).select(
        "key", "links", "first", "class_size"
    )
