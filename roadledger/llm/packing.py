"""Pack tokenised documents into cost-balanced training sequences.

Attention does not cross document boundaries, so one long document costs more to train on than many
short ones of the same total length, and the most expensive sequence determines the step time.
Documents are therefore assigned longest first, each to the cheapest sequence that has room for it.

Each task packs its own partition, one size-limited *pool* at a time. A few hundred documents pack
about as tightly as the whole corpus would, so no text or tokens are ever shuffled.
"""

import heapq
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from roadledger.llm.batches import (
    BATCH_BYTES,
    sizes_to_offsets,
    map_batches,
    valid_utf8_text,
    iter_text_slices,
)
from roadledger.llm.tokenizing import Encoder

# Sized so that a typical batch fits in one pool.
POOL_BYTES = 2 * BATCH_BYTES
# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


class PackingConfig(NamedTuple):
    """Sequence settings and cost model for packing.

    A piece of ``n`` tokens costs ``n + attention_cost * n**2``. The default suits a transformer of
    width 1024, whose layers take about ``12 * width**2`` operations per token and ``2 * width`` per
    token pair. A document that fits in no sequence is split to fill a gap of at least ``min_cut``
    tokens. A sequence whose length is a power of two is not padded unless ``always_pad`` is set.
    """

    capacity: int = 1024
    end_id: int = 0
    attention_cost: float = 1 / (6 * 1024)
    min_cut: int = 32
    always_pad: bool = False

    def cost(self, num_tokens: int) -> float:
        """Estimate the training cost of one piece."""
        return num_tokens + self.attention_cost * num_tokens * num_tokens


class Placement(NamedTuple):
    """A ``document`` slice (``start``, ``length``) placed at ``offset`` in a ``sequence``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its ``ids`` and placement.

    The columns are ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. Each document is encoded as its token ids followed by ``config.end_id``; null or
    empty text yields only the end id. Every row is packed, including duplicates, and each token
    belongs to exactly one piece. Sequence ids are unique but not consecutive, and which documents
    share a sequence depends on how ``docs`` is partitioned. Only the driver needs the tokenizer file.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_definition)
        num_sequences = 0
        for batch in batches:
            for pool_slice in iter_text_slices(batch["text"], POOL_BYTES):
                pool = batch[pool_slice]
                first_sequence_id = (pool["partition"][0].as_py() << 32) + num_sequences
                pieces = _pack_pool(pool, encoder, config, first_sequence_id)
                num_sequences += len(pieces["sequence_id"].unique())
                yield pieces

    texts = docs.select(
        col("doc_id").cast("long"),
        valid_utf8_text().alias("text"),
        spark_partition_id().alias("partition"),
    )
    return map_batches(texts, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return the ``ids`` (padded with the end id) and piece ``lengths`` of each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(config.end_id, TOKEN_ID_DTYPE).tobytes())
    should_pad = lit(config.always_pad) | (bit_count("tokens") != 1)
    length = when(should_pad, config.capacity).otherwise(col("tokens")).cast("int")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, length * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_balanced_placements(
    doc_lengths: list[int], config: PackingConfig
) -> Iterator[Placement]:
    """Assign documents to sequences by token count, starting with the minimum number of sequences.

    Ties are broken by the lowest document index and the lowest sequence index.
    """
    capacity = config.capacity
    pending = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(doc_lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pending)
    num_sequences = -(-sum(doc_lengths) // capacity)
    # cost_heap holds sequences that fit the current piece; fill_heap holds the rest, emptiest first.
    # Pieces never get longer, so a sequence stays eligible until it is assigned a piece.
    cost_heap = [(0.0, sequence, 0) for sequence in range(num_sequences)]
    fill_heap = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            used_tokens, cost, sequence = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (cost, sequence, used_tokens))
        if cost_heap:
            cost, sequence, used_tokens = heapq.heappop(cost_heap)
        elif (free_tokens := capacity - fill_heap[0][0]) >= max(config.min_cut, 1):
            used_tokens, cost, sequence = heapq.heappop(fill_heap)
            heapq.heappush(
                pending, (free_tokens - length, document, start + free_tokens)
            )
            length = free_tokens
        else:
            cost, sequence, used_tokens, num_sequences = (
                0.0,
                num_sequences,
                0,
                num_sequences + 1,
            )
        yield Placement(document, start, length, sequence, used_tokens)
        heapq.heappush(
            fill_heap, (used_tokens + length, cost + config.cost(length), sequence)
        )


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: Encoder,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, doc_offsets = encoder.encode(pool["text"])
    ids = np.insert(ids, doc_offsets[1:], config.end_id).astype(TOKEN_ID_DTYPE)
    doc_tokens = np.diff(doc_offsets) + 1
    # Once sorted in document order, the pieces are consecutive slices of ``ids``.
    placements = Placement(
        *np.array(
            sorted(plan_balanced_placements(doc_tokens.tolist(), config)), np.int64
        ).T
    )
    byte_offsets = (
        sizes_to_offsets(placements.length) * TOKEN_ID_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(placements.document),
            "start": placements.start,
            "length": placements.length,
            "ids": pa.Array.from_buffers(pa.binary(), len(placements.length), buffers),
            "doc_tokens": doc_tokens[placements.document],
            "sequence_id": first_sequence_id + placements.sequence,
            "offset": placements.offset,
        }
    )
