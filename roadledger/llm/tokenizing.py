"""Batch tokenization with a word cache, so that each distinct word is encoded only once."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadledger.llm.batches import sizes_to_offsets, iter_text_slices, utf8_bytes

# Size limit of each task's cache of encoded words. The cache is cleared once it exceeds this.
MEMORY_BYTES = 24 << 20
# Uncached words are tokenized in batches, as the per-call overhead exceeds the cost of a word.
_WORDS_PER_RUN = 128
# In UTF-8, non-ASCII whitespace starts with one of these lead bytes.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_TOKEN_IDS_ARROW_TYPE = pa.large_list(pa.uint32())


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across a word's leading space, or between a word and its
    punctuation. Texts are therefore split at those boundaries, and only uncached words go through
    the tokenizer, which is several times faster. Other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_words = _is_plain_byte_level_bpe(config)
        if self._by_words:
            added = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            self._opens, self._closes = _build_word_boundary_tables(
                list(added.values())
            )
            tokens = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added
            self._token_bytes = np.array(
                [len(tokens.get(n, "")) for n in range(max(tokens) + 1)]
            )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_words:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), sizes_to_offsets(
                ids.value_lengths().to_numpy()
            )
        data, bounds = utf8_bytes(texts)
        byte_pairs = 256 * data[:-1].astype(np.uint16) + data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._opens.take(byte_pairs)
        is_boundary[bounds - 1] = False
        is_boundary[1:-1] |= self._closes.take(byte_pairs)
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_arrow_strings(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            id_offsets[np.searchsorted(word_offsets, bounds)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_ARROW_TYPE
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        # Looking up the cached words in this batch is faster than the reverse lookup.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        data, bounds = utf8_bytes(words)
        leading_bytes = (
            data.take(bounds[:-1] + offset, mode="clip") for offset in (0, 1)
        )
        can_join = self._opens[*leading_bytes] & (np.diff(bounds) > 1)
        joinable, single = (
            np.flatnonzero((cache_idx < 0) & mask) for mask in (can_join, ~can_join)
        )
        misses = np.concatenate([joinable, single])
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_ids = self._encode_joined(words.take(joinable)), self._encode_each(
            words.take(single)
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], _TOKEN_IDS_ARROW_TYPE)]
        for batch in iter_text_slices(texts):
            strings = texts[batch].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], _TOKEN_IDS_ARROW_TYPE
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode whitespace-prefixed words as concatenated text, then split ids by byte length."""
        data, bounds = utf8_bytes(words)
        joined = _to_arrow_strings(
            data, np.append(bounds[:-1:_WORDS_PER_RUN], bounds[-1])
        )
        ids = self._encode_each(joined).flatten()
        byte_offsets = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(np.searchsorted(byte_offsets, bounds), ids)


def _to_arrow_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, whose tokens reproduce the text exactly."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]]
            and not (token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _build_word_boundary_tables(
    added_tokens: list[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Build byte-pair lookup tables: whether a word starts with a pair, or ends in its middle."""

    def build_mask(byte_values: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values))

    unsafe = (
        bytes(range(33)) + _WIDE_SPACE_LEADS + bytes(token[0] for token in added_tokens)
    )
    is_punct = build_mask(string.punctuation.encode()) & ~build_mask(
        b"".join(added_tokens)
    )
    is_letter = build_mask(string.ascii_letters.encode())
    return np.outer(build_mask(b" \n"), ~build_mask(unsafe)), np.outer(
        is_letter, is_punct
    )
