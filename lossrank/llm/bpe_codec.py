"""Vectorized byte-pair encoding of an Arrow batch using forced-boundary splitting.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can join them,
so the text can be split between them. The resulting fragments are independent, so all fragments in a batch are
processed together in NumPy and their token ids are concatenated.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lossrank.llm.batches import (
    rebatch_by_size,
    to_binary_array,
    flatten_bytes,
    register_pickle_by_value,
)

ID_TYPE = np.dtype("<u4")

# Per-worker word cache limits: number of words, bytes per word, and Arrow chunks before compaction.
MEMO_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
MEMO_CHUNKS = 256

# Bytes of uncached words per vectorized merge. Each input byte needs about 100 bytes of working memory.
MERGE_BYTES = 64 << 10

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all others to U+0100 onwards.
_PRINTABLE = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_N_CODE_POINTS = ord(max(_CHAR_TO_BYTE)) + 1

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:], "big")
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]


class Codec:
    """Encoder and decoder for a byte-level BPE definition in the ``tokenizers`` library format.

    The library is used only for normalization and pre-tokenization, so that Unicode classes match its own.
    """

    def __init__(self, definition_json: str) -> None:
        definition = json.loads(definition_json)
        model = definition["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        tokenizer = Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_split = tokenizer.pre_tokenizer.pre_tokenize_str

        # Each added token is represented by a placeholder character that never merges.
        added = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self._added_letters = {
            token: chr(_N_CODE_POINTS + n) for n, token in enumerate(added)
        }
        added_pattern = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self._split_at_added = re.compile(f"({added_pattern or '(?!)'})").split
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(
                        vocabulary.get(chr(code) + suffix, -1)
                        for code in range(_N_CODE_POINTS)
                    ),
                    *added.values(),
                ]
            )
            for suffix in ("", word_suffix)
        )
        self._joinable = np.zeros((len(self._inner_ids),) * 2, bool)
        for left, right in {
            pair
            for token in vocabulary
            for pair in pairwise(token.removesuffix(word_suffix))
        }:
            self._joinable[ord(left), ord(right)] = True

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs_by_rank = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges]
        )

        self._decodes_bytes = definition["decoder"] is not None
        id_to_bytes = {
            n: self._spell(token) for token, n in (vocabulary | added).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(n) for n in range(max(id_to_bytes) + 2)], pa.large_binary()
        )
        self._memo = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed little-endian uint32 token ids. Null text produces no ids."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, offsets = flatten_bytes(packed_ids)
        tokens = self._spellings.take(
            np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        )
        offsets = offsets // ID_TYPE.itemsize
        if tokens.null_count:
            offsets -= np.searchsorted(
                np.flatnonzero(tokens.is_null().to_numpy(False)), offsets
            )
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def forced_cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Flag characters that must end a fragment because no token contains them followed by the next character."""
        return np.append(~self._joinable[code_points[:-1], code_points[1:]], True)[
            : len(code_points)
        ]

    def _spell(self, token: str) -> bytes:
        if self._decodes_bytes and all(char in _CHAR_TO_BYTE for char in token):
            return bytes(map(_CHAR_TO_BYTE.get, token))
        return token.encode()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding only the cache misses."""
        indices = pc.index_in(self._memo["word"], value_set=words)
        hit_indices = indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        misses = pa.record_batch({"word": words.take(miss_indices)})
        new_ids = [
            self._encode_words(b["word"].to_pylist())
            for b in rebatch_by_size([misses], "word", MERGE_BYTES)
        ]
        if new_ids:
            self._remember(
                pa.table({"word": misses["word"], "ids": pa.concat_arrays(new_ids)})
            )
        all_ids = pa.chunked_array(
            [*cached_ids.chunks, *new_ids], pa.large_binary()
        ).combine_chunks()
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, new_entries: pa.Table) -> None:
        """Add words to the cache, an Arrow table to save memory. When full, evict the newest (mostly rare) words."""
        retained = (
            self._memo
            if len(self._memo) <= MEMO_WORDS
            else self._memo.slice(0, MEMO_WORDS * 3 // 4)
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(new_entries["word"]), MAX_CACHED_WORD_BYTES
        )
        cache = pa.concat_tables([retained, new_entries.filter(is_cacheable)])
        self._memo = (
            cache if cache["word"].num_chunks <= MEMO_CHUNKS else cache.combine_chunks()
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        pre_tokens, word_bounds = [], [0]
        for word in words:
            for part in self._split_at_added(word.decode(errors="replace")):
                if part in self._added_letters:
                    pre_tokens.append(self._added_letters[part])
                else:
                    pre_tokens += [
                        pre_token
                        for pre_token, _ in self._pre_split(self._normalize(part))
                    ]
            word_bounds.append(len(pre_tokens))

        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        pre_token_bounds = np.cumsum([0, *map(len, pre_tokens)])
        last_indices = pre_token_bounds[1:] - 1
        ids = self._inner_ids[code_points]
        ends_fragment = self.forced_cuts(code_points)
        ids[last_indices], ends_fragment[last_indices] = (
            self._final_ids[code_points[last_indices]],
            True,
        )
        starts = self._merge(ids, ends_fragment)
        offsets = (
            np.searchsorted(starts, pre_token_bounds[word_bounds]) * ID_TYPE.itemsize
        )
        return to_binary_array(ids[starts].astype(ID_TYPE).view(np.uint8), offsets)

    def _merge(self, ids: np.ndarray, ends_fragment: np.ndarray) -> np.ndarray:
        """Apply BPE merges to ``ids`` in place and return the start index of each token.

        Each iteration applies the lowest-ranked merge in every fragment. Fragments with no merges left are
        excluded from later iterations.
        """
        no_merge = len(self._merged_ids)
        is_start = np.ones(len(ids), bool)
        positions = np.arange(len(ids))
        is_last = ends_fragment
        while len(positions):
            active_ids = ids[positions]
            ranks = np.append(
                self._pairs_by_rank.get_indexer(active_ids[:-1] << 32 | active_ids[1:]),
                -1,
            )
            ranks[is_last | (ranks < 0)] = no_merge
            bounds = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks < no_merge
            left = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[positions[left]], is_last[left] = (
                self._merged_ids[ranks[left]],
                is_last[left + 1],
            )
            is_start[positions[left + 1]] = is_active[left + 1] = False
            positions = positions[is_active]
            is_last = is_last[is_active]
        return np.flatnonzero(is_start)


def _drop_overlapping_merges(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, from the left, so ``aaa`` merges to ``aa``, ``a``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) & 1 == 0]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus each index where ASCII whitespace follows non-whitespace. No pre-token spans these."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    preceding_bytes = data[starts - 2].astype(np.uint16) << 8 | data[starts - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


register_pickle_by_value(__name__)
