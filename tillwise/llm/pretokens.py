"""Cached tokenisation: split text into pre-tokens ("parts") and look up the token ids of each.

Text is split where no token can cross: before the last whitespace character preceding a word, and
between a word and its trailing punctuation. A tokenizer that splits there before merging, as
byte-level and word-level BPE do, produces the same ids for the parts as for the full text. Most
parts are cache hits, and uncached words are concatenated and tokenised as a single text.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, compress
from operator import itemgetter
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwise.llm import part_tables
from tillwise.llm.batches import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)

BATCH_BYTES = 1 << 20
ID_TYPE = np.dtype("<u4")

# Each cache entry holds a part's token count and up to nine token ids, so the cache takes 48 MB.
_CACHE_SLOTS, _CACHED_IDS = 750_000, 9
_ENCODE_BATCH_SIZE = 1 << 14
_ASCII_SPACES = b" \t\n\v\f\r"
_PUNCTUATION = ".,;:!?)"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = (
    "It's  a\ttest of the parts,\n\n 12 of them: été \u00a0x \u0301 'll end.\n"
)


class Pretokens(NamedTuple):
    """Texts as indices into their `distinct` parts. Text i has `parts[offsets[i]:offsets[i+1]]`."""

    distinct: pa.Array
    parts: np.ndarray
    offsets: np.ndarray


class CachedEncoder:
    """A tokenizer wrapper with a bounded cache of encoded parts."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = part_tables.create_hash_table(
            _CACHE_SLOTS, (ID_TYPE, 1 + _CACHED_IDS)
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        punctuation = [
            c
            for c in _PUNCTUATION
            if len(pre_tokenize(f"a{c}")) == 2 and c not in "".join(added_tokens)
        ]
        word_start_bytes = set(range(ord("!"), 256)) - {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(t.encode()[0] for t in added_tokens),
        }
        # Lookup tables indexed by byte pair: whether to split before the pair, or between its bytes.
        self._cut_before, self._cut_between = np.zeros((2, 256, 256), bool)
        self._cut_before[np.ix_(list(_ASCII_SPACES), list(word_start_bytes))] = True
        self._cut_between[
            np.ix_(list(ascii_letters.encode()), list(map(ord, punctuation)))
        ] = True
        # Precompute how the tokenizer normalises a part's leading space and letter, e.g. to " a".
        self._normal = np.arange(256, dtype=np.uint8)
        spaces = set(_ASCII_SPACES)
        letters = word_start_bytes & set(ascii_letters.encode())
        for byte_class in (spaces, letters) if self._tokenizer.normalizer else ():
            for byte in byte_class:
                normalised = self._tokenizer.normalizer.normalize_str(
                    f"0{byte:c}0"
                ).encode()
                if len(normalised) == 3 and normalised[1] in byte_class:
                    self._normal[byte] = normalised[1]

    def split(self, texts: pa.Array) -> Pretokens:
        data, offsets = flatten(texts)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(pairs)] = self._cut_before.ravel()[pairs]
        # Ignore byte pairs that span two texts.
        is_boundary[offsets - 1] = False
        prefix_indices = np.flatnonzero(is_boundary)
        data = data.copy()
        # Skip letters followed by non-ASCII: a combining accent may compose with only one case.
        prefix_indices = np.append(
            prefix_indices,
            prefix_indices[data.take(prefix_indices + 2, mode="clip") < 128] + 1,
        )
        data[prefix_indices] = self._normal[data[prefix_indices]]
        is_boundary[1:-1] |= self._cut_between.ravel()[pairs]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return Pretokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode_parts(
        self, parts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a buffer of token ids, and each part's start offset and length within it."""
        cached, misses = part_tables.lookup_parts(self._cache, parts)
        starts = _CACHED_IDS * np.arange(len(parts))
        lengths = cached[:, 0].astype(np.int64)
        texts = [
            part.decode(errors="replace") for part in parts.take(misses).to_numpy(False)
        ]
        is_word = np.array(
            [text[:1] == " " and text[1:].isalpha() for text in texts], bool
        )
        words, non_words = (list(compress(texts, mask)) for mask in (is_word, ~is_word))
        misses = np.append(misses[is_word], misses[~is_word])
        encoded_batches = [
            *map(self._tokenize_words, _batch_parts(words)),
            *map(self._tokenize_each, _batch_parts(non_words)),
        ]
        new_ids, lengths[misses] = map(np.concatenate, zip(*encoded_batches))
        starts[misses] = (
            _CACHED_IDS * len(parts) + lengths_to_offsets(lengths[misses])[:-1]
        )
        id_buffer = np.concatenate([cached[:, 1:].ravel(), new_ids])
        cacheable = misses[lengths[misses] <= _CACHED_IDS]
        ids = id_buffer.take(
            starts[cacheable, None] + np.arange(_CACHED_IDS), mode="clip"
        )
        values = np.column_stack([lengths[cacheable], ids])
        part_tables.insert_parts(self._cache, parts.take(cacheable), values)
        return id_buffer, starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and their offsets. Null text has no ids."""
        pretokens = self.split(texts)
        id_buffer, starts, lengths = self.encode_parts(pretokens.distinct)
        lengths = lengths[pretokens.parts]
        return (
            id_buffer[concat_ranges(starts[pretokens.parts], lengths)],
            lengths_to_offsets(lengths)[pretokens.offsets],
        )

    def _tokenize_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise space-prefixed words as one text, which is much cheaper than one at a time."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_offsets = token_starts.searchsorted(
            lengths_to_offsets(list(map(len, words)))
        )
        return np.array(encoding.ids, ID_TYPE), np.diff(word_offsets)

    def _tokenize_each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain(*id_lists), ID_TYPE), np.fromiter(
            map(len, id_lists), np.int64
        )

    def agrees_with_tokenizer(self, text: str) -> bool:
        expected_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return self.encode(pa.array([text]))[0].tolist() == expected_ids


def _batch_parts(parts: list[str]) -> Iterator[list[str]]:
    """Split `parts` into batches to limit tokenizer memory use. Always yields at least one batch."""
    batch_ids = lengths_to_offsets(list(map(len, parts)))[:-1] // _ENCODE_BATCH_SIZE
    starts = [0, *np.flatnonzero(np.diff(batch_ids)) + 1]
    return (parts[start:stop] for start, stop in zip(starts, [*starts[1:], len(parts)]))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `tokenizers` JSON file so that executors do not need a local copy."""
    definition = Path(path).read_text(encoding="utf-8")
    pre_tokenizer = json.loads(definition).get("pre_tokenizer")
    if not pre_tokenizer or not CachedEncoder(definition).agrees_with_tokenizer(
        _PROBE_TEXT
    ):
        raise ValueError(f"{path} does not split at white space before it merges")
    return spark.sparkContext.broadcast({"definition": definition})


def get_worker_encoder(tokenizer_broadcast: Broadcast) -> CachedEncoder:
    """Return this process's encoder, cached on its copy of the broadcast for reuse across tasks."""
    state = tokenizer_broadcast.value
    if "encoder" not in state:
        state["encoder"] = CachedEncoder(state["definition"])
    return state["encoder"]
