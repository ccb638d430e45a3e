"""Byte-level BPE tokenization within Spark tasks, using the ``tokenizers`` library.

The tokenizer splits text into pre-tokens and encodes each independently. A pre-token never extends from a
non-whitespace character into whitespace, so text can be split at those boundaries into words that also encode
independently. Most words repeat, so each worker caches their token ids and calls the library only on cache misses.
The result is identical to encoding the whole text.
"""

import json
import os
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scopecast.llm.batches import to_binary_array, flatten_column, lengths_to_offsets
from scopecast.llm.documents import WHITESPACE_BYTES

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN = np.dtype("<u4")
# Per-worker cache limits: number of words and bytes per word. A full cache takes about 100 MB.
MAX_KNOWN_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 32

_WORDS_PER_CALL = 64
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE_BYTES))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_BE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class EncodedBatch(NamedTuple):
    """A batch of consecutive texts and their token ids. Each offset array ends with the total length."""

    ids: np.ndarray
    words: pa.Array
    word_offsets: np.ndarray
    first_words: np.ndarray

    def with_end_id(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with ``end_id`` appended to each text, along with the text offsets into them."""
        offsets = self.word_offsets[self.first_words]
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Tokenizer loaded from a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    The file's contents are serialized with the encoder, so executors do not need the file. As in the library,
    special token strings in the input are encoded as special tokens, unless ``specials_as_text`` is set.
    """

    def __init__(self, path: str | None = None, specials_as_text: bool = False):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self._specials_as_text = specials_as_text
        self._known: dict[bytes, bytes] = {}
        config = json.loads(self._definition)
        if not _encodes_words_independently(config):
            raise ValueError(
                "Expected a byte-level tokenizer that neither normalizes, pads nor truncates."
            )
        self.n_ids = 1 + max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in config["added_tokens"]),
            ]
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode an array of texts, which must not contain nulls."""
        text_bytes, text_offsets = flatten_column(texts, np.uint8)
        boundaries = _find_word_boundaries(text_bytes, text_offsets)
        words = to_binary_array(text_bytes, boundaries)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, distinct_words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        new_entries = self._encode_words(
            [distinct_words[index] for index in cache_misses]
        )
        for index in cache_misses:
            packed_ids[index] = new_entries[distinct_words[index]]
        if len(self._known) < MAX_KNOWN_WORDS:
            self._known.update(
                entry
                for entry in new_entries.items()
                if len(entry[0]) <= MAX_CACHED_WORD_BYTES
            )
        ids, word_offsets = flatten_column(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices), TOKEN
        )
        return EncodedBatch(
            ids, words, word_offsets, np.searchsorted(boundaries, text_offsets)
        )

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its packed token ids.

        Words whose boundaries survive concatenation are encoded together, which halves the cost.
        """
        batchable, standalone = [], []
        for word in words:
            (
                batchable
                if word[0] in WHITESPACE_BYTES and not word.decode()[-1].isspace()
                else standalone
            ).append(word)
        texts = [
            text.decode()
            for text in chain(
                map(b"".join, batched(batchable, _WORDS_PER_CALL)), standalone
            )
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN
        )
        words = batchable + standalone
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        packed_ids = ids.tobytes()
        byte_offsets = (offsets * TOKEN.itemsize).tolist()
        return {
            word: packed_ids[start:stop]
            for word, (start, stop) in zip(words, pairwise(byte_offsets), strict=True)
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(self.n_ids, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _find_word_boundaries(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of text boundaries and of whitespace that definitely follows non-whitespace."""
    is_blank = text_bytes <= ord(" ")
    candidates = np.flatnonzero(is_blank[1:] & ~is_blank[:-1]) + 1
    follows_non_space = (text_bytes[candidates - 1] < 0x80) | ~_MAY_BE_WIDE_SPACE[
        text_bytes[candidates - 2]
    ]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[candidates[_IS_SPACE[text_bytes[candidates]] & follows_non_space]] = (
        True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_independently(parts: dict) -> bool:
    pre_tokenizer = parts["pre_tokenizer"] or {}
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not any(parts.get(step) for step in ("normalizer", "truncation", "padding"))
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in parts["added_tokens"]
        )
    )
