"""Pack ordered documents into training sequences, using dynamic programming to choose the cut points.

Cutting whenever the context window is full needs no padding but splits sentences; cutting only at document
boundaries needs a lot of padding. Each candidate cut is therefore assigned a penalty, measured in padding tokens,
and the total of padding and penalties is minimized exactly for each shard of the corpus.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from scopecast.llm.batches import (
    to_binary_array,
    flatten_column,
    lengths_to_offsets,
    concat_ranges,
    rechunk,
    run_boundaries,
)
from scopecast.llm.bpe import TOKEN, EncodedBatch, Encoder
from scopecast.llm.shards import MIN_SHARD_BYTES, iter_shards, sort_into_shards
from scopecast.llm.sharing import share

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in PIECE_FIELDS)}>>"
)

_IDS_PER_SHARD = 1 << 40
_SEQUENCES_PER_BATCH = 512
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


@dataclass(frozen=True)
class PackingRules:
    """Context window size, special token ids, and penalties for cuts within a document. Document boundaries cost 0.

    A sentence ends at a line break, or at a period, exclamation mark or question mark followed by whitespace.
    Sentences longer than ``long_sentence`` tokens or the window may also be split every ``break_every`` tokens.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    sentence_penalty: int = 32
    break_penalty: int = 256
    long_sentence: int = 256
    break_every: int = 16

    def __post_init__(self):
        if (
            not 0 < self.break_every <= self.window
            or min(self.sentence_penalty, self.break_penalty) < 0
        ):
            raise ValueError(
                "break_every must lie between 1 and the window, and no penalty may be negative."
            )


class _TokenStream(NamedTuple):
    """Consecutive documents concatenated into one array of token ids."""

    doc_ids: pa.Array
    ids: np.ndarray
    doc_offsets: np.ndarray
    sentence_starts: np.ndarray


def pack(
    docs: DataFrame,
    encoder: Encoder,
    rules: PackingRules = PackingRules(),
    order_by: str = "doc_id",
    min_shard_bytes: int = MIN_SHARD_BYTES,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens`` (before padding), ``token_ids`` and ``pieces``.

    ``token_ids`` holds little-endian uint32 ids, padded to the window size unless the token count is already a power
    of two. Each piece records its document, its ``start`` and ``length`` within that document's ``doc_tokens``
    tokens, and its ``offset`` in the sequence. Sequence ids increase in document order but are not consecutive.

    Null or empty text is encoded as just the end token, and long documents span as many sequences as needed.
    Duplicate rows are all packed, with the extra copies moved to the end of the shard to separate them from the
    original. Rows with a null id are also packed; see ``sort_into_shards`` for null ordering and tie-breaking.
    """
    sharded_df, shard_bytes = sort_into_shards(docs, order_by, min_shard_bytes)
    broadcast_encoder = share(docs.sparkSession, encoder)

    def pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in iter_shards(batches):
            next_id = shard_id * _IDS_PER_SHARD
            # A shard fits in one chunk unless it contains a heavily duplicated row.
            for chunk in rechunk(shard_batches, shard_bytes):
                stream = _build_token_stream(
                    _order_by_occurrence(chunk), broadcast_encoder.value, rules.end_id
                )
                positions, penalties = _find_candidate_cuts(stream, rules)
                cuts = np.array(
                    find_optimal_cuts(
                        positions.tolist(), penalties.tolist(), rules.window
                    )
                )
                for start in range(0, len(cuts) - 1, _SEQUENCES_PER_BATCH):
                    yield _build_sequences(
                        stream,
                        cuts[start : start + _SEQUENCES_PER_BATCH + 1],
                        next_id + start,
                        rules,
                    )
                next_id += len(cuts) - 1

    return sharded_df.mapInArrow(pack_shards, SEQUENCES_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of that sequence's ``token_ids``."""
    piece_token_ids = expr(
        f"substring(token_ids, {TOKEN.itemsize} * offset + 1, {TOKEN.itemsize} * length)"
    )
    return sequences.select("sequence_id", inline("pieces"), "token_ids").withColumn(
        "token_ids", piece_token_ids
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts that minimize padding plus penalties, from first position to last and at most a window apart.

    Padding is total window capacity minus the fixed token count, so each cut costs one window plus its penalty. The
    best predecessor is thus the cheapest one within a window, which a monotonic queue finds in amortized O(1) time.
    """
    predecessors = [0] * len(positions)
    candidates = deque([(0, positions[0], 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while candidates[0][1] < position - window:
            candidates.popleft()
        min_cost, _, predecessors[i] = candidates[0]
        cost = min_cost + window + penalties[i]
        while candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position, i))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[idx] for idx in reversed(cut_indices)]


def _order_by_occurrence(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Stable-sort rows by their index within each run of equal ids: first occurrences, then second, and so on."""
    run_lengths = np.diff(run_boundaries(batch["doc_id"].fill_null(-1).to_numpy()))
    return batch.take(
        np.argsort(
            concat_ranges(np.zeros_like(run_lengths), run_lengths), kind="stable"
        )
    )


def _build_token_stream(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> _TokenStream:
    token_ids = []
    doc_offsets = [[0]]
    sentence_starts = []
    for chunk in rechunk([batch]):
        encoded = encoder.encode(chunk["text"])
        base_offset = doc_offsets[-1][-1]
        chunk_token_ids, offsets = encoded.with_end_id(end_id)
        token_ids.append(chunk_token_ids)
        doc_offsets.append(base_offset + offsets[1:])
        sentence_starts.append(base_offset + _find_sentence_starts(encoded))
    return _TokenStream(
        batch["doc_id"], *map(np.concatenate, (token_ids, doc_offsets, sentence_starts))
    )


def _find_sentence_starts(encoded: EncodedBatch) -> np.ndarray:
    """Return the token offsets of sentence starts, accounting for one end token after each text."""
    word_bytes, byte_offsets = flatten_column(encoded.words, np.uint8)
    boundaries = byte_offsets[1:-1]
    word_indices = 1 + np.flatnonzero(
        _ENDS_SENTENCE[word_bytes[boundaries - 1]]
        | np.isin(word_bytes[boundaries], list(b"\r\n"))
    )
    n_preceding_texts = np.searchsorted(encoded.first_words, word_indices, "right") - 1
    return encoded.word_offsets[word_indices] + n_preceding_texts


def _find_candidate_cuts(
    stream: _TokenStream, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate cut positions, at most one window apart, and their penalties."""
    boundaries = np.sort(np.concatenate([stream.doc_offsets, stream.sentence_starts]))
    lengths = np.diff(boundaries)
    is_long = lengths > min(rules.long_sentence, rules.window)
    n_breaks = (lengths[is_long] - 1) // rules.break_every
    breaks = np.repeat(
        boundaries[:-1][is_long], n_breaks
    ) + rules.break_every * concat_ranges(np.ones_like(n_breaks), n_breaks)
    cuts_by_type = [stream.doc_offsets, stream.sentence_starts, breaks]
    positions, first_indices = np.unique(
        np.concatenate(cuts_by_type), return_index=True
    )
    return (
        positions,
        np.repeat(
            [0, rules.sentence_penalty, rules.break_penalty],
            list(map(len, cuts_by_type)),
        )[first_indices],
    )


def _build_sequences(
    stream: _TokenStream, cuts: np.ndarray, first_id: int, rules: PackingRules
) -> pa.RecordBatch:
    lengths = np.diff(cuts)
    offsets = lengths_to_offsets(
        np.where(np.bitwise_count(lengths) == 1, lengths, rules.window)
    )
    padded = np.full(offsets[-1], rules.pad_id, TOKEN)
    for offset, cut, length in zip(offsets[:-1], cuts[:-1], lengths, strict=True):
        padded[offset : offset + length] = stream.ids[cut : cut + length]

    doc_offsets = stream.doc_offsets
    piece_bounds = np.union1d(
        cuts, doc_offsets[slice(*np.searchsorted(doc_offsets, cuts[[0, -1]]))]
    )
    starts = piece_bounds[:-1]
    doc_idx, seq_idx = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (doc_offsets, cuts)
    )
    span_columns = [
        starts - doc_offsets[doc_idx],
        np.diff(piece_bounds),
        doc_offsets[doc_idx + 1] - doc_offsets[doc_idx],
    ]
    pieces = pa.StructArray.from_arrays(
        [stream.doc_ids.take(doc_idx), *span_columns, starts - cuts[seq_idx]],
        PIECE_FIELDS,
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(lengths)),
            "n_tokens": lengths,
            "token_ids": to_binary_array(padded, offsets),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_bounds, cuts), pieces
            ),
        }
    )
