"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document has a segment tree. A leaf covers a short run of pre-tokens, and each node stores its subtree's code
point and token counts, so the root holds the document totals. An edit locates the affected leaves by code point
offset, re-encodes only their text, and updates their ancestors. Leaves end where whitespace follows a non-whitespace
character (see ``bpe``), so one unchanged character on each side of the edit is sufficient context.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from scopecast.llm.batches import lengths_to_offsets, concat_ranges, rechunk
from scopecast.llm.bpe import Encoder
from scopecast.llm.documents import sanitized_text
from scopecast.llm.sharing import share
from scopecast.operators.ranking import add_row_numbers
from scopecast.sources.storage import materialize_as_parquet

EDITS_SCHEMA = (
    "doc_id bigint, seq bigint, position bigint, n_deleted bigint, inserted string"
)
TREES_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"
# Per-document metrics for the edits applied in a single call.
CHANGE_COLUMNS = ("n_edits", "token_change", "reencoded_chars")
WORDS_PER_LEAF = 16
# A document's edits must be applied sequentially. Longer edit logs are split across passes to bound the row size.
EDITS_PER_PASS = 100_000

_EDIT_ORDER = ("seq", "at", "n_deleted", "inserted")

# (code point count, token count) for a span of text.
Leaf = tuple[int, int]
# (position, number of code points deleted, inserted text).
Edit = tuple[int, int, str]


class SegmentTree:
    """Segment tree stored as two arrays of sums. Node ``i`` has children ``2i`` and ``2i + 1``; unused leaves are 0."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Build a tree from a possibly empty sequence of leaves."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        return cls(
            *map(
                _build_sum_tree,
                zip(*leaves, *[(0, 0)] * (capacity - len(leaves)), strict=True),
            )
        )

    @property
    def n_tokens(self) -> int:
        """Total token count of the text."""
        return self.tokens[1]

    def find(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing code point ``position``, clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: Sequence[Leaf]) -> None:
        """Replace leaves ``first`` through ``last``. Rebuild the tree if the new ones do not fit even merged in pairs."""
        n_slots = last - first + 1
        if len(leaves) > 2 * n_slots:
            nodes = list(zip(self.chars, self.tokens, strict=True))
            spliced = [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
            rebuilt = self.over([leaf for leaf in spliced if any(leaf)])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        if len(leaves) > n_slots:
            leaves = [
                tuple(map(sum, zip(*pair, strict=True))) for pair in batched(leaves, 2)
            ]
        for node, leaf in enumerate(
            [*leaves, *[(0, 0)] * (n_slots - len(leaves))], first
        ):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def count_tokens(
    docs: DataFrame, encoder: Encoder, edits: DataFrame | None = None
) -> DataFrame:
    """Encode each text once and return its ``n_tokens`` and segment tree, as ``TREES_SCHEMA`` plus ``CHANGE_COLUMNS``.

    Save the result for use with ``apply_edits``. Any ``edits`` provided are applied in the same pass. Null or empty
    text has zero tokens, and each duplicate row gets its own tree.
    """
    return _apply_edit_passes(
        docs.select(col("doc_id").cast("bigint"), sanitized_text()), edits, encoder
    )


def apply_edits(trees: DataFrame, edits: DataFrame, encoder: Encoder) -> DataFrame:
    """Apply an ``EDITS_SCHEMA`` log to the texts, trees and counts. ``encoder`` must be the one that built the trees.

    A document's edits are applied in ``seq`` order, with ties broken by position, deletion length and inserted text.
    Positions are zero-based code point offsets into the text after all earlier edits, clamped to its bounds. A null
    deletion or insertion is a no-op. Edits are deduplicated, then applied to every row with a matching id. Edits
    with a null id, ``seq`` or position are ignored.
    """
    return _apply_edit_passes(
        trees.select("doc_id", "text", "char_sums", "token_sums"), edits, encoder
    )


def _apply_edit_passes(
    rows: DataFrame, edits: DataFrame | None, encoder: Encoder
) -> DataFrame:
    broadcast_encoder = share(rows.sparkSession, encoder)
    rows = rows.withColumns(dict.fromkeys(CHANGE_COLUMNS, lit(0).cast("bigint")))
    if edits is None:
        return _run_pass(rows, broadcast_encoder)
    sorted_edits = sort_array(collect_list(struct(*_EDIT_ORDER))).alias("edits")
    for pass_idx, pass_edits in enumerate(_split_into_passes(edits)):
        rows = materialize_as_parquet(rows) if pass_idx else rows
        rows = _run_pass(
            rows.join(
                pass_edits.groupBy("doc_id").agg(sorted_edits).hint("merge"),
                "doc_id",
                "left",
            ),
            broadcast_encoder,
        )
    return rows


def _split_into_passes(edits: DataFrame) -> list[DataFrame]:
    """Split the valid, deduplicated edits into passes of at most ``EDITS_PER_PASS`` edits per document."""
    renamed_edits = edits.select(
        "doc_id", "seq", col("position").alias("at"), "n_deleted", "inserted"
    )
    valid_edits = materialize_as_parquet(
        renamed_edits.fillna({"n_deleted": 0, "inserted": ""}).dropna().distinct()
    )
    max_edits_per_doc = (
        valid_edits.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    )
    if max_edits_per_doc <= EDITS_PER_PASS:
        return [valid_edits]
    numbered_edits = add_row_numbers(valid_edits, _EDIT_ORDER, ["doc_id"])
    pass_starts = range(0, max_edits_per_doc, EDITS_PER_PASS)
    return [
        numbered_edits.filter(
            col("position").between(start, start + EDITS_PER_PASS - 1)
        )
        for start in pass_starts
    ]


def _run_pass(rows: DataFrame, encoder: Broadcast) -> DataFrame:
    def update_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_update_chunk(chunk, encoder.value) for chunk in rechunk(batches))

    return rows.mapInArrow(
        update_chunks,
        ", ".join([TREES_SCHEMA, *(f"{name} bigint" for name in CHANGE_COLUMNS)]),
    )


def _update_chunk(chunk: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    """Load each row's segment tree, or build it if missing, and apply any edits."""
    if "char_sums" in chunk.column_names:
        sums = zip(
            *(
                chunk[name].to_numpy(zero_copy_only=False)
                for name in ("char_sums", "token_sums")
            ),
            strict=True,
        )
        trees = [SegmentTree(chars.tolist(), tokens.tolist()) for chars, tokens in sums]
    else:
        trees = list(map(SegmentTree.over, _build_leaves(chunk["text"], encoder)))
    edit_logs = (
        chunk["edits"].to_pylist()
        if "edits" in chunk.column_names
        else [None] * len(chunk)
    )
    edit_logs = [
        [(edit["at"], edit["n_deleted"], edit["inserted"]) for edit in log or ()]
        for log in edit_logs
    ]
    texts = chunk["text"].to_pylist()
    old_counts = np.array([tree.n_tokens for tree in trees])
    reencoded_chars = _edit_in_place(texts, trees, edit_logs, encoder)
    new_counts = np.array([tree.n_tokens for tree in trees])
    changes = zip(
        CHANGE_COLUMNS,
        [list(map(len, edit_logs)), new_counts - old_counts, reencoded_chars],
        strict=True,
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": texts,
            "n_tokens": new_counts,
            "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            "token_sums": pa.array(
                [tree.tokens for tree in trees], pa.list_(pa.int32())
            ),
            **{name: chunk[name].to_numpy() + change for name, change in changes},
        }
    )


def _edit_in_place(
    texts: list[str],
    trees: list[SegmentTree],
    edit_logs: list[list[Edit]],
    encoder: Encoder,
) -> list[int]:
    """Apply edits, batching every row's n-th edit into one encoder call. Return the re-encoded length per row."""
    reencoded_chars, edit_idx, pending_rows = [0] * len(texts), 0, range(len(texts))
    while pending_rows := [
        row for row in pending_rows if edit_idx < len(edit_logs[row])
    ]:
        leaf_ranges, regions = [], []
        for row in pending_rows:
            text, tree, (position, n_deleted, inserted) = (
                texts[row],
                trees[row],
                edit_logs[row][edit_idx],
            )
            edit_start = max(0, min(position, len(text)))
            edit_end = min(edit_start + max(0, n_deleted), len(text))
            (first_leaf, first_start), (last_leaf, last_start) = tree.find(
                edit_start - 1
            ), tree.find(edit_end)
            leaf_ranges.append((first_leaf, last_leaf))
            regions.append(
                text[first_start:edit_start]
                + inserted
                + text[edit_end : last_start + tree.chars[last_leaf]]
            )
            texts[row] = text[:edit_start] + inserted + text[edit_end:]
            reencoded_chars[row] += len(regions[-1])
        for row, leaf_range, leaves in zip(
            pending_rows,
            leaf_ranges,
            _build_leaves(pa.array(regions), encoder),
            strict=True,
        ):
            trees[row].replace(*leaf_range, leaves)
        edit_idx += 1
    return reencoded_chars


def _build_leaves(texts: pa.Array, encoder: Encoder) -> list[list[Leaf]]:
    encoded = encoder.encode(texts)
    n_leaves = -(-np.diff(encoded.first_words) // WORDS_PER_LEAF)
    starts = np.repeat(
        encoded.first_words[:-1], n_leaves
    ) + WORDS_PER_LEAF * concat_ranges(np.zeros_like(n_leaves), n_leaves)
    leaf_bounds = np.append(starts, len(encoded.words))
    char_offsets = lengths_to_offsets(
        pc.utf8_length(encoded.words.view(pa.string())).to_numpy()
    )
    leaves = list(
        zip(
            *(
                np.diff(offsets[leaf_bounds]).tolist()
                for offsets in (char_offsets, encoded.word_offsets)
            ),
            strict=True,
        )
    )
    return [
        leaves[start:stop]
        for start, stop in pairwise(lengths_to_offsets(n_leaves).tolist())
    ]


def _build_sum_tree(level: Sequence[int]) -> list[int]:
    nodes = list(level)
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]
