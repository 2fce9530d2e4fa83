"""Incremental token counts that avoid re-encoding a whole document after each edit.

Each document has a segment tree. A leaf covers a few complete pre-tokens, and each node stores the
code point and token counts of its subtree. An edit re-encodes only the affected leaves and updates
their ancestors, so the root always holds the exact count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.tasks import split_by_size
from tallyhouse.llm.tokenization import SpanEncoder, shared_encoder
from tallyhouse.operators.skew import add_row_numbers, skew_join
from tallyhouse.sources.scratch import IterationState, materialize_with_metrics

_COUNTED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "tree": pa.binary(),
        "n_tokens": pa.int64(),
        "tokens_before": pa.int64(),
        "reencoded_chars": pa.int64(),
    }
)
_COUNTED_DDL = "doc_id long, text string, tree binary, n_tokens long, tokens_before long, reencoded_chars long"
_EDITS_DDL = "array<struct<position: long, deleted: long, inserted: string>>"

_CHARS, _TOKENS = 0, 1
_SPANS_PER_LEAF = 8
# Characters of lookahead, including the current one, needed to detect a span boundary.
_CONTEXT = 2
_TEXT_BYTES_PER_BATCH = 2 << 20


class SegmentTree:
    """Code point and token count sums. Node 1 is the root; node i has children 2i and 2i + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        tree = cls(sums)
        tree._write(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        """Deserialize a tree from the bytes of its ``sums`` array."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def total(self, metric: int) -> int:
        """Return the total number of code points (``_CHARS``) or tokens (``_TOKENS``)."""
        return self.sums.item(1, metric)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at or nearest to a code point position."""
        position = min(max(position, 0), self.total(_CHARS) - 1)
        node = 1
        start = 0
        while node < self.width:
            node *= 2
            if start + (num_chars := self.sums.item(node, _CHARS)) <= position:
                node, start = node + 1, start + num_chars
        return node - self.width, start, start + self.sums.item(node, _CHARS)

    def replace(
        self, first_leaf: int, last_leaf: int, spans: np.ndarray
    ) -> SegmentTree:
        """Replace an inclusive leaf range with new spans, rebuilding the tree only on overflow."""
        num_leaves = last_leaf - first_leaf + 1
        if len(spans) > 4 * _SPANS_PER_LEAF * num_leaves:
            old_leaves = self.sums[self.width :]
            leaves = np.concatenate(
                [
                    old_leaves[:first_leaf],
                    _compute_leaf_sums(spans),
                    old_leaves[last_leaf + 1 :],
                ]
            )
            return self.over(leaves[leaves[:, _CHARS] > 0])
        leaf_sums = _compute_leaf_sums(spans, max(-(-len(spans) // num_leaves), 1))
        leaves = np.zeros((num_leaves, 2), self.sums.dtype)
        leaves[: len(leaf_sums)] = leaf_sums
        self._write(first_leaf, leaves)
        return self

    def _write(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute their ancestors' sums."""
        sums, low = self.sums, self.width + first_leaf
        high = low + len(leaves)
        sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            np.add(
                sums[2 * low : 2 * high : 2],
                sums[2 * low + 1 : 2 * high : 2],
                sums[low:high],
            )


def _compute_leaf_sums(
    spans: np.ndarray, spans_per_leaf: int = _SPANS_PER_LEAF
) -> np.ndarray:
    return np.add.reduceat(spans, np.arange(0, len(spans), spans_per_leaf))


def _measure_spans(encoder: SpanEncoder, texts: list[str]) -> list[np.ndarray]:
    """Return the per-span code point and token counts of each text."""
    encoded = encoder.encode(pa.array(texts, pa.string()))
    char_counts = pc.utf8_length(encoded.spans.view(pa.string())).to_numpy()
    spans = np.column_stack([char_counts, np.diff(encoded.id_offsets)])
    return [spans[start:end] for start, end in pairwise(encoded.span_offsets)]


def _load_or_build_trees(encoder: SpanEncoder, rows: list[dict]) -> None:
    """Deserialize each row's tree in place, or build one from its text if missing."""
    rows_without_tree = [row for row in rows if row["tree"] is None]
    for row in rows:
        row["tree"] = row["tree"] and SegmentTree.from_bytes(row["tree"])
    for row, spans in zip(
        rows_without_tree,
        _measure_spans(encoder, [row["text"] for row in rows_without_tree]),
        strict=True,
    ):
        row["tree"] = SegmentTree.over(_compute_leaf_sums(spans))


def _apply_one_edit(encoder: SpanEncoder, rows: list[dict], edit_index: int) -> None:
    """Apply each row's edit at ``edit_index``, re-encoding all affected regions in one call."""
    leaf_ranges, regions = [], []
    for row in rows:
        text, edit = row["text"], row["edits"][edit_index]
        start = min(edit["position"], len(text))
        end = min(start + edit["deleted"], len(text))
        first_leaf, region_start, _ = row["tree"].locate(start - _CONTEXT)
        last_leaf, _, region_end = row["tree"].locate(end)
        leaf_ranges.append((first_leaf, last_leaf))
        regions.append(
            text[region_start:start] + edit["inserted"] + text[end:region_end]
        )
        row["text"] = text[:start] + edit["inserted"] + text[end:]
        row["reencoded_chars"] += len(regions[-1])
    for row, leaf_range, spans in zip(
        rows, leaf_ranges, _measure_spans(encoder, regions), strict=True
    ):
        row["tree"] = row["tree"].replace(*leaf_range, spans)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    edits_col: str | None = None,
    tree_col: str | None = None,
) -> DataFrame:
    """Count the tokens in each ``text`` after applying the edits in ``edits_col``.

    ``edits_col`` holds arrays of structs with ``position``, ``deleted`` (both in code points) and
    ``inserted``. Edits are applied sequentially. ``tree_col`` holds the trees returned by an
    earlier call for the same texts and tokenizer. A text without a tree is encoded in full.

    Returns ``doc_id``, the edited ``text``, its ``tree`` and ``n_tokens``, the pre-edit count
    ``tokens_before``, and ``reencoded_chars``, the number of characters re-encoded for the edits.
    Special tokens are not added. Null texts, arrays and insertions are treated as empty, null or
    negative numbers as 0, and edits are clamped to the end of the text. Texts are never truncated.
    Every input row, including duplicates and null ids, produces one output row, so empty input
    returns an empty DataFrame. Extra columns are ignored.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            rows = pending_rows = batch.to_pylist()
            _load_or_build_trees(get_encoder(), rows)
            for row in rows:
                row.update(tokens_before=row["tree"].total(_TOKENS), reencoded_chars=0)
            edit_index = 0
            while pending_rows := [
                row for row in pending_rows if edit_index < len(row["edits"] or ())
            ]:
                _apply_one_edit(get_encoder(), pending_rows, edit_index)
                edit_index += 1
            for row in rows:
                row.update(
                    n_tokens=row["tree"].total(_TOKENS), tree=row["tree"].sums.tobytes()
                )
            yield pa.RecordBatch.from_pylist(rows, _COUNTED_SCHEMA)

    cleaned_edits = F.transform(
        edits_col or F.lit(None).cast(_EDITS_DDL),
        lambda edit: F.struct(
            F.greatest(edit["position"], F.lit(0)),
            F.greatest(edit["deleted"], F.lit(0)),
            F.make_valid_utf8(text_or_empty(edit["inserted"])),
        ),
    )
    return docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
        (F.col(tree_col) if tree_col else F.lit(None).cast("binary")).alias("tree"),
        cleaned_edits.cast(_EDITS_DDL).alias("edits"),
    ).mapInArrow(count_batch_tokens, _COUNTED_DDL)


def apply_edit_log(
    counted_docs: DataFrame,
    edit_log: DataFrame,
    tokenizer_path: str,
    edits_per_pass: int = 10_000,
) -> DataFrame:
    """Apply an edit log and return each ``doc_id`` with its ``text``, ``tree`` and ``n_tokens``.

    ``edit_log`` has one edit per row: ``doc_id``, ``revision``, ``position``, ``deleted`` and
    ``inserted``. Edits are ordered by these columns, nulls first, and are not deduplicated. Edits
    with a null or unknown id are ignored. Documents with more than ``edits_per_pass`` edits are
    processed in multiple passes, which bounds the number of edits held in one row.
    """
    edit_fields = ["revision", "position", "deleted", "inserted"]
    valid_edits = edit_log.select("doc_id", *edit_fields).filter(F.isnotnull("doc_id"))
    numbered_edits, metrics = materialize_with_metrics(
        add_row_numbers(
            valid_edits, ["doc_id"], [F.asc(name) for name in edit_fields], "number"
        ),
        most=F.max("number"),
    )
    state = IterationState(counted_docs.select("doc_id", "text", "tree", "n_tokens"))
    for offset in range(0, metrics["most"] or 0, edits_per_pass):
        current_edits = numbered_edits.filter(
            F.col("number").between(offset + 1, offset + edits_per_pass)
        )
        edits_by_doc = current_edits.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.struct("number", *edit_fields))).alias(
                "edits"
            )
        )
        docs_with_edits = skew_join(state.rows, edits_by_doc, ["doc_id"])
        updated_docs = count_tokens(
            docs_with_edits, tokenizer_path, "edits", "tree"
        ).select(*state.rows.columns)
        unchanged_docs = skew_join(
            state.rows, edits_by_doc.select("doc_id"), ["doc_id"], "left_anti"
        )
        state.advance(updated_docs.unionByName(unchanged_docs))
    return state.rows
