"""Detect periodic word runs, such as those in generated text that is stuck in a loop.

A run spans at least two periods, so each of its words occurs in it at least twice. A word that is
unique within a text segment therefore cannot be part of a run, and segments are split recursively
at such words. This prunes almost all ordinary prose.

The remaining segments are scanned at every lag. A run of period q has at least q consecutive words
that equal the word q positions later, so only every q-th word is probed and matches are extended
in both directions. Worst-case time is O(n log(n)^2) for a text of n words. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.tasks import sizes_to_offsets, split_by_size, expand_run_indices

MIN_LENGTH = 12

_TEXT_BYTES_PER_BATCH = 1 << 20
_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "collapsed": pa.string(),
    }
)


def _find_adjacent_occurrences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each word's previous and next occurrence (out of range if none)."""
    sort_keys = np.sort(words.astype(np.int64) << 32 | np.arange(len(words)))
    positions = sort_keys.astype(np.int32)
    repeats = np.flatnonzero(np.diff(sort_keys >> 32) == 0)
    prev_pos = np.full(len(words), -1)
    next_pos = np.full(len(words), len(words))
    prev_pos[positions[repeats + 1]], next_pos[positions[repeats]] = (
        positions[repeats],
        positions[repeats + 1],
    )
    return prev_pos, next_pos


def find_stable_segments(
    words: np.ndarray, bounds: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the start and end of each maximal segment within ``bounds`` with no unique word.

    The first split is vectorized across all texts. Each segment is then searched from both ends
    inwards, so the cost of a split is bounded by the length of its smaller part.
    """
    prev_pos, next_pos = _find_adjacent_occurrences(words)
    text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    unique_pos = np.flatnonzero(
        (prev_pos < bounds[text_idx]) & (next_pos >= bounds[text_idx + 1])
    )
    parts = np.sort(
        [np.r_[bounds[:-1], unique_pos + 1], np.r_[bounds[1:], unique_pos]]
    ).T
    pending = parts[parts[:, 1] - parts[:, 0] >= min_length].tolist()
    stable = []
    prev_pos = memoryview(prev_pos)
    next_pos = memoryview(next_pos)
    while pending:
        start, end = pending.pop()
        from_ends = zip(
            range(start, (start + end + 1) // 2), range(end - 1, -1, -1), strict=False
        )
        for pos in chain.from_iterable(from_ends):
            if prev_pos[pos] < start and next_pos[pos] >= end:
                pending += [
                    (a, b)
                    for a, b in ((start, pos), (pos + 1, end))
                    if b - a >= min_length
                ]
                break
        else:
            stable.append((start, end))
    return np.array(sorted(stable), np.int64).reshape(-1, 2)


def _compute_block_ids(words: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Assign ids to the 1, 2, 4... word blocks at each position. Only equal blocks share an id."""
    block_ids = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while (size := 1 << len(block_ids)) < max_length:
        id_pairs = block_ids[-1].astype(np.int64) << 32 | np.roll(
            block_ids[-1], -size // 2
        )
        block_ids.append(np.unique(id_pairs, return_inverse=True)[1].astype(np.int32))
    return block_ids


def _extend_probes(
    block_ids: list[np.ndarray], probes: np.ndarray, lags: np.ndarray
) -> np.ndarray:
    """Return the start, end and lag of the maximal periodic span around each probe."""
    low, high = probes.copy(), probes.copy()
    for level, ids in reversed(list(enumerate(block_ids))):
        size = 1 << level
        low -= size * (ids[low - size] == ids[low - size + lags])
        high += size * (ids[high] == ids[high + lags])
    return np.stack([low, high + lags, lags])


def _deduplicate_runs(spans: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, since a run also matches at multiples of its period."""
    return spans[:, np.unique(spans[0] << 32 | spans[1], return_index=True)[1]]


def scan_lags(words: np.ndarray, segments: np.ndarray, min_length: int) -> np.ndarray:
    """Return the start, end and period of each run in ``segments``, sorted by start and period."""
    lengths = segments[:, 1] - segments[:, 0]
    max_length = int(lengths.max(initial=0))
    segment_starts = sizes_to_offsets(lengths + 1)
    # Concatenate the segments, ending each with a unique sentinel that matches nothing.
    segment_idx, offset = expand_run_indices(lengths + 1)
    source_pos = segments[segment_idx, 0] + offset
    joined = np.where(
        offset < lengths[segment_idx],
        words.take(source_pos, mode="clip"),
        -1 - segment_idx,
    )
    block_ids = _compute_block_ids(joined, max_length)
    runs = [np.empty((3, 0), np.int64)]
    for level in range((max_length // 2).bit_length()):
        min_lag = 1 << level
        scan_segments, lag_offsets = expand_run_indices(
            np.clip(lengths // 2 - min_lag + 1, 0, min_lag)
        )
        lags = min_lag + lag_offsets
        stride = np.maximum(lags, min_length - lags)
        scan_idx, step = expand_run_indices((lengths[scan_segments] - lags) // stride)
        probes = (
            segment_starts[scan_segments[scan_idx]] + (step + 1) * stride[scan_idx] - 1
        )
        matches = joined[probes] == joined[probes + lags[scan_idx]]
        start, end, lag = spans = _extend_probes(
            block_ids, probes[matches], lags[scan_idx[matches]]
        )
        is_run = end - start >= np.maximum(2 * lag, min_length)
        runs.append(_deduplicate_runs(spans[:, is_run]))
    start, end, period = _deduplicate_runs(np.hstack(runs))
    return np.stack([source_pos[start], source_pos[end], period])[
        :, np.lexsort((period, start))
    ]


def _find_runs_in_batch(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(batch["text"])
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word)
    bounds = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    word_ids = words.dictionary_encode().indices.to_numpy()
    segments = find_stable_segments(word_ids, bounds, min_length)
    start, end, period = scan_lags(word_ids, segments, min_length)
    start_counts, end_counts = (
        np.bincount(pos, minlength=len(words) + 1) for pos in (start + period, end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    text_start = bounds[np.searchsorted(bounds, start, side="right") - 1]
    runs = pa.StructArray.from_arrays(
        [start - text_start, end - start, period], type=_RUN_TYPE
    )
    collapsed_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[bounds], words.filter(keep_mask)
    )
    columns = [
        batch["doc_id"],
        np.diff(bounds),
        pa.ListArray.from_arrays(np.searchsorted(start, bounds), runs),
        pc.binary_join(collapsed_words, " "),
    ]
    return pa.record_batch(columns, schema=_RESULT_SCHEMA)


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, periodic ``runs`` and ``collapsed`` text.

    A run is a span of at least ``min_length`` words that covers its smallest period at least twice
    and cannot be extended in either direction. It has a ``start`` (zero-based word index),
    ``length`` and ``period``. Runs may overlap and are sorted by start, then period. ``collapsed``
    drops the words after each run's first period and joins the rest with single spaces.

    Words are compared exactly and texts are never truncated. A null or empty text has no runs and
    collapses to an empty string. Each input row produces one output row, including duplicates and
    null ids, so empty input produces empty output. Extra columns are ignored.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def find_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            yield _find_runs_in_batch(batch, min_length)

    text = F.make_valid_utf8(text_or_empty("text")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    return texts.mapInArrow(find_partition_runs, from_arrow_schema(_RESULT_SCHEMA))
