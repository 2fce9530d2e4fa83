"""Similarity digests built from statistically improbable features (sdhash; Roussev, 2010).

Each 64-byte sliding window is assigned an entropy level, and levels that are rarer in the corpus
rank higher. A window is selected as a feature if it ranks best in enough of its neighbourhoods.
Features are inserted into a sequence of small Bloom filters, and two texts are scored by how many
bits their filters share beyond the overlap expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.expressions import encode_utf8

_WINDOW_BYTES = 64
# Texts are padded on both sides, so a window only needs to cover 16 bytes of actual text.
_PADDING = bytes(_WINDOW_BYTES - 16)
_MIN_VOTES = 16
_NUM_ENTROPY_LEVELS = 1001
# Exclude near-constant and near-random windows, which also occur in unrelated texts.
_INFORMATIVE_LEVELS = range(101, 991)
_UNRANKED = _NUM_ENTROPY_LEVELS

_FILTER_BITS = 2048
_FEATURES_PER_FILTER = 160
_BIT_SHIFTS = 11 * np.arange(5, dtype=np.uint64)
_MIN_DEVIATIONS = 4

# Positions within a chunk must fit in 16 bits.
_WINDOWS_PER_CHUNK = 1 << 14

# Lookup table of c * log2(c) for a byte occurring c times in a window, in 1/65536ths of a level.
_COUNTS = np.arange(_WINDOW_BYTES + 1)
_ENTROPY_TERMS = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_ENTROPY_TERMS = np.rint(
    _ENTROPY_TERMS / _ENTROPY_TERMS[-1] * (_NUM_ENTROPY_LEVELS - 1) * 65536
).astype(np.int32)
_ENTROPY_TERM_DELTAS = np.diff(_ENTROPY_TERMS)


def compute_entropy_levels(data: bytes) -> np.ndarray:
    """Return the entropy level (0 to 1000) of each window. ``data`` must be at least 64 bytes.

    Sliding by one byte changes only two byte counts, so levels are computed as a cumulative sum.
    """
    num_steps = len(data) - _WINDOW_BYTES
    shifted = np.ndarray((_WINDOW_BYTES + 1, num_steps), np.uint8, data, strides=(1, 1))

    def get_term_deltas(edge_bytes: np.ndarray) -> np.ndarray:
        overlap_counts = (
            (shifted[1:-1] == edge_bytes).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
        return _ENTROPY_TERM_DELTAS.take(overlap_counts)

    deltas = np.empty(num_steps + 1, np.int32)
    deltas[0] = _ENTROPY_TERMS[
        np.bincount(np.frombuffer(data, np.uint8, _WINDOW_BYTES))
    ].sum()
    deltas[1:] = get_term_deltas(shifted[-1]) - get_term_deltas(shifted[0])
    return _NUM_ENTROPY_LEVELS - 1 - (deltas.cumsum(dtype=np.int32) >> 16)


def with_margins(text: bytes) -> bytes:
    """Pad a text with zero bytes on both sides before windowing."""
    return _PADDING + text + _PADDING


def _chunk_offsets(text: bytes) -> range:
    return range(0, len(text) - _WINDOW_BYTES + 1, _WINDOWS_PER_CHUNK)


def rank_entropy_levels(docs: DataFrame) -> list[int]:
    """Rank entropy levels by window frequency in the ``text`` column, with 0 for the rarest.

    Ties are broken by descending entropy, which determines the whole order for empty input.
    Digests are only comparable if built with the same ranks, so persist the ranks with them.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_counts = np.zeros(_NUM_ENTROPY_LEVELS, np.int64)
        texts = (value.as_py() for batch in batches for value in batch["text"])
        for text in map(with_margins, texts):
            for start in _chunk_offsets(text):
                levels = compute_entropy_levels(
                    text[start : start + _WINDOWS_PER_CHUNK + _WINDOW_BYTES - 1]
                )
                window_counts += np.bincount(levels, minlength=_NUM_ENTROPY_LEVELS)
        observed_levels = np.flatnonzero(window_counts)
        yield pa.record_batch(
            {"level": observed_levels, "windows": window_counts[observed_levels]}
        )

    partial_counts = docs.select(encode_utf8("text").alias("text")).mapInArrow(
        count_levels, "level long, windows long"
    )
    window_counts = dict(partial_counts.groupBy("level").sum("windows").collect())
    rarest_first = sorted(
        _INFORMATIVE_LEVELS, key=lambda level: (window_counts.get(level, 0), -level)
    )
    ranks = {level: rank for rank, level in enumerate(rarest_first)}
    return [ranks.get(level, _UNRANKED) for level in range(_NUM_ENTROPY_LEVELS)]


def _select_popular_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the indices of ranked windows with at least ``_MIN_VOTES`` votes.

    Each run of 64 consecutive windows votes for its best-ranked window, the leftmost on ties.
    """
    padding = np.full(_WINDOW_BYTES - 1, _UNRANKED << 16, np.int32)
    rolling_min = np.concatenate(
        [padding, ranks << 16 | np.arange(len(ranks), dtype=np.int32), padding]
    )
    width = 1
    while width < _WINDOW_BYTES:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    votes = np.bincount(rolling_min & 0xFFFF, minlength=len(ranks))
    return np.flatnonzero((votes >= _MIN_VOTES) & (ranks != _UNRANKED))


def feature_positions(text: bytes, ranks: np.ndarray) -> Iterator[int]:
    """Yield the start offset of each feature. Long texts are processed in overlapping chunks."""
    for start in _chunk_offsets(text):
        read_start = max(start - _WINDOW_BYTES, 0)
        end = start + _WINDOWS_PER_CHUNK
        positions = read_start + _select_popular_windows(
            ranks.take(
                compute_entropy_levels(text[read_start : end + 2 * _WINDOW_BYTES])
            )
        )
        yield from positions[(positions >= start) & (positions < end)].tolist()


def _compute_digest(text: bytes, ranks: np.ndarray) -> bytes:
    features = (
        text[offset : offset + _WINDOW_BYTES]
        for offset in feature_positions(text, ranks)
    )
    distinct_hashes = dict.fromkeys(map(xxh64_intdigest, features)) or [
        xxh64_intdigest(text)
    ]
    hashes = np.fromiter(distinct_hashes, np.uint64)[:, None]
    filter_indices = np.arange(len(hashes))[:, None] // _FEATURES_PER_FILTER
    bloom_filters = np.zeros((filter_indices.max() + 1, _FILTER_BITS), bool)
    bloom_filters[filter_indices, (hashes >> _BIT_SHIFTS) % _FILTER_BITS] = True
    return np.packbits(bloom_filters).tobytes()


def similarity_digest(text: ColumnOrName, ranks: Sequence[int]) -> Column:
    """Compute the digest of a full text: 256 bytes per 160 features, or about 3% of a long text.

    Padding ensures that short texts also have windows. A text with no features, such as a null or
    empty text or one repeated letter, is hashed as a single feature. The digest is deterministic
    and depends on no other column, so duplicate rows get identical digests.
    """
    rank_lookup = np.array(ranks, np.int32)

    @F.arrow_udf("binary")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_digest(with_margins(value.as_py()), rank_lookup)
                for value in texts
            ],
            pa.binary(),
        )

    return compute_digests(encode_utf8(text))


def _compare_digests(left: bytes | None, right: bytes | None) -> float | None:
    if left is None or right is None:
        return None
    sorted_digests = sorted(
        (left, right), key=lambda digest: (int.from_bytes(digest).bit_count(), digest)
    )
    small, large = (
        np.frombuffer(digest, np.uint64).reshape(-1, _FILTER_BITS // 64)
        for digest in sorted_digests
    )
    small_popcounts, large_popcounts = (
        np.bitwise_count(filters).sum(axis=1, dtype=float) for filters in (small, large)
    )
    weighted_sum = 0.0
    for bloom_filter, popcount in zip(small, small_popcounts, strict=True):
        expected_overlap = popcount * large_popcounts / _FILTER_BITS
        excess = np.bitwise_count(large & bloom_filter).sum(axis=1) - expected_overlap
        variance = (
            expected_overlap
            * (1 - popcount / _FILTER_BITS)
            * (1 - large_popcounts / _FILTER_BITS)
        )
        scores = excess / (np.minimum(popcount, large_popcounts) - expected_overlap)
        weighted_sum += popcount * scores.max(
            where=excess > _MIN_DEVIATIONS * variance**0.5, initial=0
        )
    return weighted_sum / small_popcounts.sum()


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Score the containment of the smaller digest in the larger one, from 0 to 1.

    Each filter in the smaller digest is scored against its best match: the overlap beyond chance
    as a fraction of the maximum possible, or 0 if it is not statistically significant. Scores are
    weighted by the number of set bits. The result is symmetric, 1 for identical digests, and null
    if either input is null. All filter pairs are compared, which takes seconds for two 30 MB texts.
    """

    @F.arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(_compare_digests, left_digests.to_pylist(), right_digests.to_pylist()),
            pa.float64(),
        )

    return compare(left, right)
