"""Count n-grams across a corpus and look up the counts for each token.

One row per token would shuffle several times the size of the text, so documents are batched into
blocks of about a million tokens. Each block sends its distinct n-grams and their local counts to
the shards that own them, and the shards respond with corpus totals in the same order. Count tables
are never broadcast.

The numbers of blocks and shards both grow with the corpus, so an all-to-all exchange does not
scale. Requests (``questions``) instead go through a multi-hop shuffle with bounded fan-out. Each
relay aggregates one hash range for a group of senders, splits it into narrower ranges, and later
routes the responses (``answers``) back. Messages per hop therefore grow linearly with the corpus,
each receiver holds about one block's worth of n-grams, and a frequent n-gram reaches a receiver
only once per sender in its group.

N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.tasks import from_binary, sizes_to_offsets, split_by_size, to_binary
from tallyhouse.operators.skew import get_shuffle_partitions, compute_task_count
from tallyhouse.sources.scratch import (
    MaterializedResult,
    materialize_with_metrics,
    sparing_disk,
    temporary,
)

_BLOCKS_DDL = "doc_ids array<long>, training array<boolean>, lengths array<int>, words binary, tokens binary"
_REQUESTS_DDL = "sender long, receiver long, ngrams binary, counts binary"
_RESPONSES_DDL = "sender long, receiver long, totals binary"
_TOKENS_PER_TASK = 2_000_000
_START_OF_TEXT = np.uint64(1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings, which do not affect counts. Defaults cover 10^14 tokens in 3 hops."""

    block_bytes: int = 6 << 20
    shard_tokens: int = 1_000_000
    fan_out: int = 512


class TokenBlock:
    """The concatenated tokens of a batch of documents."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_py()), np.uint8
        )
        tokens = np.stack(byte_planes.reshape(4, -1), axis=1).view("<i4").ravel()
        self._hashes = np.frombuffer(row["words"][0].as_py(), "<u8").take(tokens)

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for each of its tokens."""
        return np.repeat(values, self.lengths)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self.starts)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag values by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
        hashes = self._hashes
        while True:
            yield hashes
            context = self.previous(hashes, _START_OF_TEXT)
            hashes = (context ^ context >> 32) * _ODD_MULTIPLIER + self._hashes


def _to_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_size(batches, "text", size):
        # Each text has a trailing space, so its last part is empty and serves as the end token.
        parts = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(pc.ascii_lower(batch["text"]))
        )
        tokens = parts.flatten().cast(pa.binary()).dictionary_encode()
        word_hashes = map(
            xxh64_intdigest, tokens.dictionary.to_numpy(zero_copy_only=False)
        )
        # Byte-shuffle the indices: their high bytes barely vary and compress best when contiguous.
        byte_planes = tokens.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
        doc_columns = [
            batch["doc_id"],
            batch["training"],
            parts.value_lengths().cast(pa.int32()),
        ]
        buffers = np.fromiter(word_hashes, "<u8").tobytes(), zstandard.compress(
            byte_planes.tobytes(), 1
        )
        yield pa.record_batch(
            [
                *(
                    pa.ListArray.from_arrays([0, len(batch)], values)
                    for values in doc_columns
                ),
                *(pa.array([value]) for value in buffers),
            ],
            names=["doc_ids", "training", "lengths", "words", "tokens"],
        )


class HashGroups:
    """Sort-based grouping of positions by hash. Hashes and positions per group are ascending."""

    def __init__(self, hashes: np.ndarray):
        # Sorting with the position packed into the low bits is several times faster than argsort.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        sort_keys.sort()
        self.order = (sort_keys & index_mask).view(np.int64)
        sorted_hashes = hashes.take(self.order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            exact_order = np.argsort(sorted_hashes, kind="stable")
            self.order = self.order.take(exact_order)
            sorted_hashes = sorted_hashes.take(exact_order)
        self._is_bound = np.concatenate(
            [[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]]
        )
        self._bounds = np.flatnonzero(self._is_bound)
        self.hashes = sorted_hashes.take(self._bounds[:-1])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by hash group."""
        return np.diff(sizes_to_offsets(values.take(self.order)).take(self._bounds))

    def spread(
        self, totals: np.ndarray, owners: np.ndarray | None = None
    ) -> np.ndarray:
        """Scatter group totals to positions, subtracting same-owner occurrences if given owners."""
        values = np.repeat(totals, np.diff(self._bounds))
        if owners is not None:
            owner_changed = np.diff(owners.take(self.order), prepend=0, append=0) != 0
            run_lengths = np.diff(np.flatnonzero(self._is_bound | owner_changed))
            values -= np.repeat(run_lengths, run_lengths)
        result = np.empty_like(values)
        result[self.order] = values
        return result


@dataclass(frozen=True)
class ShuffleHop:
    """One stage of the multi-hop shuffle, with a receiver per hash range and sender group."""

    ranges: int
    teams: int
    count_type: str

    def questions(
        self, sender: int, routing_key: int, ngrams: HashGroups, counts: np.ndarray
    ) -> pa.Table:
        """Build one request per hash range with a sender's distinct n-grams and summed counts.

        ``routing_key`` determines the sender's group.
        """
        range_ids = ((ngrams.hashes >> 32) * np.uint64(self.ranges) >> 32).view(
            np.int64
        )
        offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1))
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, sender),
                "receiver": range_ids[offsets[:-1]] * self.teams
                + routing_key % self.teams,
                "ngrams": to_binary(ngrams.hashes, offsets),
                "counts": to_binary(
                    ngrams.sums(counts).astype(self.count_type), offsets
                ),
            }
        )


def plan_shuffle_hops(shards: int, fan_out: int) -> list[ShuffleHop]:
    """Plan the fewest hops to reach at least ``shards`` shards within the ``fan_out`` limit.

    Each hop narrows the hash ranges and grows the sender groups by the same factor, which keeps
    the load balanced across receivers.
    """
    if fan_out < 2:
        raise ValueError("the fan-out must be 2 or more")
    num_hops = next(n for n in count(1) if fan_out**n >= shards)
    width = next(n for n in count(1) if n**num_hops >= shards)
    # Only single-block counts are guaranteed to fit in 32 bits.
    return [
        ShuffleHop(width**n, width ** (num_hops - n), "<i4" if n == 1 else "<i8")
        for n in range(1, num_hops + 1)
    ]


def _build_requests(
    batches: Iterator[pa.RecordBatch], n: int, hop: ShuffleHop
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = TokenBlock(row)
        sender = row["block"][0].as_py()
        ngrams = HashGroups(next(islice(block.ngrams(), n - 1, None)))
        routing_key = xxh64_intdigest(sender.to_bytes(8))
        yield from hop.questions(
            sender, routing_key, ngrams, block.per_token(block.training)
        ).to_batches()


def _forward_requests(
    questions: pa.Table, inbound_hop: ShuffleHop, outbound_hop: ShuffleHop
) -> pa.Table:
    relay_id = questions["receiver"][0].as_py()
    ngrams = HashGroups(from_binary(questions["ngrams"], "<u8")[0])
    counts = from_binary(questions["counts"], inbound_hop.count_type)[0]
    return outbound_hop.questions(relay_id, relay_id, ngrams, counts)


def _answer_requests(questions: pa.Table, inbound_hop: ShuffleHop) -> pa.Table:
    hashes, offsets = from_binary(questions["ngrams"], "<u8")
    # Byte-swap before grouping, because the hashes in a shard share their high bytes.
    ngrams = HashGroups(hashes.byteswap())
    totals = ngrams.sums(from_binary(questions["counts"], inbound_hop.count_type)[0])
    distinct_counts = np.zeros(len(questions), np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    return _build_responses(questions, ngrams.spread(totals), offsets).append_column(
        "learned", [distinct_counts]
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    hashes, offsets = from_binary(questions["ngrams"], "<u8")
    return _build_responses(
        questions, HashGroups(hashes).spread(_get_ordered_totals(answers)), offsets
    )


def _build_responses(
    questions: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    addresses = questions.select(["sender", "receiver"])
    return addresses.append_column("totals", to_binary(totals, offsets))


def _get_ordered_totals(answers: pa.Table) -> np.ndarray:
    """Return the totals from one sender's responses, in ascending n-gram hash order."""
    return from_binary(answers.sort_by("receiver")["totals"], "<i8")[0]


def _exchange(
    questions: DataFrame, route: list[ShuffleHop], tasks: int
) -> tuple[MaterializedResult, int]:
    """Return the materialized first-hop responses and the number of distinct training n-grams."""
    inbound_hop, *remaining_hops = route

    def group_by(messages: DataFrame, key: str) -> GroupedData:
        return messages.repartition(tasks, key).groupBy(key)

    if not remaining_hops:
        totals = group_by(questions, "receiver").applyInArrow(
            lambda table: _answer_requests(table, inbound_hop),
            f"{_RESPONSES_DDL}, learned long",
        )
        responses = MaterializedResult(totals, learned=F.sum("learned"))
        return responses, responses.measured["learned"] or 0
    with temporary(questions) as (requests, _):
        relays = group_by(requests, "receiver")
        forwarded = relays.applyInArrow(
            lambda table: _forward_requests(table, inbound_hop, remaining_hops[0]),
            _REQUESTS_DDL,
        )
        downstream_responses, distinct_count = _exchange(
            forwarded, remaining_hops, tasks
        )
        cogrouped = relays.cogroup(group_by(downstream_responses.rows, "sender"))
        responses = MaterializedResult(
            cogrouped.applyInArrow(_relay_responses, _RESPONSES_DDL)
        )
    downstream_responses.discard()
    return responses, distinct_count


# For one n-gram order: a block's tokens grouped by n-gram, and each group's training count.
NgramCounts = tuple[HashGroups, np.ndarray]


def _iter_ngram_counts(
    block: TokenBlock, answers: pa.Table, order: int
) -> Iterator[NgramCounts]:
    for n, hashes in zip(range(1, order + 1), block.ngrams(), strict=False):
        yield HashGroups(hashes), _get_ordered_totals(
            answers.filter(pc.equal(answers["n"], n))
        )


@dataclass(frozen=True)
class CorpusStats:
    """Maximum n-gram order and the training set's document, token and distinct token counts."""

    order: int
    documents: int
    tokens: int
    vocabulary: int


class CountedCorpus:
    """Documents with their n-gram frequencies in the ``training`` subset.

    Text is ASCII-lowercased, split into words and terminated with an end token.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        order: int,
        config: PartitioningConfig = PartitioningConfig(),
    ):
        texts = docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(training, F.lit(False)).alias("training"),
            F.concat(text_or_empty("text"), F.lit(" ")).alias("text"),
        )
        blocks = texts.mapInArrow(
            partial(_to_blocks, size=config.block_bytes), _BLOCKS_DDL
        )
        training_lengths = "filter(lengths, (_, i) -> training[i])"
        with sparing_disk(docs.sparkSession):
            self._blocks, metrics = materialize_with_metrics(
                blocks.selectExpr(
                    "*",
                    "monotonically_increasing_id() AS block",
                    f"size({training_lengths}) AS documents",
                    f"aggregate({training_lengths}, 0L, (total, n) -> total + n) AS learned_tokens",
                    "aggregate(lengths, 0L, (total, n) -> total + n) AS all_tokens",
                ),
                **{
                    name: F.coalesce(F.sum(name), F.lit(0))
                    for name in ("documents", "learned_tokens", "all_tokens")
                },
            )
            # Use several shards per shuffle partition to reduce skew.
            min_shards = min(
                8 * get_shuffle_partitions(docs.sparkSession), config.fan_out
            )
            num_shards = max(metrics["all_tokens"] // config.shard_tokens, min_shards)
            self.route = plan_shuffle_hops(num_shards, config.fan_out)
            self._tasks = compute_task_count(
                docs.sparkSession, metrics["all_tokens"], _TOKENS_PER_TASK
            )
            responses, distinct_counts = zip(
                *map(self._count, range(1, order + 1)), strict=True
            )
        self._answers = reduce(DataFrame.union, responses)
        self.totals = CorpusStats(
            order, metrics["documents"], metrics["learned_tokens"], distinct_counts[0]
        )

    def _count(self, n: int) -> tuple[DataFrame, int]:
        """Return the per-block responses and distinct training n-gram count for order ``n``."""
        requests = self._blocks.mapInArrow(
            partial(_build_requests, n=n, hop=self.route[0]), _REQUESTS_DDL
        )
        responses, distinct_count = _exchange(requests, self.route, self._tasks)
        columns = ("sender AS block", "receiver", "totals", f"{n} AS n")
        return responses.rows.selectExpr(*columns), distinct_count

    def map_blocks(
        self, func: Callable[[TokenBlock, Iterator[NgramCounts]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its n-gram counts, in ascending order from n = 1."""
        order = self.totals.order

        def process_block(row: pa.Table, answers: pa.Table) -> pa.Table:
            block = TokenBlock(row)
            return func(block, _iter_ngram_counts(block, answers, order))

        blocks, responses = (
            df.repartition(self._tasks, "block").groupBy("block")
            for df in (self._blocks, self._answers)
        )
        return blocks.cogroup(responses).applyInArrow(process_block, schema)
