"""Test that multi-hop shuffles give exact n-gram counts and scale linearly with corpus size."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import ngram_counts
from tallyhouse.llm.ngram_counts import (
    CountedCorpus,
    HashGroups,
    PartitioningConfig,
    plan_shuffle_hops,
)
from tallyhouse.llm.tasks import from_binary
from tests.llm.corpora import documents, generate_prose
from tests.llm.test_language_model import (
    ROWS,
    TRAINING_TEXTS,
    VOCABULARY_SIZE,
    count,
    extract_trigrams,
)


def collect_token_ngram_counts(corpus):
    """Collect the per-token unigram and bigram counts for each document."""

    def build_counts_table(block, counts_by_order):
        offsets = [*block.starts, block.lengths.sum()]
        count_arrays = [
            pa.ListArray.from_arrays(offsets, groups.spread(totals))
            for groups, totals in counts_by_order
        ]
        return pa.table(
            [block.doc_ids, *count_arrays], names=["doc_id", "words", "pairs"]
        )

    rows = corpus.map_blocks(
        build_counts_table, "doc_id long, words array<long>, pairs array<long>"
    ).collect()
    return Counter(
        (doc_id, tuple(unigrams), tuple(bigrams)) for doc_id, unigrams, bigrams in rows
    )


@pytest.mark.parametrize(("fan_out", "hops"), [(64, 1), (7, 2), (4, 3)])
def test_token_counts_are_exact_for_any_number_of_hops(spark, fan_out, hops):
    num_tokens = sum(len(extract_trigrams(text)) for _, text, _ in ROWS)
    config = PartitioningConfig(
        block_bytes=500, shard_tokens=num_tokens // 40, fan_out=fan_out
    )
    corpus = CountedCorpus(documents(spark, ROWS), F.col("source") == "a", 2, config)
    ngrams, _ = count(TRAINING_TEXTS)
    assert len(corpus.route) == hops
    assert corpus.totals.vocabulary == VOCABULARY_SIZE
    assert collect_token_ngram_counts(corpus) == Counter(
        (
            doc_id,
            *(
                tuple(ngrams[trigram[-n:]] for trigram in extract_trigrams(text))
                for n in (1, 2)
            ),
        )
        for doc_id, text, _ in ROWS
    )


def test_fan_out_bounds_messages_per_sender_and_receiver(spark, monkeypatch):
    original_exchange = ngram_counts._exchange
    messages_by_hop = []

    def spy_exchange(requests_df, route, tasks):
        messages_by_hop.append(requests_df.select("sender", "receiver").toPandas())
        return original_exchange(requests_df, route, tasks)

    monkeypatch.setattr(ngram_counts, "_exchange", spy_exchange)
    rows = [(n, generate_prose(n, 66) + " frequent" * 33, None) for n in range(512)]
    config = PartitioningConfig(block_bytes=1, shard_tokens=100, fan_out=8)
    CountedCorpus(documents(spark, rows), F.lit(True), 1, config)
    assert len(messages_by_hop) == 3
    for messages in messages_by_hop:
        assert len(messages) <= 8 * len(rows)
        assert messages.sender.value_counts().max() <= 8
        assert messages.receiver.value_counts().max() <= 3 * 8


@pytest.mark.parametrize(
    ("shards", "hops"), [(1, 1), (512, 1), (513, 2), (20_000_000, 3)]
)
def test_route_minimizes_hops_and_keeps_receiver_count_near_shard_count(shards, hops):
    route = plan_shuffle_hops(shards, 512)
    assert len(route) == hops and route[0].ranges <= 512 and route[-1].teams == 1
    assert all(shards <= hop.ranges * hop.teams <= 1.1 * shards for hop in route)


def test_relayed_counts_do_not_overflow_int32():
    ngrams = HashGroups(np.array([7, 7, 7], np.uint64))
    hop = plan_shuffle_hops(4, 2)[1]
    requests = hop.questions(0, 0, ngrams, np.full(3, 2**31 - 1, np.int32))
    assert from_binary(requests["counts"], hop.count_type)[0].tolist() == [
        3 * (2**31 - 1)
    ]


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        plan_shuffle_hops(10, 1)
