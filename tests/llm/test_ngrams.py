"""Test the Elias-Fano trie against plain arrays and the model against a dict-based reference."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwise.llm.ngrams import parcels
from shelfwise.llm.ngrams.elias_fano import EliasFano, PackedInts
from shelfwise.llm.ngrams.model import TrigramModel, train_and_score
from shelfwise.llm.ngrams.shards import QUANTIZATION_SCALE
from shelfwise.llm.ngrams.trie import MISSING, Trie, build_levels, write_trie
from shelfwise.llm.queries import ngram_scores
from tests.llm.samples import (
    collect_multiset,
    make_edge_case_rows,
    make_random_text,
    table,
    split_words,
)

INTEGER_LISTS_STRATEGY = st.lists(
    st.integers(0, 40) | st.integers(0, 2**50), min_size=1, max_size=200
)


def round_trip(codec_cls, values):
    return codec_cls(np.frombuffer(codec_cls.encode(values), np.uint8))


class ReferenceModel:
    """Trigram model with the same smoothing as TrigramModel but no quantization.

    None is the text boundary token.
    """

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            for u, v, w in self.trigrams(text):
                self.counts.update([(w,), (v, w), (u, v, w)])
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.types = len(unigram_counts)

    @staticmethod
    def trigrams(text):
        tokens = [None, None, *split_words(text), None]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base(self, w):
        return (self.counts[w,] + 1) / (self.tokens + self.types + 1)

    def probability(self, u, v, w):
        counts = self.counts
        prior = 8 * (1 + counts[v,]) ** 0.75
        bigram_prob = (counts[v, w] + prior * self.base(w)) / (counts[v,] + prior)
        prior = 8 * (1 + counts[u,] * counts[v,] / self.tokens) ** 0.75
        return (
            bigram_prob
            if v is None
            else (counts[u, v, w] + prior * bigram_prob) / (counts[u, v] + prior)
        )


@given(INTEGER_LISTS_STRATEGY, INTEGER_LISTS_STRATEGY)
def test_elias_fano_access_and_successors(values, queries):
    values, queries = np.sort(values), np.array(queries + values)
    sequence = round_trip(EliasFano, values)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_match = sequence.successors(queries)
    assert indices.tolist() == np.searchsorted(values, queries).tolist()
    assert is_match.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 12.1


@given(INTEGER_LISTS_STRATEGY)
def test_packed_integers_and_varints_round_trip(values):
    values = np.sort(values)
    signed = values - 20
    offsets = np.unique([0, len(values) // 2, len(values)])
    assert (
        round_trip(PackedInts, signed)[np.arange(len(values))].tolist()
        == signed.tolist()
    )
    columns = [parcels.delta_encode(values, offsets), parcels.zigzag_encode(signed)]
    (deltas, unsigned), decoded_offsets = parcels.decode_varints(
        parcels.encode_varints(columns, offsets), 2
    )
    assert parcels.delta_decode(deltas, decoded_offsets).tolist() == values.tolist()
    assert parcels.zigzag_decode(unsigned).tolist() == signed.tolist()


def test_trie_finds_only_stored_paths(tmp_path):
    rng = np.random.default_rng(0)
    stored = rng.integers(0, 25, (3, 900))
    queries = rng.integers(0, 30, (3, 20_000))
    write_trie(f"file:{tmp_path}/a b/trie", list(build_levels(*stored)), [])
    for depth, nodes in enumerate(Trie(f"file:{tmp_path}/a b/trie").find(*queries), 1):
        node_by_path = {
            path: i for i, path in enumerate(sorted(set(zip(*stored[:depth]))))
        }
        assert nodes.tolist() == [
            node_by_path.get(path, MISSING) for path in zip(*queries[:depth])
        ]


def test_remote_trie_is_memory_mapped_from_local_copy(tmp_path, monkeypatch):
    write_trie(
        f"file:{tmp_path}/trie",
        list(build_levels(np.array([4, 9]))),
        [np.array([-3, 70])],
    )
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(
        "shelfwise.llm.ngrams.trie.locate", lambda _: (filesystem, "trie")
    )
    trie = Trie("elsewhere")
    (nodes,) = trie.find(np.array([9, 4]))
    assert trie.values[0][nodes].tolist() == [70, -3]


def test_scores_match_reference_model_regardless_of_partitioning(spark, tmp_path):
    rows = [(i, make_random_text(i, i % 13, "aB")) for i in range(300)]
    rows += [
        (i, f"{make_random_text(i, 1)} hot pair " * 3000) for i in range(300, 306)
    ] + make_edge_case_rows()
    docs_df = table(spark, rows)
    model_dir = f"{tmp_path}/model"
    train_filter = col("doc_id") % 3 != 0
    scores_df = train_and_score(
        docs_df, train_filter, model_dir, shard_tokens=9000, block_bytes=20_000
    )

    reference = ReferenceModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    )
    unmatched_rows = scores_df.collect()
    assert len(unmatched_rows) == len(rows)
    for doc_id, text in rows:
        trigrams = reference.trigrams(text)
        num_known = sum(reference.counts[w,] > 0 for *_, w in trigrams)
        base_score = pytest.approx(
            sum(math.log10(reference.base(w)) for *_, w in trigrams), rel=1e-9
        )
        exact_score = sum(
            math.log10(reference.probability(*trigram)) for trigram in trigrams
        )
        score = pytest.approx(exact_score, abs=len(trigrams) / QUANTIZATION_SCALE)
        unmatched_rows.remove(
            (doc_id, len(trigrams), num_known, reference.tokens, base_score, score)
        )
    assert collect_multiset(
        TrigramModel(spark, model_dir).score(docs_df, passes=1)
    ) == collect_multiset(scores_df)


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(["a b a b c", "b a", ""])
    for context in [
        (None, None),
        (None, b"a"),
        (b"a", b"b"),
        (b"c", b"c"),
        (b"a", b"new"),
    ]:
        total = sum(
            reference.probability(*context, w) for w in (b"a", b"b", b"c", None, b"new")
        )
        assert total == pytest.approx(1)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, medium_dir):
    held_out_df = ngram_scores(spark, medium_dir).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0


def test_empty_training_set_and_empty_table(spark):
    untrained_scores_df = train_and_score(table(spark, [(1, "a b")]), lit(False))
    assert collect_multiset(untrained_scores_df) == {(1, 3, 0, 0, 0.0, 0.0): 1}
    assert train_and_score(table(spark, [])).collect() == []
