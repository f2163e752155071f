"""Compute and look up the smoothed probabilities in one shard of a trigram model.

For consecutive words u, v, w, each n-gram order is a Dirichlet prior for the next (MacKay and
Peto, 1995):

    P(w | v)    = (c(v w)   + a(v)    P(w))     / (c(v)   + a(v))
    P(w | u, v) = (c(u v w) + a(u, v) P(w | v)) / (c(u v) + a(u, v))

The prior strength ``a`` grows with the expected count of a context, as its number of distinct
successors does, and depends only on unigram counts. The backoff weight a(u, v) / (c(u v) + a(u, v))
is independent of w, so it is applied one token early, when u v is looked up. Scoring a token then
needs only the shard of its bigram v w, and a frequent word is distributed across all shards.
"""

import numpy as np

from shelfwise.llm.ngrams.trie import MISSING, Trie, build_levels, write_trie
from shelfwise.llm.ngrams.vocabulary import END, Unigrams
from shelfwise.llm.support.arrays import GOLDEN_RATIO, mix64

# Quantization steps per unit of log10 probability. All shards use the same scale.
QUANTIZATION_SCALE = 64

_PRIOR_WEIGHT = 8.0
_PRIOR_EXPONENT = 0.75


def hash_bigrams(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Hash each pair of word ids to produce its shard key."""
    return mix64(v.astype(np.uint64) * GOLDEN_RATIO + w.astype(np.uint64))


def compute_backoff_scores(
    unigrams: Unigrams, v: np.ndarray, w: np.ndarray
) -> np.ndarray:
    """Return the quantized log10 P(w | v) for bigrams not seen in training."""
    context_counts = unigrams.count(v)
    prior = _prior_strength(context_counts)
    return _quantize(
        prior / (context_counts + prior) * unigrams.probability(unigrams.count(w))
    )


def write_shard(path: str, trigrams: np.ndarray, unigrams: Unigrams) -> None:
    """Write a trie keyed by v -> w -> u from (u, v, w, count) columns. Duplicate trigrams are summed."""
    u, v, w, counts = trigrams
    word_level, bigram_level, trigram_level = levels = list(build_levels(v, w, u))
    context_counts = unigrams.count(word_level.ids)[bigram_level.parents]
    next_word_counts = unigrams.count(bigram_level.ids)
    ngram_counts = np.bincount(bigram_level.node_of, counts)
    prior = _prior_strength(context_counts)
    bigram_probs = (ngram_counts + prior * unigrams.probability(next_word_counts)) / (
        context_counts + prior
    )

    # Contexts never cross a document boundary.
    prior = _prior_strength(context_counts * next_word_counts / unigrams.tokens)
    backoff_weights = np.where(
        bigram_level.ids == END, 1, prior / (ngram_counts + prior)
    )
    is_doc_start = (word_level.ids == END)[bigram_level.parents][trigram_level.parents]
    ngram_counts = np.where(is_doc_start, 0, np.bincount(trigram_level.node_of, counts))
    prior = _prior_strength(
        unigrams.count(trigram_level.ids)
        * context_counts[trigram_level.parents]
        / unigrams.tokens
    )
    trigram_gains = 1 + ngram_counts / (prior * bigram_probs[trigram_level.parents])
    write_trie(
        path,
        levels,
        [_quantize(bigram_probs * backoff_weights), _quantize(trigram_gains)],
    )


def lookup_scores(trie: Trie, trigrams: np.ndarray, unigrams: Unigrams) -> np.ndarray:
    """Return the quantized score of each token, given (u, v, w) columns."""
    u, v, w = trigrams
    _, bigram_nodes, trigram_nodes = trie.find(v, w, u)
    bigram_scores, trigram_gains = trie.values
    scores = np.empty(len(w), np.int64)
    misses = np.flatnonzero(bigram_nodes == MISSING)
    hits = np.flatnonzero(bigram_nodes != MISSING)
    scores[misses] = compute_backoff_scores(unigrams, v[misses], w[misses])
    scores[hits] = bigram_scores[bigram_nodes[hits]]
    hits = np.flatnonzero(trigram_nodes != MISSING)
    scores[hits] += trigram_gains[trigram_nodes[hits]]
    return scores


def _prior_strength(expected_counts: np.ndarray) -> np.ndarray:
    return _PRIOR_WEIGHT * (1 + expected_counts) ** _PRIOR_EXPONENT


def _quantize(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(factors) * QUANTIZATION_SCALE).astype(np.int64)
