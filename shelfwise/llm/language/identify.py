"""Language identification for mixed-language text.

A word's script limits its candidates to the languages that used that script in training. Character
n-grams score the candidates, and the Viterbi algorithm decodes the scores into spans, applying a
penalty for each language switch. The model's size depends only on the number of languages, so it
is broadcast and no text is ever shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct

from shelfwise.llm.language.scripts import (
    NGRAM_HASH_BITS,
    NGRAM_LENGTHS,
    NUM_SCRIPT_CODES,
    ScriptWords,
    build_script_table,
    iter_script_words,
)
from shelfwise.llm.language.viterbi import viterbi_decode
from shelfwise.llm.support.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    run_offsets,
    segment_sums,
)
from shelfwise.llm.support.batches import (
    MAX_BATCH_BYTES,
    Batches,
    to_struct_lists,
    split_batches,
    make_text_udf,
)
from shelfwise.llm.support.corpus import (
    select_exact_columns,
    sanitize_utf8,
    select_texts,
    filter_by_text,
)
from shelfwise.llm.support.scale import sum_partition_arrays

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.3

# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01

_NUM_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
_POINTS_PER_NAT = 64
_POOLED_SHARE = 0.01
_PREDICTION_TYPE = "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model produced by ``train_language_model``.

    Attributes:
        languages: The sorted language labels.
        weights: Per language, each hashed n-gram's contribution to a word's log likelihood, in
            fixed-point units (``_POINTS_PER_NAT`` per nat).
        writes: Per language, whether it is a candidate for each script.
        script_of: Lookup table from code point to script code.
    """

    languages: Sequence[str]
    weights: np.ndarray
    writes: np.ndarray
    script_of: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train on per-``lang`` n-gram and script counts over all of ``text``, skipping null labels."""
    train_df = select_exact_columns(labelled_docs, "text", "lang").filter(
        col("lang").isNotNull()
    )
    train_df = train_df.select(
        sanitize_utf8(col("text")).alias("text"), col("lang").cast("string")
    )
    label_rows = train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"A model holds at most {MAX_LANGUAGES} languages; is lang a label?"
        )
    languages = sorted(row.lang for row in label_rows)
    script_table = build_script_table()
    shape = (len(languages), _NUM_NGRAM_BUCKETS + NUM_SCRIPT_CODES)

    def count_features(batches: Batches) -> Iterator[np.ndarray]:
        counts = np.zeros(shape, np.int64).ravel()
        for batch in split_batches(batches):
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for words in iter_script_words(batch["text"], script_table):
                label_offsets = labels[words.rows] * shape[1]
                np.add.at(counts, label_offsets + _NUM_NGRAM_BUCKETS + words.scripts, 1)
                label_offsets = np.repeat(label_offsets, words.lengths + 1)
                for ngrams in words.grams:
                    np.add.at(counts, label_offsets + ngrams, 1)
        yield counts

    ngram_freqs, script_freqs = map(
        _shares,
        np.hsplit(
            sum_partition_arrays(train_df, count_features, shape), [_NUM_NGRAM_BUCKETS]
        ),
    )
    # Smooth towards the pooled distribution so that n-grams unseen in every language stay neutral.
    pooled_freqs = (
        ngram_freqs.sum(axis=0) / max(len(languages), 1)
        + _POOLED_SHARE / _NUM_NGRAM_BUCKETS
    )
    scaled_log_probs = (
        np.log(ngram_freqs + _POOLED_SHARE * pooled_freqs)
        * _POINTS_PER_NAT
        / len(NGRAM_LENGTHS)
    )
    weights = scaled_log_probs.round().astype(np.int32)
    return LanguageModel(
        languages, weights, script_freqs >= MIN_SCRIPT_SHARE, script_table
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict the language of each document and its spans, using only the text.

    Each input row produces one output row. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages. A text in a script that no language uses
    gets the first language with score 0. Ties go to the first language in sorted order.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.

    Args:
        docs: The documents.
        model: The model returned by ``train_language_model``.
        switch_penalty: Cost of a language switch, in nats of log likelihood.

    Returns:
        ``doc_id``; ``lang``, the language with the most letters; ``score``, its fraction of the
        letters times its probability on those words; and ``spans`` of ``start``, exclusive ``end``
        (in code points) and ``lang``.
    """
    predict = _make_prediction_udf(model, switch_penalty)
    predictions = select_texts(docs).select(
        "doc_id", predict(col("text")).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose primary language scores at least ``min_score``, unchanged.

    A model with no languages can't score texts, so it only drops those without letters.
    """
    if not model.languages:
        return filter_by_text(docs, lambda text: sanitize_utf8(text).rlike(r"\p{L}"))
    predict = _make_prediction_udf(model, SWITCH_PENALTY)
    return filter_by_text(docs, lambda text: predict(text)["score"] >= min_score)


def _make_prediction_udf(
    model: LanguageModel, switch_penalty: float
) -> Callable[[Column], Column]:
    if not model.languages:
        default_prediction = struct(lit(UNDETERMINED), lit(0.0), array())
        return lambda _: default_prediction.cast(_PREDICTION_TYPE)
    penalty = round(switch_penalty * _POINTS_PER_NAT)
    max_bytes = min(MAX_BATCH_BYTES, 16 * MAX_BATCH_BYTES // len(model.languages))
    kernel = partial(_predict_batch, model=model, penalty=penalty, max_bytes=max_bytes)
    predict_udf = make_text_udf(kernel, _PREDICTION_TYPE, max_bytes)
    return lambda text: predict_udf(sanitize_utf8(text))


def _predict_batch(
    batch: pa.Array, model: LanguageModel, penalty: int, max_bytes: int
) -> pa.Array:
    # N-grams are scored one chunk at a time and then released. Viterbi runs over each full text.
    scored_chunks = (
        (
            chunk.rows,
            chunk.starts,
            chunk.lengths,
            chunk.scripts,
            _score_words(chunk, model, penalty),
        )
        for chunk in iter_script_words(batch, model.script_of, max_bytes)
    )
    *columns, scores = map(np.hstack, zip(*scored_chunks))
    words = ScriptWords(*columns, grams=[])
    labels = viterbi_decode(scores, mark_run_starts(words.rows), penalty)
    num_texts = len(batch)
    num_languages = len(model.languages)

    in_script_lengths = words.lengths * model.writes[labels, words.scripts]
    letter_counts = np.bincount(
        words.rows * num_languages + labels,
        in_script_lengths,
        num_texts * num_languages,
    )
    letter_counts = letter_counts.reshape(num_texts, num_languages)
    primary_labels = letter_counts.argmax(axis=1)
    total_letters = np.bincount(words.rows, words.lengths, num_texts)

    is_primary = labels == primary_labels[words.rows]
    log_likelihoods = np.stack(
        [np.bincount(words.rows, row * is_primary, num_texts) for row in scores]
    )
    likelihoods = np.exp(
        (log_likelihoods - log_likelihoods.max(axis=0)) / _POINTS_PER_NAT
    )
    probability = likelihoods[primary_labels, np.arange(num_texts)] / likelihoods.sum(
        axis=0
    )
    score = probability * letter_counts.max(axis=1) / np.maximum(total_letters, 1)

    label_names = pa.array([*model.languages, UNDETERMINED])
    lang = label_names.take(np.where(total_letters > 0, primary_labels, num_languages))
    fields = [
        lang,
        pa.array(score),
        _build_spans(words, labels, label_names, num_texts),
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])


def _score_words(words: ScriptWords, model: LanguageModel, penalty: int) -> np.ndarray:
    """Score each language on each word, relative to that word's best candidate."""
    offsets = lengths_to_offsets(words.lengths + 1)
    is_candidate = (model.writes | ~model.writes.any(axis=0))[:, words.scripts]
    scores = np.full(is_candidate.shape, -(2**62))
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        weights = model.weights[language].astype(np.int64)
        word_scores = segment_sums(
            sum(weights.take(ngrams) for ngrams in words.grams), offsets
        )
        np.copyto(scores[language], word_scores, where=is_candidate[language])
    # One word's n-gram score never outweighs the switch penalty, but a script mismatch always does.
    clipped = np.maximum(scores - scores.max(axis=0), -max(penalty, _POINTS_PER_NAT))
    return np.where(
        is_candidate, clipped, -2 * max(penalty, _POINTS_PER_NAT) - 1
    ).astype(np.int32)


def _build_spans(
    words: ScriptWords, labels: np.ndarray, label_names: pa.Array, num_texts: int
) -> pa.Array:
    span_offsets = run_offsets(mark_run_starts(words.rows, labels))
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    return to_struct_lists(
        np.bincount(words.rows[first], minlength=num_texts),
        start=words.starts[first],
        end=words.starts[last] + words.lengths[last],
        lang=label_names.take(labels[first]),
    )


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
