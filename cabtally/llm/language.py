"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over the character 1- to 3-grams of its words, and each
document as a mixture in which every word is drawn from one language. Expectation-maximisation (EM)
estimates the proportions. A language is added to a document's mixture only if the log-likelihood
gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    iter_text_batches,
    make_text_udf,
)
from cabtally.llm.words import CharacterBuffer

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_ORDERS = 3
_BACKGROUND_SHARE = 0.01
# Cap, in nats, on one word's evidence against a language, since it may be a name or loanword.
_WORD_EVIDENCE = 9.0
_MAX_EM_ITERATIONS = 30
_EM_TOLERANCE = 2e-3

_RESULT_SCHEMA = """struct<
    lang: string, score: double, mixture: array<struct<lang: string, share: double>>
>"""


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, using 0.5 MiB per language."""

    languages: tuple[str, ...]
    log_probabilities: Broadcast

    def identify(
        self, text: Column | str, penalty: float = 15.0, penalty_per_word: float = 0.02
    ) -> Column:
        """Return a struct of ``lang``, ``score`` and ``mixture``, based solely on the full text.

        ``mixture`` lists the selected languages by descending share of words, with ties broken by
        name, and ``lang`` is its first entry. ``score`` is that language's share, discounted by
        the probability that an unselected language also explains the text.

        Each extra language costs ``penalty + log(words) / 2 + penalty_per_word * words`` nats.
        Returns ``und`` with score 0 for null text, text without letters, or an empty model.
        """
        identify_batch = partial(_identify_languages, self, penalty, penalty_per_word)
        return make_text_udf(identify_batch, _RESULT_SCHEMA)(text)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text`` by ``lang``, including duplicate rows.

    Rows with a null language or no letters are ignored, as are other columns. Counts are
    pre-aggregated per task, so a dominant language does not become a hot key. To bound the model
    size, more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    if docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    totals = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(_count_ngrams, "lang string, bucket long, grams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    language_idx = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts[language_idx, totals["bucket"].to_numpy()] = totals["grams"].to_numpy()

    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background
    log_probabilities = docs.sparkSession.sparkContext.broadcast(np.log(smoothed))
    return LanguageModel(tuple(languages), log_probabilities)


class _NGrams:
    """Hashed n-grams ending at each letter and at the separator after each word."""

    def __init__(self, texts: list[str]):
        characters = CharacterBuffer(texts)
        letters = characters.each(
            lambda c: ord(c.lower()[0]) if c.isalpha() else 0, np.uint32
        )
        char_idx = np.flatnonzero(letters | np.roll(letters, 1))
        letters = letters[char_idx]
        separator_idx = np.flatnonzero(letters == 0)
        self.word_starts = np.concatenate([[0], separator_idx + 1])[:-1]
        self.words_per_text = np.diff(
            char_idx[separator_idx].searchsorted(characters.origins)
        )

        self.buckets, context = [], np.zeros_like(letters)
        for _ in range(_NGRAM_ORDERS):
            hashes = (context + letters + 1) * np.uint32(0x9E3779B1)
            self.buckets.append((hashes >> (32 - _BUCKET_BITS)).astype(np.intp))
            context = np.roll(hashes ^ hashes >> 15, 1)
            context[self.word_starts] = 0x85EBCA6B


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(partial(np.zeros, _NUM_BUCKETS, np.int64))
    for batch, texts in iter_text_batches(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), texts):
            texts_by_language[language].append(text)
        for language, language_texts in texts_by_language.items():
            ngram_buckets = np.concatenate(_NGrams(language_texts).buckets)
            totals[language] += np.bincount(ngram_buckets, minlength=_NUM_BUCKETS)
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        labels = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {
                "lang": labels,
                "bucket": nonzero_buckets,
                "grams": counts[nonzero_buckets],
            }
        )


def _identify_languages(
    model: LanguageModel, penalty: float, per_word: float, texts: list[str]
) -> pa.Array:
    ngrams = _NGrams(texts)
    valid_idx = np.flatnonzero(ngrams.words_per_text if model.languages else [])
    shares = np.zeros((len(texts), len(model.languages) + 1))
    scores = np.zeros(len(texts))
    if len(valid_idx):
        word_counts = ngrams.words_per_text[valid_idx]
        word_loglik = _word_log_likelihoods(model.log_probabilities.value, ngrams)
        monolingual_loglik = np.add.reduceat(
            word_loglik, lengths_to_offsets(word_counts)[:-1], axis=1, dtype=np.float64
        )
        penalties = penalty + np.log(word_counts) / 2 + per_word * word_counts
        mixtures = _select_mixtures(
            np.exp(word_loglik), word_counts, monolingual_loglik, penalties
        )
        odds = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
        confidence = odds.sum(axis=0, where=mixtures > 0) / odds.sum(axis=0)
        shares[valid_idx, 1:], scores[valid_idx] = (
            mixtures.T,
            mixtures.max(axis=0) * confidence,
        )

    labels = pa.array([UNDETERMINED, *model.languages])
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_selected = sorted_shares > 0
    mixture = to_struct_array(
        lang=labels.take(order[is_selected]), share=sorted_shares[is_selected]
    )
    return to_struct_array(
        lang=labels.take(order[:, 0]),
        score=scores.clip(0, 1),
        mixture=to_list_array(mixture, is_selected.sum(axis=1)),
    )


def _word_log_likelihoods(log_probabilities: np.ndarray, ngrams: _NGrams) -> np.ndarray:
    """Return log-likelihoods by language and word, relative to each word's most likely language."""
    word_loglik = np.stack(
        [
            np.add.reduceat(
                sum(map(language_log_probs.take, ngrams.buckets)), ngrams.word_starts
            )
            for language_log_probs in log_probabilities
        ]
    )
    # Average over n-gram orders rather than summing, since they cover the same letters.
    return np.maximum(
        (word_loglik - word_loglik.max(axis=0)) / _NGRAM_ORDERS, -_WORD_EVIDENCE
    )


def _select_mixtures(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    monolingual_loglik: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return shares by language and text, using greedy forward selection.

    Start from the best single language and add others while the gain exceeds the penalty.
    """
    language_idx = np.arange(len(likelihoods))[:, None]
    word_offsets = lengths_to_offsets(word_counts)
    shares = (language_idx == monolingual_loglik.argmax(axis=0)).astype(np.float64)
    best_loglik = monolingual_loglik.max(axis=0)
    # Word likelihoods are at most 1, so a text's possible gain is bounded by -best_loglik.
    active_idx = np.flatnonzero(-best_loglik > penalties)
    for _ in range(len(likelihoods) - 1):
        if not len(active_idx):
            break
        active_counts = word_counts[active_idx]
        active_likelihoods = likelihoods.take(
            concat_ranges(word_offsets[active_idx], active_counts), axis=1
        )
        is_selected = shares[:, active_idx] > 0
        gradient, _ = _expectation_step(
            active_likelihoods, active_counts, shares[:, active_idx]
        )
        is_selected |= language_idx == np.where(is_selected, -1, gradient).argmax(
            axis=0
        )
        candidate_shares, candidate_loglik = _run_em(
            active_likelihoods, active_counts, is_selected / is_selected.sum(axis=0)
        )
        is_accepted = candidate_loglik - best_loglik[active_idx] > penalties[active_idx]
        active_idx = active_idx[is_accepted]
        shares[:, active_idx], best_loglik[active_idx] = (
            candidate_shares[:, is_accepted],
            candidate_loglik[is_accepted],
        )
    return shares


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on each text until convergence and return the shares and log-likelihoods."""
    gradient, mixture_likelihoods = _expectation_step(likelihoods, word_counts, shares)
    for _ in range(_MAX_EM_ITERATIONS):
        updated_shares = shares * gradient
        updated_shares /= updated_shares.sum(axis=0)
        unconverged = np.abs(updated_shares - shares).max(axis=0) > _EM_TOLERANCE
        if not unconverged.any():
            break
        shares = np.where(unconverged, updated_shares, shares)
        gradient, mixture_likelihoods = _expectation_step(
            likelihoods, word_counts, shares
        )
    return shares, np.add.reduceat(
        np.log(mixture_likelihoods),
        lengths_to_offsets(word_counts)[:-1],
        dtype=np.float64,
    )


def _expectation_step(
    likelihoods: np.ndarray, word_counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient with respect to ``shares``, and each word's likelihood.

    The gradient equals each language's expected word count per unit of share.
    """
    mixture_likelihoods = (
        np.repeat(shares.astype(np.float32), word_counts, axis=1) * likelihoods
    ).sum(axis=0)
    return (
        np.add.reduceat(
            likelihoods / mixture_likelihoods,
            lengths_to_offsets(word_counts)[:-1],
            axis=1,
        ),
        mixture_likelihoods,
    )
