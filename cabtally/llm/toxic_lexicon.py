"""Learn a weighted lexicon of insults from document-level toxicity labels.

A term is either a word or a wildcard stem (``idio*``) that matches longer words with that prefix.
Its weight is the probability that a single plain occurrence makes a document toxic.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from cabtally.llm.batches import iter_text_batches, make_text_udf
from cabtally.llm.words import Words
from cabtally.workspace import materialized

# Common English insults. Always included, though labelled examples can lower their weights.
SEED_INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag stupid trash vermin worthless
""".split()

STEM_LENGTHS = (3, 4, 5, 7)

# Cap the weight so that a single untargeted occurrence of a term cannot flag a document.
MAX_TERM_WEIGHT = 0.65

# Per-document cap on a term's count; further occurrences add no information.
_COUNTED_USES = 4
_SEED_USES = 8
_MIN_PRECISION = 0.6
_CLEAN_USE_COST = 0.1
_MIN_GAIN = 1.05

# Round summed weights so that results do not depend on the order of addition across tasks.
_DECIMALS = 6


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> dict[str, float]:
    """Learn terms and their weights from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Trains on the ``max_examples`` labelled documents with the lowest id hashes. A cluster of
    near-duplicates with the same label counts as one example, so benign words in a heavily
    duplicated toxic text are not learned. Candidates are all terms that occur mostly in toxic
    examples. They are selected greedily for as long as they improve coverage of toxic examples.

    Null labels and labels with no matching document are ignored; conflicts resolve to toxic.
    Rows sharing an id are deduplicated by taking the maximum text. With no examples, only the
    seed terms are returned.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("family", make_text_udf(_minhash_texts, "long")("text"))
    )
    with materialized(labelled_docs, "toxic-examples") as training_docs:
        weights = training_docs.groupBy("family", "toxic").agg(
            (1 / F.count("*")).alias("weight")
        )
        examples = training_docs.join(broadcast(weights), ["family", "toxic"])
        support = _compute_candidate_support(examples)
        terms = sorted(support, key=lambda term: (-len(term.rstrip("*")), term))
        match_terms = make_text_udf(
            partial(
                _match_candidate_terms,
                {term: term_id for term_id, term in enumerate(terms)},
            ),
            "array<struct<count: int, terms: array<int>>>",
        )
        toxic_examples = examples.filter("toxic").select(
            "doc_id", "weight", match_terms("text").alias("words")
        )
        occurrences = toxic_examples.toArrow().sort_by("doc_id")

    seed_ids = [terms.index(seed) for seed in SEED_INSULTS]
    costs = _CLEAN_USE_COST * np.array([support[term][1] for term in terms])
    selected = [
        terms[term_id] for term_id in _greedy_set_cover(occurrences, costs, seed_ids)
    ]
    return {
        term: _term_weight(*support[term], term in SEED_INSULTS) for term in selected
    }


def _term_weight(toxic_count: float, clean_count: float, is_seed: bool) -> float:
    toxic_count += _SEED_USES * is_seed
    return MAX_TERM_WEIGHT * toxic_count / (toxic_count + clean_count + 1)


def _minhash_texts(texts: list[str]) -> pa.Array:
    """Compute a MinHash over each text's word trigrams, which near-duplicates tend to share.

    Texts with fewer than three words are padded to one trigram.
    """
    words, minhashes = Words(texts), []
    for hashes in np.split(words.hashes, words.firsts[1:-1]):
        hashes = np.pad(hashes, (0, max(3 - len(hashes), 0)))
        minhashes.append(
            (hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:]).view(np.int64).min()
        )
    return pa.array(minhashes, pa.int64())


def _compute_candidate_support(examples: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the weighted (toxic, clean) occurrence counts of each seed and candidate term.

    A term's gain is highest before any other term is selected. If that upper bound is below
    ``_MIN_GAIN``, ``_greedy_set_cover`` can never select it, so it is not collected to the driver.
    This prunes every candidate that occurs in only one near-duplicate cluster.
    """
    toxic = col("toxic")
    clean = col("clean")
    is_seed = col("term").isin(SEED_INSULTS)
    max_gain = col("explains") - _CLEAN_USE_COST * clean
    is_selectable = max_gain >= _MIN_GAIN - 10**-_DECIMALS
    sums = [
        F.round(F.sum(name), _DECIMALS).alias(name)
        for name in ("toxic", "clean", "explains")
    ]
    rows = (
        examples.mapInArrow(
            _count_term_occurrences,
            "term string, toxic double, clean double, explains double",
        )
        .groupBy("term")
        .agg(*sums)
        .filter(is_seed | (is_selectable & (toxic >= _MIN_PRECISION * (toxic + clean))))
        .select("term", toxic, clean)
        .collect()
    )
    return dict.fromkeys(SEED_INSULTS, (0, 0)) | {row.term: row[1:] for row in rows}


def _expand_with_stems(words: list[str]) -> list[str]:
    stems = [f"{word[:n]}*" for n in STEM_LENGTHS for word in words if len(word) > n]
    return words + stems


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's weighted counts and standalone coverage of toxic examples, per batch."""
    for batch, texts in iter_text_batches(batches):
        words = Words(texts)
        counters = [
            Counter(_expand_with_stems(words.spellings(i))) for i in range(len(texts))
        ]
        terms = pa.array(
            [*chain.from_iterable(counters)], pa.string()
        ).dictionary_encode()
        counts = np.fromiter(
            chain.from_iterable(counter.values() for counter in counters), np.int64
        )
        example_idx = np.repeat(
            np.arange(len(texts)), [len(counter) for counter in counters]
        )
        weights, is_toxic = (
            np.asarray(batch[name])[example_idx] for name in ("weight", "toxic")
        )

        capped = np.minimum(counts, _COUNTED_USES)
        sums = [
            np.bincount(terms.indices.to_numpy(), weights * values).astype(np.float64)
            for values in (
                capped * is_toxic,
                capped * ~is_toxic,
                (1 - 0.5**counts) * is_toxic,
            )
        ]
        yield pa.record_batch(
            [terms.dictionary, *sums], ["term", "toxic", "clean", "explains"]
        )


def _match_candidate_terms(numbers: dict[str, int], texts: list[str]) -> pa.Array:
    """For each text, return the count and term ids of every word that matches a candidate."""
    words, results = Words(texts), []
    for text_idx in range(len(texts)):
        matches = (
            (
                count,
                [
                    numbers[term]
                    for term in _expand_with_stems([word])
                    if term in numbers
                ],
            )
            for word, count in Counter(words.spellings(text_idx)).items()
        )
        results.append([(count, term_ids) for count, term_ids in matches if term_ids])
    word_type = pa.struct({"count": pa.int32(), "terms": pa.list_(pa.int32())})
    return pa.array(results, pa.list_(word_type))


def _greedy_set_cover(
    occurrences: pa.Table, costs: np.ndarray, seed_ids: list[int]
) -> list[int]:
    """Select term ids by greedy soft set cover, starting from the seeds.

    Each near-duplicate cluster has a total weight of 1, and each matched occurrence halves its
    example's uncovered weight. A word is counted once even if several terms match it.
    """
    weights = occurrences["weight"].to_numpy()
    words = occurrences["words"].combine_chunks()
    example_idx, (counts, terms) = (
        words.value_parent_indices().to_numpy(),
        words.flatten().flatten(),
    )
    word_idx = terms.value_parent_indices().to_numpy()
    term_ids = terms.flatten().to_numpy()
    pairs, pair_idx = np.unique(
        example_idx[word_idx] * len(costs) + term_ids, return_inverse=True
    )
    pair_example, pair_term = np.divmod(pairs, len(costs))

    selected = list(seed_ids)
    counts = counts.to_numpy()
    while True:
        is_matched = np.bincount(word_idx, np.isin(term_ids, selected), len(counts)) > 0
        uncovered = weights * 0.5 ** np.bincount(
            example_idx, counts * is_matched, len(weights)
        )
        coverage = 1 - 0.5 ** np.bincount(pair_idx, (counts * ~is_matched)[word_idx])
        gains = (
            np.bincount(pair_term, uncovered[pair_example] * coverage, len(costs))
            - costs
        )
        if gains.max() < _MIN_GAIN:
            return selected
        selected.append(int(gains.argmax()))
