"""Lexicon-based toxicity scoring that tolerates misspellings and separates quotation from abuse.

The lexicon is seeded with a few common insults. Labelled data adds words, in any language, that are
common in toxic documents and rare in clean ones, and allowlists benign words with similar
spellings. Logistic regression maps a text's features to a probability. It is fitted on out-of-fold
features so that it accounts for the lexicon's errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    greatest,
    length,
    lit,
    log,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from foldspar.functions.matrices import as_list_array, pack_rows, sigmoid
from foldspar.llm import arrays
from foldspar.llm.abuse import (
    NormalisedWords,
    Lexicon,
    extract_abuse_features,
    fold,
    find_nearest_terms,
)
from foldspar.llm.corpus import apply_text_udf, working_tables
from foldspar.llm.labelled import training_sample
from foldspar.llm.lexicon import MAX_TERM_LENGTH, Trie
from foldspar.session import checked_broadcast, run_concurrently

TRAINING_ROWS = 40_000

# Common English insults that seed every lexicon, and the benign words at edit distance 1.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile jackass moron scumbag stupid".split()
)
SEED_NEIGHBOURS = frozenset(
    "batch birch boron botch bustard butch cretan ditch hitch idiom itch mormon morn pitch "
    "witch".split()
)

# Model size limits.
MAX_TERMS = 2_000
MAX_ORDINARY_WORDS = 100_000

_FOLDS = 3
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 8
# A toxic text with this many selected terms is covered and no longer counts towards new terms.
_TERM_COUNT_THRESHOLD = 3
# Coefficients used when there are no labels: the intercept and the two feature weights.
_PRIOR_COEFFICIENTS = np.array([-4.0, 2.0, 2.0])
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 60
_COUNT_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon = Lexicon(SEED_TERMS, SEED_NEIGHBOURS)
    curve: tuple[float, ...] = tuple(_PRIOR_COEFFICIENTS)

    def probability(self, texts: list[str]) -> np.ndarray:
        return sigmoid(
            self.curve[0] + extract_abuse_features(self.lexicon, texts) @ self.curve[1:]
        )

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1, computed only from the full text.

        Scores do not depend on ids, so duplicate rows score the same. Empty and null texts get the
        same baseline score as any text without a lexicon match.
        """
        broadcast_model = checked_broadcast(spark, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probability(texts.to_pylist()))

        return apply_text_udf(spark, score_batch, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column computed by ``ToxicityModel.score``."""
    return docs.withColumn("score", model.score(docs.sparkSession))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    training_rows: int = TRAINING_ROWS,
    seed_terms: Sequence[str] = SEED_TERMS,
) -> ToxicityModel:
    """Fit a model on at most ``training_rows`` ids from ``labels`` (``doc_id`` and a 0/1 label).

    Null and conflicting labels are ignored, and duplicate texts count once. Without labels, the
    model uses only the seed terms and the prior coefficients.
    """
    spark = docs.sparkSession
    seeds = [fold(term) for term in seed_terms]
    with working_tables(spark) as materialize:
        sample_df = materialize(
            training_sample(docs, labels, label, training_rows)
            .select(make_valid_utf8("text").alias("text"), "label")
            .distinct()
            .withColumn("part", pmod(xxhash64("text"), lit(_FOLDS)).cast("int"))
        )
        sum_exprs = [F.sum(col("texts")[i]) for i in range(2 * _FOLDS)]
        counts_df = sample_df.mapInArrow(_count_words, "word string, texts array<long>")
        counts_df = materialize(
            counts_df.groupBy("word").agg(array(*sum_exprs).alias("texts"))
        )

        def fit_fold(held_out_fold: int | None) -> Lexicon | pa.Table:
            train_folds = [
                fold_id for fold_id in range(_FOLDS) if fold_id != held_out_fold
            ]
            lexicon = _learn_lexicon(sample_df, counts_df, train_folds, seeds)
            if held_out_fold is None:
                return lexicon
            return _extract_features(
                sample_df.filter(col("part") == held_out_fold), lexicon
            )

        full_lexicon, *held_out_features = run_concurrently(
            spark, fit_fold, [None, *range(_FOLDS)]
        )
    return ToxicityModel(
        full_lexicon, _fit_logistic_regression(pa.concat_tables(held_out_features))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequencies per batch, indexed by ``2 * part + label``."""
    for batch in batches:
        for rows in arrays.iter_batch_slices(
            arrays.flat(batch["text"])[1], _COUNT_BATCH_SIZE
        ):
            chunk = batch[rows]
            words = NormalisedWords.of(chunk["text"].to_pylist())
            encoded = words.spellings.dictionary_encode()
            pairs = np.sort(words.places.rows << 32 | encoded.indices.to_numpy())
            row_idx, word_idx = np.divmod(pairs[arrays.changes(pairs)], 2**32)
            fold_label_idx = (2 * chunk["part"].to_numpy() + chunk["label"].to_numpy())[
                row_idx
            ]
            doc_freqs = np.zeros((len(encoded.dictionary), 2 * _FOLDS), np.int64)
            np.add.at(doc_freqs.ravel(), 2 * _FOLDS * word_idx + fold_label_idx, 1)
            vocabulary = pa.array(
                NormalisedWords.decode(encoded.dictionary), pa.string()
            )
            yield pa.record_batch(
                {"word": vocabulary, "texts": as_list_array(doc_freqs)}
            )


def _learn_lexicon(
    sample_df: DataFrame, counts_df: DataFrame, train_folds: list[int], seeds: list[str]
) -> Lexicon:
    """Build a lexicon, ranking candidates by the likelihood ratio of toxic and clean counts."""
    sample_df = sample_df.filter(col("part").isin(train_folds))
    class_counts = (count_if(col("label") == y) for y in (0, 1))
    num_clean, num_toxic = sample_df.agg(*class_counts).first()
    clean_freq, toxic_freq = (
        sum(col("texts")[2 * fold_id + y] for fold_id in train_folds) for y in (0, 1)
    )
    has_high_lift = (toxic_freq > 0) & (
        toxic_freq * num_clean >= clean_freq * _MIN_LIFT * num_toxic
    )

    terms = list(seeds)
    if num_clean and num_toxic:
        pooled_rate = (clean_freq + toxic_freq) / (num_clean + num_toxic)
        log_likelihood_ratio = sum(
            observed
            * log(
                greatest(observed, lit(1))
                / greatest(pooled_rate * class_size, lit(1e-9))
            )
            for observed, class_size in (
                (clean_freq, num_clean),
                (toxic_freq, num_toxic),
            )
        )
        is_candidate = has_high_lift & (toxic_freq >= _MIN_TOXIC_TEXTS)
        is_candidate &= length("word") <= MAX_TERM_LENGTH
        ranked_df = (
            counts_df.filter(is_candidate)
            .orderBy(-log_likelihood_ratio, "word")
            .limit(MAX_TERMS)
        )
        terms += _select_covering_terms(
            [row.word for row in ranked_df.collect()],
            sample_df.filter(col("label") == 1),
        )

    trie = Trie(terms := tuple(dict.fromkeys(terms)))

    def is_neighbour(words):
        term_idx, edit_distance = find_nearest_terms(trie, words.to_pylist())
        return pa.array((term_idx >= 0) & (edit_distance > 0))

    is_fuzzy_match = arrow_udf(is_neighbour, "boolean")("word")
    benign_df = counts_df.filter((clean_freq > 0) & ~has_high_lift & is_fuzzy_match)
    allowlist_rows = (
        benign_df.orderBy(-clean_freq, "word").limit(MAX_ORDINARY_WORDS).collect()
    )
    return Lexicon(
        terms, SEED_NEIGHBOURS.difference(terms) | {row.word for row in allowlist_rows}
    )


def _select_covering_terms(candidates: list[str], toxic_df: DataFrame) -> list[str]:
    """Greedily select, in rank order, candidates that occur in toxic texts not yet covered.

    This excludes the many rare words that appear in a few toxic texts by chance.
    """
    spellings = pa.array([term.encode("utf-16-le") for term in candidates], pa.binary())

    def build_term_bitmaps(texts: pa.Array) -> pa.Array:
        words = NormalisedWords.of(texts.to_pylist())
        term_idx = pc.index_in(words.spellings, spellings).fill_null(-1).to_numpy()
        has_term = np.zeros((len(texts), len(spellings) + 1), bool)
        has_term[words.places.rows, term_idx] = True
        return pack_rows(np.packbits(has_term, axis=1, bitorder="little"))

    bitmaps = toxic_df.select(
        apply_text_udf(toxic_df.sparkSession, build_term_bitmaps, "binary")
    ).toArrow()[0]
    bits = arrays.flat(bitmaps)[0].reshape(len(bitmaps), -1)
    selected = []
    terms_per_text = np.zeros(len(bitmaps), int)
    for i, candidate in enumerate(candidates):
        matching_rows = np.flatnonzero(bits[:, i // 8] >> i % 8 & 1)
        if (
            np.count_nonzero(terms_per_text[matching_rows] < _TERM_COUNT_THRESHOLD)
            >= _MIN_TOXIC_TEXTS
        ):
            selected.append(candidate)
            terms_per_text[matching_rows] += 1
    return selected


def _extract_features(sample_df: DataFrame, lexicon: Lexicon) -> pa.Table:
    broadcast_lexicon = checked_broadcast(sample_df.sparkSession, lexicon)

    def compute_features(texts: pa.Array) -> pa.Array:
        return pack_rows(
            extract_abuse_features(broadcast_lexicon.value, texts.to_pylist())
        )

    features = apply_text_udf(sample_df.sparkSession, compute_features, "binary")
    return sample_df.select("label", features.alias("x")).toArrow()


def _fit_logistic_regression(training_data: pa.Table) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps and L2 regularisation towards the prior."""
    label = training_data["label"].to_numpy()
    x = arrays.flat(training_data["x"], float)[0].reshape(-1, 2)
    x = np.column_stack([np.ones(len(x)), x])
    coefficients = _PRIOR_COEFFICIENTS.copy()
    for _ in range(_NEWTON_STEPS):
        p = sigmoid(x @ coefficients)
        gradient = x.T @ (label - p) - _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        step = np.linalg.solve(
            (x.T * p * (1 - p)) @ x + _PRIOR_STRENGTH * np.eye(len(coefficients)),
            gradient,
        )
        coefficients += step / max(np.abs(step).max(), 1)
    return tuple(coefficients.round(6).tolist())
