"""A weakly supervised quality classifier that needs no manual labels.

Simple, overlapping labeling functions vote on each document or abstain. Expectation-maximization estimates their
accuracies from their agreement (Dawid and Skene, 1979), which turns the votes into a posterior label. Those labels
train a linear scorer on hashed words and word shapes, which also covers documents on which every function abstains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    run_start_mask,
    count_by_key,
)
from almanac.llm.logistic import fit_sparse, sigmoid, sparse_log_odds
from almanac.llm.tasks import partition_count, batched_udf, to_struct_array
from almanac.llm.words import find_words, is_ascii_space

TRAINING_SAMPLE_SIZE = 16_384
TEXTS_PER_FOLD = 2048
FEATURE_BITS = 18

ABSTAIN, GOOD, BAD = range(3)
EM_ITERATIONS = 100
# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10

SMALL, CAPITAL, DIGIT, STOP, MARK, SYMBOL = range(6)
BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
BYTE_CLASSES[0x80:] = BYTE_CLASSES[ord("a") : ord("z") + 1] = SMALL
BYTE_CLASSES[ord("A") : ord("Z") + 1] = CAPITAL
BYTE_CLASSES[ord("0") : ord("9") + 1] = DIGIT
BYTE_CLASSES[list(b".?!")] = STOP
BYTE_CLASSES[list(b",;:'\"()-")] = MARK


class TextMetrics:
    """Ratios between 0 and 1 for each text in a batch. Higher values mean the text looks less like prose."""

    def __init__(self, column: pa.Array) -> None:
        texts = RaggedArray.of_bytes(column)
        spans = find_words(texts, ~is_ascii_space(texts.values))
        self._words = spans.hashes()
        self._owners, self.word_count = self._words.owners, self._words.lengths
        self._last_byte = texts.values[spans.starts + spans.lengths - 1]
        self._first, self._last = (
            BYTE_CLASSES[texts.values[spans.starts]],
            BYTE_CLASSES[self._last_byte],
        )
        self._second = BYTE_CLASSES[texts.values[spans.starts + (spans.lengths > 1)]]
        self._echoes = ~run_start_mask(self._words.values, self._owners)
        self._lengths = spans.lengths

    def capitals(self) -> np.ndarray:
        return self._share((self._first == CAPITAL) & (self._second == CAPITAL))

    def symbol_endings(self) -> np.ndarray:
        return self._share(self._last == SYMBOL)

    def exclamations(self) -> np.ndarray:
        return self._share(self._last_byte == ord("!"))

    def non_words(self) -> np.ndarray:
        return self._share((self._first > CAPITAL) & (self._second > CAPITAL))

    def unlettered_endings(self) -> np.ndarray:
        return self._share(self._last > CAPITAL)

    def unusual_words(self) -> np.ndarray:
        return self._share(
            (self._first != SMALL)
            | (self._last != SMALL)
            | (self._lengths > 40)
            | self._echoes
        )

    def echoes(self) -> np.ndarray:
        return self._share(self._echoes)

    def commonest_word(self) -> np.ndarray:
        max_counts = np.zeros(len(self.word_count), np.int64)
        np.maximum.at(max_counts, *self._word_tally)
        return max_counts / np.maximum(self.word_count, 1)

    def repeated_words(self) -> np.ndarray:
        return self._repeated(*self._word_tally)

    def repeated_phrases(self) -> np.ndarray:
        hashes = self._words.values
        same_text = self._owners[2:] == self._owners[:-2]
        trigrams = (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[
            2:
        ]
        return self._repeated(
            *self._tally_by_text(self._owners[2:][same_text], trigrams[same_text])
        )

    def features(self) -> tuple[RaggedArray, np.ndarray]:
        """Return hashed word and word-shape features and their square-root frequencies, giving unit L2 norm per text.

        Texts too short to be a sentence get separate shape features, because any shape has a high frequency there.
        """
        ending = np.where(self._last > DIGIT, self._last_byte, self._last).astype(
            np.uint64
        )
        length_bucket = (
            np.minimum(self.word_count, 8).astype(np.uint64)[self._owners] // 4
        )
        shapes = mix64(
            length_bucket << 16
            | ending << 8
            | self._first << 4
            | self._second << 1
            | self._echoes
        )
        feature_ids = (
            np.concatenate((self._words.values, shapes)) >> 64 - FEATURE_BITS
        ).view(np.int64)
        keys, counts = count_by_key(np.tile(self._owners, 2) << 32 | feature_ids)
        features = RaggedArray.of_owners(
            keys.astype(np.int32), keys >> 32, len(self.word_count)
        )
        return features, np.sqrt(counts / (2 * self.word_count[keys >> 32]))

    @cached_property
    def _word_tally(self) -> tuple[np.ndarray, np.ndarray]:
        return self._tally_by_text(self._owners, self._words.values)

    @staticmethod
    def _tally_by_text(
        text_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = count_by_key(text_indices << 32 | (hashes >> 32).view(np.int64))
        return keys >> 32, counts

    def _repeated(self, text_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, counts - 1, len(self.word_count)) / np.maximum(
            self.word_count, 1
        )

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return self._words.sum(word_mask) / np.maximum(self.word_count, 1)


@dataclass(frozen=True)
class LabelingFunction:
    """Votes by thresholding a :class:`TextMetrics` metric; abstains between the thresholds and on too few words."""

    measure: str
    good_up_to: float
    bad_from: float
    fewest_words: int = 3

    def vote(self, metrics: TextMetrics) -> np.ndarray:
        value = getattr(metrics, self.measure)()
        conditions = [
            metrics.word_count < self.fewest_words,
            value <= self.good_up_to,
            value >= self.bad_from,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


LABELING_FUNCTIONS = (
    LabelingFunction("capitals", 0.05, 0.4),
    LabelingFunction("symbol_endings", 0.02, 0.2),
    LabelingFunction("exclamations", 0.02, 0.3),
    LabelingFunction("non_words", 0.1, 0.3, fewest_words=8),
    LabelingFunction("unlettered_endings", 0.3, 0.5, fewest_words=20),
    LabelingFunction("unusual_words", 0.45, 0.55, fewest_words=30),
    LabelingFunction("echoes", 0.05, 0.3, fewest_words=8),
    LabelingFunction("commonest_word", 0.15, 0.3, fewest_words=20),
    LabelingFunction("repeated_words", 0.6, 0.85, fewest_words=20),
    LabelingFunction("repeated_phrases", 0.2, 0.6, fewest_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents, and each labeling function's accuracy when it votes on good or bad ones."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by EM on distinct vote patterns and their counts. Each bad vote halves the initial P(good)."""

        def estimate_accuracy(weights: np.ndarray, true_label: int) -> np.ndarray:
            correct_votes = weights @ (votes == true_label)
            total_votes = weights @ (votes != ABSTAIN)
            return (correct_votes + PRIOR_ACCURACY * PRIOR_VOTES) / (
                total_votes + PRIOR_VOTES
            )

        p_good = 0.5 ** (votes == BAD).sum(axis=1)
        for _ in range(EM_ITERATIONS):
            prior = (counts @ p_good + 1) / (counts.sum() + 2)
            model = cls(
                prior,
                estimate_accuracy(counts * p_good, GOOD),
                estimate_accuracy(counts * (1 - p_good), BAD),
            )
            p_good = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        good_log_ratio = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_log_ratio = np.log((1 - self.right_on_good) / self.right_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            + (votes == BAD) @ bad_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """The label model, for inspection, and the scorer's weights."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_size: int = TRAINING_SAMPLE_SIZE,
) -> QualityModel:
    """Fit a quality model from the ``text`` column alone. The label model uses the votes on all documents.

    The scorer is fitted on a hash sample of distinct texts, whose expected size is at most ``sample_size``.
    The sample is split into folds, which are fitted in parallel and averaged. With no training text it predicts 0.5.
    """
    place_values = 3 ** np.arange(len(labeling_functions))

    def compute_votes(metrics: TextMetrics) -> np.ndarray:
        return np.column_stack([lf.vote(metrics) for lf in labeling_functions])

    pattern_udf = batched_udf(
        lambda column: pa.array(compute_votes(TextMetrics(column)) @ place_values),
        "long",
    )
    # Collects at most 3 ** len(labeling_functions) rows to the driver.
    patterns, counts = (
        column.to_numpy()
        for column in docs.groupBy(pattern_udf("text")).count().toArrow().columns
    )
    label_model = LabelModel.fit(patterns[:, None] // place_values % 3, counts)

    def build_examples(column: pa.Array) -> pa.Array:
        metrics = TextMetrics(column)
        features, values = metrics.features()
        values = RaggedArray(values.astype(np.float32), features.offsets)
        return to_struct_array(
            features=features.to_lists(),
            values=values.to_lists(),
            good=label_model.posterior(compute_votes(metrics)),
        )

    num_docs = max(int(counts.sum()), 1)
    sampled = docs.select("text", F.xxhash64("text").alias("draw")).where(
        F.pmod("draw", F.lit(num_docs)) < sample_size
    )
    example = batched_udf(
        build_examples, "features array<int>, values array<float>, good double"
    )("text")
    examples = (
        sampled.dropDuplicates(["draw"])
        .select("draw", example.alias("example"))
        .select("draw", "example.*")
    )
    fold_id = F.pmod(
        F.shiftright("draw", 32),
        F.lit(partition_count(min(num_docs, sample_size), TEXTS_PER_FOLD)),
    )
    fold_models = (
        examples.groupBy(fold_id)
        .applyInArrow(_fit_fold, "weights array<float>")
        .toArrow()
    )
    weights = RaggedArray.of_lists(fold_models["weights"]).values.reshape(
        -1, 2**FEATURE_BITS + 1
    )
    return QualityModel(
        label_model, weights.sum(axis=0, dtype=float) / max(len(weights), 1)
    )


def score_quality(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Add or replace ``quality_score``, from 0 to 1, and ``keep``, which is true for scores of at least 0.5.

    If no ``model`` is given, one is fitted on ``docs``. The full ``text`` is scored; null or blank text scores 0.
    All other columns and all rows are preserved, including duplicates and nulls.
    """
    score = _score_column(docs, model)
    return docs.withColumns({"quality_score": score, "keep": score >= 0.5})


def drop_low_quality(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Filter to the rows that :func:`score_quality` marks as ``keep``, leaving the schema unchanged."""
    return docs.where(_score_column(docs, model) >= 0.5)


def _score_column(docs: DataFrame, model: QualityModel | None) -> Column:
    weights = docs.sparkSession.sparkContext.broadcast(
        (model or fit_quality_model(docs)).weights
    )

    def score_batch(column: pa.Array) -> pa.Array:
        metrics = TextMetrics(column)
        return pa.array(
            sigmoid(sparse_log_odds(*metrics.features(), weights.value))
            * (metrics.word_count > 0)
        )

    return batched_udf(score_batch, "double")("text")


def _fit_fold(examples: pa.Table) -> pa.Table:
    examples = examples.filter(
        RaggedArray.of_lists(examples["features"]).lengths > 0
    ).sort_by("draw")
    features = RaggedArray.of_lists(examples["features"])
    values = RaggedArray.of_lists(examples["values"]).values
    features = RaggedArray(features.values.astype(np.int64), features.offsets)
    weights = fit_sparse(
        features, values.astype(float), examples["good"].to_numpy(), 2**FEATURE_BITS
    )
    return pa.table({"weights": [weights.astype(np.float32)]})
