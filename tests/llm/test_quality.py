import math

import numpy as np
import pyarrow as pa
import pytest

from almanac.llm import quality, queries
from almanac.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, score_quality
from tests.llm.samples import DOCS_SCHEMA, generate_text, words
from tests.samples import collect_sorted


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.9])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where((rng.random((40_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.right_on_good, *model.right_on_bad] == pytest.approx(
        [*accuracies] * 2, abs=0.03
    )
    # One accurate labeling function outweighs two less accurate ones.
    assert model.posterior(np.array([[BAD, ABSTAIN, GOOD, GOOD, ABSTAIN]]))[0] < 0.5


def test_label_model_and_scorer_match_reference_implementations(frame):
    votes = np.random.default_rng(2).choice([ABSTAIN, BAD, GOOD, GOOD], (60, 3))
    posteriors = [0.5 ** row.count(BAD) for row in votes.tolist()]

    def likelihoods(weights, label):
        def accuracy(column):
            correct = sum(
                weight for weight, vote in zip(weights, column) if vote == label
            )
            total = sum(
                weight for weight, vote in zip(weights, column) if vote != ABSTAIN
            )
            return (correct + quality.PRIOR_ACCURACY * quality.PRIOR_VOTES) / (
                total + quality.PRIOR_VOTES
            )

        vote_probs = [
            {ABSTAIN: 1, BAD: 1 - a, GOOD: 1 - a, label: a}
            for a in map(accuracy, votes.T.tolist())
        ]
        return [
            (sum(weights) + 1) * math.prod(map(dict.get, vote_probs, row))
            for row in votes.tolist()
        ]

    for _ in range(quality.EM_ITERATIONS):
        posteriors = [
            g / (g + b)
            for g, b in zip(
                likelihoods(posteriors, GOOD),
                likelihoods([1 - g for g in posteriors], BAD),
            )
        ]
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.posterior(votes) == pytest.approx(posteriors)

    weights = np.random.default_rng(3).normal(size=2**quality.FEATURE_BITS + 1)
    texts = [generate_text(seed, 10 * seed) for seed in range(1, 9)]
    actual = collect_sorted(
        score_quality(
            frame(DOCS_SCHEMA, enumerate(texts)),
            quality.QualityModel(label_model, weights),
        )
    )
    for _, text, score, _ in actual:
        features, values = quality.TextMetrics(pa.array([text])).features()
        log_odds = weights[-1] + sum(
            weights[feature] * value for feature, value in zip(features.values, values)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_scores_agree_with_held_out_labels(spark, data_dir):
    labeled_df = queries.quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.selectExpr("quality", "int(keep)")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.98


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    good_texts = [
        *(generate_text(seed) for seed in range(60)),
        generate_text(0),
        generate_text(1, 200_000),
    ]
    # Deliberately corrupted texts. The last one is corrupted only after a clean prefix.
    bad_texts = [
        None,
        "",
        " \n",
        *("### ".join(words(seed, 60)) for seed in range(12)),
        generate_text(2) + " go###" * 5000,
    ]
    rows = [
        (None if n % 7 else 1, text, "old", n)
        for n, text in enumerate(good_texts + bad_texts)
    ]
    scored_df = score_quality(frame(f"{DOCS_SCHEMA}, keep string, draw int", rows))
    assert scored_df.columns == ["doc_id", "text", "keep", "draw", "quality_score"]
    actual = collect_sorted(scored_df, "draw", "keep", "quality_score")
    assert [keep for _, keep, _ in actual] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert actual[0][2] == actual[60][2] and [score for *_, score in actual[62:65]] == [
        0,
        0,
        0,
    ]


def test_keeps_all_documents_in_clean_corpus(frame):
    assert (
        score_quality(
            frame(DOCS_SCHEMA, [(n, generate_text(n, n + 1)) for n in range(80)])
        )
        .where("NOT keep")
        .isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(frame, rows):
    assert collect_sorted(score_quality(frame(DOCS_SCHEMA, rows))) == [
        (*row, 0, False) for row in rows
    ]
