import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from almanac.llm.arrays import RaggedArray
from almanac.llm.block_max import BlockMaxIndex
from tests.llm.samples import words
from tests.samples import collect_sorted

LABELS_SCHEMA = "doc_id bigint, toxic int"


def to_sparse(matrix):
    rows, columns = np.nonzero(matrix)
    return RaggedArray.of_owners(columns, rows, len(matrix)), matrix[rows, columns]


@pytest.mark.parametrize("count", [0, 3, 128, 1000])
def test_index_returns_top_k_inner_products(count):
    rng = np.random.default_rng(count)
    indexed_vectors, query_vectors = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.08) / 4
        for n in (count, 200)
    )
    products, indices = BlockMaxIndex.build(*to_sparse(indexed_vectors), 40).search(
        *to_sparse(query_vectors), 7
    )
    all_products = np.hstack((query_vectors @ indexed_vectors.T, np.zeros((200, 7))))
    assert (products == -np.sort(-all_products)[:, :7]).all() and (
        products == np.take_along_axis(all_products, indices, 1)
    ).all()
    assert (
        indices
        == np.where(products > 0, np.argsort(-all_products, kind="stable")[:, :7], -1)
    ).all()


def test_search_skips_blocks_that_cannot_reach_top_k(monkeypatch):
    block_masks = []
    original = BlockMaxIndex._score_blocks
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score_blocks",
        lambda *args: block_masks.append(args[1]) or original(*args),
    )
    BlockMaxIndex.build(*to_sparse(np.arange(1.0, 1281)[:, None]), 1).search(
        *to_sparse(np.ones((1, 1))), 5
    )
    assert np.flatnonzero(sum(block_masks)).tolist() == [35, 36, 37, 38, 39]


class ReferenceModel:
    """Dictionary-based reference implementation of the term vectors and k-NN voting, using brute-force search."""

    def __init__(self, texts, labels):
        self.labels = labels
        num_toxic = sum(labels.values())
        doc_terms = {
            n: set(self.terms(self.passages(text, math.inf)[0]))
            for n, text in texts.items()
        }
        class_counts = [
            Counter(term for n in labels if labels[n] == label for term in doc_terms[n])
            for label in (0, 1)
        ]
        self.g = {}
        for term, count in class_counts[1].items():
            observed = np.array(
                [
                    [count, class_counts[0][term]],
                    [
                        num_toxic - count,
                        len(labels) - num_toxic - class_counts[0][term],
                    ],
                ]
            )
            expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(
                labels
            )
            g_statistic = 2 * sum(
                o * math.log(o / e) for o, e in zip(observed.flat, expected.flat) if o
            )
            if (
                g_statistic >= 15
                and count * (len(labels) - num_toxic)
                >= 8 * class_counts[0][term] * num_toxic
            ):
                self.g[term] = g_statistic
        indexed_passages = {
            n: max(self.passages(texts[n]), key=self.strength) for n in labels
        }
        rare_words = {
            word
            for word, n in Counter(
                word for passage in indexed_passages.values() for word in set(passage)
            ).items()
            if n <= 64
        }
        doc_frequency = Counter(term for terms in doc_terms.values() for term in terms)
        idf = {
            term: 1 + math.log((1 + len(texts)) / (1 + doc_frequency[term]))
            for term in {*rare_words, *self.g}
        }
        self.weights = {
            term: idf[term] * math.sqrt(self.g.get(term, 1)) for term in idf
        }
        self.examples = {
            n: self.vector(passage) for n, passage in indexed_passages.items()
        }

    @staticmethod
    def passages(text, size=64):
        tokens = re.findall(r"\w+", text.lower())
        return (
            [tokens[start : start + size] for start in range(0, len(tokens) - 32, 32)]
            if len(tokens) > size
            else [tokens]
        )

    @staticmethod
    def terms(tokens):
        return [
            *tokens,
            *(
                word.encode()[:size]
                for word in tokens
                for size in (4, 5, 6)
                if len(word.encode()) >= size
            ),
        ]

    def strength(self, tokens):
        return sum(int(self.g.get(term, 0)) for term in self.terms(tokens))

    def vector(self, tokens):
        raw_weights = {
            term: math.sqrt(n) * self.weights.get(term, 0)
            for term, n in Counter(self.terms(tokens)).items()
        }
        norm = math.hypot(*raw_weights.values())
        return {term: weight / norm for term, weight in raw_weights.items() if weight}

    def vote(self, tokens):
        query = self.vector(tokens)
        cosines = [
            (sum(w * query.get(t, 0) for t, w in example.items()), n)
            for n, example in self.examples.items()
        ]
        neighbors = sorted(cosines, reverse=True)[:9]
        vote_weights = {n: cosine**2 / (1.05 - cosine**2) for cosine, n in neighbors}
        return (
            sum(vote_weights[n] * self.labels[n] for n in vote_weights)
            / (1 + sum(vote_weights.values())),
            neighbors,
        )

    def poll(self, text):
        query_passages = list(
            filter(self.strength, self.passages(text))
        ) or self.passages(text, math.inf)
        return max(map(self.vote, query_passages), key=lambda result: result[0])


def generate_toxic_text(seed, insults, count=3, length=150):
    """Generate text with `count` of the given synthetic insults inserted at random positions."""
    rng = random.Random(seed)
    tokens = words(seed, length)
    for insult in rng.choices(insults, k=count):
        tokens.insert(rng.randrange(length), insult)
    return " ".join(tokens)
