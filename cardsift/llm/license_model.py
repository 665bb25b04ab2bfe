"""Train the paragraph-level license classifier: multinomial logistic regression on word unigrams and bigrams.

Training examples for a family are its templates, augmented with notice formats, excerpting, word dropout and background
text. The ``unknown`` class is trained on other phrases in the same formats, and on background text. Probabilities are
calibrated with temperature scaling and a bias shift for the unknown class, using a quarter of the text variants that
are held out from an initial fit.
"""

import random
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np

from cardsift.llm.descent import minimise_adam
from cardsift.llm.license_templates import NOTICE_FORMATS, OTHER_LICENSE_TEXTS

WORD_PATTERN = "[a-z0-9]+"
UNKNOWN = "unknown"
EXAMPLES_PER_TEMPLATE = 35
MIN_EXAMPLES = 200
UNKNOWN_EXAMPLES = 1_500
# Longer templates are treated as quoted license text, of which a wrapped line may contain only this many words.
EXCERPT_WORDS = 8
WORD_DROPOUT_RATE = 0.03
PENALTY = 1e-4

Templates = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class LicenseModel:
    """``weights`` maps each vocabulary n-gram to one weight per class: the families in ``templates``, then unknown."""

    templates: Templates
    weights: Mapping[str, Sequence[float]]
    biases: Sequence[float]

    @property
    def classes(self) -> list[str]:
        """Class names, in the same order as the weights."""
        return [*self.templates, UNKNOWN]


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase words."""
    return re.findall(WORD_PATTERN, text.lower())


def word_pairs(words: Sequence[str]) -> set[str]:
    """Return the distinct word bigrams."""
    return set(map(" ".join, pairwise(words)))


def build_vocabulary(templates: Templates) -> list[str]:
    """Return the sorted n-grams used as model features."""
    phrases = [
        *OTHER_LICENSE_TEXTS,
        *(text for texts in templates.values() for text in texts),
    ]
    return sorted(
        {
            ngram
            for fmt, text in product(NOTICE_FORMATS, phrases)
            for ngram in _extract_ngrams(tokenize_words(fmt.format(text)))
        }
    )


def train_license_model(
    templates: Templates, background: Sequence[Sequence[str]]
) -> LicenseModel:
    """Fit and calibrate a model. ``background`` contains the n-grams of sample paragraphs that are not notices."""
    vocabulary = build_vocabulary(templates)
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    examples = list(_generate_examples(templates, background))
    features = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
    for row, (ngrams, *_) in enumerate(examples):
        features[
            row,
            [
                -1,
                *(ngram_to_index[ngram] for ngram in ngrams if ngram in ngram_to_index),
            ],
        ] = 1
    targets = np.eye(len(templates) + 1, dtype=np.float32)[
        [label for _, label, _ in examples]
    ]
    held_out = np.array(
        [zlib.crc32(variant.encode()) % 4 == 0 for *_, variant in examples]
    )
    split_weights = _fit_weights(features[~held_out], targets[~held_out])
    temperature, shift = _fit_calibration(
        features[held_out] @ split_weights, targets[held_out]
    )
    weights = _fit_weights(features, targets) / temperature
    weights[-1, -1] += shift
    return LicenseModel(
        templates,
        dict(zip(vocabulary, weights.round(4).tolist())),
        weights[-1].tolist(),
    )


def _fit_weights(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            features.T @ (_softmax(features @ weights) - targets) / len(features)
            + PENALTY * weights
        )

    initial_weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    return minimise_adam(gradient, initial_weights, steps=80, rate=0.3).astype(float)


def _extract_ngrams(words: Sequence[str]) -> set[str]:
    return {*words, *word_pairs(words)}


def _generate_examples(
    templates: Templates, background: Sequence[Sequence[str]]
) -> Iterator[tuple[set[str], int, str]]:
    """Yield the n-grams, class label and source text variant of each training example."""
    rng = random.Random(0)
    families = [
        (texts, max(EXAMPLES_PER_TEMPLATE * len(texts), MIN_EXAMPLES))
        for texts in templates.values()
    ]
    for label, (texts, count) in enumerate(
        [*families, (OTHER_LICENSE_TEXTS, UNKNOWN_EXAMPLES)]
    ):
        variants = [
            variant for text in texts for variant in _wordings(tokenize_words(text))
        ]
        for words in rng.choices(variants, k=count):
            context_ngrams = (
                rng.choice(background) if background and rng.random() < 0.5 else ()
            )
            retained_words = [
                word for word in words if rng.random() > WORD_DROPOUT_RATE
            ]
            yield _extract_ngrams(retained_words).union(
                context_ngrams
            ), label, " ".join(words)
    yield from (
        (set(ngrams), len(templates), " ".join(ngrams)) for ngrams in background
    )


def _wordings(words: list[str]) -> list[list[str]]:
    """Return all sliding-window excerpts of a long template, or a short template in every notice format."""
    if len(words) > EXCERPT_WORDS:
        return [
            words[start : start + EXCERPT_WORDS]
            for start in range(len(words) - EXCERPT_WORDS + 1)
        ]
    return [tokenize_words(fmt.format(" ".join(words))) for fmt in NOTICE_FORMATS]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_calibration(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class bias shift that maximize the held-out log-likelihood."""
    is_unknown = np.eye(logits.shape[1])[-1]

    def log_likelihood(params: tuple[float, float]) -> float:
        return np.log(
            (_softmax(logits / params[0] + params[1] * is_unknown) * targets).sum(
                axis=1
            )
        ).sum()

    return max(
        product(np.geomspace(0.4, 2.5, 17), np.linspace(-3, 3, 13)), key=log_likelihood
    )
