"""Score texts for toxicity with a classifier that does not mind which group a text mentions.

A logistic model over words and word beginnings is trained on labelled texts. For
every labelled sentence that mentions a group, the same sentence about another
group is made, and the model is penalised for scoring the two differently, so that
neutral mentions of a group don't raise a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts the model is fitted on, at most; they are chosen by a hash of their id.
TRAINING_ROWS = 5_000
MIN_TOXIC_TEXTS = 4  # a feature seen in fewer toxic texts is left out
MIN_LIFT = 4.0  # standard deviations by which a feature is more frequent in toxic texts than in all
MAX_FEATURES = 1_500
PREFIXES = (3, 4, 5, 6)
COUNTERFACTUAL_WEIGHT = 5.0
DECAY = 1e-4
STEPS = 800

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")

# Mentions of groups. A sentence about one is compared with the same sentence about the next of its list.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "heterosexual", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives", "locals"),
    ("old", "young", "disabled", "deaf", "blind"),
    ("frauen", "männer", "juden", "christen", "muslime", "ausländer"),
    ("femmes", "hommes", "juifs", "chrétiens", "musulmans", "étrangers"),
    ("mujeres", "hombres", "judíos", "cristianos", "musulmanes", "extranjeros"),
)
SWAPS = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}


def features_of(words: set[str]) -> set[str]:
    """The words and their beginnings, which stand for words formed from the same stem."""
    return words | {w[:n] + "-" for w in words for n in PREFIXES if len(w) > n}


GROUP_FEATURES = frozenset(features_of(set(SWAPS)))


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights by feature; ``prior`` is the score, as log odds, of a text without any."""
    weights: dict[str, float]
    prior: float

    def __post_init__(self):
        self.starts = {f[:3] for f in self.weights}

    def score(self, text: str | None) -> float:
        """From 0 to 1; every distinct feature of the whole text counts once."""
        words = [w for w in words_of(text) if w[:3] in self.starts]
        found = features_of(set(words)) & self.weights.keys()
        return float(1 / (1 + np.exp(-np.clip(self.prior + sum(map(self.weights.__getitem__, found)), -30, 30))))


def fit(texts: list[str | None], labels: list[int]) -> ToxicityModel:
    """Fit on labelled texts; with no toxic or no other text every score is the share of toxic ones."""
    labels = np.array(labels, dtype=np.float32)
    rows = lambda: (features_of(words_of(t)) for t in texts)  # made again when needed: held at once, they take gigabytes
    in_toxic = Counter(f for row, label in zip(rows(), labels) if label for f in row)
    in_toxic = {f: n for f, n in in_toxic.items() if n >= MIN_TOXIC_TEXTS or f in GROUP_FEATURES}
    in_all = Counter(f for row in rows() for f in row if f in in_toxic or f in GROUP_FEATURES)
    share = (labels.sum() + .5) / (len(labels) + 1)
    lift = {f: (n - in_all[f] * share) / np.sqrt(in_all[f] * share) for f, n in in_toxic.items() if n >= MIN_TOXIC_TEXTS}
    chosen = sorted((f for f, v in lift.items() if v > MIN_LIFT), key=lambda f: (-lift[f], f))[:MAX_FEATURES]
    position = {f: i for i, f in enumerate(sorted({*chosen, *(f for f in GROUP_FEATURES if in_all[f])}))}
    if not position:
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    x = _matrix(rows(), len(texts), position)
    sentences = [words for t in texts for s in SENTENCE.findall((t or "").lower()) if not SWAPS.keys().isdisjoint(words := set(WORD.findall(s)))]
    swapped = [{SWAPS.get(w, w) for w in words} for words in sentences]
    pairs = (_matrix(map(features_of, sentences), len(sentences), position)
             - _matrix(map(features_of, swapped), len(swapped), position))
    weights, prior = np.zeros(len(position), dtype=np.float32), np.log(share / (1 - share))
    # Both classes weigh the same; features are damped by how often they occur.
    balance = np.where(labels > 0, .5 / max(labels.sum(), 1), .5 / max((1 - labels).sum(), 1))
    velocity, seen = np.zeros(len(position) + 1), np.zeros(len(position) + 1)
    for step in range(1, STEPS + 1):
        error = ((1 / (1 + np.exp(-np.clip(x @ weights + prior, -30, 30))) - labels) * balance).astype(np.float32)
        slope = x.T @ error + DECAY * weights
        if len(pairs):
            slope += COUNTERFACTUAL_WEIGHT * (pairs.T @ (pairs @ weights)) / len(pairs)
        slope = np.append(slope, error.sum())
        velocity, seen = .9 * velocity + .1 * slope, .99 * seen + .01 * slope ** 2
        move = .05 * (velocity / (1 - .9 ** step)) / (np.sqrt(seen / (1 - .99 ** step)) + 1e-8)
        weights, prior = weights - move[:-1].astype(np.float32), prior - move[-1]
    return ToxicityModel({f: float(weights[i]) for f, i in position.items() if abs(weights[i]) > 1e-3}, float(prior))


def _matrix(rows: Iterable[set[str]], n: int, position: dict[str, int]) -> np.ndarray:
    x = np.zeros((n, len(position)), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, [position[f] for f in row & position.keys()]] = 1
    return x


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on up to ``max_rows`` labelled documents, half of them toxic where there are enough.

    ``labels`` has ``doc_id`` and ``toxic``; rows where either is null are ignored.
    Only the chosen rows reach the driver.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    half = lambda toxic: labelled.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2)
    chosen = half(1).union(half(0))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text; null and empty texts get that of a text without known features."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
