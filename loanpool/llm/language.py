"""Label the words of texts by language, also where a text switches between languages.

A linear-chain conditional random field scores each word by its beginning, its
end, its letter groups and the word itself, and each step from one word to the
next by learned transitions. The forward-backward algorithm gives every word's
chance of each language, given all other words of the text; their mean decides the
language of the text.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Labelled texts per language that the model is fitted on, chosen by a hash of their id.
TRAINING_TEXTS = 400
TRAINING_CHAINS = 8_000
BUCKETS = 1 << 16
CACHED_WORDS = 400_000
# Texts walked side by side: a step handles the next word of all of them.
TEXTS_AT_ONCE = 4_000

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")

SCORED = "struct<lang:string,score:double>"


def features_of(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word, beginnings and ends of up to four letters, and groups of three."""
    marked = f"^{word}$"
    parts = {marked, *(marked[:n] for n in range(2, 6)), *(marked[-n:] for n in range(2, 6)),
             *(marked[i:i + 3] for i in range(len(marked) - 2))}
    return [zlib.crc32(part.encode()) % BUCKETS for part in parts]


def marginals(scores: list[np.ndarray], transitions: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Chances of each label for every word of each chain, and the expected number of each transition.

    ``scores`` holds a words x labels array per chain. Chains are walked together,
    longest first, so that those still running are always the first ones.
    """
    order = np.argsort([-len(s) for s in scores], kind="stable")
    lengths = np.array([len(scores[i]) for i in order])
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # chains with a word at each step
    starts = np.r_[0, np.cumsum(running)]
    emitted = np.empty((starts[-1], transitions.shape[0]), dtype=np.float32)
    places = [starts[:n] + k for k, n in enumerate(lengths)]
    for at, i in zip(places, order):
        emitted[at] = np.exp(scores[i] - scores[i].max(axis=1, keepdims=True))
    step = np.exp(transitions).astype(np.float32)
    forward = emitted.copy()
    forward[:running[0]] /= forward[:running[0]].sum(axis=1, keepdims=True)
    for t in range(1, len(running)):
        now = forward[starts[t]:starts[t + 1]]
        now *= forward[starts[t - 1]:starts[t - 1] + running[t]] @ step
        now /= now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(transitions)
    chances = forward.copy()
    backward = np.ones((running[-1], len(step)), dtype=np.float32)
    for t in range(len(running) - 1, 0, -1):
        seen = emitted[starts[t]:starts[t + 1]] * backward
        before = forward[starts[t - 1]:starts[t - 1] + running[t]]
        back = seen @ step.T
        total = (before * back).sum(axis=1, keepdims=True)
        expected += step * ((before / total).T @ seen)
        backward = np.ones((running[t - 1], len(step)), dtype=np.float32)
        backward[:running[t]] = back / back.sum(axis=1, keepdims=True)
        now = chances[starts[t - 1]:starts[t]]
        now *= backward
        now /= now.sum(axis=1, keepdims=True)
    out: list[np.ndarray] = [None] * len(scores)
    for at, i in zip(places, order):
        out[i] = chances[at]
    return out, expected


@dataclass
class LanguageModel:
    """Weights of hashed features and transitions, by language."""
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, list[float]] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def word_scores(self, words: list[str]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in set(words):
            if word not in self.known:
                self.known[word] = self.weights[features_of(word)].sum(axis=0).tolist()
        return np.array(list(map(self.known.__getitem__, words)), dtype=np.float32)

    def label(self, texts: list[str | None]) -> list[np.ndarray]:
        """Per text, the chances of each language for each of its words, in order."""
        words = [WORD.findall((t or "").lower()) for t in texts]
        some = [i for i, w in enumerate(words) if w and self.languages]
        out = [np.zeros((0, len(self.languages)))] * len(texts)
        if some:
            for i, chances in zip(some, marginals([self.word_scores(words[i]) for i in some], self.transitions)[0]):
                out[i] = chances
        return out

    def decide(self, texts: list[str | None]) -> list[dict]:
        """The language with the highest mean chance; undetermined with score 0 for a text without a letter."""
        found = []
        for text, chances in zip(texts, self.label(texts)):
            mean = chances.mean(axis=0) if len(chances) and any(map(str.isalpha, text)) else None
            found.append({"lang": UNDETERMINED, "score": 0.0} if mean is None else
                         {"lang": self.languages[int(mean.argmax())], "score": float(min(mean.max(), 1.0))})
        return found

    def segments(self, text: str | None) -> list[tuple[str, int, int]]:
        """Runs of words of one language, with their first and end character."""
        runs: list[tuple[str, int, int]] = []
        for word, best in zip(WORD.finditer((text or "").lower()), self.label([text])[0].argmax(axis=1)):
            language = self.languages[best]
            if runs and runs[-1][0] == language:
                runs[-1] = (language, runs[-1][1], word.end())
            else:
                runs.append((language, *word.span()))
        return runs


def fit(texts: list[str | None], languages: list[str], max_chains: int = TRAINING_CHAINS,
        passes: int = 4, seed: int = 7) -> LanguageModel:
    """Fit on whole texts of one language each.

    Passages of three sentences from different texts are put together in pairs, so
    that the model meets switches between languages and learns how rare they are.
    """
    names = sorted(set(languages))
    passages = []
    for text, language in zip(texts, languages):
        sentences = [w for s in SENTENCE.findall((text or "").lower()) if (w := WORD.findall(s))]
        passages += [(sum(sentences[i:i + 3], []), names.index(language)) for i in range(0, len(sentences), 3)]
    model = LanguageModel(names, np.zeros((BUCKETS, len(names)), dtype=np.float32), np.zeros((len(names), len(names))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(passages))[:2 * max_chains]
    chains = [[passages[i] for i in order[k:k + 2]] for k in range(0, len(order), 2)]
    squares, step_squares = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(passes):
        for start in range(0, len(chains), 400):
            batch = chains[start:start + 400]
            words = [w for chain in batch for part, _ in chain for w in part]
            truth = [np.repeat([label for _, label in chain], [len(part) for part, _ in chain]) for chain in batch]
            ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
            features = [features_of(w) for w in ids]
            owner = np.repeat(np.arange(len(ids)), [len(f) for f in features])
            flat = np.concatenate(features)
            scores = np.stack([np.bincount(owner, model.weights[flat, k], len(ids)) for k in range(len(names))], axis=1)
            at = np.array([ids[w] for w in words])
            chances, expected = marginals(np.split(scores[at], np.cumsum([len(t) for t in truth])[:-1]), model.transitions)
            error = np.concatenate(chances)
            error[np.arange(len(at)), np.concatenate(truth)] -= 1
            for k in range(len(names)):
                by_word = np.bincount(at, error[:, k], len(ids))
                slope = np.bincount(flat, by_word[owner], BUCKETS) / len(at)
                squares[:, k] += slope ** 2
                model.weights[:, k] -= .1 * slope / np.sqrt(squares[:, k])
            for t in truth:
                np.subtract.at(expected, (t[:-1], t[1:]), 1)
            slope = expected / len(at)
            step_squares += slope ** 2
            model.transitions -= .2 * slope / np.sqrt(step_squares)
    return model


def train(docs: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on up to ``texts_per_language`` documents of each language; rows without a language, an id or a text don't count."""
    labelled = docs.where("lang is not null and doc_id is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang", F.row_number().over(by_hash).alias("n")).where(F.col("n") <= texts_per_language)
    rows = (labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
            .orderBy("doc_id", "lang").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of the language of each whole text and its mean chance over the text's words."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    arrow = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf(SCORED)
    def decide(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(i, TEXTS_AT_ONCE).to_pylist() for i in range(0, len(texts), TEXTS_AT_ONCE))
        return pa.array([found for part in parts for found in shared.value.decide(part)], type=arrow)

    return decide(text)
