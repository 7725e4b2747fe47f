"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed byte groups, and a linear softmax on top gives a
probability for each language. The model is trained here by stochastic gradient descent in numpy on a
bounded sample of labelled text. A part of the sample is held back to calibrate the probabilities and to
set the score below which a prediction should not be relied on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 15
GROUPS = (2, 3, 4)
LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters become spaces; bytes from 0x80 stay.
FOLD = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def buckets(text: str) -> np.ndarray:
    """How often each bucket of hashed byte groups occurs in the text, letters lower-cased."""
    raw = b" " + b" ".join(text.lower().encode().translate(FOLD).split()) + b" "
    codes = np.frombuffer(raw, np.uint8).astype(np.uint32)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for size in GROUPS:
        if len(codes) >= size:
            key = np.full(len(codes) - size + 1, size, np.uint32)
            for i in range(size):
                key = key * np.uint32(0x01000193) ^ codes[i : len(codes) - size + 1 + i]
            key = key * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(key, minlength=len(counts))
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """`scores` holds the softmax layer applied to each bucket's embedding, divided by the temperature."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    least_score: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(counts @ self.scores / max(1, counts.sum()) + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[str], labels: list[str], dims: int = 16, epochs: int = 12, rate: float = 2.0, kept: float = 0.99) -> LanguageModel:
    """Fit a model. One text in five calibrates: the temperature makes its probabilities fit, and
    `least_score` is passed by the share `kept` of it."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0)
    random = np.random.default_rng(0)
    truth = np.searchsorted(languages, labels)
    bags = []
    for text in texts:
        counts = buckets(text)
        used = np.flatnonzero(counts)
        bags.append((used, (counts[used] / max(1, counts.sum()))[:, None]))
    order = random.permutation(len(bags))
    held, used = order[::5], np.delete(order, np.s_[::5]) if len(order) > 1 else order
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, dims))
    layer, bias = random.normal(0, 0.1, (dims, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(used):
            rows, weight = bags[i]
            mean = (embedding[rows] * weight).sum(0)
            error = _softmax(mean @ layer + bias)
            error[truth[i]] -= 1
            embedding[rows] -= step * 20 * weight * (layer @ error)
            layer -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
    raw = np.array([(embedding[r] * w).sum(0) @ layer + bias for r, w in (bags[i] for i in held)])
    right = np.arange(len(held)), truth[held]
    heat = min(np.geomspace(0.25, 16, 49), key=lambda t: -np.log(_softmax(raw / t)[right] + 1e-12).sum())
    least = float(np.quantile(_softmax(raw / heat).max(1), 1 - kept))
    return LanguageModel(languages, embedding @ layer / heat, bias / heat, least)


def sample(docs: DataFrame, per_language: int = 400, piece: int = 1000, text: str = "text", lang: str = "lang", key: str = "doc_id") -> tuple[list[str], list[str]]:
    """A bounded sample of labelled text: about `per_language` pieces of up to `piece` characters.

    Texts are chosen by a hash of their key, and pieces begin at a place chosen the same way, so the
    same table always gives the same sample.
    """
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return [], []
    draw = F.pmod(F.xxhash64(key, F.lit("text")), F.lit(1_000_000)) / 1_000_000
    chance = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, per_language / n)))
    place = F.pmod(F.xxhash64(key, F.lit("place")), F.greatest(F.length(text) - piece, F.lit(0)) + 1)
    chosen = known.filter(draw < chance[F.col(lang)]).select(
        F.col(text).substr(place.cast("int") + 1, F.lit(piece)).alias("piece"), F.col(lang).alias("lang")
    )
    rows = sorted(chosen.limit(2 * per_language * len(sizes)).collect())
    return [r.piece for r in rows], [r.lang for r in rows]


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of `lang`, its `score` from 0 to 1, and whether it is `reliable`.

    A text that is null or has no letter gets `und` with score 0, as does any text when the model has
    learned no language.
    """

    @F.pandas_udf("lang string, score double, reliable boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for x in texts:
            if x is None or not model.languages or not LETTER.search(x):
                out.append((UNKNOWN, 0.0, False))
                continue
            p = model.probabilities(buckets(x))
            best = int(p.argmax())
            out.append((model.languages[best], float(p[best]), bool(p[best] >= model.least_score)))
        return pd.DataFrame(out, columns=["lang", "score", "reliable"])

    return predict(text)
