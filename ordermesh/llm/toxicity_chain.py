"""Toxicity categories by a classifier chain of linear models.

Labels tell only toxic texts from others. Two finer categories are learned from
the words that toxic texts have in common; toxicity itself comes last.

The categories stand in a fixed order. Each has a logistic model over the words
of a text and over the probabilities of the categories before it. For training,
those probabilities come from models that have not seen the document.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EDGES = ".,;:!?\"'()[]|*#$%&<>"
_PREFIX = 5
_FOLDS = 5
#: A word counts as a feature from so many training documents on.
_LEAST_DOCUMENTS = 4
#: Features that the models use: those that part toxic texts from others best.
_FEATURES = 100
#: Words that tell toxic texts best; the finer categories are made of them.
_TELLING_WORDS = 60


@dataclass
class Chain:
    """Weights by feature and category, and from earlier categories to later ones."""

    categories: list[str]
    vocabulary: dict[str, int]
    weights: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray
    threshold: float = 0.5


def features(text: str | None) -> set[str]:
    """Distinct words in lower case, and the first letters of the longer ones."""
    words = {word.strip(_EDGES) for word in set((text or "").lower().split())}
    return words | {word[:_PREFIX] + "*" for word in words if len(word) > _PREFIX}


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(rows: list[np.ndarray], size: int, extra: np.ndarray, target: np.ndarray, steps: int = 150):
    """Logistic regression on sparse 0/1 features and a few dense ones (Adam, L2)."""
    cells = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(rows))))
    weights, moments = np.zeros(size + extra.shape[1] + 1), [0.0, 0.0]
    for step in range(1, steps + 1):
        inner = np.bincount(owner, weights[cells], len(rows)) * scale
        inner += extra @ weights[size:-1] + weights[-1]
        error = (_sigmoid(inner) - target) / max(1, len(rows))
        gradient = np.concatenate(
            [np.bincount(cells, (error * scale)[owner], size), extra.T @ error, [error.sum()]]
        ) + 1e-6 * weights
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2]
        weights -= 0.15 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    return weights[:size], weights[size:-1], weights[-1]


def train_chain(texts: list[str | None], labels: np.ndarray, categories: list[str]) -> Chain:
    """Fit the models in the order of ``categories``, the columns of ``labels``."""
    found = [features(text) for text in texts]
    counts = Counter(word for words in found for word in words)
    toxic = Counter(word for words, label in zip(found, labels[:, -1] if len(labels) else []) if label for word in words)
    share = labels[:, -1].mean() if len(labels) else 0.0
    # How far a word's toxic documents are from what chance gives; common words without a meaning here stay out.
    strength = {w: abs(toxic[w] - n * share) / n**0.5 for w, n in counts.items() if n >= _LEAST_DOCUMENTS}
    vocabulary = {word: i for i, word in enumerate(sorted(sorted(strength, key=lambda w: (-strength[w], w))[:_FEATURES]))}
    rows = [np.array(sorted(vocabulary[w] for w in words if w in vocabulary), np.int64) for words in found]
    size, number = len(vocabulary), len(categories)
    chain = Chain(categories, vocabulary, np.zeros((size, number)), np.zeros((number, number)), np.zeros(number))
    unseen = np.zeros((len(texts), 0))
    fold = np.arange(len(texts)) % _FOLDS
    for k in range(number):
        target = labels[:, k].astype(float)
        weights, earlier, bias = _fit(rows, size, unseen, target)
        chain.weights[:, k], chain.earlier[:k, k], chain.bias[k] = weights, earlier, bias
        out = np.zeros(len(texts))
        for held in range(_FOLDS):
            seen = np.flatnonzero(fold != held)
            weights, earlier, bias = _fit([rows[i] for i in seen], size, unseen[seen], target[seen])
            for i in np.flatnonzero(fold == held):
                own = weights[rows[i]].sum() / max(1, len(rows[i])) ** 0.5
                out[i] = _sigmoid(own + unseen[i] @ earlier + bias)
        unseen = np.column_stack([unseen, out])
    # Of all thresholds, take the one that best parts texts that a model has not seen.
    known, score = labels[:, -1] == 1, unseen[:, -1]
    if known.any() and not known.all():
        tried = np.unique(score)
        rates = [np.searchsorted(np.sort(score[side]), tried) / side.sum() for side in (known, ~known)]
        best = int(np.argmax(rates[1] - rates[0]))
        chain.threshold = float(tried[max(0, best - 1)] + tried[best]) / 2
    return chain


def toxic_kinds(texts: list[str | None], toxic: np.ndarray) -> np.ndarray:
    """Two finer labels for toxic texts, a column each.

    The first kind gathers around the telling word that most toxic texts have,
    the second around the one that most of the remaining texts have. Every other
    telling word joins the kind with which it stands together more often.
    """
    found = [features(text) for text in texts]
    bad = [words for words, label in zip(found, toxic) if label]
    inside, outside = (Counter(w for words, y in zip(found, toxic) if y == label for w in words) for label in (1, 0))
    odds = lambda w: (inside[w] + 0.5) / (len(bad) + 1) * (len(found) - len(bad) + 1) / (outside[w] + 0.5)
    common = [w for w, n in inside.items() if n >= max(_LEAST_DOCUMENTS, len(bad) // 100) and not w.endswith("*")]
    telling = sorted(common, key=lambda w: (-odds(w), w))[:_TELLING_WORDS]
    kinds = np.zeros((len(texts), 2), np.int64)
    if not telling:
        return kinds
    has = np.array([[w in words for w in telling] for words in bad], float)
    first = int(has.sum(axis=0).argmax())
    second = int(has[has[:, first] == 0].sum(axis=0).argmax())
    together = has.T @ has[:, [first, second]] / np.maximum(1, has[:, [first, second]].sum(axis=0))
    kind = (together[:, 1] > together[:, 0]).astype(int)
    kind[first], kind[second] = 0, 1
    for number in (0, 1):
        kinds[np.flatnonzero(toxic), number] = has[:, kind == number].any(axis=1)
    return kinds


def chances(chain: Chain, text: str | None) -> np.ndarray:
    """Probability of each category; null counts as empty."""
    known = chain.vocabulary
    cells = [known[word] for word in features(text) if word in known]
    inner = chain.weights[sorted(cells)].sum(axis=0) / max(1, len(cells)) ** 0.5 + chain.bias
    result = np.zeros(len(chain.categories))
    for k in range(len(result)):
        result[k] = _sigmoid(inner[k] + result[:k] @ chain.earlier[:k, k])
    return result


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> Chain:
    """Train on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other rows are left out. At
    most ``sample_rows`` ids are chosen by their hash, half of them toxic where
    there are as many, and only their texts are read.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    by_hash = lambda value: known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(by_hash(0).unionByName(by_hash(1))), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        .limit(sample_rows)
        .toPandas()
    )
    texts, toxic = rows["text"].tolist(), rows["toxic"].to_numpy()
    return train_chain(texts, np.column_stack([toxic_kinds(texts, toxic), toxic]), ["kind_a", "kind_b", "toxic"])


def toxicity(text: Column, chain: Chain) -> Column:
    """Struct column with the probability of each category."""

    @F.pandas_udf(", ".join(f"`{name}` double" for name in chain.categories))
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chances(chain, text) for text in texts], columns=chain.categories, dtype="float64")

    return of_texts(text)


def toxic_documents(documents: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, the probability of each category, and ``is_toxic`` by the last one and the chain's threshold.

    Every row comes back, repeated ones as often; null and empty texts are judged alike.
    """
    found = documents.select("doc_id", toxicity(F.col("text"), chain).alias("found"))
    return found.select("doc_id", "found.*", (F.col("found")[chain.categories[-1]] >= chain.threshold).alias("is_toxic"))
