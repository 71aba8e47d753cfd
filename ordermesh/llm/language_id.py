"""Language of a text, word by word, with character n-grams for unknown words.

For each language the model knows how frequent words are. A word that it does
not know is judged by its longest known n-grams: five characters first, then
four, down to single ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.shared import keep

#: Result for texts without letters.
UNDETERMINED = "und"
LONGEST_GRAM = 5
_WORD = re.compile(r"[^\W\d_]+")
#: Characters of a text that are cut into words at a time.
_CHARS_AT_ONCE = 1_000_000
#: Unknown words whose scores a task remembers.
_REMEMBERED = 200_000


@dataclass
class Languages:
    """Log frequencies, one column for each language, of words (length 0) and of n-grams by their length."""

    names: list[str]
    rows: dict[tuple[int, str], int]
    scores: np.ndarray


def text_words(text: str | None) -> Iterator[list[str]]:
    """Words of a text in lower case, a part of the text at a time; parts end at a space where there is one."""
    text, start = text or "", 0
    while start < len(text):
        end = start + _CHARS_AT_ONCE
        if end < len(text):
            end = text.rfind(" ", start + 1, end) if " " in text[start + 1 : end] else end
        yield _WORD.findall(text[start:end].lower())
        start = end


def word_grams(word: str, length: int) -> list[str]:
    """All n-grams of one length; those of two characters or more also see where the word starts and ends."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def count_pieces(texts: list[str | None]) -> Counter:
    """How often each word (length 0) and each n-gram (its length) occurs: counts by length and piece."""
    words = Counter(word for text in texts for part in text_words(text) for word in part)
    pieces = Counter({(0, word): n for word, n in words.items()})
    for word, n in words.items():
        for length in range(1, LONGEST_GRAM + 1):
            for gram in word_grams(word, length):
                pieces[length, gram] += n
    return pieces


def build_languages(counts: pd.DataFrame, totals: pd.DataFrame) -> Languages:
    """Model from counts (``length``, ``piece``, ``lang``, ``n``) and from the sums of all counts by ``lang`` and ``length``."""
    names = sorted(set(totals["lang"]))
    rows = {key: i for i, key in enumerate(sorted(set(zip(counts["length"], counts["piece"]))))}
    number = np.full((len(rows), len(names)), 0.5)
    place = [rows[key] for key in zip(counts["length"], counts["piece"])]
    number[place, [names.index(name) for name in counts["lang"]]] += counts["n"]
    sums = np.ones((LONGEST_GRAM + 1, len(names)))
    np.add.at(sums, (totals["length"], [names.index(name) for name in totals["lang"]]), totals["n"])
    lengths = np.array([length for length, _ in rows], np.int64)
    return Languages(names, rows, np.log(number / (sums + np.bincount(lengths, minlength=LONGEST_GRAM + 1)[:, None])[lengths]))


class Detector:
    """Tells the language of texts and remembers the scores of the words it has met."""

    def __init__(self, model: Languages):
        self.model = model
        self.place: dict[str, int] = {}
        #: A score for each language, then whether the word has a letter at all.
        self.table = np.zeros((1024, len(model.names) + 1))

    def word_scores(self, word: str) -> np.ndarray | float:
        """Log frequency of a word in each language, or the mean over its longest known n-grams."""
        rows, scores = self.model.rows, self.model.scores
        if (0, word) in rows:
            return scores[rows[0, word]]
        for length in range(LONGEST_GRAM, 0, -1):
            known = [rows[length, gram] for gram in word_grams(word, length) if (length, gram) in rows]
            if known:
                return scores[known].sum(axis=0) / len(known)
        return 0.0

    def _learn(self, words: set[str]) -> None:
        while len(self.place) + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        for word in words:
            row = self.place[word] = len(self.place)
            # Numerals such as a raised two count as word characters, but are no letters.
            spoken = any(map(str.isalpha, word))
            self.table[row, :-1] = self.word_scores(word) if spoken else 0.0
            self.table[row, -1] = spoken

    def detect(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its probability; of equally likely ones the first by name."""
        total = np.zeros(self.table.shape[1])
        for words in text_words(text):
            if len(self.place) > _REMEMBERED:
                self.place.clear()
            self._learn({word for word in words if word not in self.place})
            total += self.table[[self.place[word] for word in words]].sum(axis=0)
        if not total[-1] or not self.model.names:
            return UNDETERMINED, 0.0
        best = int(total[:-1].argmax())
        return self.model.names[best], float(1 / np.exp(total[:-1] - total[best]).sum())


def fit_languages(
    documents: DataFrame, texts_per_language: int = 2000, pieces: int = 20_000, most_languages: int = 100
) -> Languages:
    """Learn from documents with ``doc_id``, ``text`` and ``lang``.

    Spark counts the words and n-grams of about ``texts_per_language`` documents
    of each of the ``most_languages`` most frequent languages, chosen by a hash.
    The ``pieces`` most frequent words, and as many n-grams of each length, make
    the model. Rows without text or language are left out.
    """
    known = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("documents")).orderBy(F.desc("documents"), "lang").limit(most_languages)
    turn = F.pmod(F.xxhash64("doc_id", F.length("text")), F.col("documents"))
    sample = known.join(F.broadcast(sizes), "lang").where(turn < texts_per_language).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                rows = [(lang, length, piece, n) for (length, piece), n in count_pieces(texts.tolist()).items()]
                yield pd.DataFrame(rows, columns=["lang", "length", "piece", "n"])

    found = sample.mapInPandas(count, "lang string, length int, piece string, n long")
    counts = keep(found.groupBy("length", "piece", "lang").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("n"))
    by_piece = counts.groupBy("length", "piece").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("langs"))
    frequent = [
        by_piece.where(F.col("length") == length).orderBy(F.desc("total"), "piece").limit(pieces)
        for length in range(LONGEST_GRAM + 1)
    ]
    kept = reduce(DataFrame.unionByName, frequent).select("length", "piece", F.inline("langs"))
    return build_languages(kept.toPandas(), totals.toPandas())


def language(text: Column, model: Languages) -> Column:
    """Struct column with ``lang_pred`` and ``score`` of whole texts."""

    @F.pandas_udf("lang_pred string, score double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        detector = Detector(model)
        for texts in batches:
            yield pd.DataFrame([detector.detect(text) for text in texts], columns=["lang_pred", "score"])

    return of_texts(text)


def with_language(documents: DataFrame, model: Languages) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document; repeated rows come back as often.

    Null, empty and other texts without a letter, and all texts if nothing was
    learned, have the language ``und`` and score 0.
    """
    found = documents.select("doc_id", language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "found.*")
