"""Grouping of spelling variants by asymmetric chunks.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. One word is cut into two chunks, the other gives the grams that can
lie where those chunks lie, shifted by one place at most. One edit leaves a
chunk as it is, so near words share a key: the chunk, its place and the length.
A chunk that very many words share says little; there the rest of the word is
cut in two again, until few words share a key.

Only DataFrame functions run here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.shared import keep, marked

#: Latin letters, with and without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Keys that more words share are cut further.
MOST_SHARED = 100


def lettered_words(text: Column) -> Column:
    """All runs of Latin letters in a text, with A to Z in lower case; none for a null text."""
    plain = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    return F.regexp_extract_all(plain, F.lit(LETTERS), F.lit(0))


def _cut(rows: DataFrame) -> DataFrame:
    """Cut the open part of each word, ``lo`` to ``hi``, in two; each half stays open once, the other is a chunk.

    The key holds all that is not open. The word with one letter less counts
    places behind the open part from one place before.
    """
    middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
    halves = F.array(
        F.struct(F.col("lo").alias("lo"), middle.alias("hi")), F.struct(middle.alias("lo"), F.col("hi").alias("hi"))
    )
    halved = rows.select("word", "n", "shift", "is_long", F.inline(halves))
    behind = F.expr("substr(word, hi + if(is_long, 1, 0))")
    return halved.withColumn("key", F.xxhash64("shift", "lo", "hi", F.expr("left(word, lo)"), behind))


def _near_in_keys(rows: DataFrame) -> DataFrame:
    """Near words that share a key, each pair once: ``word``, ``n``, ``other``, ``other_n``.

    A pair that shares several keys counts only where its first difference lies in the open part.
    """
    shared = (
        rows.groupBy("key", "shift", "hi")
        .agg(F.collect_list(F.struct("word", "n", "is_long")).alias("members"))
        .where("size(members) > 1")
    )
    near = F.expr(
        "filter(members, x -> if(shift = 0, x.word > one.word, not x.is_long)"
        " and levenshtein(one.word, x.word, 1) = 1 and left(one.word, hi) <> left(x.word, hi))"
    )
    return (
        shared.withColumn("one", F.explode("members"))
        .where("one.is_long")
        .select("one", F.explode(near).alias("two"))
        .select("one.word", "one.n", F.col("two.word").alias("other"), F.col("two.n").alias("other_n"))
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each once: ``word``, ``n``, ``other``, ``other_n``.

    ``words`` has distinct words of two letters at least, with their counts ``n``.
    Memory for one key is bounded: with one letter open, no more words share a
    key than there are letters.
    """
    sides = F.array(
        F.struct(F.lit(0).alias("shift"), F.lit(True).alias("is_long"), F.length("word").alias("hi")),
        F.struct(F.lit(1).alias("shift"), F.lit(True).alias("is_long"), F.length("word").alias("hi")),
        F.struct(F.lit(1).alias("shift"), F.lit(False).alias("is_long"), (F.length("word") + 1).alias("hi")),
    )
    rows = _cut(words.select("word", "n", F.lit(0).alias("lo"), F.inline(sides)))
    found = []
    while True:
        crowded = rows.where("hi - lo > 1").groupBy("key").agg(F.count("*").alias("members"))
        # Marks of crowded keys are enough: cutting a word once more than needed changes no result.
        told = marked(rows, "key", keep(crowded.where(F.col("members") > MOST_SHARED).select("key")))
        cut_more = F.col("_possible") & (F.col("hi") - F.col("lo") > 1)
        found.append(_near_in_keys(told.where(~cut_more)))
        rest = keep(told.where(cut_more).select("word", "n", "shift", "is_long", "lo", "hi"))
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, found)
        rows = _cut(rest)


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """Last form of each word that has one: ``word``, ``root``.

    ``forms`` links ``word`` to ``root``, its next form, which is ten times as
    frequent, so that the longest chain has the digits of ``most`` as its length.
    Each turn doubles the way that is followed.
    """
    for _ in range(len(str(most)).bit_length()):
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = keep(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms


def spelling_variants(occurrences: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word, by near words that are far more frequent.

    ``occurrences`` has one row for each time that a ``word`` stands somewhere;
    nulls and words of fewer than ``least_letters`` letters or
    ``least_count`` occurrences are left out. A word's ``form`` is its near word
    with the most occurrences (of equally frequent ones the first in code-point
    order), if it has at least ``ratio`` times those of the word. ``root`` is the
    last form that is reached from form to form, or the word itself.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    if least_letters < 2 or ratio < 10:
        raise ValueError("words need two letters, and forms ten times the occurrences")
    counted = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = keep(counted.where(F.col("n") >= least_count))
    pairs = near_words(words)
    both = pairs.unionByName(
        pairs.select(
            F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")
        )
    )
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    known = keep(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    most = known.agg(F.max("n")).first()[0] or 0
    roots = _roots(known.where("form is not null").select("word", F.col("form").alias("root")), most)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
