"""Removal of lines that occur elsewhere in the corpus, also in slightly other words.

Only DataFrame functions run here. Equal lines share a hash. Few edits leave
most words of a line as they are, so near lines have two of their four longest
words in common; such pairs count as one line if their edit similarity is high
enough.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.llm.buckets import bucket_links
from ordermesh.llm.groups import connected_groups
from ordermesh.llm.shared import keep, marked, possibly_in, unused_name

#: Longest words of a line of which any two make a key.
KEY_WORDS = 4
#: Longest words of a line that its print shows; each sets one of 64 bits.
PRINT_WORDS = 16
#: Most differing bits of prints whose lines are compared; an edit changes two at most. Lines that share only two
#: words differ in about 22.
BITS = 16
#: Lines that each bucket's members are compared with, besides the first and the last.
MORE_ENDS = 4
#: Scripts that put no space between words: Thai, Lao, Burmese, Khmer, kana and Han characters.
UNSPACED = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"


def _plain(line: Column) -> Column:
    return F.lower(F.trim(line))


def _unspaced(line: Column) -> Column:
    # Each of these characters takes three bytes, so most lines need no search for them.
    return (F.octet_length(line) >= F.length(line) + 2) & line.rlike(UNSPACED)


def _lines(rows: DataFrame) -> DataFrame:
    """Lines with a visible character: ``row``, ``doc_id``, ``place``, ``plain``, ``line``, a hash of ``plain``."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return (
        rows.select("row", "doc_id", F.posexplode(lines).alias("place", "raw"))
        .select("row", "doc_id", "place", _plain(F.col("raw")).alias("plain"))
        .where("plain <> ''")
        .withColumn("line", F.xxhash64("plain"))
    )


def _longest_words(line: Column) -> Column:
    """Hashes of the different words of a line that have the most letters, the longest first.

    Where words are not spaced, all stretches of three characters count as words.
    """
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(line) - 2, F.lit(1))), lambda i: F.substr(line, i, F.lit(3)))
    words = F.when(_unspaced(line), grams).otherwise(F.split(line, " "))
    ranked = F.transform(
        words,
        lambda word: F.shiftleft(F.least(F.length(word), F.lit(100)).cast("long"), 56).bitwiseOR(
            F.shiftrightunsigned(F.xxhash64(word), 8)
        ),
    )
    return F.slice(F.array_distinct(F.sort_array(ranked, asc=False)), 1, PRINT_WORDS)


def _different_lines(rows: DataFrame) -> DataFrame:
    """Each different line: its longest ``words``, its ``print``, and where it stands ``first``."""
    # Where documents share an id, the one that is read first comes first.
    turn = F.monotonically_increasing_id().alias("turn")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", turn, "row", "place")
    found = _lines(rows).select("line", _longest_words(F.col("plain")).alias("words"), order.alias("first"))
    bits = F.expr("aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, int(word & 63)))")
    return (
        found.select("line", F.slice("words", 1, KEY_WORDS).alias("words"), bits.alias("print"), "first")
        .groupBy("line")
        .agg(F.any_value("words").alias("words"), F.any_value("print").alias("print"), F.min("first").alias("first"))
    )


def _keyed(lines: DataFrame) -> DataFrame:
    """Buckets of each line: one for any two of its longest words."""
    pairs = [F.when(F.size("words") > b, F.xxhash64(F.get("words", F.lit(a)), F.get("words", F.lit(b))))
             for a, b in combinations(range(KEY_WORDS), 2)]
    keys = F.when(F.size("words") > 1, F.array_compact(F.array(*pairs))).otherwise(F.col("words"))
    return lines.select(F.explode(keys).alias("key"), F.col("line").alias("node"), "print")


def _spelled(line: Column) -> Column:
    """The line with one character for each word: 15 bits of the word's hash. Unspaced lines stay as they are."""
    bits = lambda word: F.xxhash64(word).bitwiseAND(F.lit(2**15 - 1))
    # The 17th bit gives each number five digits, of which the last four count.
    digits = F.transform(F.split(line, " "), lambda word: F.substr(F.hex(bits(word) + 2**16), F.lit(2), F.lit(4)))
    return F.when(_unspaced(line), line).otherwise(F.decode(F.unhex(F.array_join(digits, "")), "UTF-16BE"))


def _with_texts(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines that share a key, each with its words, which are read again from the documents; ``print`` holds both."""
    shared = keep(keyed.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key"))
    keyed = keep(possibly_in(keyed, "key", shared))
    wanted = keep(keyed.select("node").distinct())
    texts = (
        possibly_in(_lines(rows), "line", wanted)
        .select(F.col("line").alias("node"), _spelled(F.col("plain")).alias("spelled"))
        .groupBy("node")
        .agg(F.min("spelled").alias("spelled"))
    )
    return keyed.join(texts, "node").select("key", "node", F.struct("print", "spelled").alias("print"))


def _alike(similarity: float):
    """Test of two lines by edit similarity; the bits of their longest words settle most pairs before."""

    def near(left: Column, right: Column) -> Column:
        changed = F.bit_count(left["print"].bitwiseXOR(right["print"]))
        lengths = [F.length(side["spelled"]) for side in (left, right)]
        most = F.floor(F.greatest(*lengths) * (1 - similarity) + 1e-6).cast("int")
        distance = F.call_function("levenshtein", left["spelled"], right["spelled"], most)
        return (changed <= F.least(2 * most, F.lit(BITS))) & (F.abs(lengths[0] - lengths[1]) <= most) & (distance >= 0)

    return near


def _only_places(text: Column, places: Column) -> Column:
    """The text with its blank lines and those at ``places``."""

    def joined(lines: Column) -> Column:
        blank = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda place: F.trim(F.get(lines, place)) == "")
        left = F.sort_array(F.concat(places, blank))
        return F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n")

    # Inside the outer array the lines are a variable: the text is split once, not again for each place.
    return F.get(F.transform(F.array(F.split(text, "\n")), joined), F.lit(0))


def without_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents whose texts keep only the first line of each group of near lines.

    Needs ``doc_id`` and ``text``; all columns come back, and ``text`` loses the repeated lines.
    Lines are compared in lower case without outer spaces. Two lines are linked
    if their edit similarity (one minus edit distance by the longer length, both
    in words, or in characters where words are not spaced) reaches ``similarity``.
    A pair can be missed if edits leave fewer than two of the four longest words
    in common. Of each connected group the line with the smallest document id,
    then the smallest place, stays; null ids come last. Every row is a document
    of its own, whether its id is null, repeated or unique; of equal rows any one
    counts as the first. Blank lines stay. Null texts stay null, empty ones empty.
    The documents are read several times and not copied; store them before if they are costly to compute.
    """
    number = unused_name(documents, "row")
    # Rows with the same id and text share a number; they are told apart only where texts are put together again.
    identity = F.xxhash64("doc_id", F.isnull("doc_id"), "text")
    numbered = documents.withColumn(number, identity)
    rows = numbered.select(F.col(number).alias("row"), "doc_id", "text")
    lines = keep(_different_lines(rows))
    groups = connected_groups(bucket_links(_with_texts(_keyed(lines), rows), _alike(similarity), MORE_ENDS))
    kept = keep(
        lines.select("line", "first")
        .join(groups, F.col("line") == F.col("node"), "left")
        .groupBy(F.coalesce("smallest", "line").alias("group"))
        .agg(F.min("first").alias("first"))
        .groupBy(F.col("first.row").alias("row"))
        .agg(F.collect_list("first.place").alias("places"))
    )
    written = F.size(F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""))
    # Only documents that lose a line move with their texts.
    losers = keep(
        rows.where("text is not null").select("row", written.alias("written"))
        .groupBy("row").agg(F.max("written").alias("written"), F.count("*").alias("equal"))
        .join(kept, "row", "left")
        .where("written > coalesce(size(places), 0) or (equal > 1 and written > 0)")
        .select("row", "equal", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    )
    others = F.struct(*[name for name in documents.columns if name != "text"]).alias("others")
    possible = marked(numbered.select(F.col(number).alias("row"), "text", others), "row", losers.select("row"))
    columns = [F.col(name) if name == "text" else F.col("others")[name].alias(name) for name in documents.columns]
    moved = possible.where("_possible")
    single = moved.join(losers, "row", "left").where("coalesce(equal, 1) = 1").select("text", "others", "places")
    # Of equal rows, one keeps the lines.
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    equal = (
        moved.join(losers.where("equal > 1"), "row")
        .withColumn("copy", copy)
        .select("text", "others", F.when(F.col("copy") == 1, F.col("places")).otherwise(F.array().cast("array<int>")).alias("places"))
    )
    shortened = single.unionByName(equal).withColumn(
        "text", F.when(F.col("places").isNull(), F.col("text")).otherwise(_only_places(F.col("text"), F.col("places")))
    )
    return possible.where("not _possible").select(*columns).unionByName(shortened.select(*columns))
