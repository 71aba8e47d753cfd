"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector; a text's fingerprint is the sum of
its vectors modulo 2^32, with the number of paragraphs. The order of paragraphs
does not matter, and adding or taking away one needs only its own vector.

The first lanes add up large numbers and tell different texts apart. The other
lanes count the paragraphs that have a certain bit set in their hash. Each
paragraph moves such a lane up or down by chance, so the squared difference of
two fingerprints there is about the number of paragraphs that their texts do not
share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lanes that add up 32 bits of each paragraph's hash.
SUMS = 8
#: Lanes that count one bit each. The estimated number of unshared paragraphs is off by about 12 %.
COUNTS = 128
MODULUS = 2**32


def paragraph_hashes(text: Column) -> Column:
    """Hashes of the lines of a text that hold more than white space."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line) != "")
    return F.transform(lines, lambda line: F.xxhash64(line))


def vector(hashes: Column) -> Column:
    """Fingerprint of paragraph hashes: their number, then the sum in each lane."""

    def added(part) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, value: total + part(value))

    def sum_lane(lane: Column) -> Column:
        return added(lambda value: F.shiftrightunsigned(F.xxhash64(value, lane), 32)) % MODULUS

    # One addition serves two counts: a bit of the lower and a bit of the upper half of a hash.
    def two_counts(lane: Column) -> Column:
        bits = added(lambda value: F.call_function(
            "shiftrightunsigned", F.xxhash64(value, -1 - lane.bitwiseAND(1)), F.shiftright(lane, 1)
        ).bitwiseAND(F.lit(MODULUS + 1)))
        return F.array(bits % MODULUS, F.shiftrightunsigned(bits, 32))

    return F.concat(
        F.array(F.size(hashes).cast("long")),
        F.transform(F.lit(list(range(SUMS))), sum_lane),
        F.flatten(F.transform(F.lit(list(range(COUNTS // 2))), two_counts)),
    )


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint after adding (or with ``sign`` -1, removing) the paragraphs of another."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + sign * b, F.lit(MODULUS)))


def as_text(fingerprint: Column) -> Column:
    """Fingerprint as lowercase hex digits, eight for each number."""
    return F.lower(F.concat_ws("", F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0"))))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of paragraphs that two fingerprints have in common, 0 to 1.

    That is one minus the paragraphs of either text that the other lacks, by all
    paragraphs of both. Equal fingerprints give 1. A paragraph that one text has
    several times more than the other counts more than it should.
    """
    longer_by, together = left[0] - right[0], left[0] + right[0]
    changes = F.zip_with(F.slice(left, SUMS + 2, COUNTS), F.slice(right, SUMS + 2, COUNTS), lambda a, b: a - b)
    squares = F.aggregate(
        changes, F.lit(0.0), lambda total, change: total + F.pow((2 * change - longer_by).cast("double"), F.lit(2.0))
    )
    # The number of unshared paragraphs is odd or even like the number of all.
    odd = together % 2
    unshared = odd + 2 * F.round((squares / COUNTS - odd) / 2)
    unshared = F.least(F.greatest(unshared, F.abs(longer_by), F.lit(1)), together)
    return F.when(left == right, F.lit(1.0)).otherwise(1 - unshared / together)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add the columns of the next document by descending id, as ``next_*``.

    The first document follows the last. Ids are cut into ranges with about as
    many rows each; the first document of a range is also sent to the range
    before it, so no task sorts more than its ranges. A null id comes last.
    """
    columns = documents.columns
    place = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = documents.select(place.alias("place")).agg(
        F.percentile_approx("place", [i / ranges for i in range(1, ranges)], 20 * ranges).alias("ends"),
        F.max("place").alias("most"),
    )
    ends, most = found.first()
    ends = sorted(set(ends or []), reverse=True)
    coarse = max(1, int(len(ends) ** 0.5))
    # Ids from one end down to the next share a range; the ends are searched in two steps.
    blocks = F.size(F.filter(F.lit(ends[coarse - 1 :: coarse] or [most]), lambda end: end >= place)) if ends else F.lit(0)
    within = F.slice(F.lit(ends or [0]), F.col("block") * coarse + 1, F.lit(coarse))
    number = F.col("block") * coarse + F.size(F.filter(within, lambda end: end >= place))
    spread = documents.withColumn("block", blocks).withColumn("range", number if ends else F.lit(0))
    copies = F.array(
        F.struct(F.col("range").alias("range"), F.lit(0).alias("copy")),
        F.when(F.array_contains(F.lit(ends or [0]), place), F.struct((F.col("range") - 1).alias("range"), F.lit(1).alias("copy"))),
        F.when(place == F.lit(most), F.struct(F.lit(len(ends)).alias("range"), F.lit(1).alias("copy"))),
    )
    spread = spread.withColumn("sent", F.explode(F.filter(copies, lambda x: x.isNotNull())))
    order = Window.partitionBy("sent.range").orderBy("sent.copy", place.desc(), "text")
    following = F.lead(F.struct(*columns)).over(order)
    return (
        spread.withColumn("following", following)
        .where("sent.copy = 0")
        .select(*columns, *[F.col("following")[name].alias(f"next_{name}") for name in columns])
    )


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint of each text and of an edited one, and how alike they are.

    The edited text replaces the last half of the code points by the first as
    many of the next document (by descending id, the first after the last).
    Its fingerprint is made from that of the text, by taking away the paragraphs
    behind the last line break of the first half and adding the new ones.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as
    text, and their likeness to the edited and to the next text. A null text
    counts as empty; empty texts are alike.
    """
    prepared = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "print", vector(paragraph_hashes(F.col("text")))
    )
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    first_half = F.substring("text", F.lit(1), length - half)
    # Where the line begins that the edit cuts.
    cut = length - half - F.length(F.substring_index(first_half, "\n", -1)) + 1
    pairs = with_next_text(prepared).select(
        "doc_id", length.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"),
        paragraph_hashes(F.substring("text", cut, length)).alias("removed"), cut.alias("cut"),
    )
    added = paragraph_hashes(F.substring("edited", F.col("cut"), F.length("edited")))
    pairs = pairs.withColumn("added", added).withColumn(
        "edited_print", combine(combine(F.col("print"), vector(F.col("removed")), -1), vector(F.col("added")))
    )
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
