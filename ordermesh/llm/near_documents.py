"""Near-duplicate documents by SimHash fingerprints and Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.buckets import bucket_links, within_bits
from ordermesh.llm.golay import near_codewords
from ordermesh.llm.groups import connected_groups
from ordermesh.llm.shared import keep

#: First bit and width of the six segments of a fingerprint.
SEGMENTS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: The keys find every pair up to this many differing bits.
MOST_BITS = 4
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray) -> int:
    """Signed 64-bit integer of the bits that over half of the hashes have."""
    shifted = (hashes[None, :] >> np.arange(8, dtype=np.uint64)[:, None]) & _LANES
    # Byte lanes hold up to 255 ones, so that many hashes are added at a time.
    sums = np.add.reduceat(shifted, np.arange(0, len(hashes), 255), axis=1)
    ones = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (2 * ones > len(hashes)).T.reshape(-1)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def simhash(text: str | None, width: int) -> int:
    """SimHash of the shingles of ``width`` words; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts, ends[min(width, len(words)) - 1 :])]
    return _majority(np.array(hashes, np.uint64))


def fingerprint(text: Column, width: int) -> Column:
    """Column of SimHash fingerprints as signed 64-bit integers."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, width) for text in texts], dtype="int64")

    return of_texts(text)


def _decoded_beside(equal: tuple[int, int]) -> tuple[int, int]:
    """The two segments to decode beside two equal ones: those next in a circle.

    Four differing bits leave some two segments equal whose decoded ones hold
    at most two of the bits.
    """
    circle = [(equal[1] + step) % len(SEGMENTS) for step in range(1, len(SEGMENTS))]
    return tuple(sorted([segment for segment in circle if segment not in equal][:2]))


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of fingerprints; returns (position of the fingerprint, key).

    A key joins two whole segments with the index of a codeword near two other
    segments. Words up to two bits apart share one of their (up to six)
    codewords, so every pair up to four bits apart shares a key. Random
    fingerprints seldom do: a key tells about 31 bits apart.
    """
    prints = prints.astype(np.int64).view(np.uint64)
    part = [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    near = {}
    positions, keys = [], []
    for family, equal in enumerate(combinations(range(len(SEGMENTS)), 2)):
        decoded = _decoded_beside(equal)
        if decoded not in near:
            near[decoded] = near_codewords(part[decoded[0]] << 11 | part[decoded[1]])
        index, counts = near[decoded]
        where, which = np.nonzero(counts)
        exact = part[equal[0]] << 11 | part[equal[1]]
        positions.append(where)
        keys.append(family << 34 | exact[where] << 12 | index[where, which])
    return np.concatenate(positions), np.concatenate(keys)


def _key_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        where, keys = segment_keys(prints)
        yield pd.DataFrame({"key": keys, "node": prints[where], "print": prints[where]})


def near_duplicates(
    documents: DataFrame, width: int = 4, bits: int = MOST_BITS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group of each document under links between near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable over fingerprints that differ in at most ``bits``
    bits. Null and empty texts have fingerprint 0 and are linked like others.
    Repeated rows come back as often as they occur. Rows with a null id belong
    to their group, too, but never name it unless it holds no other id.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must lie between 0 and {MOST_BITS}")
    printed = keep(
        documents.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), width).alias("print"))
    )
    first = keep(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    keys = first.select("print").mapInPandas(_key_rows, "key long, node long, print long")
    groups = connected_groups(bucket_links(keys, within_bits(bits)))
    labels = first.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("smallest", "print").alias("label")
    )
    named = labels.groupBy("label").agg(F.min("first").alias("component_id"))
    names = labels.join(named, "label").select("print", "component_id")
    return printed.join(names, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
