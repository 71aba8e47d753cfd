"""SentencePiece tokens by the unigram model: encoding and decoding.

A text is cut into the pieces of a vocabulary whose log scores have the highest
sum (Viterbi search). The pieces lie in a double-array trie over UTF-8 bytes.
Spaces become a marker at the start of a piece; bytes without a piece become
byte tokens, so decoding gives back the very text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARKER = "▁"
#: Stretches that no piece crosses: a line feed, a word with the spaces before it, spaces.
_STRETCH = re.compile(r"\n| *[^ \n]+| +")
#: Longer stretches are searched one by one.
_SIDE_BY_SIDE = 40
#: Stretches whose tokens a task remembers.
_REMEMBERED = 100_000
_TEXTS_AT_ONCE = 400
#: Stretches searched side by side; their tables take a few megabytes.
_STRETCHES_AT_ONCE = 4096


@dataclass
class Pieces:
    """Double-array trie: child of state s for byte b is base[s] + b, if check there is s."""

    base: np.ndarray
    check: np.ndarray
    token: np.ndarray
    score: np.ndarray
    byte_token: np.ndarray
    byte_score: float
    spelling: list[bytes]


def build_pieces(pieces: dict[int, tuple[str, float]], byte_tokens: list[int], size: int) -> Pieces:
    """Build the trie from pieces (by token: text with markers, log score) and the 256 byte tokens."""
    spelling = [b""] * size
    for byte, token in enumerate(byte_tokens):
        spelling[token] = bytes([byte])
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for token, (text, _) in pieces.items():
        if re.search(f"[^{MARKER}]{MARKER}|\n.|.\n", text):
            raise ValueError(f"a piece crosses a word or line: {text!r}")
        spelling[token] = text.replace(MARKER, " ").encode()
        node = 0
        for byte in spelling[token]:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends.setdefault(node, token)
    room = 4 * len(children) + 2048
    base, check, free = np.zeros(room, np.int32), np.full(room, -1, np.int32), np.ones(room, bool)
    slot, first, crowded = {0: 0}, 256, 256  # every byte can reach these slots
    free[0] = False
    for node, own in enumerate(children):
        if not own:
            continue
        wanted = np.fromiter(own, np.int64)
        while not free[first]:
            first += 1
        # Single children fill gaps; nodes with several look behind the crowded part.
        start = max(0, (first if len(own) == 1 else max(first, crowded)) - int(wanted.min()))
        tries = 0
        while not free[start + wanted].all():
            start += 1
            tries += 1
            if start + 600 > len(free):
                base, check = np.append(base, np.zeros(room, np.int32)), np.append(check, np.full(room, -1, np.int32))
                free = np.append(free, np.ones(room, bool))
        if tries > 30:
            crowded = start + int(wanted.min())
        base[slot[node]] = start
        for byte, child in own.items():
            slot[child] = start + byte
        check[start + wanted] = slot[node]
        free[start + wanted] = False
    token, score = np.full(len(base), -1, np.int32), np.zeros(len(base))
    for node, number in ends.items():
        token[slot[node]], score[slot[node]] = number, pieces[number][1]
    least = min((score for _, score in pieces.values()), default=0.0)
    return Pieces(base, check, token, score, np.array(byte_tokens, np.int32), least - 10, spelling)


def read_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model.

    Scores of a unigram model are taken as they are. A vocabulary that only
    ranks its pieces (scores -1, -2, ...) gets the log of Zipf's frequencies.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = {i: model.get_score(i) for i in normal}
    ranked = all(score == int(score) for score in scores.values())
    pieces = {
        i: (model.id_to_piece(i), -math.log(rank + 10) - 1 if ranked else scores[i]) for rank, i in enumerate(normal)
    }
    return build_pieces(pieces, [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], size)


def best_cut(pieces: Pieces, data: bytes) -> list[int]:
    """Tokens of one stretch by a plain Viterbi search."""
    base, check, token, score = pieces.base, pieces.check, pieces.token, pieces.score
    best, came, by = [0.0] + [-math.inf] * len(data), [0] * (len(data) + 1), [0] * (len(data) + 1)
    for start in range(len(data)):
        here = best[start]
        if here + pieces.byte_score > best[start + 1]:
            best[start + 1], came[start + 1] = here + pieces.byte_score, start
            by[start + 1] = int(pieces.byte_token[data[start]])
        state = 0
        for end in range(start, len(data)):
            following = int(base[state]) + data[end]
            if check[following] != state:
                break
            state = following
            if token[state] >= 0 and here + score[state] > best[end + 1]:
                best[end + 1], came[end + 1], by[end + 1] = here + score[state], start, int(token[state])
    tokens, end = [], len(data)
    while end:
        tokens.append(by[end])
        end = came[end]
    return tokens[::-1]


def best_cuts(pieces: Pieces, stretches: list[bytes]) -> list[np.ndarray]:
    """Tokens of many short stretches: the same search, side by side."""
    order = sorted(range(len(stretches)), key=lambda i: -len(stretches[i]))
    lengths = np.array([len(stretches[i]) for i in order], np.int64)
    count, longest = len(order), int(lengths[0]) if len(order) else 0
    data = np.zeros((longest + 1, count), np.uint8)
    text = np.frombuffer(b"".join(stretches[i] for i in order), np.uint8)
    column = np.repeat(np.arange(count), lengths)
    data[np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths), column] = text
    best = np.full((longest + 1, count), -np.inf)
    best[0] = 0
    came, by = np.zeros((longest + 1, count), np.int32), np.zeros((longest + 1, count), np.int32)
    for start in range(longest):
        active = int(np.searchsorted(-lengths, -start, "left"))  # those longer than start
        here = best[start, :active] + pieces.byte_score
        rows = np.flatnonzero(here > best[start + 1, :active])
        best[start + 1, rows], came[start + 1, rows] = here[rows], start
        by[start + 1, rows] = pieces.byte_token[data[start, rows]]
        rows, state = np.arange(active), np.zeros(active, np.int64)
        for end in range(start, longest):
            following = pieces.base[state] + data[end, rows].astype(np.int64)
            held = (pieces.check[following] == state) & (lengths[rows] > end)
            rows, state = rows[held], following[held]
            if not len(rows):
                break
            total = best[start, rows] + pieces.score[state]
            better = (pieces.token[state] >= 0) & (total > best[end + 1, rows])
            chosen = rows[better]
            best[end + 1, chosen], came[end + 1, chosen] = total[better], start
            by[end + 1, chosen] = pieces.token[state[better]]
    # From the end back, all stretches at once; tokens fill their rows from the right.
    filled, place = np.zeros((count, longest), np.int32), np.full(count, longest, np.int64)
    rows, end = np.flatnonzero(lengths), lengths[lengths > 0].copy()
    while len(rows):
        place[rows] -= 1
        filled[rows, place[rows]] = by[end, rows]
        end = came[end, rows].astype(np.int64)
        rows, end = rows[end > 0], end[end > 0]
    result: list[np.ndarray] = [None] * count
    for row, original in enumerate(order):
        result[original] = filled[row, place[row] :].copy()
    return result


class Encoder:
    """Encodes texts and remembers the tokens of the stretches it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, np.ndarray] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Tokens of each text; a few texts are cut into stretches at a time."""
        found = []
        for begin in range(0, len(texts), _TEXTS_AT_ONCE):
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            part = texts[begin : begin + _TEXTS_AT_ONCE]
            cut = [None if text is None else _STRETCH.findall(" " + text) if text else [] for text in part]
            self._learn({x for own in cut if own for x in own if x not in self.known})
            known = self.known
            found += [
                None if own is None else np.concatenate([known[x] for x in own]) if own else np.zeros(0, np.int32)
                for own in cut
            ]
        return found

    def _learn(self, fresh: set[str]) -> None:
        # A marker that stands in the text itself must come back as such: it is spelled in bytes.
        short, long = [], []
        for stretch in fresh:
            (long if len(stretch) > _SIDE_BY_SIDE else short).append(stretch)
        short.sort(key=len)
        for begin in range(0, len(short), _STRETCHES_AT_ONCE):
            part = short[begin : begin + _STRETCHES_AT_ONCE]
            self.known.update(zip(part, best_cuts(self.pieces, [x.encode("utf-8", "replace") for x in part])))
        for stretch in long:
            self.known[stretch] = np.array(best_cut(self.pieces, stretch.encode("utf-8", "replace")), np.int32)


def decode(pieces: Pieces, tokens) -> str | None:
    """Text of a row of tokens."""
    if tokens is None:
        return None
    return b"".join(map(pieces.spelling.__getitem__, np.asarray(tokens).tolist())).decode("utf-8", "replace")[1:]


def tokenised(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``tokens``, ``n_tokens`` and whether decoding gives the text back.

    The tokens of a null text are null, those of an empty one are an empty array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in batches:
            # Small slices go out as soon as they are ready, so that long texts do not pile up.
            for begin in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(begin, _TEXTS_AT_ONCE)
                texts = part.column("text").to_pylist()
                rows = encoder.encode(texts)
                restored = [decode(pieces, row) == text for row, text in zip(rows, texts)]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "tokens": pa.array(rows, pa.list_(pa.int32())),
                    "n_tokens": pa.array([0 if row is None else len(row) for row in rows], pa.int32()),
                    "restored": pa.array(restored),
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, tokens array<int>, n_tokens int, restored boolean"
    )
