"""Functions on single texts against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import xxhash

from ordermesh.llm.balanced_mix import fly, land
from ordermesh.llm.near_documents import segment_keys, simhash
from ordermesh.llm.personal_data import find_spans, passes_luhn, passes_mod_97
from ordermesh.llm.quality_network import score, train
from ordermesh.llm.statistic_outliers import text_counts
from ordermesh.llm.toxicity_chain import chances, train_chain
from ordermesh.llm.unigram_pieces import Encoder, best_cut, build_pieces, decode
from ordermesh.llm.warc_members import split_records

TEXTS = [None, "", " \n\t ", "one", "A b\nA b\n\nc d e f g h i j k l", "ÀÉ x\u0085y " * 40, "a" * 5000, "# $ & | <>"]


def test_simhash_takes_the_majority_of_each_bit():
    for text in [*TEXTS, "the cat sat on the mat and the cat sat on the mat"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash(text, 4) % 2**64 == wanted


def test_prints_up_to_four_bits_apart_share_a_key():
    choose = random.Random(5)
    for _ in range(400):
        first = choose.getrandbits(64)
        second = first
        for bit in choose.sample(range(64), choose.randint(0, 4)):
            second ^= 1 << bit
        where, keys = segment_keys(np.array([first, second], np.uint64).view(np.int64))
        assert set(keys[where == 0]) & set(keys[where == 1])


def test_counts_match_a_plain_version():
    text = "w1 w2 w3 w4 w5 w6 w7 w8 X\nw1 w2 w3 w4 w5 w6 w7 w8\nsame | line\nsame | line\n\n"
    words = text.split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert text_counts(text)[:5] == (len(words), sum(map(len, words)), 2, 1, len(repeated))
    assert all(len(text_counts(text)) == 7 for text in TEXTS)


def test_spans_match_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    choose = random.Random(3)
    for _ in range(3000):
        text = "".join(choose.choices("ab1.@%- _é", k=30))
        assert [s[1:] for s in find_spans(text)[0] if s[0] == "email"] == [m.span() for m in email.finditer(text)]
    text = "pay 4111-1111 1111 1111 or call +1 (555) 010-9999, from 10.0.0.255 not 10.0.0.256"
    assert find_spans(text)[0] == [("ip", 56, 66), ("card", 4, 23), ("phone", 32, 49)]
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432")
    assert find_spans("account GB82 WEST 1234 5698 7654 32")[1] == [("iban", 8, 35)]
    # Sample numbers of the standard, made to stand before words in capitals and other numbers.
    assert find_spans("IBAN BE68 5390 0754 7034 BIC KREDBEBB")[1] == [("iban", 5, 24)]
    assert find_spans("IBAN BE68539007547034 KREDBEBB AB12 3456 7891 BE68 5390 0754 7034")[1] == [
        ("iban", 5, 21), ("iban", 46, 65)
    ]
    assert find_spans("0" * 9000 + ".0.0.0")[0][0][0] == "ip"


def test_tokens_have_the_best_score_and_decode_exactly():
    words = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "é", "▁▁"]
    pieces = build_pieces({256 + i: (w, -1.0 - i / 7) for i, w in enumerate(words)}, list(range(256)), 300)
    texts = [*TEXTS, "abba ba  ab", "▁ab �", "\n a\n", "ab" * 50]
    for text, tokens in zip(texts, Encoder(pieces).encode(texts)):
        assert decode(pieces, tokens) == text
    known = {w.replace("▁", " "): -1.0 - i / 7 for i, w in enumerate(words)}

    def best(rest: str) -> float:
        return max((s + best(rest[len(w) :]) for w, s in known.items() if rest.startswith(w)), default=0 if not rest else -1e9)

    for text in (" abba", " ab", " baab"):
        found = sum(known[pieces.spelling[t].decode()] for t in best_cut(pieces, text.encode()))
        assert abs(found - best(text)) < 1e-9


def test_balancing_keeps_totals_and_leaves_two_open():
    random_numbers = np.random.default_rng(1)
    sizes, chances_before = random_numbers.integers(0, 900, 500), np.full(500, 0.3)
    moved = fly(chances_before, sizes)
    assert abs(moved.sum() - 150) < 1e-6 and abs(moved @ sizes - chances_before @ sizes) < 1e-3
    assert ((moved > 1e-9) & (moved < 1 - 1e-9)).sum() <= 2
    assert set(land(moved, sizes)) <= {0.0, 1.0}


def test_classifiers_learn_from_small_samples():
    choose = random.Random(2)
    prose = lambda: " ".join(choose.choices(["river", "stone", "light", "walks", "under"], k=60))
    good, bad = [prose() for _ in range(80)], [prose().upper().replace(" ", "!! ") for _ in range(80)]
    network = train(good[:60] + bad[:60], [1] * 60 + [0] * 60)
    assert min(score(network, x) for x in good[60:]) > 0.7 > max(score(network, x) for x in bad[60:])
    assert all(0 <= score(network, text) <= 1 for text in TEXTS)
    rude = [prose() + " dunce" for _ in range(60)]
    labels = np.array([[0, 0]] * 60 + [[1, 1]] * 60)
    chain = train_chain(good[:60] + rude, labels, ["insult", "toxic"])
    assert chances(chain, prose() + " Dunce!")[1] > 0.5 > chances(chain, prose())[1]
    assert all(((0 <= chances(chain, text)) & (chances(chain, text) <= 1)).all() for text in TEXTS)


def test_records_are_split_at_any_boundary():
    record = lambda body: b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    whole = [record(b""), record(b"a\r\n\r\nb"), record(hashlib.sha256(b"x").digest() * 9)]
    stream = b"".join(whole)
    for size in (1, 7, 1000):
        assert list(split_records(stream[i : i + size] for i in range(0, len(stream), size))) == whole


def test_added_spans_keep_clear_of_all_others():
    chosen = random.Random(3)
    parts = ["call 555-123-4567", "+1 555 123 4567", "ssn 123-45-6789", "4111 1111 1111 1111", "BE68 5390 0754 7034", "-", " ", "1.2.3.4"]
    for _ in range(500):
        base, spans = find_spans("".join(chosen.choice(parts) + chosen.choice(["", " ", ", "]) for _ in range(12)))
        assert spans[: len(base)] == base
        for place in range(len(base), len(spans)):
            _, start, end = spans[place]
            assert all(b <= start or end <= a for _, a, b in spans[:place])


def test_many_numbers_in_one_text_take_seconds():
    began = time.monotonic()
    base, spans = find_spans("call 555-123-4567 or +12125550199; " * 50_000)
    assert (len(base), len(spans)) == (50_000, 100_000)
    assert time.monotonic() - began < 30
