"""Spelling variants, languages and the conversation trie against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ordermesh.llm import spelling_variants as spelling
from ordermesh.llm.conversation_trie import conversation_trie, numbered_turns, subtree_sums
from ordermesh.llm.language_id import fit_languages, with_language


def edits(word: str, letters: str = "abé") -> set[str]:
    """All words one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters}
    return (found | {a + x + b[1:] for a, b in cuts if b for x in letters}) - {word}


@pytest.mark.parametrize("most_shared", [100, 2])
def test_variants_match_all_edits_of_each_word(spark, monkeypatch, most_shared):
    monkeypatch.setattr(spelling, "MOST_SHARED", most_shared)
    choose = random.Random(4)
    counts = {"".join(choose.choices("abé", k=choose.randint(7, 10))): choose.choice([1, 2, 3, 40, 500]) for _ in range(600)}
    counts |= {"a" * 5000: 2, "a" * 4999: 30, "short": 90}
    occurrences = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()] + [(None, 3, None)], "word string, times int, n string")
    exploded = occurrences.selectExpr("word", "n", "explode(sequence(1, times)) as root")
    found = {r.word: r for r in spelling.spelling_variants(exploded).collect()}
    known = {w: n for w, n in counts.items() if n > 1 and len(w) > 6}
    near = {w: (edits(w) if len(w) < 50 else {"a" * 4999, "a" * 5000} - {w}) & known.keys() for w in known}
    best = {w: min(others, key=lambda x: (-known[x], x)) for w, others in near.items() if others}
    form = {w: x for w, x in best.items() if known[x] >= 10 * known[w]}
    last = lambda w: last(form[w]) if w in form else w
    assert found.keys() == known.keys() and any(form.get(x) for x in form.values())
    for w, r in found.items():
        assert tuple(r) == (w, form.get(w), last(w), known[w], len(near[w]), known.get(form.get(w)))
    assert spelling.spelling_variants(exploded.limit(0)).count() == 0


def test_words_keep_their_accents(spark):
    rows = spark.createDataFrame([("Ça VA, Éa-x2y",), (None,), ("",)], "text string")
    found = [r[0] for r in rows.select(spelling.lettered_words(rows.text)).collect()]
    assert found == [["Ça", "va", "Éa", "x", "y"], [], []]


def test_languages_of_unseen_texts(spark):
    choose = random.Random(1)
    stems = {"xx": ["thor", "ing", "ough", "wen"], "yy": ["eau", "ment", "çon", "lle"]}
    word = lambda lang: "".join(choose.choices(stems[lang], k=3))
    rows = [(i, " ".join(word(lang) for _ in range(30)), lang, "x") for i, lang in enumerate(["xx", "yy"] * 60)]
    learned = spark.createDataFrame(rows + [(None, None, "xx", None), (5, "12", None, None)], "doc_id long, text string, lang string, score string")
    model = fit_languages(learned)
    texts = [(1, word("xx"), "xx"), (2, word("yy") + "q", "yy"), (2, word("yy").upper(), "yy"), (3, None, "und"), (4, "", "und"), (5, "12 ² _ !", "und")]
    texts += [(None, " ".join(word("xx") for _ in range(100_000)), "xx"), (7, "thor" * 300_000, "xx")]
    found = with_language(spark.createDataFrame(texts, "doc_id long, text string, lang_pred string"), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in found] == [(i, lang) for i, _, lang in texts]
    assert all(0 <= r.score <= 1 for r in found)
    empty = with_language(learned.limit(3), fit_languages(learned.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in empty} == {("und", 0.0)}


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        own = [totals[x] for x in children[node]]
        totals[node] = (sum(x[0] for x in own) or 1, sum(x[1] for x in own) + (len(members[node]) - 1) * words)
        if node:
            children[node[:-1]].append(node)
    return {
        (
            members[x][0], len(x), members[x[:-1]][0] if x else None, len(members[x]), len(children[x]), *totals[x],
            hashlib.sha256(",".join(str(i) for i in members[x] if len(talks[i]) == len(x)).encode()).hexdigest(),
        )
        for x in members
    }


def test_trie_matches_a_plain_one(spark):
    choose = random.Random(2)
    talks = {i: [("user", choose.choice(["hi", "so it is", ""])) for _ in range(choose.randint(1, 6))] for i in range(9990, 10060)}
    talks |= {3: [("user", f"turn {i}") for i in range(150)], 4: [("user", f"turn {i}") for i in range(90)]}
    rows = [(i, place or None, role, text or None, "x") for i, turns in talks.items() for place, (role, text) in enumerate(turns)]
    choose.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", None)], "conv_id long, turn int, role string, text string, place string")
    assert {tuple(r) for r in conversation_trie(numbered_turns(turns)).collect()} == plain_trie(talks)
    # A conversation without any turn belongs to the root alone.
    members = spark.createDataFrame([(i,) for i in [*talks, 1]], "conv_id long")
    assert {tuple(r) for r in conversation_trie(numbered_turns(turns), members).collect()} == plain_trie(talks | {1: []})
    assert conversation_trie(numbered_turns(turns.limit(0))).count() == 0


def test_repeated_turns_count_as_often_as_they_stand(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a b")] * 3 + [(2, 1, "user", "a b")], "conv_id int, turn int, role string, text string")
    found = {r.depth: (r.n_convs, r.saved_tokens) for r in conversation_trie(numbered_turns(turns)).collect()}
    assert found == {0: (2, 2), 1: (2, 2), 2: (1, 0), 3: (1, 0)}


def test_subtree_sums_of_random_trees(spark):
    choose = random.Random(3)
    up = {0: None} | {i: choose.choice([i - 1, i - 1, i - 1, choose.randrange(i)]) for i in range(1, 300)}
    depth, sums = {}, {i: i for i in up}
    for i, parent in up.items():
        depth[i] = depth[parent] + 1 if parent is not None else 0
    for i in sorted(up, key=lambda x: -depth[x]):
        if up[i] is not None:
            sums[up[i]] += sums[i]
    rows = [(i, parent, depth[i], sum(x == i for x in up.values()), i) for i, parent in up.items()]
    nodes = spark.createDataFrame(rows, "node long, up long, depth long, children long, worth long")
    assert {r.node: r.worth for r in subtree_sums(nodes, ["worth"]).collect()} == sums
