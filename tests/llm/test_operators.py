"""Corpus operators on small tables with nulls, repeats and odd texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import string
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermesh.llm.balanced_mix import mix
from ordermesh.llm.fuzzy_lines import without_repeated_lines
from ordermesh.llm.groups import connected_groups
from ordermesh.llm.multiset_hash import combine, edited_fingerprints, likeness, paragraph_hashes, vector
from ordermesh.llm.near_documents import near_duplicates, simhash
from ordermesh.llm.personal_data import personal_data
from ordermesh.llm.shared import noted_tables
from ordermesh.llm.statistic_outliers import robust_outliers
from ordermesh.llm.warc_members import archived_pages

LONG = " ".join(f"word{i}" for i in range(400))
ROWS = [
    (1, LONG, "en", "a", "x"), (2, LONG, "en", "a", "x"), (3, LONG + " end", "en", None, None), (4, None, None, "b", "x"),
    (5, "", "en", "b", "x"), (6, "short text", "en", "b", "x"), (7, "line one here\nline two there\n\nline one here", "de", "c", "x"),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, size string")


def test_groups_are_connected(spark):
    links = [(1, 2), (2, 3), (3, 4), (9, 8), (8, 7), (5, 5), (4, 1)]
    found = connected_groups(spark.createDataFrame(links, "low long, high long"))
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 7), (9, 7)}


def test_near_duplicates_match_all_pairs(documents):
    prints = {row[0]: simhash(row[1], 4) % 2**64 for row in ROWS}
    group = {i: i for i in prints}
    for _ in ROWS:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents).collect()} == group
    assert near_duplicates(documents.limit(0)).count() == 0


def test_edited_texts_take_from_the_next_document(documents):
    texts = {row[0]: row[1] or "" for row in ROWS}
    found = {r.doc_id: r for r in edited_fingerprints(documents).collect()}
    for i, text in texts.items():
        following = texts[i - 1 if i > 1 else 7]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint
    assert found[2].near_next == 1.0 and edited_fingerprints(documents.limit(0)).count() == 0


def test_mix_comes_near_its_targets_and_is_repeatable(documents):
    first, again = ({r.doc_id: r for r in mix(documents).collect()} for _ in range(2))
    assert first == again and len(first) == len(ROWS)
    assert sum({r.source_size: r.target for r in first.values()}.values()) > 0
    assert all(0 <= r.times <= 3 for r in first.values()) and mix(documents.limit(0)).count() == 0


def test_only_the_first_of_near_lines_stays(documents):
    kept = {r.doc_id: r.text for r in without_repeated_lines(documents).collect()}
    assert kept[1] == LONG and kept[2] == "" and kept[4] is None
    assert kept[7] == "line one here\nline two there\n"
    assert without_repeated_lines(documents).columns == documents.columns


def test_lines_in_other_words_go_and_repeated_phrases_do_not_link_lines(spark):
    # Made-up lines: a copy with another short word, and two that share only a phrase said over and over.
    line = " ".join(f"word{i}" for i in range(30))
    phrase = " again and again" * 60
    other = " ".join(f"term{i}" for i in range(30))
    rows = [(1, line + " at end"), (2, line + " in end"), (3, line + phrase), (4, other + phrase), (5, "of a to")]
    kept = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == dict(rows) | {2: ""}


def test_lines_with_one_word_changed_or_added_go(spark):
    # Made-up lines of 27 words with one replaced, and of six words with one more.
    rows = []
    for i in range(20):
        words = [f"word{i}x{j}" for j in range(27)]
        short = " ".join(f"term{i}x{j}" for j in range(6))
        rows += [(i, " ".join(words) + "\n" + short), (100 + i, " ".join(words[:9] + ["changed"] + words[10:]) + "\n" + short + " added")]
    kept = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {i: text if i < 100 else "" for i, text in rows}


def test_rules_and_personal_data_return_every_document(documents):
    rules = {r.doc_id: r for r in robust_outliers(documents).collect()}
    assert len(rules) == len(ROWS) and rules[4].base_failed and not rules[6].kept and not rules[1].base_failed
    assert {r.spans for r in personal_data(documents).collect()} == {""}


def test_small_sources_are_judged_by_their_whole_language(spark):
    # Made-up texts: a large clean source, and small ones of shouted words, in a language and without one.
    choose = random.Random(5)
    words = ["".join(choose.choices("abcdefghijklmnop", k=choose.randint(2, 9))) for _ in range(3000)]
    text = lambda: " ".join(choose.choices(words, k=80))
    shouted = lambda: text().upper().replace(" ", "!! ")
    rows = [(i, text(), "en", "large") for i in range(300)]
    rows += [(i, shouted(), "en", "small") for i in range(300, 350)]
    rows += [(350, shouted(), None, None), (351, text(), None, None), (352, text(), "en", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in robust_outliers(frame).collect() if r.kept}
    assert not kept & set(range(300, 351)) and {351, 352} <= kept and len(kept) > 290


def test_archives_give_back_every_page(spark):
    html = ["<p>a</p>", None, "<p>a</p>", "é\r\n\r\nWARC/1.0", ""]
    rows = [(i, f"http://example.com/{i}", text) for i, text in enumerate(html)]
    found = {r.page_id: r for r in archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert found[i].payload_bytes == len(data)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in found.items()} == {0: None, 1: None, 2: 0, 3: None, 4: 1}
    assert found[2].record_type == "revisit" and found[0].record_type == "response"


def test_every_row_is_a_document_of_its_own(spark):
    # Made-up rows with shared and missing ids, and a column named like one that the operator uses itself.
    rows = [(1, "a\nb", 5), (1, "b\nc", 6), (None, "c\nd\n\nd", 7), (None, None, 8), (2, "x y", 9), (2, "x y", 9), (2, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _row long").withColumnRenamed("_row", "row")
    found = without_repeated_lines(frame)
    texts = sorted(((r.row, r.text) for r in found.collect()), key=repr)
    assert found.columns == ["doc_id", "text", "row"]
    assert texts == sorted([(5, "a\nb"), (6, "c"), (7, "d\n"), (8, None), (9, "x y"), (9, ""), (0, "")], key=repr)


def test_line_removal_stores_no_copy_of_the_texts(spark):
    # Made-up texts that do not compress.
    choose = random.Random(7)
    rows = [(i, "".join(choose.choices(string.ascii_letters + string.digits, k=50_000))) for i in range(40)]
    folders = []
    with noted_tables(folders):
        assert without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 40
    stored = sum(file.stat().st_size for folder in folders for file in Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert folders and 0 < stored < 500_000


def test_near_lines_without_spaces_go(spark):
    # Made-up lines in a script that does not separate words; the second has one other character.
    line = "".join(chr(0x0E01 + i * 7 % 40) for i in range(60))
    rows = [(1, line), (2, line[:30] + "x" + line[31:]), (3, line[::-1])]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: line, 2: "", 3: line[::-1]}


def test_lines_match_a_grouping_of_all_pairs(spark):
    choose = random.Random(8)
    word = lambda: "".join(choose.choices("abcdefgh", k=choose.randint(2, 9)))
    lines = [[word() for _ in range(choose.randint(4, 30))] for _ in range(40)]
    for line in lines[:]:
        changed = list(line)
        for _ in range(choose.choice([1, 1, len(line) // 3 + 1])):
            changed[choose.randrange(len(line))] = word()
        lines.append(changed)

    def near(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1] <= 0.2 * max(len(a), len(b)) + 1e-6

    group = list(range(len(lines)))
    for _ in lines:
        group = [min(group[j] for j in range(len(lines)) if near(lines[i], lines[j])) for i in range(len(lines))]
    frame = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in without_repeated_lines(frame).collect() if r.text}
    wanted = {i for i, first in enumerate(group) if i == first}
    assert wanted <= found and len(found - wanted) <= 0.1 * (len(lines) - len(wanted))


def test_paragraphs_can_be_added_and_removed(spark):
    # Lines are made up for the test; some repeat.
    pick = random.Random(5)
    lines = [f"line {i}" for i in range(400)]
    rows = []
    for size in [0, 1, 2, 5, 20, 100, 300]:
        for shared in {0, size // 2, size}:
            chosen = pick.sample(lines, min(400, 2 * size - shared))
            left, right = chosen[:size], chosen[size - shared :]
            rows.append(("\n".join(left), "\n".join(right), "\n \n".join(pick.sample(right + left, len(left + right)))))
    rows.append(("a\na\nb", "a\n", "a\nb\na\na"))
    texts = spark.createDataFrame(rows, "a string, b string, both string")
    a, b, both = (vector(paragraph_hashes(F.col(name))) for name in texts.columns)
    found = texts.select("a", "b", a.alias("va"), b.alias("vb"), both.alias("vboth")).select(
        "a", "b", (combine(F.col("va"), F.col("vb")) == F.col("vboth")).alias("added"),
        (combine(F.col("vboth"), F.col("vb"), -1) == F.col("va")).alias("removed"),
        likeness(F.col("va"), F.col("vb")).alias("likeness"),
    ).collect()
    for row in found:
        assert row.added and row.removed
        left, right = (Counter(line for line in text.split("\n") if line) for text in (row.a, row.b))
        all_lines = left.total() + right.total()
        share = 2 * (left & right).total() / all_lines if all_lines else 1.0
        assert abs(row.likeness - share) <= (0 if all_lines <= 4 else 0.3), row


def test_an_edited_text_has_the_fingerprint_of_its_lines(spark):
    texts = ["one\ntwo\nthree\nfour", "", None, "no line break here", "\n\nä\n𝄞𝄞\nx\n", "ends\n"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in edited_fingerprints(documents).collect()}
    edited = []
    for number, text in enumerate(texts):
        half, following = len(text or "") // 2, texts[number - 1] or ""
        edited.append((number, (text or "")[: len(text or "") - half] + following[:half]))
    again = edited_fingerprints(spark.createDataFrame(edited, "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint for r in again} == {n: r.edited_fingerprint for n, r in found.items()}
