"""Tests that duplicate lines, paragraphs and passages are removed and their first occurrences are kept."""

import random
import re
from collections import Counter
from itertools import groupby, pairwise

import pytest

from tabclass.llm import queries, repeats
from tabclass.llm.repeats import DedupUnitConfig, remove_duplicate_passages
from tabclass.llm.words import mix64, scan
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, make_edge_case_table, generate_text, table

LINE_UNITS = DedupUnitConfig(max_words=None, min_words=1)


def deduplicate_lines(docs):
    seen = set()
    for doc_id, text in sorted(docs):
        unique_lines = []
        for line in text.splitlines(keepends=True):
            words = tuple(re.findall(r"[^\W_]+", line.lower()))
            unique_lines += [] if words in seen else [line]
            seen.add(words)
        yield doc_id, "".join(unique_lines)


def split_words(text):
    return tuple(re.findall(r"[^\W_]+", text.lower()))


def split_fragments(words):
    hashes = scan([" ".join(words)]).hashes
    bigram_hashes = mix64(hashes[:-1] + 3 * hashes[1:]).tolist()
    boundaries = {
        1 + min(range(i, i + 15), key=bigram_hashes.__getitem__)
        for i in range(len(words) - 15)
    }
    return [
        words[start:end]
        for start, end in pairwise([0, *sorted(boundaries), len(words)])
    ]


def deduplicate_fragments(docs):
    """Yield each document's ID, remaining words and removed word count under the default deduplication config."""
    lines_by_doc = {
        doc_id: list(filter(None, map(split_words, text.split("\n"))))
        for doc_id, text in sorted(docs)
    }
    line_counts = Counter(
        line for doc_lines in lines_by_doc.values() for line in doc_lines
    )
    prefix_counts = Counter(
        line[:n] for line in line_counts.elements() for n in (1, 2, 3) if n < len(line)
    )
    seen_lines, seen_fragments = set(), set()
    for doc_id, doc_lines in lines_by_doc.items():
        tagged_words, remaining_words = [], []
        for line in doc_lines:
            drop_line = line in seen_lines and line_counts[line] >= prefix_counts[line]
            seen_lines.add(line)
            for fragment in split_fragments(line):
                tagged_words += [
                    (fragment in seen_fragments, drop_line, word) for word in fragment
                ]
                seen_fragments.add(fragment)
        for is_duplicate, [*run] in groupby(
            tagged_words, lambda tagged_word: tagged_word[0]
        ):
            if not is_duplicate or len(run) < 20:
                remaining_words += [word for _, drop_line, word in run if not drop_line]
        yield doc_id, " ".join(remaining_words), len(tagged_words) - len(
            remaining_words
        )


@pytest.mark.parametrize("is_huge", [False, True])
def test_default_config_matches_brute_force(spark, sample_dir, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    docs = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    rows = queries.documents_without_repeats(spark, sample_dir).collect()
    actual = [
        (row.doc_id, " ".join(split_words(row.text)), row.n_removed_words)
        for row in rows
    ]
    assert_rows(actual, deduplicate_fragments(docs))


@pytest.mark.parametrize(("kind", "end"), [("line", "\n"), ("paragraph", "\n\n")])
def test_removes_boilerplate_of_any_length_between_unique_lines(spark, kind, end):
    footers = [" ".join(f"w{n}x{i}" for i in range(n)) for n in range(1, 26)]
    parts = [
        (generate_text(i, 12), footer, generate_text(100 + i, 12))
        for i, footer in enumerate(footers * 3)
    ]
    result = remove_duplicate_passages(
        table(spark, enumerate(map(end.join, parts))), DedupUnitConfig(kind)
    )
    unchanged = [(end.join(doc_parts), 0) for doc_parts in parts[:25]]
    deduplicated = [
        (before + end + after, len(footer.split()))
        for before, footer, after in parts[25:]
    ]
    assert_rows(result.select("text", "n_removed_words"), unchanged + deduplicated)


def test_common_phrase_is_removed_only_within_duplicate_passage(spark):
    lines = [f"Then {generate_text(i, 12)}" for i in range(4)]
    first = f"{lines[0]}\nThen\n{lines[1]}\nShare"
    second = f"{lines[2]}\nThen\n{lines[3]}\nShare"
    result = remove_duplicate_passages(table(spark, enumerate([first, second, first])))
    assert_rows(
        result.select("doc_id", "text"),
        [(0, first), (1, second.removesuffix("Share")), (2, "")],
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_line_deduplication_matches_sequential_scan(
    spark, sample_dir, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    docs = queries.read_documents(spark, sample_dir).select("doc_id", "text")
    assert_rows(
        remove_duplicate_passages(docs, LINE_UNITS).select("doc_id", "text"),
        deduplicate_lines(docs.collect()),
    )


def test_ignores_case_and_punctuation_and_reports_original_offsets(spark):
    docs = table(
        spark,
        [(1, "Écrit ici.\nOnce"), (2, "\U0001f600 new\n  écrit, ICI!\nmore\nMore")],
    )
    expected = [
        (1, "Écrit ici.\nOnce", 0, []),
        (2, "\U0001f600 new\nmore\n", 3, [(6, 20), (25, 29)]),
    ]
    assert_rows(remove_duplicate_passages(docs, LINE_UNITS), expected)


def test_paragraph_matching_ignores_line_wrapping(spark):
    docs = table(
        spark, [(1, "one two\nthree\n\nfour"), (2, "one\ntwo three\n \nfour\nfive")]
    )
    result = remove_duplicate_passages(
        docs, DedupUnitConfig("paragraph", max_words=None, min_words=1)
    )
    assert result.filter("doc_id = 2").first().text == "four\nfive"


def test_orders_by_rank_column_then_doc_id_with_nulls_last(spark):
    rows = [
        (1, "same", None),
        (2, "same", "2024"),
        (3, "same", "2023"),
        (4, "same", "2023"),
    ]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, crawled STRING")
    assert_rows(
        remove_duplicate_passages(docs, LINE_UNITS, "crawled")
        .filter("text != ''")
        .select("doc_id"),
        [(3,)],
    )


def test_detects_every_fifty_word_duplicate_within_a_line(spark):
    rng = random.Random(4)

    def pad_passage(passage):
        return f"{generate_text(rng.random(), rng.randint(1, 40))} {passage} {generate_text(rng.random(), 30)}"

    long_texts = [pad_passage(generate_text(i % 200, 50)) for i in range(400)]
    short_texts = [pad_passage(generate_text(500, 15)) for _ in range(50)]
    rows = (
        remove_duplicate_passages(table(spark, enumerate(long_texts + short_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rows if row.removed] == list(range(200, 400))
    for row in rows[200:400]:
        [(start, end)] = row.removed
        assert long_texts[row.doc_id][start:end] in rows[row.doc_id - 200].text
        assert row.text == long_texts[row.doc_id][:start] + long_texts[row.doc_id][end:]


def test_lines_are_deduplicated_map_side_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(repeats, "checkpoint", lambda df: df)
    plan = get_physical_plan(
        repeats.find_duplicate_spans(table(spark, [(1, "line"), (2, "line")]))
    )
    assert re.search(
        "Exchange hashpartitioning.digest.*\n.*WindowGroupLimit .* 1, Partial", plan
    )


def test_edge_case_rows_and_empty_table(spark):
    expected = [
        (doc_id, "" if doc_id == 5 else text) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        remove_duplicate_passages(make_edge_case_table(spark)).select("doc_id", "text"),
        expected,
    )
    assert remove_duplicate_passages(table(spark, [])).collect() == []
