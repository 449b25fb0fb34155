"""Tests for rule-based line removal, document filtering by text loss, and counts against a reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from swapbars.llm import queries
from swapbars.llm.line_rules import (
    COUNT_COLUMNS,
    RULE_NAMES,
    LineFilterConfig,
    clean_lines,
)
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    read_sample_rows,
    split_words,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def reference_cleaning(rows) -> list[tuple]:
    """Return ``doc_id``, ``kept``, the number of lines violating each rule, and the cleaned text per document."""

    def get_edge_indices(lines: list[str]) -> set[int]:
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        return {*nonblank_indices[:3], *nonblank_indices[-3:]}

    line_counts = Counter()
    fingerprints_by_line = defaultdict(list)
    for lines in (
        text.split("\n") for text in {text for _, text in rows if split_words(text)}
    ):
        line_counts.update(lines)
        for i in get_edge_indices(lines):
            fingerprints_by_line[lines[i]].append(
                max((len(line), line) for line in lines if split_words(line))[1][:24]
            )
    headers_and_footers = {
        line
        for line, fingerprints in fingerprints_by_line.items()
        if 2 * len(fingerprints) > line_counts[line]
        and len(set(fingerprints)) >= max(5, len(fingerprints) / 4)
    }

    def find_violated_rule(line: str, is_recurring: bool) -> str | None:
        is_short = len(line) <= 200
        match_threshold = max(2, len(line) / 40)
        label = re.sub(r"^\W+|\W+$", "", line.lower())
        if not split_words(line):
            return None
        if is_recurring or (
            is_short
            and any(phrase in line.lower() for phrase in LineFilterConfig.boilerplate)
        ):
            return "boilerplate"
        if (is_short and label in LineFilterConfig.navigation) or len(
            re.findall("[|•·›]| [>»/] ", line)
        ) >= match_threshold:
            return "navigation"
        is_unterminated = is_short and not line.rstrip().rstrip("\"'”’»)]").endswith(
            tuple(".!?…:;。！？؟।")
        )
        return (
            "punctuation"
            if is_unterminated
            or len(re.findall("[#*$%&|<>!?]{2,}", line)) >= match_threshold
            else None
        )

    def clean_document(text: str) -> tuple:
        lines = text.split("\n")
        recurring_indices = {
            i for i in get_edge_indices(lines) if lines[i] in headers_and_footers
        }
        violations = [
            find_violated_rule(line, i in recurring_indices or line in lines[:i])
            for i, line in enumerate(lines)
        ]
        valid_lines = [line for line, rule in zip(lines, violations) if not rule]
        kept = not reference_counts(text)[-1] and 2 * len("".join(valid_lines)) >= len(
            "".join(lines)
        )
        return kept, *map(violations.count, RULE_NAMES), "\n".join(valid_lines)

    return sort_rows((doc_id, *clean_document(text or "")) for doc_id, text in rows)


def collect_cleaning_results(result_df) -> list[tuple]:
    return to_sorted_tuples(
        result_df,
        "doc_id",
        "kept",
        *(f"n_{rule}_lines" for rule in RULE_NAMES),
        "clean_text",
    )


def test_removes_footers_in_any_language_and_preserves_lines_of_duplicate_documents(
    spark, either_strategy
):
    # The footers and near-duplicates are synthetic.
    rng = random.Random(7)
    footers = [
        "Thanks for reading.",
        "Alle Angaben ohne Gewähr.",
        "Merci de votre visite.",
        "Gracias por su visita.",
    ]

    def make_page(*middle_lines: str) -> str:
        return "\n".join(
            line or f"{random_text(rng, 15)}."
            for line in ("", "", "", *middle_lines, "", "", "")
        )

    original = make_page()
    texts = [f"{make_page()}\n\n{footer}" for footer in footers for _ in range(5)]
    unchanged_texts = [
        make_page(footers[0]),
        *(f"Only four.\n{make_page('Yes.', '')}" for _ in range(4)),
        *[make_page()] * 30,
    ]
    unchanged_texts += [*(f"{make_page()}\nYes." for _ in range(5)), make_page("Yes.")]
    unchanged_texts += [
        original.replace(rng.choice(original.split()[:14]), random_text(rng, 1))
        for _ in range(200)
    ]
    rows = list(
        enumerate([*texts, *unchanged_texts, None, "Again.\n\nAgain.\n\nAgain."])
    )
    actual = collect_cleaning_results(clean_lines(documents(spark, rows)))
    assert actual == reference_cleaning(rows)
    assert [row[-1] for row in actual] == [
        *(text.rpartition("\n")[0] for text in texts),
        *unchanged_texts,
        "",
        "Again.\n\n",
    ]


def test_sample_table_cleaning_matches_brute_force(spark, plain_or_odd_tables):
    expected = reference_cleaning(
        read_sample_rows(plain_or_odd_tables, "documents", "doc_id", "text")
    )
    assert (
        collect_cleaning_results(queries.cleaned_lines(spark, plain_or_odd_tables))
        == expected
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \n\n \n",
        "a a a a",
        "a b c",
        "a b c",
        "x\r\nx\nx\r\n",
        "é😀 <b> #1",
        "w x\n" * 400_000,
    ]
    texts += [
        "".join(rng.choices("ab😀| \n\v", k=rng.randrange(200))) for _ in range(100)
    ]
    rows = [*enumerate(texts), (None, "a b c a b c"), (3, "a a a a")]
    actual = to_sorted_tuples(
        clean_lines(documents(spark, rows)), "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert actual == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(
            clean_lines(documents(spark, rows[:2])), "kept", "lost_share", "clean_text"
        )
        == [(False, 0.0, "")] * 2
    )
    assert clean_lines(documents(spark, [])).isEmpty()


def test_removes_invalid_lines_and_preserves_order(spark):
    paragraph = random_text(random.Random(6), 120)
    valid_lines = [
        f"{paragraph}.",
        "",
        'She said: "It costs $5 & more!"\r',
        "Either a | b holds.",
        paragraph[::-1],
    ]
    invalid_lines = [
        "© Example. All Rights Reserved.",
        "Home | News | Shop.",
        "« Next »",
        "A heading",
        "WIN!! NOW!! CASH$$$.",
    ]
    text = "\n".join(line for pair in zip(invalid_lines, valid_lines) for line in pair)
    (row,) = to_dicts(clean_lines(documents(spark, [(1, text)])))
    assert row["clean_text"] == "\n".join(valid_lines) and row["kept"]
    assert [row[f"n_{rule}_lines"] for rule in RULE_NAMES] == [1, 2, 2]
    assert row["lost_share"] == pytest.approx(
        len("".join(invalid_lines)) / len("".join(invalid_lines + valid_lines))
    )


def test_thresholds_are_inclusive(spark):
    fifty_words = " ".join(f"w{n:02}" for n in range(50)) + "."
    half_repeated = " ".join(["x"] * 50) + f" {fifty_words}"
    texts = [
        fifty_words,
        fifty_words[4:],
        f"{fifty_words}\n{'x' * 200}",
        f"{fifty_words}\n{'x' * 200}\ny",
        half_repeated,
        f"x {half_repeated}",
    ]
    results = to_sorted_tuples(
        clean_lines(documents(spark, enumerate(texts))), "doc_id", "base_failed", "kept"
    )
    assert [kept for _, _, kept in results] == [True, False] * 3
    assert [doc_id for doc_id, failed, _ in results if failed] == [1, 5]


def test_sample_table_filtering_agrees_with_quality_labels(
    spark, sample_tables, sample_documents, sample_labels
):
    result_df = queries.cleaned_lines(spark, sample_tables)
    expected = sort_rows(
        (row["doc_id"], *reference_counts(row["text"])) for row in sample_documents
    )
    assert (
        to_sorted_tuples(result_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )
    decisions = to_sorted_tuples(result_df.filter("NOT base_failed"), "doc_id", "kept")
    label_matches = [
        kept == sample_labels[doc_id]["quality"]
        for doc_id, kept in decisions
        if doc_id in sample_labels
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
