"""Tests for removing lines that match a recurring template, regardless of their variable fields."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from swapbars.llm import queries
from swapbars.llm.line_templates import drop_recurring_lines, find_recurring_lines
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpora import documents, random_text, split_words


def reference_dropped_lines(texts: dict[int, str]) -> dict[int, list[int]]:
    """Return the indices of each document's recurring lines, using a dictionary-based parse tree."""
    leaves = defaultdict(list)
    occurrences_by_template = defaultdict(list)
    for doc_id, text in texts.items():
        for line_number, line in enumerate(text.split("\n")):
            tokens = tuple(
                "<*>" if re.search("[0-9@]|://", word) else word
                for word in split_words(line)
            )
            leaves[len(tokens), tokens[:2]].append((doc_id, line_number, tokens))
    for (n_tokens, _), lines in leaves.items():
        support = Counter(
            indexed_token
            for _, tokens in {(row[0], row[2]) for row in lines}
            for indexed_token in enumerate(tokens)
        )
        for doc_id, line_number, tokens in lines if n_tokens else ():
            supports = [support[indexed_token] for indexed_token in enumerate(tokens)]
            cluster_support = sorted(supports, reverse=True)[
                math.ceil(n_tokens * 60 / 100) - 1
            ]
            template = tuple(
                token if n >= 5 and 2 * n > cluster_support else "<*>"
                for token, n in zip(tokens, supports)
            )
            if cluster_support >= 5 and set(template) != {"<*>"}:
                occurrences_by_template[template].append((doc_id, line_number))
    recurring = {
        occurrence
        for occurrences in occurrences_by_template.values()
        if len({doc_id for doc_id, _ in occurrences}) >= 5
        for occurrence in occurrences
    }
    return {
        n: [line for line in range(text.count("\n") + 1) if (n, line) in recurring]
        for n, text in texts.items()
    }


def test_generalizes_templates_and_preserves_prose_in_the_same_leaf(
    spark, either_strategy
):
    # The bylines and email addresses are synthetic.
    rng = random.Random(20)
    names = random_text(rng, 6).split()
    topics = random_text(rng, 6).split()
    bodies = [
        [random_text(rng, 12), "", f"Posted by {random_text(rng, 5)}", f"{n} {n + 1}"]
        for n in range(60)
    ]
    rows = []
    for n, lines in enumerate(bodies):
        byline = f"Posted by {rng.choice(names)} in the\tcategory  {rng.choice(topics)}"
        footer = (
            f" Page {n} of 60\r"
            if n >= 6
            else f"Posted by mail, write to user{n}@example.org today"
        )
        rows.append((n, "\n".join([byline, *lines, footer])))
    docs_df = documents(spark, rows)
    assert to_sorted_tuples(drop_recurring_lines(docs_df)) == [
        (n, 6, 2, [0, 5], "\n".join(lines)) for n, lines in enumerate(bodies)
    ]
    assert set(
        to_sorted_tuples(find_recurring_lines(docs_df), "template", "n_documents")
    ) == {
        ("Posted by <*> in the category <*>", 60),
        ("Posted by mail, write to <*> today", 6),
        ("Page <*> of <*>", 54),
    }


def test_counts_each_document_once_and_preserves_edge_case_rows(spark):
    long_line = random_text(random.Random(21), 30_000)
    rows = [(n, f"in five\nin four\nin four\n{long_line}") for n in (None, 1, 2, 3, 3)]
    rows += [
        (4, "in five\n" * 50_000 + f"{long_line}\nlast"),
        (4, "same id"),
        (5, None),
        (6, ""),
    ]
    cleaned = to_sorted_tuples(
        drop_recurring_lines(documents(spark, rows)),
        "doc_id",
        "n_lines",
        "n_dropped",
        "clean_text",
    )
    assert cleaned[:5] == [(n, 4, 2, "in four\nin four") for n in (None, 1, 2, 3, 3)]
    assert cleaned[5:] == [
        (4, 1, 0, "same id"),
        (4, 50_002, 50_001, "last"),
        (5, 0, 0, ""),
        (6, 0, 0, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).isEmpty()


def test_removes_common_lines_and_preserves_unique_lines_in_sample_documents(
    spark, sample_tables, sample_documents
):
    lines_by_doc = {row["doc_id"]: row["text"].split("\n") for row in sample_documents}
    document_frequency = Counter(
        line for lines in lines_by_doc.values() for line in set(lines)
    )
    cleaned = to_dicts(queries.without_template_lines(spark, sample_tables))
    remaining_lines = {
        line for row in cleaned for line in row["clean_text"].split("\n")
    }
    unique_line_retained = [
        line in remaining_lines for line, n in document_frequency.items() if n == 1
    ]
    assert len(cleaned) == len(lines_by_doc) and all(
        document_frequency[line] < 5 for line in remaining_lines
    )
    expected = reference_dropped_lines(
        {row["doc_id"]: row["text"] for row in sample_documents}
    )
    assert {row["doc_id"]: row["dropped_lines"] for row in cleaned} == expected
    assert sum(unique_line_retained) > 0.97 * len(unique_line_retained)
