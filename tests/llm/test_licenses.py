"""Tests for license detection from common notices and inheritance from the nearest directory."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest

from swapbars.llm.license_templates import (
    DISTINGUISHING_TERM_PATTERN,
    TEMPLATES,
    LICENSE_TEXTS,
)
from swapbars.llm.licenses import scan_licenses
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, random_text


def files(spark, rows):
    """Build a DataFrame from (doc_id, path, text) rows. Paths and copyright holders are synthetic."""
    return documents(
        spark, [(doc_id, text, path) for doc_id, path, text in rows]
    ).withColumnRenamed("lang", "path")


def wrap_license_notice(spdx_id: str, prefix: str = "") -> str:
    notice = f"Copyright 2020 Example Works.\nAll rights reserved.\n\n{textwrap.fill(LICENSE_TEXTS[spdx_id])}"
    return textwrap.indent(notice, prefix, lambda _: True)


def test_distinguishes_similar_licenses_across_comment_styles(spark):
    cases = [
        *(
            (spdx_id, f"{wrap_license_notice(spdx_id, '# ')}\nimport os")
            for spdx_id in LICENSE_TEXTS
        ),
        *(
            (spdx_id, f"/*\n{wrap_license_notice(spdx_id, ' * ')}\n */\nint x;")
            for spdx_id in LICENSE_TEXTS
        ),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0"),
        ("CC-BY-NC-4.0", "Photos licensed under CC BY-NC 4.0."),
        ("CC-BY-4.0", "Photos licensed under CC BY 4.0."),
        (
            "MIT",
            f"{random_text(random.Random(22), 100_000)}\n"
            + "# note\n" * 20_000
            + "\nRELEASED UNDER THE MIT LICENSE.",
        ),
        (None, "He lost his driving license under the bridge."),
        (None, "Permission denied."),
        (None, "Mit."),
        (None, "At the MIT Media Lab"),
        ("MIT", "MIT License"),
    ]
    result_df = scan_licenses(
        files(spark, [(n, f"file{n}", text) for n, (_, text) in enumerate(cases)])
    )
    assert to_sorted_tuples(result_df, "doc_id", "license") == [
        (n, spdx_id) for n, (spdx_id, _) in enumerate(cases)
    ]


def test_detects_every_template_in_plain_headers_and_docstrings(spark):
    # The files and their copyright holder are synthetic.
    layouts = (
        "{}\n\nSome notes.",
        '"""\n{}\n"""\nimport os',
        "Copyright Example Works.\n\n{}\n\nimport os",
    )
    cases = [
        (spdx_id, layout.format(textwrap.fill(text, 79)))
        for spdx_id, text in TEMPLATES
        for layout in layouts
    ]
    cases += [
        (spdx_id, layout.format(wrap_license_notice(spdx_id)))
        for spdx_id in LICENSE_TEXTS
        for layout in layouts
    ]
    result_df = scan_licenses(
        files(spark, [(n, f"file{n}", text) for n, (_, text) in enumerate(cases)])
    )
    assert to_sorted_tuples(result_df, "doc_id", "license") == [
        (n, spdx_id) for n, (spdx_id, _) in enumerate(cases)
    ]


def count_terms(text: str) -> Counter:
    words = re.findall(r"[^\W\d_]+|[0-9]+(?:\.[1-9][0-9]*)?", text.lower())
    return Counter([*words, *map(" ".join, pairwise(words))])


DOCUMENT_FREQUENCY = Counter(
    term
    for _, term in {
        (spdx_id, term) for spdx_id, text in TEMPLATES for term in count_terms(text)
    }
)


@cache
def vector_of(text: str) -> dict[str, float]:
    n_licenses = len(dict(TEMPLATES))
    counts = count_terms(text).items()
    return {
        term: (1 + math.log(n))
        * math.log(1 + n_licenses / DOCUMENT_FREQUENCY.get(term, n_licenses))
        for term, n in counts
    }


def reference_declaration(
    text: str, is_license_file: bool
) -> tuple[str | None, float | None]:
    """Return the best-matching SPDX ID and its similarity by comparing every passage with every template."""
    passages = [
        *text.split("\n"),
        *re.split(r"\n\s*\n", text),
        *re.findall(r"(?m)^(?:#.*\n?)+", text),
    ]
    if is_license_file:
        passages = [
            p
            for p in (*passages, text)
            if text.index(p) <= 400 or p in text[-200:] or 4 * len(p) >= len(text)
        ]
    best_matches = []
    for passage_vec in map(vector_of, passages):
        matches = []
        for spdx_id, template_vec in (
            (spdx_id, vector_of(template)) for spdx_id, template in TEMPLATES
        ):
            support = sum(
                weight * passage_vec.get(term, 0)
                for term, weight in template_vec.items()
            ) / math.hypot(*passage_vec.values(), 1e-9)
            cosine = round(support / math.hypot(*template_vec.values()), 9)
            has_coverage = not is_license_file or 4 * len(
                passage_vec.keys() & template_vec.keys()
            ) >= len(passage_vec)
            if (
                cosine >= 0.55
                and has_coverage
                and all(
                    term in passage_vec
                    for term in template_vec
                    if re.fullmatch(DISTINGUISHING_TERM_PATTERN, term)
                )
            ):
                matches.append((-cosine, spdx_id, round(support, 6)))
        best_matches += [
            (-support, spdx_id, -cosine)
            for cosine, spdx_id, support in sorted(matches)[:1]
        ]
    return min(best_matches)[1:] if best_matches else (None, None)


def test_large_file_tree_matches_brute_force(spark):
    # The file tree and its corrupted notices are synthetic.
    rng, rows = random.Random(24), []
    for n in range(400):
        drop_rate = rng.choice([0, 0.1, 0.3, 0.5, 1, 1])
        notice = textwrap.fill(
            " ".join(
                word
                for word in rng.choice(TEMPLATES[:60])[1].split()
                if rng.random() >= drop_rate
            )
        )
        notice = textwrap.indent(notice, rng.choice(["", "# "]))
        text = f"{random_text(rng, rng.choice([0, 90]))}\n\n{notice}\n{random_text(rng, 9)}"
        rows.append(
            (
                n,
                "/".join(
                    [
                        *rng.choices("abc", k=rng.randint(1, 4)),
                        f"f{n}" if n % 9 else "LICENSE",
                    ]
                ),
                text,
            )
        )
    rows.append((400, "elsewhere/f", random_text(rng, 9)))
    declarations = {
        n: reference_declaration(text, path.endswith("LICENSE"))
        for n, path, text in rows
    }
    licenses_by_dir = defaultdict(set)
    for n, path, _ in rows[::9]:
        licenses_by_dir[path.rpartition("/")[0]].add(
            declarations[n][0] or "NOASSERTION"
        )

    def build_expected_row(n: int, path: str) -> tuple:
        if path.endswith("LICENSE"):
            return n, declarations[n][0] or "NOASSERTION", "license_file", None
        if declarations[n][0]:
            return n, declarations[n][0], "header", None
        nearest_dir = max(
            (
                directory
                for directory in licenses_by_dir
                if path.startswith(f"{directory}/")
            ),
            key=len,
            default=None,
        )
        return (
            n,
            nearest_dir and " AND ".join(sorted(licenses_by_dir[nearest_dir])),
            nearest_dir and "inherited",
            nearest_dir,
        )

    result_df = scan_licenses(files(spark, rows))
    assert to_sorted_tuples(
        result_df, "doc_id", "license", "origin", "inherited_from"
    ) == [build_expected_row(*row[:2]) for row in rows]
    assert len(set(to_sorted_tuples(result_df, "origin"))) == 4
    for n, similarity in to_sorted_tuples(
        result_df.filter("origin != 'inherited'"), "doc_id", "similarity"
    ):
        assert similarity == pytest.approx(declarations[n][1])


def test_detection_is_independent_of_the_number_of_similar_headers(spark):
    # The copyright holders are synthetic.
    rng = random.Random(25)
    header = "// Copyright {}. Licensed under the Apache License, Version 2.0.\nint x;"
    rows = [(n, f"file{n}.c", header.format(random_text(rng, 3))) for n in range(2000)]
    scans = [
        to_sorted_tuples(
            scan_licenses(files(spark, rows[:n])), "doc_id", "license", "similarity"
        )
        for n in (1, 20, 2000)
    ]
    assert all(scan == scans[-1][: len(scan)] for scan in scans) and {
        row[1] for row in scans[-1]
    } == {"Apache-2.0"}


def test_license_file_without_a_template_is_not_misclassified(spark):
    # The license files are synthetic.
    clauses = "\n\n".join(random_text(random.Random(n), 60) for n in range(20))
    expected_by_text = {
        f"Mozilla Public License\nVersion 1.1\n\n{clauses}": "NOASSERTION",
        f"Mozilla Public License\nVersion 2.0\n\n{clauses}\n\n{LICENSE_TEXTS['GPL-2.0']}": "MPL-2.0",
        f"Our Own Terms\n\n{clauses}\n\n{LICENSE_TEXTS['Apache-2.0']}": "NOASSERTION",
        LICENSE_TEXTS["GPL-2.0"].replace(
            "GNU General", "GNU Library General"
        ): "NOASSERTION",
        LICENSE_TEXTS["GPL-2.0"].replace("version 2", "version 1"): "NOASSERTION",
    }
    result_df = scan_licenses(
        files(
            spark,
            [(n, f"{n}/LICENSE", text) for n, text in enumerate(expected_by_text)],
        )
    )
    assert to_sorted_tuples(result_df, "doc_id", "license") == list(
        enumerate(expected_by_text.values())
    )


def test_classifies_full_debian_license_texts(spark):
    expected = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    expected |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    expected |= dict.fromkeys(
        ("Artistic", "GFDL-1.2", "GFDL-1.3", "GPL-1", "LGPL-2", "MPL-1.1"),
        "NOASSERTION",
    )
    paths = [Path("/usr/share/common-licenses", name) for name in expected]
    if not all(map(Path.exists, paths)):
        pytest.skip("this system has no such licence texts")
    result_df = scan_licenses(
        files(
            spark,
            [(n, f"{n}/COPYING", path.read_text()) for n, path in enumerate(paths)],
        )
    )
    assert to_sorted_tuples(result_df, "doc_id", "license") == list(
        enumerate(expected.values())
    )


def test_files_inherit_from_the_nearest_directory_with_a_license_file(spark):
    tree = [
        ("LICENSE", wrap_license_notice("ISC"), "ISC", "license_file", None),
        ("notes.txt", None, "ISC", "inherited", ""),
        ("app/License.md", wrap_license_notice("MIT"), "MIT", "license_file", None),
        ("/app//deep/./er/main.py", "", "MIT", "inherited", "app"),
        ("app/license.py", "print()", "MIT", "inherited", "app"),
        ("app/license_utils.py", "print()", "MIT", "inherited", "app"),
        ("app/tools/license-checker.min.js", "run()", "MIT", "inherited", "app"),
        ("gem/MIT-LICENSE", wrap_license_notice("MIT"), "MIT", "license_file", None),
        ("gem/lib/x.rb", "puts 1", "MIT", "inherited", "gem"),
        (
            "jar/LICENSE-APACHE-2.0.txt",
            wrap_license_notice("Apache-2.0"),
            "Apache-2.0",
            "license_file",
            None,
        ),
        (
            "gnu/COPYING3",
            wrap_license_notice("GPL-3.0"),
            "GPL-3.0",
            "license_file",
            None,
        ),
        (
            "gnu/LICENSE.GPLv3",
            wrap_license_notice("GPL-3.0"),
            "GPL-3.0",
            "license_file",
            None,
        ),
        ("app/own.py", wrap_license_notice("GPL-3.0", "# "), "GPL-3.0", "header", None),
        ("apple/main.py", "print()", "ISC", "inherited", ""),
        (
            "app/vendor/COPYING",
            "Ask us for a licence first.",
            "NOASSERTION",
            "license_file",
            None,
        ),
        ("app/vendor/lib/x.c", "int x;", "NOASSERTION", "inherited", "app/vendor"),
        ("both/LICENSE-A", wrap_license_notice("MIT"), "MIT", "license_file", None),
        (
            "both/LICENSE-B",
            wrap_license_notice("Apache-2.0"),
            "Apache-2.0",
            "license_file",
            None,
        ),
        ("both/x.rs", "fn x() {}", "Apache-2.0 AND MIT", "inherited", "both"),
        (None, "no path", None, None, None),
        (None, "Licensed under the ISC License", "ISC", "header", None),
    ]
    rows = [
        (None, *tree[1]),
        *((n, *row) for n, row in enumerate(tree)),
        (len(tree) - 1, *tree[-1]),
    ]
    result_df = scan_licenses(files(spark, [row[:3] for row in rows]))
    assert to_sorted_tuples(
        result_df, "doc_id", "license", "origin", "inherited_from"
    ) == [(row[0], *row[3:]) for row in rows]


def test_breaks_ties_by_smallest_identifier(spark):
    templates = [
        ("B", "a shared licence"),
        ("A", "a shared licence"),
        ("C", "something else"),
    ]
    assert to_sorted_tuples(
        scan_licenses(files(spark, [(1, "x", "A shared licence.")]), templates),
        "license",
    ) == [("A",)]


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
