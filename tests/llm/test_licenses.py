"""Tests for license detection on synthetic files and against a brute-force match of all passages to all templates."""

import random
import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise, product

from patronage.llm.license_templates import TEMPLATE_PREFIXES, TEMPLATES
from patronage.llm.licenses import with_licenses
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, documents, make_random_text
from tests.support import get_physical_plan


def bigrams(text: str) -> set[tuple]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


LEAD_IN_BIGRAMS = set().union(*map(bigrams, TEMPLATE_PREFIXES))


def brute_force_license_matches(
    text: str, templates: list[tuple[str, set]]
) -> set[tuple]:
    parts = [
        (line_no, part)
        for line_no, line in enumerate(text.split("\n"), 1)
        for part in re.split("[.!?] ", line)
    ]
    sentences = [(line_no, part) for line_no, part in parts if re.search(r"\w", part)]
    spans = combinations(range(len(sentences) + 1), 2)
    passages = {
        (start, end): bigrams(" ".join(part for _, part in sentences[start:end]))
        for start, end in spans
    }
    candidates = []
    selected = []
    covered = set()
    matches = set()
    for (start, end), passage in passages.items():
        neg_dice, name, overlap = min(
            (-2 * len(passage & b) / (len(passage) + len(b)), name, len(passage & b))
            for name, b in templates
        )
        if -neg_dice >= 0.8 and passage - LEAD_IN_BIGRAMS:
            candidates.append(
                (
                    neg_dice * overlap,
                    end - start,
                    start,
                    end,
                    (name, -neg_dice, overlap),
                )
            )
    for *_, start, end, match in sorted(candidates):
        if covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            selected.append((start, end, match))
    for start, end, match in selected:
        while (
            end not in covered
            and passages.get((start, end + 1)) == passages[start, end]
        ):
            end += 1
        matches.add((*match, sentences[start][0], sentences[end - 1][0]))
    return matches


def full_text(license_name: str) -> str:
    return " ".join(
        max(
            (template for name, template in TEMPLATES if name == license_name), key=len
        ).split()
    )


def scan_licenses(spark, texts) -> list:
    return sorted(
        with_licenses(
            documents(spark, [Doc(doc_id, text) for doc_id, text in enumerate(texts)])
        ).collect()
    )


def test_pruned_scan_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    for i, (_, template) in enumerate(TEMPLATES * 4):
        words = [
            word if rng.random() > 0.04 * (i % 5) else rng.choice(["", "x"])
            for word in template.split(" ")
        ]
        parts = [
            make_random_text(i, rng.randint(0, 9)),
            " ".join(words),
            make_random_text(-i, rng.randint(0, 3)),
        ]
        texts.append(rng.choice([" ", ". ", "\n", "\n\n"]).join(parts))
    scanned_df = with_licenses(
        documents(spark, [Doc(i, text) for i, text in enumerate(texts)])
    )
    templates = [(name, bigrams(template)) for name, template in TEMPLATES]
    expected = [brute_force_license_matches(text, templates) for text in texts]
    assert [
        set(map(tuple, row.matches)) for row in sorted(scanned_df.collect())
    ] == expected
    assert 0.3 < sum(map(bool, expected)) / len(expected) < 0.9
    assert "Python" not in get_physical_plan(scanned_df)


def test_full_license_in_long_document_matches_once(spark):
    filler = textwrap.fill(make_random_text(1, 600), 70)
    expected = {}
    for name, sep, width in product(
        ["BSD-2-Clause", "BSD-3-Clause", "MIT"], ["\n", "\n\n"], [30, 78, 5_000]
    ):
        clauses = re.split(
            r" (?=\d\. |THIS SOFTWARE IS|THE SOFTWARE IS|The above)", full_text(name)
        )
        body = sep.join(textwrap.fill(clause, width) for clause in clauses)
        start_line = (filler + sep).count("\n") + 1
        expected[sep.join([filler, body, filler])] = [
            (name, 1.0, len(bigrams(body)), start_line, start_line + body.count("\n"))
        ]
    assert [
        list(map(tuple, row.matches)) for row in scan_licenses(spark, expected)
    ] == list(expected.values())


def test_finds_all_matches_with_adjacent_licenses_and_repeated_lines(spark):
    mit_lines = textwrap.wrap(full_text("MIT"), 78)
    expected = {
        " ".join(map(full_text, ["BSD-3-Clause", "MIT", "BSD-2-Clause"])): [
            "BSD-3-Clause",
            "MIT",
            "BSD-2-Clause",
        ],
        # Synthetic case: a license interrupted by many copies of the same line.
        "\n".join(
            [
                make_random_text(1, 300),
                *mit_lines[:3],
                *["next page"] * 2_000,
                *mit_lines[3:],
                make_random_text(2, 300),
            ]
        ): ["MIT"],
        "All rights reserved.\n" * 500: ["All-Rights-Reserved"] * 500,
    }
    assert [
        [match.license for match in row.matches]
        for row in scan_licenses(spark, expected)
    ] == list(expected.values())


def test_detects_headers_and_notices_without_false_positives(spark):
    mit_text = max((template for name, template in TEMPLATES if name == "MIT"), key=len)
    header = "".join(
        f" * {line}\r\n"
        for line in ["Copyright (c) 2020 A. Madeup", "", *mit_text.split("\n")]
    )
    expected = {
        f"/*\r\n{header} */\r\n{make_random_text(1, 20_000)}": "MIT",
        f"{make_random_text(2, 90)}\nLicensed under CC BY-NC 4.0.\n{make_random_text(3, 90)}": "CC-BY-NC-4.0",
        f"{make_random_text(4, 90)}. Released under the ISC License. {make_random_text(5, 90)}": "ISC",
        "# RELEASED UNDER THE GNU GENERAL PUBLIC LICENCE, VERSION 2 <https://example.org/a/b/c/d>": "GPL-2.0",
        "Copyright 1999 Madeup Widgets and Sons, all rights reserved.": "All-Rights-Reserved",
        "All rights reserved.\nLicensed under the Apache License, Version 2.0.": "Apache-2.0",
        "A driving license is released under conditions, and all seats are reserved.": None,
    }
    docs = [Doc(1, text) for text in expected] + EDGE_CASE_DOCS
    rows = with_licenses(documents(spark, docs, clashing=True)).collect()
    actual = Counter((*row[:4], row.license) for row in rows)
    assert actual == Counter((*doc, expected.get(doc.text)) for doc in docs)
    assert {row["_matches"] for row in rows} == {"extra"}


def test_identifies_license_from_common_notices_and_spdx_identifiers(spark):
    expected = {
        "This project is licensed under the MIT License.": "MIT",
        "This software is released under the MIT License.": "MIT",
        "Distributed under the MIT License. See the file beside this one.": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1+": "LGPL-2.1",
        "Madeup is distributed under the BSD 3-Clause license.": "BSD-3-Clause",
        "The source code is available under the Apache License (version 2.0).": "Apache-2.0",
        "This library is licensed under the\nMIT licence.": "MIT",
        "This library is licensed under the\nMadeup Widgets Agreement.": None,
        "This project is licensed under the Madeup License.": None,
        "This file is available under the downloads tab.": None,
        "SPDX-License-Identifier: Madeup": None,
        "SPDX-License-Identifier:": None,
    }
    rows = scan_licenses(
        spark,
        [
            f"{make_random_text(1, 90)}\n{notice}\n{make_random_text(2, 90)}"
            for notice in expected
        ],
    )
    assert dict(zip(expected, (row.license for row in rows))) == expected


def test_ties_break_alphabetically_and_empty_input_returns_no_rows(spark):
    templates = [("B", "same short words"), ("A", "Same, short words!")]
    assert (
        with_licenses(documents(spark, [Doc(1, "same short words")]), templates)
        .first()
        .license
        == "A"
    )
    assert with_licenses(documents(spark, []), templates).collect() == []
