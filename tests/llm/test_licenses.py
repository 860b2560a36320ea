"""Test license detection, and check its pruning against brute-force template matching."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from martwright.llm import licenses, queries
from martwright.llm.corpus import read_corpus
from martwright.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    build_standard_templates,
    load_templates,
)
from tests.llm.support import (
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    tokenize_words,
    generate_words,
    filter_valid_rows,
)
from tests.support import executed_plan, rows


def dice_coefficient(left, right):
    a = Counter(pairwise(left))
    b = Counter(pairwise(right))
    return 2 * (a & b).total() / (a.total() + b.total())


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    templates = [
        (name, tokenize_words(text)) for name, text in build_standard_templates()
    ]
    lines = []
    for _, words in rng.choices(templates, k=150) + templates[:12]:
        mutated = replace_random_words(rng, words, rng.randrange(len(words) // 5 + 2))
        lines.append(mutated[rng.randrange(3) :] + words[: rng.randrange(4)])

    expected = []
    for doc_id, line in enumerate(lines):
        negated_dice, name = min(
            (-dice_coefficient(line, words), name) for name, words in templates
        )
        best_match = (
            (name, pytest.approx(-negated_dice))
            if -negated_dice >= threshold
            else (None, 0)
        )
        expected.append((doc_id, *best_match))
    result_df = licenses.scan(
        make_corpus(spark, enumerate(map(" ".join, lines))), threshold=threshold
    )
    assert rows(result_df, "doc_id", "license", "dice") == expected


def test_detects_wrapped_header_and_notice_in_source_file(spark):
    header = [
        f"# {line}"
        for line in textwrap.wrap(" ".join(LICENSE_TEXTS["BSD-3-Clause"].split()), 60)
    ]
    code = [f"value_{i} = compute_{i}(argument_{i})" for i in range(100, 300)]
    notice = "Copyright (c) 2031 Made-Up Ltd. Released under the MIT licence!"
    text = "\n".join(["#!/bin/python", *header[:5], "#", *header[5:], *code, notice])
    [(_, license_id, score, matches)] = licenses.scan(
        make_corpus(spark, 2 * [(1, text)])
    ).collect()
    assert (license_id, score) == ("BSD-3-Clause", 1)
    last_line = text.count("\n")
    assert matches == [
        (1, len(header) + 1, "BSD-3-Clause", 1),
        (last_line, last_line, "MIT", 1),
    ]


def test_single_line_document_matches_once_and_ties_break_by_license_id(spark):
    templates = [
        ("B", "do as you like"),
        ("A", "Do as you like."),
        ("empty", ""),
        ("short", "do"),
    ]
    [row] = licenses.scan(
        make_corpus(spark, [(1, "DO AS YOU LIKE\n")]), templates
    ).collect()
    assert row.matches == [(0, 0, "A", 1)]


def test_selects_longest_match_and_detects_sentences_and_headings(spark):
    copyright_notice = "Copyright (c) 2031, Made-Up Ltd.\nAll rights reserved.\n\n"
    terms = "\n\nHere follow made-up terms. They go on\nfor some lines.\n"
    cases = [
        (
            copyright_notice + LICENSE_TEXTS["BSD-2-Clause"].replace("HOLDER", "OWNER"),
            "BSD-2-Clause",
        ),
        (copyright_notice, ALL_RIGHTS_RESERVED),
        (
            "A small tool. It is released under\nthe MIT License. Have fun with it!",
            "MIT",
        ),
        (
            f"   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007{terms}",
            "LGPL-3.0",
        ),
        (f"Mozilla Public License Version 2.0\n====={terms}", "MPL-2.0"),
        (f"Creative Commons Legal Code\n\nCC0 1.0 Universal{terms}", "CC0-1.0"),
        (f"Attribution-ShareAlike 4.0 International{terms}", "CC-BY-SA-4.0"),
        (
            "#!/bin/sh\n# SPDX-License-Identifier: MIT OR Apache-2.0\necho one or two",
            "Apache-2.0",
        ),
    ]
    actual = rows(
        licenses.scan(make_corpus(spark, enumerate(text for text, _ in cases)))
    )
    assert [row[1] for row in actual] == [name for _, name in cases]
    assert actual[-1][3] == [(1, 1, "Apache-2.0", 1), (1, 1, "MIT", 1)]


def test_distinguishes_license_versions(spark):
    cases = [
        ("GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989", "GPL-1.0"),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "GPL-2.0"),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "LGPL-2.0"),
        ("GNU Free Documentation License\nVersion 1.2, November 2002", "GFDL-1.2"),
        (
            "This project is licensed under the Mozilla Public License, Version 1.1",
            "MPL-1.1",
        ),
        (
            "This project is licensed under the Eclipse Public License, Version 1.0",
            "EPL-1.0",
        ),
    ]
    result_df = licenses.scan(make_corpus(spark, enumerate(text for text, _ in cases)))
    assert rows(result_df, "doc_id", "license") == list(
        enumerate(name for _, name in cases)
    )


def test_multiline_documents_match_brute_force(spark):
    rng = random.Random(1)
    templates = [(n, tokenize_words(text)) for n, text in build_standard_templates()]
    vocabulary = {word for _, words in templates for word in words}

    def make_text():
        sampled = rng.choices(templates[:9], k=1) + rng.choices(templates, k=4)
        segments = [
            replace_random_words(rng, words, rng.randrange(2)) for _, words in sampled
        ]
        segments = rng.sample(
            [*segments, *(generate_words(rng, 40) for _ in range(3))], 8
        )
        wrapped = (
            textwrap.fill(" ".join(words), 60)
            for words in segments
            if "spdx" not in words
        )
        return "".join(
            segment + rng.choice([". ", "\n", "\n\n"]) for segment in wrapped
        )

    def iter_passages(text):
        lines = [
            (n, words)
            for n, line in enumerate(text.split("\n"))
            if (words := tokenize_words(line))
        ]
        runs = []
        for line_no, words in lines:
            if 3 * sum(word in vocabulary for word in words) >= 2 * len(words):
                runs += [[]] * (not runs or line_no - runs[-1][-1][0] > 3)
                runs[-1].append((line_no, words))
        for passage in [lines, *runs, *([line] for line in lines)]:
            yield passage[0][0], passage[-1][0], [
                word for _, words in passage for word in words
            ]
        for sentence in re.finditer(r"\w+(?:[ \n]\w+)*", text):
            yield *(
                text.count("\n", 0, offset) for offset in sentence.span()
            ), tokenize_words(sentence[0])

    def brute_force_matches(text):
        best_scores = {}
        for first, last, words in iter_passages(text):
            negated_dice, name = min(
                (-dice_coefficient(words, template), name)
                for name, template in templates
            )
            best_scores[first, last, name] = max(
                best_scores.get((first, last, name), 0), -negated_dice
            )
        return sorted(
            (*match, score) for match, score in best_scores.items() if score >= 0.8
        )

    documents = [(doc_id, make_text()) for doc_id in range(12)]
    actual = rows(licenses.scan(make_corpus(spark, documents)), "doc_id", "matches")
    assert actual == [(doc_id, brute_force_matches(text)) for doc_id, text in documents]


def test_loads_full_text_templates_from_directory(spark, tmp_path):
    license_text = textwrap.fill(" ".join(generate_words(random.Random(2), 3000)))
    (tmp_path / "Made-Up-1.0.txt").write_text(license_text)
    result_df = licenses.scan(
        make_corpus(spark, [(1, license_text[500:])]), load_templates(str(tmp_path))
    )
    assert rows(result_df, "license") == [("Made-Up-1.0",)]


@pytest.mark.parametrize("documents", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_detects_no_license_in_unrelated_text(spark, documents):
    actual = rows(licenses.scan(make_corpus(spark, documents)))
    assert actual == sorted(
        (doc_id, None, 0, []) for doc_id, _ in filter_valid_rows(documents)
    )


def test_sample_corpus_is_scanned_without_python_udfs(spark, sample_dir):
    result_df = queries.license_matches(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(result_df)
    )
    with_notice_df = read_corpus(spark, sample_dir).where(
        "text RLIKE '(?i)license|rights reserved'"
    )
    flagged, expected = (
        set(rows(df, "doc_id")) for df in (result_df.where("dice > 0"), with_notice_df)
    )
    assert flagged <= expected and len(flagged) >= 0.9 * len(expected) > 0
