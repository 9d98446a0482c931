"""All license notices in this file are synthetic test data and do not grant any license."""

import re
from random import Random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.spark_tools import plan_of
from tillcast.llm import queries
from tillcast.llm.licenses import Signature, default_signatures, scan_licenses

SIGNATURES = default_signatures()
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "AGPLv3, or BSD-3-Clause": ["agpl-3", "bsd-3-clause"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa-4"],
    "Creative Commons Attribution-NonCommercial": ["cc-by-nc"],
    "Copyright © 2020. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright-notice",
    ],
    "Licensed under the Teapot Terms": ["unknown-license"],
    "This is not released under the MIT License.": [],
    "Er kam mit dem Zug; the general public may admit license plates.": [],
    "": [],
    None: [],
}


def test_default_signatures_have_over_200_unique_patterns():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 200


@settings(
    max_examples=1500,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
)
@given(st.sampled_from(SIGNATURES), st.data())
def test_keyword_prefilter_has_no_false_negatives(signature, data):
    assert set(signature.keywords) & set(
        data.draw(st.from_regex(signature.pattern, fullmatch=True)).split(" ")
    )


def test_assigns_most_specific_license_label(docs):
    rows = sorted(scan_licenses(docs(*NOTICES)).collect())
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert all((0 < row.score <= 1) if row.labels else row.score == 0 for row in rows)


def test_suppression_matches_pairwise_brute_force(docs):
    patterns = [
        ("a", 1),
        ("a b", 1),
        ("a (b|c)", 1),
        ("b c c?a", 1),
        ("b c", 2),
        ("c c", 2),
        ("c c b", 2),
        ("b b", 3),
    ]
    rules = [
        Signature(pattern, (pattern[0],), pattern, priority, 1.0)
        for pattern, priority in patterns
    ]
    texts = [" ".join(Random(seed).choices("abc", k=25)) for seed in range(40)]

    def is_suppressed_by(span, other):
        (start, end, rule), (other_start, other_end, other_rule) = span, other
        if rules[other_rule].priority != rules[rule].priority:
            return (
                rules[other_rule].priority > rules[rule].priority
                and other_start <= end
                and start <= other_end
            )
        return (
            other_start <= start
            and end <= other_end
            and (span[:2] != other[:2] or other_rule < rule)
        )

    for row in scan_licenses(docs(*texts), rules).collect():
        spans = sorted(
            (match.start() // 2, match.end() // 2, rule_index)
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, texts[row.doc_id])
        )
        expected = [
            (*span, any(is_suppressed_by(span, other) for other in spans))
            for span in spans
        ]
        assert [
            (*detection[:3], detection.suppressed) for detection in row.detections
        ] == expected


def test_report_matches_reference_sql_without_python_udfs(
    spark, corpus_dir, corpus_sql
):
    report_df = queries.license_labels(spark, corpus_dir)
    expected = corpus_sql("license_phrase_places")
    actual = report_df.toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert all(
        {*row["base_labels"].split(",")} <= {"", *row["labels"].split(",")}
        for row in actual.to_pylist()
    )
    assert not re.search("Python|Arrow", plan_of(report_df))


def test_rows_with_duplicate_or_null_ids_are_not_merged(frame, docs):
    df = frame(
        "doc_id bigint, text string, labels int",
        *[(1, "GPLv3", 0)] * 2,
        *[(None, "GPLv3", None)] * 2
    )
    assert [
        (len(row.detections), row.labels) for row in scan_licenses(df).collect()
    ] == [(1, ["gpl-3"])] * 4
    assert scan_licenses(docs()).isEmpty()
