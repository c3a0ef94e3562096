"""The notices here are made up for the tests and license nothing."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_max, col, size

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan
from watchglass.llm.license_rules import RULES
from watchglass.llm.licenses import (
    confidence,
    scan_licenses,
    filter_effective_detections,
)

NOTICES = {
    "Under the GNU General Public License, version 3.": ({"gpl", "gpl-3.0"}, 0.9),
    "the GNU Lesser General Public License v2.1": ({"lgpl-2.1"}, 0.9),
    "Licensed under CC BY-NC-SA 4.0": ({"cc-by", "cc-by-nc-sa"}, 0.9),
    "// SPDX-License-Identifier: Apache-2.0": ({"apache-2.0"}, 1.0),
    "https://creativecommons.org/licenses/by-nd/3.0/": ({"cc-by-nd"}, 1.0),
    "MIT\nLicense; MPL-2.0. Alle Rechte vorbehalten": (
        {"mit", "mpl-2.0", "proprietary"},
        0.9,
    ),
    "This is not licensed under the GPL v2.": (set(), 0.0),
    "Something about the GPL": ({"gpl"}, 0.4),
    "submit license plates, acc by émit license, mit licenses": (set(), 0.0),
}


def brute_force_detections(text):
    """Apply every rule, then compare all pairs of detections to flag the suppressed ones."""
    normalized = (
        " "
        + " ".join(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
            )
        )
        + " "
    )
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rank,
        )
        for rank, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(other, detection):
        priority = RULES[detection[2]].priority
        other_priority = RULES[other[2]].priority
        if other[:2] == detection[:2]:
            return (other_priority, -other[2]) > (priority, -detection[2])
        return (
            other[0] <= detection[0]
            and other[1] >= detection[1]
            and other_priority >= priority
        )

    return sorted(
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def test_notices_have_expected_labels_and_confidence(spark):
    detections = filter_effective_detections(col("detections"))
    result = collect_by_id(
        scan_licenses(documents(spark, list(NOTICES))).select(
            "doc_id", detections["label"], confidence(detections)
        )
    )
    assert {
        text: (set(result[doc_id][1]), result[doc_id][2])
        for doc_id, text in enumerate(NOTICES)
    } == NOTICES


@given(st.data())
@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
def check_keyword(rule, data):
    pattern = re.sub(r"\(\?![^()]*(\([^()]*\)[^()]*)?\)", "", rule.pattern)
    assert rule.keyword in data.draw(st.from_regex(pattern, fullmatch=True)).split(
        " "
    ), rule


def test_every_rule_match_contains_its_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        check_keyword(rule)


def test_keyword_prefilter_and_suppression_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        "cc by",
        "sa",
        "nc",
        "gnu",
        "lesser",
        "general public license",
        "version 3",
        "2.0",
        "not",
        "é",
    ]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(60)]
    result = collect_by_id(scan_licenses(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        actual = [
            (d.first_word, d.last_word, d.rank, d.is_suppressed)
            for d in result[doc_id].detections
        ]
        assert actual == brute_force_detections(text)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000 + "CC BY " * 20_000
    rows = [
        (0, None),
        (1, ""),
        (2, "..."),
        (3, long_text),
        (4, "MIT License"),
        (4, "MIT License"),
    ]
    rows.append((5, "blue oa\N{KELVIN SIGN} model license"))
    result = scan_licenses(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    summary = result.select(
        "doc_id", "n_words", size("detections"), array_max("detections.first_word")
    )
    expected = [(doc_id, 0, 0, None) for doc_id in range(3)]
    expected += [(3, 340_000, 20_000, 339_998), (4, 2, 1, 0), (5, 4, 0, None)]
    assert sorted(map(tuple, summary.collect())) == expected


def test_physical_plan_has_no_python_udfs(spark):
    assert not re.search(
        "Python|Pandas|InArrow",
        physical_plan(scan_licenses(documents(spark, ["mit license"]))),
    )


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
