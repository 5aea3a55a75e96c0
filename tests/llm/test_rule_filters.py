"""Test the three pure Spark SQL operators: quality rules, license detection and URL filters."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablewright.llm import jobs
from tablewright.llm.licenses import CONFIDENCE, Rule, builtin_rules, scan_licenses
from tablewright.llm.quality import QualityThresholds, apply_quality_rules
from tests.llm.corpus import assert_job_matches_its_sql, prose
from tests.support import bag, get_physical_plan

JOBS = [
    (jobs.quality_verdicts, "documents"),
    (jobs.license_findings, "documents"),
    (jobs.url_verdicts, "pages"),
]

# These texts and URLs are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n \n",
    "a a a a",
    "a b c\na b c\n\na b c\r\n#<🍜\xa0>\v|",
    "x y z " * 60_000,
]
EDGE_CASE_TEXTS += [
    "CC-BY cc_by;MIT\nLicense",
    " GNU  General-Public License ",
    "écc by mit licenses",
    "cc by " * 20_000,
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "x://ORG",
    "a://É.Example.ORG/en/12?u=b://c.com/de/",
]
EDGE_CASE_URLS += [
    "http://notexample.org/es/",
    "http://a.com:80/de/",
    "http://com/fr/#x",
    "://?/",
    "a://" + "b." * 50_000,
]


@pytest.fixture(scope="module")
def odd_corpus(frame, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = frame("doc_id BIGINT, text STRING", *enumerate(EDGE_CASE_TEXTS))
    pq.write_table(
        docs_df.selectExpr("*", "string(NULL) source").toArrow(),
        corpus_dir / "documents.parquet",
    )
    pages_df = frame("page_id BIGINT, url STRING", *enumerate(EDGE_CASE_URLS))
    pq.write_table(pages_df.toArrow(), corpus_dir / "pages.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(("job", "table"), JOBS)
def test_job_matches_reference_sql(spark, data_dir, odd_corpus, job, table):
    for corpus_dir in (data_dir, odd_corpus):
        result_df = assert_job_matches_its_sql(spark, corpus_dir, job, table)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_removes_boilerplate_lines_per_host(docs):
    notice = prose(60)
    bodies = [prose(70, seed) for seed in range(1, 5)]
    rows = [
        (0, f"{bodies[0]}\n{notice}\n---"),
        (1, f"{bodies[1]}\n{notice.upper()}\n---\n{notice}"),
        (2, f"{bodies[2]}\n {notice} (2024)\n---\n{notice} (2025)"),
    ]
    duplicates = [(7, bodies[3]), (7, bodies[3]), (8, bodies[3]), (None, bodies[3])]
    corpus = docs(*rows, *duplicates).union(docs((9, rows[0][1]), source="elsewhere"))
    result_df = apply_quality_rules(
        corpus, limits=QualityThresholds(max_line_documents=2, max_repeat_percent=100)
    )
    assert bag(
        result_df.select("doc_id", "n_removed_lines", "depleted", "kept", "text")
    ) == bag(
        [
            (0, 1, False, True, f"{bodies[0]}\n---"),
            (1, 2, True, False, f"{bodies[1]}\n---"),
            (2, 2, True, False, f"{bodies[2]}\n---"),
            (9, 0, False, True, rows[0][1]),
            *((doc_id, 0, False, True, text) for doc_id, text in duplicates),
        ]
    )


def test_removes_line_with_high_document_frequency_on_small_host(docs):
    result_df = apply_quality_rules(
        docs(*((n, f"Home\n{prose(60, n)}") for n in range(4)))
    )
    assert bag(result_df.select("text")) == bag((prose(60, n),) for n in range(4))


def reference_quality_verdicts(rows):
    def normalize(line):
        return "".join(filter(str.isalpha, line)).lower()

    documents = {(host, text) for _, host, text in rows}
    docs_per_host = Counter(host for host, _ in documents)
    doc_freq = Counter(
        (host, line_key)
        for host, text in documents
        for line_key in set(map(normalize, text.split("\n")))
    )
    for doc_id, host, text in rows:
        lines, words = text.split("\n"), text.split()
        counts = [
            doc_freq[host, normalize(line)] * bool(normalize(line)) for line in lines
        ]
        drop_mask = [
            n > 10 or (n >= 4 and n > 0.1 * docs_per_host[host]) for n in counts
        ]
        cleaned_text = "\n".join(
            line for line, drop in zip(lines, drop_mask) if not drop
        )
        trigrams = list(zip(words, words[1:], words[2:]))
        repeat_starts = [
            n for n, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
        ]
        num_repeated = len(
            {start + offset for start in repeat_starts for offset in range(3)}
        )
        nonblank_lines = [line for line in lines if line.split()]
        failed = len(words) < 50 or 2 * num_repeated > len(words)
        depleted = 2 * len(normalize(cleaned_text)) < len(normalize(text))
        stats = (
            len(words),
            len("".join(words)),
            text.count("#"),
            len(nonblank_lines) - len(set(nonblank_lines)),
        )
        yield doc_id, *stats, num_repeated, failed, not (
            failed or depleted
        ), depleted, sum(drop_mask), cleaned_text


def test_quality_verdicts_match_reference(frame):
    rng = random.Random(0)
    shared_lines = [prose(rng.randint(1, 40), seed) for seed in range(25)] + [
        "",
        "--- 7",
    ]

    def random_line():
        line = rng.choices(shared_lines, range(len(shared_lines), 0, -1))[0]
        return rng.choice(
            [line, line.upper(), f"# {line} (3)", prose(25, rng.random())]
        )

    hosts = rng.choices(["large", "small", None], [12, 2, 1], k=220)
    rows = [
        (n, host, "\n".join(random_line() for _ in range(n % 7)))
        for n, host in enumerate(hosts)
    ]
    rows += rows[:30]
    expected = bag(reference_quality_verdicts(rows))
    assert {row[6:9] for row in expected} >= {
        (False, True, False),
        (False, False, True),
    }
    corpus = frame("doc_id INT, source STRING, text STRING", *rows)
    assert bag(apply_quality_rules(corpus)) == expected


def test_every_license_pattern_requires_its_keyword():
    rules = builtin_rules()
    assert len(rules) >= 250
    for rule in rules:
        required = rule.pattern
        while (
            stripped := re.sub(r"\([^()]*\)(\?|\{[0-9,]+\}\??)?", "~", required)
        ) != required:
            required = stripped
        assert rule.keyword in required.split() and "|" not in required, rule


def test_reports_most_specific_license(docs):
    notices = {
        "Under the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
        "CC BY-NC-SA 4.0, see https://creativecommons.org/licenses/by-nc-sa/4.0/": [
            "cc-by-nc-sa"
        ],
        "The MIT licence or the Apache License v2.0. Tous droits réservés.": [
            "apache-2.0",
            "mit",
            "proprietary",
        ],
        "Er kam mit dem Apache-Hubschrauber.": [],
        "": [],
        None: [],
    }
    rows = [*enumerate(notices), (0, next(iter(notices))), (None, "CC0")]
    actual = [(row.doc_id, row.labels) for row in scan_licenses(docs(*rows)).collect()]
    assert sorted(actual, key=str) == sorted(
        ((n, notices.get(text, ["cc0"])) for n, text in rows), key=str
    )


def test_resolves_overlaps_by_containment_then_priority(docs):
    rules = [
        Rule("weak", "hint", "c", "c d e"),
        Rule("inner", "tag", "b", "b"),
        Rule("first", "name", "a", "a b c"),
        Rule("second", "name", "a", "a b c"),
    ]
    row = scan_licenses(docs((1, "a b c d e, b")), rules).first()
    assert (row.detections, row.score) == (
        [(0, 2, "first", 0.8), (5, 5, "inner", 1.0)],
        1.0,
    )


def test_suppressed_match_does_not_suppress_other_matches(docs):
    chained_rules = [
        Rule(phrase, "name", phrase[0], phrase) for phrase in ("a b", "b c", "c d")
    ]
    assert scan_licenses(docs((1, "a b c d")), chained_rules).first().labels == [
        "a b",
        "c d",
    ]
    nested_rules = [
        Rule(phrase, "name", phrase[0], phrase) for phrase in ("a b", "b c d", "d")
    ]
    assert scan_licenses(docs((1, "a b c d")), nested_rules).first().labels == [
        "a b",
        "d",
    ]


def reference_detections(text, rules):
    """Run all patterns without the keyword prefilter and resolve overlaps greedily."""
    normalized = " ".join(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
    ).lower()
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule,
        )
        for rule in sorted(rules, key=lambda rule: -CONFIDENCE[rule.kind])
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def nesting_depth(span):
        return sum(
            a <= span[0] and span[1] <= b and (a, b) != span[:2] for a, b, _ in matches
        )

    detections = []
    for first, last, rule in sorted(matches, key=nesting_depth):
        if all(last < other[0] or other[1] < first for other in detections):
            detections.append((first, last, rule.label, CONFIDENCE[rule.kind]))
    return sorted(detections)


def generate_matching_text(pattern, rng):
    """Generate a random text that matches a rule's pattern."""

    def expand_group(match):
        alternative = rng.choice(match[2].split("|"))
        return "" if match[1] == "!" else alternative * rng.randint(not match[3], 1)

    pattern = re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace("[^ ]+", "word"))
    while "(" in pattern:
        pattern = re.sub(
            r"\(\?([:!])([^()]*)\)(\?|\{0,[0-9]+\}\??)?", expand_group, pattern
        )
    return pattern.replace("?", "")


def test_every_license_rule_is_detected_and_scan_matches_reference(docs):
    rng, rules = random.Random(0), builtin_rules()
    examples = [generate_matching_text(rule.pattern, rng) for rule in rules]
    assert all(re.fullmatch(rule.pattern, text) for rule, text in zip(rules, examples))
    mixed_examples = [", ".join(rng.choices(examples, k=4)).title() for _ in range(100)]
    results = (
        scan_licenses(docs(*enumerate(examples + mixed_examples)))
        .orderBy("doc_id")
        .collect()
    )
    assert all(rule.label in row.labels for rule, row in zip(rules, results))
    for row, text in zip(results, examples + mixed_examples):
        assert row.detections == reference_detections(text, rules)


def test_overlap_resolution_matches_greedy_reference(docs):
    rng = random.Random(1)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [
        Rule(phrase, rng.choice([*CONFIDENCE]), phrase[0], phrase) for phrase in phrases
    ]
    texts = [" ".join(rng.choices("abc", k=n)) for n in range(80)]
    for row in scan_licenses(docs(*enumerate(texts)), rules).collect():
        assert row.detections == reference_detections(texts[row.doc_id], rules)


def test_boilerplate_within_license_is_not_reported_as_another_license(docs):
    notices = {
        "All rights reserved.\n\nRedistribution and use in source and binary forms": [
            "bsd"
        ],
        "All Rights Reserved. Licensed under the Apache License, Version 2.0": [
            "apache-2.0"
        ],
        "Photos by the author. All rights reserved.": ["proprietary"],
        "the Copyright Holder maintains some semblance of artistic control. The name of the "
        "Copyright Holder may not be used to endorse or promote products derived from this "
        "software": ["artistic"],
    }
    results = scan_licenses(docs(*enumerate(notices))).orderBy("doc_id").collect()
    assert [row.labels for row in results] == list(notices.values())


def test_handles_empty_input(docs):
    assert apply_quality_rules(docs()).isEmpty() and scan_licenses(docs()).isEmpty()
