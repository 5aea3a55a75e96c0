"""Tests for URL rule mining and matching against a brute-force reference. All URLs are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from tablewright.llm import jobs
from tablewright.llm.urls import classify_urls, mine_block_rules
from tests.llm.corpus import make_filler_words, prose
from tests.support import bag

SITE_RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
LABELLED_URLS_SCHEMA = "url STRING, verdict STRING"


def test_mines_only_minimal_rules_with_enough_support_and_confidence(frame):
    verdicts = {
        "free.test/pills": "block",
        "free.test/maps": "allow",
        "clinic.test/pills": "allow",
    }
    labelled_urls = [
        (f"http://{url}/{n}", verdict)
        for url, verdict in verdicts.items()
        for n in range(5)
    ]
    labelled_urls += [("http://rare.test/", "block")] * 9 + [
        (None, "block"),
        ("http://free.test", None),
    ]
    long_path = "/".join(prose(40).split())
    labelled_urls += [
        (f"http://spam.example/{long_path}/{n}", "block") for n in range(3)
    ]
    rules_df = mine_block_rules(
        frame(LABELLED_URLS_SCHEMA, *labelled_urls), min_hosts=1
    )
    mined_rules = {tuple(rule.antecedent): rule for rule in rules_df.collect()}
    assert mined_rules.pop(("host:free", "path:pills"))[2:] == (5 / 19, 1.0)
    assert mined_rules.pop(("path:pills", "site:free.test"))[2:] == (5 / 19, 1.0)
    tokens = ["site:spam.example", "host:spam", "host:example"]
    tokens += [f"path:{word}" for word in long_path.split("/")]
    assert set(mined_rules) == {(token,) for token in tokens}

    site_rules = [
        ("test", "/ok", "allow"),
        ("a.test", "/", "allow"),
        ("a.test", "/", "block"),
        (None, "/", "block"),
    ]
    expected = [
        ("http://new.FREE.test/cheap-pills", None, "block"),
        ("http://free.test/ok/pills", "test/ok", "allow"),
        ("http://pills.test/free", None, "allow"),
        ("http://b.a.test/x", "a.test/", "block"),
        ("http://b.a.test/x", "a.test/", "block"),
        (None, None, "allow"),
    ]
    pages_df = frame(
        "page_id BIGINT, url STRING", *((None, url) for url, _, _ in expected)
    )
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 host", "2 verdict"),
        frame(SITE_RULES_SCHEMA, *site_rules),
        rules_df,
    )
    assert bag(classified_df.select("url", "rule", "verdict")) == bag(expected)


def test_all_tokens_of_long_urls_count_toward_support_and_confidence(frame):
    long_path = "/".join(make_filler_words(30))
    groups = [
        (f"com/de/{long_path}", "block", 20),
        ("com/fr", "allow", 30),
        ("org/de", "allow", 30),
        ("shop/sale", "block", 3),
        (f"shop/sale/{long_path}", "allow", 3),
    ]
    labelled_urls = [
        (f"http://{url}/{n}", label)
        for url, label, count in groups
        for n in range(count)
    ]
    rules_df = mine_block_rules(
        frame(LABELLED_URLS_SCHEMA, *labelled_urls), min_hosts=1
    )
    rule_metrics = {tuple(rule.antecedent): rule[2:] for rule in rules_df.collect()}
    assert ("host:shop",) not in rule_metrics
    assert rule_metrics["host:com", "path:de"] == (20 / 86, 1.0)


def reference_url_tokens(url):
    host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
    parts = {"host": host, "path": path}
    word_tokens = (
        f"{name}:{word}" for name in parts for word in re.findall("[a-z]+", parts[name])
    )
    return sorted({f"site:{host}", *word_tokens})


def reference_url_rules(labelled_urls, min_hosts):
    matches_by_itemset = defaultdict(list)
    for url, verdict in labelled_urls:
        tokens = reference_url_tokens(url)
        for size in range(1, len(tokens) + 1):
            for itemset in combinations(tokens, size):
                matches_by_itemset[itemset].append(verdict == "block" and tokens[-1])
    rules = {}
    for itemset, matches in sorted(
        matches_by_itemset.items(), key=lambda pair: len(pair[0])
    ):
        blocked_sites = list(filter(None, matches))
        passes_host_check = len(set(blocked_sites)) >= min_hosts or itemset[
            -1
        ].startswith("site:")
        if (
            len(blocked_sites) >= 3
            and len(blocked_sites) / len(matches) >= 0.95
            and passes_host_check
        ):
            if not any(set(antecedent) < set(itemset) for antecedent in rules):
                rules[itemset] = len(blocked_sites) / len(labelled_urls), len(
                    blocked_sites
                ) / len(matches)
    return rules


@pytest.mark.parametrize("min_hosts", [1, 4])
def test_long_urls_use_fp_growth_and_match_brute_force(frame, monkeypatch, min_hosts):
    rng = random.Random(0)
    fit_calls = []
    original_fit = FPGrowth.fit
    monkeypatch.setattr(
        FPGrowth, "fit", lambda *args: fit_calls.append(1) or original_fit(*args)
    )

    def make_labelled_url(page_id):
        words = rng.sample([*"abcdefghi", "twin-twain"], rng.choice([10, *range(8)]))
        host = rng.randrange(25)
        has_blocked_words = (
            {*"abc"} <= {*words}
            or {*"de"} <= {*words}
            or {"f", "twin-twain"} <= {*words}
        )
        is_blocked = has_blocked_words or host == 0 or rng.random() < 0.2
        return f"http://{host}/{'/'.join(words)}/{page_id}", (
            "block" if is_blocked else "allow"
        )

    labelled_urls = list(map(make_labelled_url, range(200)))
    expected = reference_url_rules(labelled_urls, min_hosts)
    assert (
        max(map(len, expected)) > 3
        and max(len(reference_url_tokens(url)) for url, _ in labelled_urls) > 10
    )
    rules_df = mine_block_rules(
        frame(LABELLED_URLS_SCHEMA, *labelled_urls), min_hosts=min_hosts
    )
    assert {tuple(rule.antecedent): rule[2:] for rule in rules_df.collect()} == expected
    assert fit_calls == [1]

    ranked_rules = sorted(
        expected, key=lambda rule: (-expected[rule][1], -expected[rule][0], rule)
    )
    pages_df = frame(
        "page_id INT, url STRING",
        *((n, make_labelled_url(n)[0]) for n in range(200, 400)),
    )
    for row in classify_urls(pages_df, frame(SITE_RULES_SCHEMA), rules_df).collect():
        matching_rules = (
            " ".join(rule)
            for rule in ranked_rules
            if {*rule} <= {*reference_url_tokens(row.url)}
        )
        best_rule = next(matching_rules, None)
        assert (row.mined_rule, row.verdict) == (
            best_rule,
            "block" if best_rule else "allow",
        )


def test_rules_generalize_to_new_hosts_only_with_multi_host_support(frame):
    names = make_filler_words(12)
    host_labels = {f"{name}-casino.net": "block" for name in names[:4]} | {
        "free.prizes.net": "block"
    }
    host_labels |= {f"{name}.net": "allow" for name in names[4:]}
    labelled_urls = [
        (f"http://{host}/{n}", label)
        for host, label in host_labels.items()
        for n in range(4)
    ]
    held_out = {
        "http://lucky.casino.org/": "block",
        "http://free.prizes.net/new": "block",
        "http://free.museum.net/": "allow",
        "http://book.prizes.net/": "allow",
    }
    pages_df = frame("page_id INT, url STRING", *enumerate(held_out))
    classified_df = classify_urls(
        pages_df,
        frame(SITE_RULES_SCHEMA),
        mine_block_rules(frame(LABELLED_URLS_SCHEMA, *labelled_urls)),
    )
    assert dict(classified_df.select("url", "verdict").collect()) == held_out


def test_job_mines_rules_that_are_accurate_on_held_out_pages(spark, data_dir):
    held_out = jobs.url_verdicts(spark, data_dir).filter("held_out").collect()
    is_correct = [
        (row.mined_rule is not None) == (row.label == "block") for row in held_out
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) and any(
        row.mined_rule for row in held_out
    )


def test_empty_tables(frame):
    pages_df = frame("page_id BIGINT, url STRING")
    assert classify_urls(
        pages_df,
        frame(SITE_RULES_SCHEMA),
        mine_block_rules(frame(LABELLED_URLS_SCHEMA)),
    ).isEmpty()
