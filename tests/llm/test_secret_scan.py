"""Test the trigram-indexed secret scan against a full scan with Python's `re` module. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    load_sample_documents,
)
from tidebook.llm import queries
from tidebook.llm.secret_scan import (
    FORMAT_RULES,
    Rule,
    find_candidate_blocks,
    redact_secrets,
    scan_secrets,
    build_trigram_index,
)
from tidebook.llm.trigram_query import MATCH_ALL, build_trigram_query

HEX = "0123456789abcdef"
TEXTS = [
    f"🙂 İ PassWord = '{HEX}00' and api_key:\"made.up/for+tests\" APIKEY=short",
    "token=token: consumed-by-the-first-match",
    f"AKIA{'X' * 13} AKIA{'X' * 14} akia{'X' * 20} AKIA{'X' * 10}{HEX}",
    f"{HEX}AKIA{'Y' * 16}\N{BYTE ORDER MARK}{HEX[1:]} {HEX.upper()}",
    "ſecret=not-an-ascii-name-at-all",
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY----- end",
    f"ghp_{'x' * 36} xoxb-made-up-for-tests https://nobody:made-up@example.org eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}",
    f"{HEX}, " * 5000,
]
ROWS = [
    *make_edge_case_documents(),
    *enumerate(TEXTS, start=60),
    (None, TEXTS[0]),
    (-1, TEXTS[2]),
    (6, TEXTS[0]),
    (6, TEXTS[0]),
]
REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
    *((rule.kind, rule.pattern, 0, 1) for rule in FORMAT_RULES),
]


def brute_force(text, rules=REFERENCE_RULES):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(text, term):
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_query(text, subterm) for subterm in term.terms
    )


def random_pattern(rng, depth=2):
    atoms = ["a", "b", "C", "ab", "abC", "[ab]", "[^a]", ".", r"\w"]
    if depth:
        atoms += [
            f"(?:{random_pattern(rng, depth - 1)}|{random_pattern(rng, depth - 1)})",
            "(?=a)a",
        ]
    quantifiers = ["", "", "", "", "?", "*", "+", "{2}", "{2,3}", "{4}"]
    return "".join(
        f"({rng.choice(atoms)}){rng.choice(quantifiers)}"
        for _ in range(rng.randint(1, 3))
    )


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abC", k=rng.randint(0, 9))) for _ in range(200)]
    num_selective = 0
    for pattern in (random_pattern(rng) for _ in range(400)):
        query = build_trigram_query(pattern)
        num_selective += query != MATCH_ALL
        assert all(
            matches_query(text, query) for text in texts if re.search(pattern, text)
        ), pattern
    assert num_selective > 100


def test_extracts_required_trigrams_when_present():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query("api_?key.*=").trigrams() == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "pik",
        "ike",
        "key",
    }
    assert (
        build_trigram_query("[0-9a-f]{16,}")
        == build_trigram_query("long|no")
        == build_trigram_query("(maybe)?x")
        == MATCH_ALL
    )
    with pytest.raises(ValueError, match="empty"):
        Rule("anything", "x*")


def test_index_candidates_contain_all_trigrams_of_an_alternative(spark):
    rows = [(0, "a TOKEN"), (1, "tok ken"), (2, "secret"), (64, "none"), (129, "token")]
    index = build_trigram_index(documents(spark, rows))
    assert dict(
        find_candidate_blocks(index, [build_trigram_query("token|secret")]).collect()
    ) == {0: [0b101], 2: [0b10]}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_spans_match_full_scan_without_python_udfs(spark, no_broadcasts, rows):
    result_df = scan_secrets(documents(spark, rows))
    assert_extra_columns_preserved(result_df)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(tuple, row.secrets)) == brute_force(row.text)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rules_without_trigrams_need_no_index(spark):
    actual = scan_secrets(
        documents(spark, [(1, "a 12 b 345")]), [Rule("digits", "[0-9]+", min_length=3)]
    ).first()
    assert actual.secrets == [("digits", 7, 10)]


def test_redaction_replaces_only_merged_secret_spans(spark):
    docs_df = documents(spark, ROWS).selectExpr("*", "text AS before")
    result_df = redact_secrets(docs_df, marker="\1")
    assert result_df.dtypes == docs_df.dtypes
    for row in result_df.collect():
        secret_offsets = {
            offset
            for _, start, end in brute_force(row.before)
            for offset in range(start, end)
        }
        masked_text = "".join(
            "\1" if offset in secret_offsets else char
            for offset, char in enumerate(row.before or "")
        )
        assert row.text == (row.before and re.sub("\1+", "\1", masked_text))


def test_report_matches_full_scan(spark, sample_folder):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text in load_sample_documents(sample_folder):
        base_spans = brute_force(text, REFERENCE_RULES[:3])
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
                format_spans(brute_force(text)),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, queries.secret_spans(spark, sample_folder).collect())
    ) == sorted(expected)
