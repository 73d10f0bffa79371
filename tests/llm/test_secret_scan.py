"""Tests for secret scanning. All credentials here are fake."""

import hashlib
import re
import time

import pytest

from footfall.llm.queries import secret_findings
from footfall.llm.secret_scan import DEFAULT_RULES, Rule, scan_for_secrets
from footfall.session import BROADCAST_ROWS
from tests.building import collect_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_sample_table, table, with_clashing_columns

FILES_SCHEMA = "path string, commit int, text string"
PIN = Rule("pin", r"PIN\d+")
KEY = Rule("key", r"KEY\d+")


def build_expected_report(doc_id: int | None, text: str | None) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_sample_corpus_and_edge_cases_match_reference_scan(spark, corpus_dir, tmp_path):
    texts = [
        None,
        "",
        '🚶é ApiKey\' :  "abc.def-1" passwd=short token=token=abc',
        f"secret={'0f' * 12} {'a' * 23} AKIA{'X' * 15} AKIA{'7' * 30}",
        "ſecret=abcdefgh toKen=abcdefgh",
        "x " * 1_000_000 + "password: at-the-end",
        f"see ghp_{'Z' * 36} and https://user:word@example.org",
    ]
    rows = list(
        read_sample_table(corpus_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    rows += [*enumerate(texts, -len(texts)), (None, texts[3]), (-4, texts[3])]
    with_clashing_columns(table(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = secret_findings(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:5] for row in report], [build_expected_report(*row) for row in rows]
    )
    spans = {row.doc_id: row.spans for row in report}
    assert (spans[-7], spans[-5]) == ("", "assign:3:24,assign:39:54")
    assert spans[-1] == "github_token:4:44,url_password:54:67"


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_only_unseen_blobs_and_rule_versions_are_scanned(
    spark, configure, tmp_path, broadcast_rows
):
    configure({BROADCAST_ROWS: broadcast_rows})
    ledger_path = str(tmp_path / "ledger")
    history = [(f"copy_{i}", 1, "PIN12 KEY3") for i in range(600)] + [
        ("a", 1, "clean"),
        ("b", 1, None),
    ]

    def scan(files: list[tuple], *rules: Rule) -> tuple[dict, int]:
        result = scan_for_secrets(
            table(spark, files, FILES_SCHEMA), ledger_path, ["path", "commit"], rules
        ).collect()
        assert len(result) == len(files)
        pairs_scanned = (
            spark.read.parquet(ledger_path).selectExpr("sum(size(versions))").first()[0]
        )
        return {(row.path, row.commit): row.findings for row in result}, pairs_scanned

    findings, pairs_scanned = scan(history, PIN, KEY)
    assert (findings["copy_599", 1], findings["a", 1], pairs_scanned) == (
        [("pin", 0, 5), ("key", 6, 10)],
        [],
        6,
    )
    assert scan(history, PIN, KEY) == (findings, 6)

    history += [("a", 2, "KEY77"), ("a", 3, "PIN12 KEY3")]
    findings, pairs_scanned = scan(history, PIN, KEY)
    assert (findings["a", 2], len(findings["a", 3]), pairs_scanned) == (
        [("key", 0, 5)],
        2,
        8,
    )

    findings, pairs_scanned = scan(history, PIN, Rule("key", KEY.pattern, min_length=5))
    assert (findings["a", 2], findings["a", 3], pairs_scanned) == (
        [("key", 0, 5)],
        [("pin", 0, 5)],
        12,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_skips_scanned_and_duplicate_blobs_when_most_are_new(
    spark, configure, tmp_path, broadcast_rows
):
    configure({BROADCAST_ROWS: broadcast_rows})
    ledger_path = str(tmp_path / "ledger")
    scan_for_secrets(table(spark, [(0, "PIN0 KEY0")]), ledger_path, rules=[PIN])
    scan_for_secrets(table(spark, [(1, "PIN1 KEY1")]), ledger_path, rules=[PIN, KEY])
    files = table(
        spark,
        [(doc_id, f"PIN{min(doc_id, 7)} KEY{min(doc_id, 7)}") for doc_id in range(12)],
    )
    findings = collect_tuples(
        scan_for_secrets(files, ledger_path, rules=[PIN, KEY]), "findings"
    )
    assert findings == [([("pin", 0, 4), ("key", 5, 9)],)] * 12
    assert (
        spark.read.parquet(ledger_path).selectExpr("sum(size(versions))").first()[0]
        == 2 * 8
    )


def test_jwt_span_covers_full_token_for_any_header_length(spark, tmp_path):
    tokens = [
        f"eyJ{header}.eyJ{'P' * 20}.{'S' * 20}"
        for header in ("H" * 8, "H" * 5000, f"{'H' * 600}eyJ{'H' * 20}")
    ]
    texts = [f"eyJ{'X' * 9} {token} eyJ{'X' * 9}.eyJ{'X' * 9}" for token in tokens]
    result = scan_for_secrets(table(spark, enumerate(texts)), str(tmp_path / "ledger"))
    expected = [
        (doc_id, [("jwt", 13, 13 + len(token))]) for doc_id, token in enumerate(tokens)
    ]
    assert sorted(collect_tuples(result, "doc_id", "findings")) == expected


def test_repeated_jwt_prefixes_are_scanned_in_linear_time():
    rule = next(rule for rule in DEFAULT_RULES if rule.kind == "jwt")
    start_time = time.process_time()
    assert rule.spans(f"{'eyJ' * 100_000}.{'eyJ' * 100_000}") == []
    assert time.process_time() - start_time < 2


def test_duplicate_ledger_rows_do_not_duplicate_findings(spark, tmp_path):
    files = table(spark, [(1, "PIN1")])
    ledger_path = str(tmp_path / "ledger")
    assert scan_for_secrets(table(spark, []), ledger_path).isEmpty()
    scan_for_secrets(files, ledger_path, rules=[PIN])
    spark.read.parquet(ledger_path).write.parquet(ledger_path, mode="append")
    assert collect_tuples(
        scan_for_secrets(files, ledger_path, rules=[PIN]), "findings"
    ) == [([("pin", 0, 4)],)]
