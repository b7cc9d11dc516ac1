"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from meterlake.llm import jobs
from meterlake.sources.warehouse import Warehouse
from tests.feeds import collect_sorted
from tests.llm.corpus import with_clashing_columns, write_corpus

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "to\u212aen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ),
    *("AKIA", "EXAMPLE0", "EXAMPLE", "0123456789ab", "0123456789ab", "abc", "x"),
]


def reference_scan(text: str) -> tuple:
    findings = sorted(
        (match.start(), rule_index, rule_name, match.end())
        for rule_index, (rule_name, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    spans = ",".join(
        f"{rule_name}:{start}:{end}" for start, _, rule_name, end in findings
    )
    counts = (
        sum(finding[2] == rule_name for finding in findings) for rule_name in BASE_RULES
    )
    return (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)


def make_history_df(spark, rows):
    history_df = spark.createDataFrame(rows, "path string, revision int, text string")
    return with_clashing_columns(history_df)


def collect_spans(scanned_df) -> list[tuple]:
    return collect_sorted(
        scanned_df.select("path", "revision", F.inline_outer("findings"))
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return Warehouse(spark, tmp_path).table("ledger")


def test_spans_match_per_document_reference_scan(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "token=token: abcdefgh",
        "a" * 24 + "pikey=123456",
        "f" * 1_000_000,
    ]
    texts += ["secret=123456 " * 20_000, f"token: {'f' * 24} token=AKIA{'X' * 16}"]
    texts += ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)] * 2
    findings_df = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted(findings_df) == [
        (n, *reference_scan(text or "")) for n, text in enumerate(texts)
    ]


def test_extra_rules_add_spans_without_changing_base_findings(spark, tmp_path):
    text = "db://me:madeup@host -----BEGIN RSA PRIVATE KEY----- eyJmadeup00.eyJmadeup00.xyz"
    findings_df = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=[(1, text)])
    )
    expected_spans = "url_password:2:15,private_key:20:51,web_token:52:79"
    assert collect_sorted(findings_df) == [
        (1, *reference_scan("")[:-1], expected_spans)
    ]
