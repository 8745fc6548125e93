"""All credentials in these tests are synthetic."""

import hashlib
import re
from random import Random

import pytest

from tellscope.llm import queries
from tellscope.llm.secret_rules import GENERIC_RULES, Rule
from tellscope.llm.secret_scan import read_ledger, scan_secrets
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    read_table_tuples,
    table,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df, *keys):
    return [
        (*(row[key] for key in keys), [tuple(span.values()) for span in row["spans"]])
        for row in collect_dicts(df)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_spans_match_reference_implementation(spark, output, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = Random(8)
    fragments = [*"  ==:'\"😀", "Token", "passwd", "API_KEY", "ſecret"]
    fragments += ["abcdef012345", "AKIA", "TEST0000"]
    texts = [None, "", "token=token: abcdefg", "f" * 400_000, "secret=abcdef " * 9000]
    texts += ["".join(rng.choices(fragments, k=16)) for _ in range(600)]
    rows = [*enumerate(texts), *[(None, "token = madeup")] * 3]
    result_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows)), output, GENERIC_RULES
    )
    expected = [
        (doc_id, "own row", find_reference_spans(text)) for doc_id, text in rows
    ]
    assert_same_rows(collect_spans(result_df, "doc_id", "row"), expected)


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, output):
    def scan(rows, rules):
        revisions_df = table(spark, rows, "path string, revision int, text string")
        return sorted(
            collect_spans(scan_secrets(revisions_df, output, rules), "path", "revision")
        )

    def count_scanned_pairs():
        return collect_sorted_tuples(
            read_ledger(spark, output), "sum(size(rule_versions))"
        )[0][0]

    pin_rule = Rule("pin", "pin [0-9]{4}")
    key_rule = Rule("key", "key-[a-z]+")
    history = [("a", 1, "pin 1234"), ("a", 2, "clean"), ("b", 1, "pin 1234")]
    initial_spans = [("a", 1, [("pin", 0, 8)]), ("a", 2, []), ("b", 1, [("pin", 0, 8)])]
    assert (scan(history, [pin_rule, key_rule]), count_scanned_pairs()) == (
        initial_spans,
        4,
    )
    assert (scan(history, [pin_rule, key_rule]), count_scanned_pairs()) == (
        initial_spans,
        4,
    )

    history += [("c", 1, "pin 1234"), ("c", 2, "key-abc")]
    new_spans = [("c", 1, [("pin", 0, 8)]), ("c", 2, [("key", 0, 7)])]
    assert (scan(history, [pin_rule, key_rule]), count_scanned_pairs()) == (
        initial_spans + new_spans,
        6,
    )

    rescanned = scan(history, [Rule("pin", "[0-9]{4}"), key_rule])
    assert (rescanned[0], rescanned[-1], count_scanned_pairs()) == (
        ("a", 1, [("pin", 4, 8)]),
        new_spans[1],
        9,
    )


def test_detects_known_secret_formats(spark, output):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "web_token": "eyJmadeupXX.eyJmadeupYY.madeupZZ",
        "url_password": "://someone:madeup@",
    }
    result_df = scan_secrets(
        documents(spark, enumerate(f"x {t} y" for t in texts.values())), output
    )
    assert sorted(collect_spans(result_df, "doc_id")) == [
        (doc_id, [(kind, 2, 2 + len(text))])
        for doc_id, (kind, text) in enumerate(texts.items())
    ]


def test_empty_input_has_no_findings(spark, output):
    assert scan_secrets(documents(spark, []), output).count() == 0


def test_query_hashes_generic_rule_findings(spark, tables):
    expected = []
    for doc_id, text in read_table_tuples(tables("odd"), "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_sorted_tuples(queries.secret_spans(spark, tables("odd"))) == sorted(
        expected
    )
