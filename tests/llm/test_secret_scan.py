"""All credentials in this file are synthetic test data."""

import hashlib
import math
import random
import re
import statistics
import string

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flowlens.llm import queries
from flowlens.llm.randomness import (
    ENCODINGS,
    chi_squared_cdf,
    infer_encoding,
    run_randomness_tests,
)
from flowlens.llm.secret_scan import SecretScanner, benjamini_hochberg
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import index_by_key, collect_records

BASE62_KEY = "".join(
    random.Random(0).choices(string.ascii_letters + string.digits, k=40)
)
IDENTIFIERS = [
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications",
    "the-quick-brown-fox-jumps-again",
    "ERROR_CODE_NOT_FOUND_404",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "123e4567-e89b-12d3-a456-426614174000",
    "Donaudampfschifffahrtsgesellschaft",
    "DEADBEEFDEADBEEF00000000",
    "31415926535897932384626",
]


def find_fixed_pattern_spans(text) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, matches, group, min_length) in enumerate(
            [
                (
                    "assign",
                    re.finditer(
                        assignment_pattern, text or "", re.ASCII | re.IGNORECASE
                    ),
                    2,
                    6,
                ),
                ("access", re.finditer("AKIA[A-Z0-9]+", text or ""), 0, 20),
                ("hex", re.finditer("[0-9a-f]+", text or ""), 0, 24),
            ]
        )
        for match in matches
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(findings)]


def test_fixed_patterns_match_brute_force_on_corpus_and_random_fragments(
    spark, data_dir, tmp_path
):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "api_key",
        "paſſword",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "0123456789ab", "Z9Z9"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)] + [
        "AKIA" + "1" * n for n in (15, 16, 24)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(
            row["text"]
            for row in collect_records(queries.read_documents(spark, data_dir))
        ),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = index_by_key(queries.find_secrets(spark, str(tmp_path)), "doc_id")
    assert len(findings) == len(texts)
    for doc_id, text in enumerate(texts):
        expected, actual = find_fixed_pattern_spans(text), findings[doc_id]
        assert (
            actual["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in actual["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected
        for kind in ("assign", "access", "hex"):
            assert actual[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected
            )


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_random_token_scores_have_zero_mean_and_unit_variance(encoding):
    rng = random.Random(2)
    results = [
        run_randomness_tests("".join(rng.choices(encoding.alphabet, k=40)), encoding)
        for _ in range(2000)
    ]
    for score_name in ("symbols", "runs", "serial"):
        scores = [getattr(result, score_name) for result in results]
        assert (
            abs(statistics.fmean(scores)) < 0.1
            and abs(statistics.stdev(scores) - 1) < 0.1
        )
    assert statistics.fmean(result.departure for result in results) == pytest.approx(
        results[0].freedom, rel=0.08
    )


def test_each_randomness_test_detects_its_target_pattern():
    alphabet = "0123456789abcdef"
    encoding = infer_encoding(alphabet)
    assert encoding.name == "hex" and infer_encoding("a+_") is None
    assert run_randomness_tests("0f" * 4 + "00ff" * 6, encoding).symbols > 10
    assert run_randomness_tests("08192a3b4c5d6e7f" * 2, encoding).runs > 5
    assert run_randomness_tests(alphabet + alphabet[::-1], encoding).serial > 4


def test_chi_squared_cdf_matches_closed_forms_and_simulation():
    assert chi_squared_cdf(3, 2) == pytest.approx(1 - math.exp(-1.5))
    assert chi_squared_cdf(3, 1) == pytest.approx(math.erf(math.sqrt(1.5)))
    assert (chi_squared_cdf(0, 4), chi_squared_cdf(1e12, 4)) == (0, 1)
    samples = np.random.default_rng(3).noncentral_chisquare(5, 24, 200_000)
    for value in (10, 29, 60):
        assert chi_squared_cdf(value, 5, 24) == pytest.approx(
            (samples <= value).mean(), abs=0.004
        )


def test_benjamini_hochberg_corrects_for_multiple_comparisons():
    assert benjamini_hochberg({20: 1}, 0.05) == 20
    assert benjamini_hochberg({20: 1, 0: 99}, 0.05) is None
    assert benjamini_hochberg({60: 1, 20: 1, 0: 98}, 0.05) == 60
    assert benjamini_hochberg({20: 1, 19: 30, 0: 69}, 0.05) == 19


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(encoding.alphabet, k=40))
        for encoding in ENCODINGS[1:]
        for _ in range(40)
    ]
    names = [
        generate_text(seed, 6).title().replace(" ", "").replace(".", str(seed))
        for seed in range(400)
    ]
    tokens = [*keys, *IDENTIFIERS, *names]
    scanned = index_by_key(
        SecretScanner().scan(
            create_documents_df(spark, [f"é {token}, ok" for token in tokens])
        ),
        "doc_id",
    )
    spans = [
        [(s["kind"], s["start"], s["end"]) for s in scanned[doc_id]["secrets"]]
        for doc_id in range(len(tokens))
    ]
    assert spans[: len(keys)].count([("random", 2, 42)]) >= 0.93 * len(keys)
    assert not any(spans[len(keys) :])


def test_redaction_preserves_key_names_merges_overlaps_and_handles_long_texts(spark):
    filler = generate_text(1, 1000) * 700
    url = "example.org/services/notifications/incoming/messages/endpoints"
    cases = {
        f'token = "{"0a1b" * 10}" stays': 'token = "[SECRET]" stays',
        f"see {url}/{BASE62_KEY}": f"see {url}/[SECRET]",
        f"{filler} Password:hunter22": f"{filler} Password:[SECRET]",
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    rows = [(None, text) for text in cases] * 2
    df = create_documents_df(spark, rows).withColumns(
        {"n_secrets": lit("clash"), "secrets": lit(7)}
    )
    redacted = SecretScanner().redact(df).collect()
    assert [(row.redacted_text, row.secrets) for row in redacted] == [
        (text, 7) for text in cases.values()
    ] * 2
    assert [row.n_secrets for row in redacted[:4]] == [2, 1, 1, 0]


def test_empty_input_returns_no_findings(spark):
    assert SecretScanner().scan(create_documents_df(spark, [])).collect() == []
