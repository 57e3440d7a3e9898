"""Tests for secret scanning. All passwords and keys are synthetic test data."""

import random
import re
import statistics
from hashlib import sha256

import pytest

from rentspark.llm import randomness
from rentspark.llm.jobs import secret_findings
from tests.llm.support import make_documents_df, generate_text, collect_tuples

WORDS = "get set user name request handler index buffer config value parser window default message count".split()


def generate_key(rng, encoding, length):
    return "".join(rng.choices(list(encoding.values), k=length))


def generate_identifier(rng):
    words = rng.sample(WORDS, rng.randint(4, 7))
    return rng.choice(
        ["_".join(words), "/".join(words), "".join(map(str.capitalize, words))]
    )


def find_known_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
def test_randomness_scores_are_approximately_standard_normal_on_random_keys(encoding):
    rng = random.Random(1)
    keys = [generate_key(rng, encoding, 40) for _ in range(1500)]
    assert randomness.infer_encoding("".join(keys)) == encoding
    for randomness_test in randomness.RANDOMNESS_TESTS:
        z_scores = [randomness_test(key, encoding) for key in keys]
        assert statistics.fmean(z_scores) == pytest.approx(0, abs=0.15)
        assert statistics.stdev(z_scores) == pytest.approx(1, abs=0.15)


def test_job_matches_reference_on_sample(spark, sample, sample_rows):
    findings_by_doc_id = {
        row.doc_id: row for row in secret_findings(spark, sample.data_dir).collect()
    }
    assert len(findings_by_doc_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        row, spans = findings_by_doc_id[doc_id], find_known_secret_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{"0" * 24}"'),
        (2, "password=short passwd:longer"),
        (3, None),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 1, 0, 1, "assign:2:35,hex:11:35"),
        (2, 1, 0, 0, "assign:15:28"),
        (3, 0, 0, 0, ""),
    ]
    expected_with_hashes = [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]
    assert collect_tuples(secret_findings(spark, str(tmp_path))) == expected_with_hashes
