"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import random
import re
from hashlib import sha256
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentspark.llm import arrays
from rentspark.llm.jobs import repeated_passages
from rentspark.llm.repeats import cut_repeats, remove_duplicate_substrings
from rentspark.llm.run_length_index import RunLengthIndex
from rentspark.session import setting
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    get_executed_plan,
    sort_rows,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)


def remove_repeats_brute_force(rows, width=50):
    """Yield the expected (doc_id, n_bytes, removed spans, kept bytes) for each row."""
    texts = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_owner = {}
    for _, owner, text in sorted(texts, key=lambda entry: entry[1]):
        for start in range(len(text) - width + 1):
            first_owner.setdefault(text[start : start + width], owner)
    for doc_id, owner, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if first_owner[text[start : start + width]] < owner:
                duplicate_mask[start : start + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


def collect_results(df):
    return sort_rows(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.removed], row.kept)
        for row in df.collect()
    )


def generate_overlapping_texts(seed):
    """Generate rows from slices of a few source texts, with shared substrings, periodic runs and many duplicates."""
    rng = random.Random(seed)
    sources = [generate_text(seed + i, 60) for i in range(4)] + ["ab" * 200, "z" * 9000]

    def sample_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([10, 30, 49, 50, 51, 120, 9000])]

    texts = [
        "".join(sample_substring() for _ in range(rng.randrange(5))) for _ in range(120)
    ] + [sources[0]] * 60
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), min_size=1, max_size=8))
def test_matching_statistics_return_longest_match_among_smaller_suffixes(strings):
    matches, lengths = RunLengthIndex(
        *arrays.flatten_bytes(pa.array(strings))
    ).matching_statistics()
    text = "".join(string + chr(i) for i, string in enumerate(strings))
    suffixes = [text[start:] for start in range(len(text))]
    for suffix, match, length in zip(suffixes, matches, lengths):
        assert length == max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other < suffix
            ),
            default=0,
        )
        assert text[match : match + length] == suffix[:length]


def test_index_of_repetitive_strings_has_few_runs():
    index = RunLengthIndex(
        *arrays.flatten_bytes(pa.array([generate_text(1, 100)] * 50))
    )
    assert index.runs < index.bounds[-1] / 40
    assert (index.least_labels(np.arange(50), 50)[index.bounds[:-1]] == 0).all()


def test_single_long_duplicate_does_not_trigger_repeated_full_suffix_sorts(monkeypatch):
    def spy_on_sort(sort_fn):
        return lambda keys, **kwargs: sort_sizes.append(len(keys)) or sort_fn(
            keys, **kwargs
        )

    rng, sort_sizes = random.Random(1), []
    strings = [rng.randbytes(1000) for _ in range(50)]
    for name in ("sort", "argsort"):
        monkeypatch.setattr(np, name, spy_on_sort(getattr(np, name)))
    index = RunLengthIndex(*arrays.flatten_bytes(pa.array([*strings, strings[7]])))
    assert index.least_labels(np.arange(51), 1000)[index.bounds[:-1]].tolist() == [
        *range(50),
        7,
    ]
    assert sum(sort_sizes) < 3 * index.bounds[-1]


def test_no_byte_value_is_treated_as_string_terminator():
    strings = [
        byte * length for length in (0, 1, 7, 8, 9, 17, 8) for byte in (b"\0", b"\xff")
    ]
    matches, lengths = RunLengthIndex(
        *arrays.flatten_bytes(pa.array(strings))
    ).matching_statistics()
    text = [
        symbol
        for i, string in enumerate(strings)
        for symbol in (*string, i - len(strings))
    ]
    suffixes = [text[start:] for start in range(len(text))]
    for suffix, match, length in zip(suffixes, matches, lengths, strict=True):
        assert length == max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other < suffix
            ),
            default=0,
        )
        assert text[match : match + length] == suffix[:length]


@pytest.mark.parametrize(
    ("width", "block_bytes", "crowd"),
    [(50, 1 << 22, 4096), (50, 5000, 3), (17, 20_000, 40)],
)
def test_result_is_independent_of_tuning_parameters(spark, width, block_bytes, crowd):
    rows = generate_overlapping_texts(seed=width + crowd)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        actual = collect_results(
            remove_duplicate_substrings(
                make_documents_df(spark, rows), width, block_bytes, crowd
            )
        )
    assert actual == sort_rows(remove_repeats_brute_force(rows, width))


def test_removes_duplicates_of_50_bytes_but_not_49(spark):
    shared = "".join(chr(ord("0") + i) for i in range(50))
    rows = [
        (1, shared),
        (2, f"!{shared}!"),
        (3, f"#{shared[:49]}#"),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    actual = dict(
        remove_duplicate_substrings(make_documents_df(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert actual == {doc_id: text.encode() for doc_id, text in rows} | {2: b"!!"}


def test_handles_very_long_periodic_texts(spark):
    line = "the same line, again and again\n"
    rows = [
        (1, (line * 2)[:55]),
        (2, line * 200_000),
        (3, "a" * 3_000_000),
        (4, "b" + "a" * 3_000_000),
    ]
    lengths_df = remove_duplicate_substrings(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "length(kept)"
    )
    assert dict(lengths_df.collect()) == {
        1: 55,
        2: 2 * len(line) - 55,
        3: 3_000_000,
        4: 1,
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    deduped_df = remove_duplicate_substrings(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows())),
        block_bytes=100_000,
    )
    assert collect_results(deduped_df) == sort_rows(
        remove_repeats_brute_force(make_edge_case_rows())
    )
    assert set(collect_tuples(deduped_df, "block", "owner", "row")) == {
        ("block", "owner", "row")
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert collect_results(
        remove_duplicate_substrings(make_documents_df(spark, rows))
    ) == sort_rows(remove_repeats_brute_force(rows))


def test_job_matches_reference_on_sample_with_single_file_scan(
    spark, sample, sample_rows
):
    report_df = repeated_passages(spark, sample.data_dir)
    assert get_executed_plan(report_df).count("FileScan") == 1
    assert collect_tuples(report_df) == sort_rows(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in remove_repeats_brute_force(sample_rows)
    )


def test_cut_repeats_preserves_partially_matched_multibyte_characters(spark):
    # In UTF-8, the two characters before the passage share their last byte, and the two after it their first three.
    passage = generate_text(9, 30)
    rows = [
        (1, f"ä{passage}😀"),
        (2, f"Ĥ{passage}😁"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, f"-{passage}😀"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = cut_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = dict(rows) | {2: "Ĥ😁", 3: "", None: "-"}
    assert {
        row.doc_id: row.text
        for row in deduped_df.collect()
        if (row.row, row.kept) == ("row", "kept")
    } == expected
