"""Tests comparing the vectorized kernels with naive reference implementations."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayflow.kernels.arrays import from_matrix, to_matrix
from strayflow.kernels.decoding import decode_records, decode_vectors
from strayflow.kernels.geometry import nearest
from strayflow.kernels.summaries import condense, fit_centers
from tests.awkward import BAD_RECORDS, BAD_VECTORS, GOOD_RECORDS, GOOD_VECTORS
from tests.builders import record

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def slow_number(text):
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE ") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def slow_record(line):
    line = (line or "").strip(" \t\r\n")
    fields = line.split(",")
    if "\n" in line or "\r" in line or len(fields) not in (41, 42) or "" in fields:
        return None
    features = [slow_number(text) for text in fields[:1] + fields[4:41]]
    return None if None in features else (features, fields[2], (fields + [None])[41])


def reference_parse_vector(line, size):
    line = (line or "").strip(" \t\r\n")
    if match := re.fullmatch(r"\[(.*)\]", line):
        values = [slow_number(text) for text in match[1].split(",")]
        return values if len(values) == size and None not in values else None
    if not (
        match := re.fullmatch(rf"\( *{size} *, *\[([0-9, ]*)\] *, *\[(.*)\] *\)", line)
    ):
        return None
    indices, values = (
        list(map(slow_number, part.split(","))) if part.strip(" ") else []
        for part in match.groups()
    )
    if (
        None in indices + values
        or len(indices) != len(values)
        or indices != sorted(set(indices) & set(range(size)))
    ):
        return None
    return [dict(zip(indices, values)).get(index, 0.0) for index in range(size)]


def reference_rank_centers(point, centers):
    def euclidean_distance(center):
        total = 0.0
        for a, b in zip(point, center):
            total += (a - b) * (a - b)
        return math.sqrt(total)

    return sorted(
        (euclidean_distance(center), index) for index, center in enumerate(centers)
    )


def check_records(lines):
    valid_mask, features, fields = decode_records(
        pa.array(["cut off", *lines], pa.string())[1:]
    )
    expected = [slow_record(line) for line in lines]
    assert valid_mask.tolist() == [parsed is not None for parsed in expected]
    decoded = zip(
        features.tolist(), fields["service"].to_pylist(), fields["label"].to_pylist()
    )
    assert list(decoded) == [parsed for parsed in expected if parsed]


def check_vectors(lines, size):
    valid_mask, features, _ = decode_vectors(pa.array(lines, pa.string()), size)
    expected = [reference_parse_vector(line, size) for line in lines]
    assert valid_mask.tolist() == [parsed is not None for parsed in expected]
    assert features.tolist() == [parsed for parsed in expected if parsed]


@st.composite
def damaged(draw, originals):
    """Generate fuzzed lines by replacing, deleting or inserting a few characters."""
    line = draw(st.sampled_from(originals))
    for _ in range(draw(st.integers(0, 2))):
        start = draw(st.integers(0, len(line)))
        end = start + draw(st.integers(0, 2))
        line = (
            line[:start]
            + draw(st.text("019.,+-eE ()[]\t\r\nx", max_size=3))
            + line[end:]
        )
    return line


def test_decode_records_accepts_edge_cases_and_rejects_malformed_input():
    assert all(map(slow_record, GOOD_RECORDS)) and not any(
        map(slow_record, BAD_RECORDS)
    )
    for lines in (
        GOOD_RECORDS + BAD_RECORDS,
        BAD_RECORDS,
        [],
        [record(service="x" * 3_000_000)],
    ):
        check_records(lines)


def test_decode_vectors_accepts_edge_cases_and_rejects_malformed_input():
    assert all(reference_parse_vector(line, 38) for line in GOOD_VECTORS)
    assert not any(reference_parse_vector(line, 38) for line in BAD_VECTORS)
    for lines in (GOOD_VECTORS + BAD_VECTORS, BAD_VECTORS, []):
        check_vectors(lines, 38)


@property_test_settings
@given(
    st.lists(
        damaged([record(), record(label="normal.", src_bytes="1.5e3")]), max_size=6
    )
)
def test_decode_records_matches_reference_on_fuzzed_input(lines):
    check_records(lines)


@property_test_settings
@given(
    st.lists(
        damaged(
            ["[1,2.5,3]", "(3,[0,2],[1,-4])", "(3,[],[])", "( 3 , [ 1 ] , [ 2 ] )"]
        ),
        max_size=6,
    )
)
def test_decode_vectors_matches_reference_on_fuzzed_input(lines):
    check_vectors(lines, 3)


COORDINATES = st.sampled_from(
    [0.0, 1.0, -1.0, 0.1, 1e8, 1e8 + 1, 1e8 + 1e-7, 1e-170, 1e154, 1e300, -1e308]
)
MATRICES = st.lists(
    st.tuples(COORDINATES, COORDINATES, st.floats(-10, 10)), min_size=2, max_size=8
)


@property_test_settings
@given(MATRICES, MATRICES)
def test_two_nearest_centers_match_reference_with_ties_and_overflow(points, centers):
    first_indices, first_distances = nearest(np.array(points), np.array(centers))
    second_indices, second_distances = nearest(
        np.array(points), np.array(centers), excluded=first_indices
    )
    actual = [
        [(a, i), (b, j)]
        for a, i, b, j in zip(
            first_distances, first_indices, second_distances, second_indices
        )
    ]
    assert actual == [reference_rank_centers(point, centers)[:2] for point in points]


def test_nearest_distinguishes_nearly_identical_centers():
    rng = np.random.default_rng(1)
    center = rng.normal(1e6, 1e3, 38)
    centers = np.array([center * (1 + 1e-14), center * (1 - 1e-14), center, center])
    points = center + rng.normal(0, 1, (2500, 38))
    indices, distances = nearest(points, centers)
    assert list(zip(distances, indices)) == [
        reference_rank_centers(point, centers.tolist())[0] for point in points.tolist()
    ]


def test_condense_preserves_total_weight_mean_and_outliers():
    rng = np.random.default_rng(2)
    points = np.vstack(
        [rng.normal(size=(5000, 3)), np.full((3000, 3), 1e4), [[1e7, 0, 0]]]
    )
    summary, weights = condense(points, np.ones(len(points)), 40, rng)
    assert len(summary) <= 40 and weights.sum() == len(points)
    assert np.average(summary, axis=0, weights=weights) == pytest.approx(
        points.mean(axis=0)
    )
    assert [1e7, 0, 0] in summary.tolist() and [1e4] * 3 in summary.tolist()


def test_fit_centers_returns_distinct_points_when_fewer_than_k():
    points = np.array([[0.1, 0.7]] * 7 + [[0.3, 0.9]] * 3)
    centers, weights = fit_centers(points, np.ones(10), 5, 2, np.random.default_rng(3))
    assert sorted(zip(centers.tolist(), weights)) == [([0.1, 0.7], 7), ([0.3, 0.9], 3)]


def test_matrices_round_trip_through_arrow():
    matrix = np.arange(12.0).reshape(4, 3)
    assert (to_matrix(from_matrix(matrix)[1:], 3) == matrix[1:]).all()


@pytest.mark.parametrize(
    "vectors", [[[1.0], [1.0, 2.0, 3.0]], [None], [[1.0, None]], [[1.0, math.inf]]]
)
def test_to_matrix_rejects_invalid_vectors_instead_of_truncating(vectors):
    with pytest.raises(ValueError):
        to_matrix(pa.array(vectors, pa.list_(pa.float64())), 2)
