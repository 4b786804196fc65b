import math

import numpy as np
import pytest

from strayflow.llm import neighbours
from strayflow.llm.kd_trees import SpacePartitioner, KdTree
from strayflow.llm.neighbours import (
    ProjectedIndex,
    RandomProjection,
    chi_square_quantile,
    find_nearest_neighbours,
)
from strayflow.llm.queries import embedding_neighbours, read_table


def vectors(spark, rows):
    schema = "vec_id long, embedding array<float>, rank int, shard int"
    return spark.createDataFrame([(*row, 0, 0) for row in rows], schema)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).integers(0, 6, (3000, 4)).astype(float)
    indices, distances = map(np.concatenate, zip(*KdTree(points).outward(points[0])))
    assert sorted(indices) == list(range(3000)) and np.all(np.diff(distances) >= 0)
    assert np.array_equal(distances, ((points[indices] - points[0]) ** 2).sum(axis=1))


def test_early_termination_skips_most_clustered_points(monkeypatch):
    rng = np.random.default_rng(1)
    batch_sizes = []
    original_outward = KdTree.outward
    data = rng.normal(size=(200, 64)).repeat(40, axis=0) + rng.normal(
        scale=0.2, size=(8000, 64)
    )
    monkeypatch.setattr(
        KdTree,
        "outward",
        lambda *args: (
            batch_sizes.append(len(batch[0])) or batch
            for batch in original_outward(*args)
        ),
    )
    ids, _ = ProjectedIndex(
        np.arange(8000), data, RandomProjection(12, chi_square_quantile(0.97, 12))
    ).search(data[0], 0, 10)
    assert (
        list(ids) == list(np.argsort(np.linalg.norm(data - data[0], axis=1))[1:11])
        and sum(batch_sizes) < 400
    )


@pytest.mark.parametrize(
    ("tile_values", "query_every"), [(1 << 20, 100), (64 * 60, 20)]
)
def test_recall_and_exact_scores(
    spark, data_root, tile_values, query_every, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_VALUES", tile_values)
    data_dir = str(data_root / "sf0.1")
    data = np.array(
        [
            row.embedding
            for row in read_table(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    results = embedding_neighbours(spark, data_dir, query_every).collect()
    hits = []
    for query_id in range(0, len(data), query_every):
        distances = np.linalg.norm(data - data[query_id], axis=1)
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row.query_id == query_id)
        )
        assert (
            ranks == tuple(range(1, 11))
            and query_id not in ids
            and list(scores) == sorted(scores)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += [neighbour_id in ids for neighbour_id in np.argsort(distances)[1:11]]
    assert np.mean(hits) >= 0.95


def test_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        (6, [1.0]),
        (7, [4.0]),
        (8, [1.0, 2.0, 3.0]),
    ]
    df = vectors(spark, rows + [(vec_id, [1.0, 2.0]) for vec_id in range(500, 9, -1)])
    actual = sorted(
        map(
            tuple, find_nearest_neighbours(df, df.filter("vec_id <= 10"), k=3).collect()
        )
    )
    assert actual == [
        (6, 1, 7, 3.0),
        (7, 1, 6, 3.0),
        (10, 1, 11, 0.0),
        (10, 2, 12, 0.0),
        (10, 3, 13, 0.0),
    ]
    empty_df = vectors(spark, [])
    assert (
        find_nearest_neighbours(empty_df, df).count()
        == find_nearest_neighbours(df, empty_df).count()
        == 0
    )


def test_duplicate_rows_count_once(spark):
    df = vectors(spark, [(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [5.0])])
    result_df = find_nearest_neighbours(df, df.filter("vec_id = 0"))
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 1, 1), (0, 2, 2, 4)]


@pytest.mark.parametrize("sampled", [0, 1, 5, 500])
def test_radius_query_covers_cells_of_all_points_in_range_for_any_sample_size(sampled):
    points = np.random.default_rng(2).integers(-5, 6, (2000, 3)).astype(float)
    partitioner = SpacePartitioner(points[:sampled], depth=5)
    for centre in points[:50]:
        points_in_range = points[((points - centre) ** 2).sum(axis=1) <= 9]
        assert set(partitioner.holding(points_in_range)) <= set(
            partitioner.around(centre, 9)
        )


def test_clustered_queries_probe_few_shards_despite_duplicate_skew(spark, monkeypatch):
    def search_spy(indexed_df, probes_df, *args):
        shard_sizes.append(
            indexed_df.groupBy("cell", "shard").count().toArrow()["count"].to_numpy()
        )
        probe_counts.append(probes_df.count())
        return original_search(indexed_df, probes_df, *args)

    rng = np.random.default_rng(3)
    original_search = neighbours._search
    shard_sizes = []
    probe_counts = []
    data = rng.normal(size=(150, 16)).repeat(40, axis=0) + rng.normal(
        scale=0.02, size=(6000, 16)
    )
    data = rng.permutation(data).astype(np.float32).astype(float)
    data[::3] = data[0]
    monkeypatch.setattr(neighbours, "TILE_VALUES", 16 * 200)
    monkeypatch.setattr(neighbours, "_search", search_spy)
    df = vectors(spark, enumerate(data.tolist()))
    results = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0")).collect()
    hits = []
    for query_id in range(0, len(data), 20):
        ids = [row.vec_id for row in sorted(results) if row.query_id == query_id]
        order = np.argsort(np.linalg.norm(data - data[query_id], axis=1), kind="stable")
        expected_ids = order[order != query_id][:10].tolist()
        assert len(set(ids)) == 10 and (query_id % 3 or ids == expected_ids)
        hits += [neighbour_id in ids for neighbour_id in expected_ids]
    assert np.mean(hits) >= 0.95
    assert shard_sizes[0].max() <= 250 and sum(probe_counts) < 0.25 * 300 * len(
        shard_sizes[0]
    )


def test_duplicate_vectors_are_ranked_before_shuffle(spark):
    limited_df = neighbours._limit_duplicate_vectors(
        vectors(spark, [(i // 2, [1.0]) for i in range(40)]), 3
    )
    assert "Partial" in limited_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.vec_id for row in limited_df.collect()) == [0, 1, 2]


def test_searches_cell_by_shard_when_sample_is_too_small_to_split_it(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_VALUES", 10)
    df = vectors(spark, [(vec_id, [1.0 + vec_id]) for vec_id in range(100)])
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id = 50"), k=4, max_sample_rows=1
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (50, 1, 49, 1),
        (50, 2, 51, 1),
        (50, 3, 48, 2),
        (50, 4, 52, 2),
    ]
