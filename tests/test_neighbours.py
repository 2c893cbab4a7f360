"""Tests comparing the nearest-neighbour search with a brute-force reference."""

import numpy as np
import pytest
from cardsift.queries import sampling, sampling_sql
from cardsift.runtime import create_local_dataframe
from cardsift.schema import BIGINT, struct
from tests.support import collect_records, run_sql

RNG = np.random.default_rng(5)
VECTOR_DATASETS = {
    "mixed": np.hstack(
        [RNG.normal(size=(1500, 5)), np.eye(6)[RNG.integers(0, 6, 1500)]]
    ),
    "high-dimensional": RNG.normal(size=(900, 22)),
    "tied grid": RNG.integers(-4, 5, (1200, 3)) * RNG.choice([-1.0, 1.0], (1200, 3)),
    "mass of copies": np.vstack([np.ones((700, 4)), RNG.normal(1, 1, (800, 4))]),
    "far outliers": np.vstack(
        [RNG.normal(1e6, 1e-3, (900, 3)), RNG.normal(0, 1e9, (4, 3))]
    ),
    "dense cluster": np.vstack(
        [RNG.normal(2, 1e-9, (1200, 3)), RNG.normal(size=(300, 3))]
    ),
    "all equal": np.zeros((300, 2)),
    "three rows": RNG.normal(size=(3, 2)),
}


def brute_force_neighbours(vectors):
    for row_idx, vector in enumerate(vectors):
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        neighbours = [
            idx
            for idx in np.argsort(distances, kind="stable")[:6].tolist()
            if idx != row_idx
        ][:5]
        for rank, idx in enumerate(neighbours, start=1):
            yield {
                "row_idx": row_idx,
                "neighbour_rank": rank,
                "neighbour_row_idx": idx,
                "distance": distances[idx],
            }


def compute_recall_at_5(approx_pairs, exact_pairs):
    fifth_distances = {
        pair["row_idx"]: pair["distance"]
        for pair in exact_pairs
        if pair["neighbour_rank"] == 5
    }
    assert (
        len({(pair["row_idx"], pair["neighbour_row_idx"]) for pair in approx_pairs})
        == len(approx_pairs)
        == len(exact_pairs)
    )
    return np.mean(
        [
            pair["distance"] <= fifth_distances[pair["row_idx"]] + 1e-9
            for pair in approx_pairs
        ]
    )


def test_approximate_search_recall_on_sample_transactions(spark, large_dir):
    exact_pairs = run_sql(large_dir, sampling_sql.MINORITY_NEIGHBOURS).to_pylist()
    assert (
        compute_recall_at_5(
            collect_records(sampling.approx_minority_neighbours(spark, large_dir)),
            exact_pairs,
        )
        >= 0.9
    )
