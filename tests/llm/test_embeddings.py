"""Tests for embedding near-duplicate grouping, checked against a brute-force pairwise comparison."""

import math
import uuid
from unittest.mock import patch

import numpy as np
import pytest

from shopstrata.llm import embeddings
from shopstrata.llm.hnsw import NO_NEIGHBOUR, Graph
from shopstrata.llm.shard_search import SearchConfig, Shard, query_shard
from tests.llm.corpus import brute_force_components, write_data_dir, table
from tests.support import assert_same_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_with_cosine(cosine):
    return [cosine, math.sqrt(1 - cosine**2), 0.0]


@pytest.fixture(scope="module")
def shard():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(3000, 48)))
    return Shard(vectors, Graph.build(vectors))


@pytest.fixture(params=["plain", "spark-only"])
def any_scratch(request, spark, tmp_path):
    """Point the scratch root at either a local file URI or a Hadoop ViewFS mount, which Arrow cannot read."""
    mount = f"scratch{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./shared", tmp_path.as_uri()
    )
    scratch_uri = (
        tmp_path.as_uri() if request.param == "plain" else f"viewfs://{mount}/shared"
    )
    with patch("shopstrata.sources.scratch.scratch_root", return_value=scratch_uri):
        yield


def test_hnsw_layers_shrink_and_have_distinct_neighbours(shard):
    assert [layer.shape for layer in shard.graph.layers] == [
        (3000, 32),
        (187, 16),
        (11, 16),
    ]
    for layer in shard.graph.layers:
        for node, row in enumerate(layer):
            links = row[row != NO_NEIGHBOUR].tolist()
            assert (
                links
                and len(set(links)) == len(links)
                and node not in links
                and max(links) < len(layer)
            )


def test_wide_beam_search_finds_nearest_neighbours(shard):
    queries = l2_normalize(np.random.default_rng(1).normal(size=(100, 48)))
    approximate = shard.graph.search(queries, 128)[0]
    exact = np.argsort(-queries @ shard.vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(exact, approximate)
            ]
        )
        > 0.95
    )


def test_beam_widens_until_min_recall_is_met(shard):
    result = query_shard(
        shard.vectors[:200], shard, SearchConfig(first_beam=3, min_recall=0.99)
    )
    assert result.beam > 3 and result.recall >= 0.99 and not result.is_crowded.any()
    capped_result = query_shard(
        shard.vectors[:200],
        shard,
        SearchConfig(first_beam=3, max_beam=3, min_recall=0.99),
    )
    assert capped_result.recall < 0.99 and capped_result.is_crowded.all()


@pytest.mark.usefixtures("any_scratch")
def test_groups_match_brute_force_for_pairs_chains_and_dense_clusters(spark):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(1200, 32)))
    pairs = vectors[:150] + rng.normal(scale=0.055, size=(150, 32))
    dense_cluster = vectors[200] + rng.normal(scale=0.04, size=(600, 32))
    chain = vectors[201] + np.cumsum(rng.normal(scale=0.04, size=(40, 32)), axis=0)
    vectors = np.vstack(
        [vectors, 7 * pairs, dense_cluster, chain, vectors[[0, 0, 200, 300]]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    is_similar = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95).tolist()
    groups = brute_force_components(ids, lambda left, right: is_similar[left][right])

    embeddings_df = table(spark, "embeddings", zip(ids, vectors.tolist()))
    result = embeddings.find_near_duplicate_vectors(
        embeddings_df, shard_components=20_000
    )
    assert_same_rows(
        result.groups,
        [(n, links, group, n == group) for n, (links, group) in zip(ids, groups)],
    )
    audits = result.audits.collect()
    assert len(audits) == len({audit.shard for audit in audits}) ** 2 >= 25
    assert min(audit.recall for audit in audits) >= 0.98


@pytest.mark.usefixtures("any_scratch")
def test_handles_edge_case_vectors_and_threshold_boundary(spark, tmp_path):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0, 0.0],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [1e-200, 0.0, 0.0]),
        (2, make_vector_with_cosine(0.95 + 1e-9)),
        (3, [0.95 - 1e-9, 0.0, -math.sqrt(1 - (0.95 - 1e-9) ** 2)]),
        (4, [1e200, 0.0]),
        (4, [1e200, 0.0]),
        (None, [2.0, 0.0]),
        (5, [-3.0]),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 2, 4, False),
    ]
    expected += [(n, 0, n, True) for n in (3, 5, *range(100, 108))]
    assert_same_rows(
        embeddings.run_near_duplicate_vectors(
            spark, write_data_dir(tmp_path, embeddings=rows)
        ),
        expected,
    )


@pytest.mark.usefixtures("any_scratch")
def test_empty_table_has_no_groups(spark):
    assert (
        embeddings.find_near_duplicate_vectors(
            table(spark, "embeddings", [])
        ).groups.collect()
        == []
    )
