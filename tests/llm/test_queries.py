"""The corpus queries as they run over the tables of a folder: columns, held-out rows and thresholds."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

from salesops.llm import queries


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize(
    ("query", "remainder", "threshold"),
    [(queries.quality_scores, 0, 0.3), (queries.toxicity_scores, 0, 0.5)],
)
def test_scores_of_documents(spark, folder, query, remainder, threshold):
    rows = query(spark, folder).collect()
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == remainder) for r in rows)
    if threshold is None:
        assert all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)
    else:
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in rows)


def test_verdicts_follow_the_rules(spark, folder):
    found = queries.url_verdicts(spark, folder)
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    ruled = found.where("rule IS NOT NULL")
    assert ruled.where((F.col("verdict") == "allow") != F.col("rule").isin(*queries.ALLOWED)).isEmpty()
    assert found.count() == spark.read.parquet(f"{folder}/pages.parquet").count()


def test_vectors_and_mix_cover_their_tables(spark, folder):
    links, mix = queries.similar_vector_links(spark, folder), queries.mixed_sizes(spark, folder)
    assert links.columns[:4] == ["vec_id", "n_links", "component_id", "kept"]
    assert links.count() == spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert mix.where("taken > 3 * size").isEmpty()
    assert mix.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
