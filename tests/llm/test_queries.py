"""Tests for the predefined corpus queries, run against the sample tables."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from ordertide.llm import queries, statements
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_components, statements.JACCARD_COMPONENTS),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
        (queries.hamming_neighbours, statements.HAMMING_NEIGHBOURS),
    ],
    ids=["jaccard", "passages", "hamming"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_shard_sizes_are_balanced(spark, sample_dir):
    sizes = (
        queries.balanced_shards(spark, sample_dir)
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert sizes.index.tolist() == list(range(40)) and sizes.max() < 1.02 * sizes.min()


def test_approximate_neighbours_meet_recall_target(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    top_k_ids = ids[np.argsort(-scores)[:, :20]]
    expected = {
        (query_id, neighbour_id)
        for query_id, row in zip(ids, top_k_ids)
        if query_id % 20 == 0
        for neighbour_id in row
    }
    actual = {
        row[::2]
        for row in collect_rows(queries.approximate_neighbours(spark, sample_dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.93 * len(
        expected
    )


def test_quality_accuracy_on_held_out_labels(spark, sample_dir):
    scores_pdf = queries.quality_scores(spark, sample_dir).where("held_out").toPandas()
    labelled_pdf = scores_pdf.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    assert (labelled_pdf.predicted == labelled_pdf.quality).groupby(
        labelled_pdf.quality
    ).mean().min() > 0.9


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_pdf = (
        queries.language_predictions(spark, sample_dir).where("held_out").toPandas()
    )
    labelled_pdf = predictions_pdf.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet")
    )
    assert (labelled_pdf.lang_pred == labelled_pdf.lang).mean() > 0.98
