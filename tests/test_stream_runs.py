"""Streaming jobs drained over the landing tables equal their batch counterparts."""

from collections import Counter

import pytest

from pyspark.sql import functions as F

from lineweave.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_export_graph_pairs_every_inquiry_with_its_person_and_scores(spark, base):
    graph = jobs.denormalize_export_graph(spark, base)
    scores = jobs.load_keyed_table(spark, base).groupBy("key").count()
    pairs = jobs.inner_join(spark, base).join(scores, F.col("pessoa_id") == F.col("key"))
    assert graph.count() == pairs.agg(F.sum("count")).first()[0]
    assert {"inquiry_bureau_id", "pessoa_city_id", "pessoa_segment_id"} <= set(graph.columns)
    assert dict(graph.dtypes)["pessoa_city_id"] == "string"
