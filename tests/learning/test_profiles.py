import numpy as np
import pytest
from pyspark.sql import DataFrame

from beatlake.learning.profiles import cluster_areas
from beatlake.learning.queries import cluster_beat_profiles
from tests.support.rows import make_df


def assert_clusters_fit(clustered_df: DataFrame, incidents_df: DataFrame) -> None:
    actual = (
        clustered_df.toArrow()
        .to_pandas()
        .set_index(clustered_df.columns[0])
        .sort_index()
    )
    assert list(actual.cluster_no.unique()) == [1, 2, 3, 4]

    pdf = incidents_df.select("area", "type").toArrow().to_pandas().dropna()
    counts = pdf.groupby(["area", pdf.type.str.lower()]).size().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 10]
    assert actual.records.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(actual.records, axis=0)
    centroids = profiles.groupby(actual.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (actual.distance**2).mean() <= 0.85 * profiles.var(ddof=0).sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [("1", "Arson")] * 10 + [("2", "theft")] * 10 + [("3", "ARSON")] * 30
    rows += [("4", "fraud")] * 9 + [("4", None), *[(None, "fraud")] * 10]
    clustered_df = cluster_areas(
        make_df(spark, "area string, type string", rows), clusters=4
    )
    assert sorted(clustered_df.collect()) == [
        ("1", 10, 1, 0),
        ("2", 10, 2, 0),
        ("3", 30, 1, 0),
    ]


def test_clustering_handles_high_cardinality_types(spark):
    incidents_df = spark.range(90_000).selectExpr(
        "string(id % 100) AS area",
        "if(id < 60000, string(id), 'usual ' || id % 5) AS type",
    )
    assert_clusters_fit(cluster_areas(incidents_df, clusters=4), incidents_df)
