from math import nan

import numpy as np
import pytest
from beatlake.geo.centres import find_centres
from beatlake.geo.queries import incident_centers
from tests.support.rows import make_df

COORDINATE_COLUMNS = ("x_coordinate", "y_coordinate")


def test_each_distinct_point_is_a_centroid_when_fewer_points_than_clusters(spark):
    points = [
        (5.0, 5.0),
        (5.0, 5.0),
        (5.0, 6.0),
        (9e6, 1.0),
        (0.0, 1.0),
        (nan, 1.0),
        (None, 1.0),
    ]
    centroids_df = find_centres(
        make_df(spark, "x float, y float", points), "x", "y", count=12
    )
    assert sorted(centroids_df.collect()) == [
        (1, 5, 5, 2, 0),
        (2, 5, 6, 1, 0),
        (3, 9e6, 1, 1, 0),
    ]
