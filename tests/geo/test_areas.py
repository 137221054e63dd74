from beatlake.geo.boundaries import count_by_containing_area
from beatlake.geo.grid import find_hotspot_regions
from beatlake.sources.tables import SCHEMAS
from tests.support.rows import make_df

POINTS_SCHEMA = "city string, area string, longitude float, latitude float"


def test_polygon_covers_interior_and_boundary_points(spark):
    def make_ring(*vertices):
        return [{"lon": lon, "lat": lat} for lon, lat in vertices]

    areas = [
        (
            "Arvenport",
            "notched",
            None,
            make_ring((1, 1), (5, 1), (5, 5), (3, 3), (1, 5)),
        ),
        ("Arvenport", "inlay", None, make_ring((4, 1), (4.01, 1), (4, 1.01))),
        ("Corvanth", "all", None, make_ring((0, 0), (90, 0), (0, 90))),
    ]
    expected = {
        (2, 2): "notched",
        (2, 3): "notched",
        (4, 4): "notched",
        (5, 5): "notched",
        (4, 1): "inlay",
        (3, 4): None,
        (0.5, 5): None,
    }
    points_df = make_df(
        spark, POINTS_SCHEMA, [("Arvenport", str(point), *point) for point in expected]
    )
    actual = count_by_containing_area(
        points_df, make_df(spark, SCHEMAS["police_areas"], areas)
    ).collect()
    assert sorted(actual) == sorted(
        ("Arvenport", str(x), area, 1) for x, area in expected.items()
    )


def test_diagonally_adjacent_dense_cells_form_one_region(spark):
    dense = [(1, 3), (2, 2), (3, 3), (9, 9)]
    sparse = [(row, 4) for row in range(4, 20)]
    points = [
        ("Arvenport", None, column + 0.5, row + 0.5)
        for row, column in dense * 5 + sparse
    ]
    regions_df = find_hotspot_regions(
        make_df(spark, POINTS_SCHEMA, points), cells_per_degree=1
    ).drop("city")
    assert sorted(regions_df.collect()) == [
        (1, 3, 5, 1, 3, 3, 15),
        (2, 2, 5, 1, 3, 3, 15),
        (3, 3, 5, 1, 3, 3, 15),
        (9, 9, 5, 9, 9, 1, 5),
    ]
