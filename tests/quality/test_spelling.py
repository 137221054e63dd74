from beatlake.quality.spelling import build_spelling_map
from tests.support.rows import make_df


def test_corrections_resolve_transitively_to_most_frequent_spelling(spark):
    # Synthetic names: a substitution, an insertion and a deletion link the rarest to the first.
    counts = {"MAPLE AVE": 125, "MAPPLE AVE": 25, "MAPPLE AV": 5, "MÄPPLE AV": 1}
    counts |= {"MABLE AVE": 26, "MPALE AVE": 1, "MAPLE": 1, "unknown": 9}
    rows = [
        ("Arvenport", street) for street, count in counts.items() for _ in range(count)
    ]
    incidents_df = make_df(
        spark, "city string, street string", [*rows, ("Corvanth", "Maple Av")]
    )
    assert {
        row.street: (row.canonical, row.hops)
        for row in build_spelling_map(incidents_df).collect()
    } == {
        "MAPLE AVE": ("MAPLE AVE", 0),
        "MAPPLE AVE": ("MAPLE AVE", 1),
        "MAPPLE AV": ("MAPLE AVE", 2),
        "MÄPPLE AV": ("MAPLE AVE", 3),
        "MABLE AVE": ("MABLE AVE", 0),
        "MPALE AVE": ("MPALE AVE", 0),
        "MAPLE AV": ("MAPLE AV", 0),
    }
