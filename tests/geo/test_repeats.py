"""Test the spatiotemporal neighbour search against a brute-force pairwise comparison."""

from collections import Counter
from random import Random

import pytest

from beatlake.geo.repeats import near_repeats, series
from tests.support.graphs import find_connected_components
from tests.support.rows import make_df

WEEK_SECONDS = 168 * 3600

# Low thresholds force the same offences through the code path for dense tiles.
PLAN_OPTIONS = {
    "plain": {},
    "crowded": {"crowded_tile_points": 20, "slice_points": 150},
}


def generate_offenses() -> list[tuple]:
    """Generate a dense cluster and a grid with many pairs exactly 500 feet or one week apart."""
    rng = Random(5)

    def make_grid_offense(offense_type):
        x, y = (100.0 * rng.randrange(-15, 15) for _ in "xy")
        return (
            offense_type,
            x,
            y,
            WEEK_SECONDS // 2 * rng.randrange(12),
            rng.choice(["1", "2", None]),
        )

    grid = [
        make_grid_offense(offense_type) for offense_type in ["theft", "arson"] * 150
    ]
    cluster = [
        (
            "theft",
            rng.uniform(2500, 3100),
            rng.uniform(0, 600),
            rng.randrange(WEEK_SECONDS),
            "3",
        )
        for _ in range(500)
    ]
    return grid + cluster + grid[:20]


OFFENSES = generate_offenses()
EXPECTED_PAIRS = [
    (later, earlier)
    for later, (offense_type, x, y, t, _) in enumerate(OFFENSES)
    for earlier, (other_type, x2, y2, t2, _) in enumerate(OFFENSES)
    if offense_type == other_type
    and 0 <= t - t2 <= WEEK_SECONDS
    and (x - x2) ** 2 + (y - y2) ** 2 <= 500**2
]


@pytest.fixture
def offenses(spark):
    return make_df(
        spark, "type string, x double, y double, t bigint, beat string", OFFENSES
    )


@pytest.mark.parametrize("plan", PLAN_OPTIONS)
def test_near_repeat_counts_match_brute_force(offenses, plan):
    repeat_indices = [
        later
        for later, earlier in EXPECTED_PAIRS
        if OFFENSES[later][3] > OFFENSES[earlier][3]
    ]
    pair_counts = Counter(OFFENSES[index][0] for index in repeat_indices)
    repeat_counts = Counter(OFFENSES[index][0] for index in set(repeat_indices))
    result_df = near_repeats(offenses, **PLAN_OPTIONS[plan]).select(
        "type", "near_repeats", "forerunners"
    )
    assert sorted(result_df.collect()) == sorted(
        (key, repeat_counts[key], pair_counts[key]) for key in pair_counts
    )


@pytest.mark.parametrize("plan", PLAN_OPTIONS)
def test_series_match_connected_components(offenses, plan):
    expected = []
    for component in find_connected_components(EXPECTED_PAIRS):
        members = [OFFENSES[index] for index in component]
        _, x, y = min((t, x, y) for _, x, y, t, _ in members)
        beats = {beat for *_, beat in members} - {None}
        if len(members) >= 3:
            expected.append((members[0][0], x, y, len(members), len(beats)))
    result_df = series(offenses, **PLAN_OPTIONS[plan]).drop("first_time", "last_time")
    assert len(expected) > 5
    assert sorted(result_df.collect()) == sorted(expected)
