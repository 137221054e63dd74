from dataclasses import replace

import pytest

from beatlake.sources.cities import ARVENPORT, BEL_TARROW
from beatlake.sources.registry import get_source
from beatlake.sources.spec import Field


@pytest.mark.parametrize(
    "mistake",
    [
        {"date_column": "day"},
        {"common": {"id": "number"}},
        {"common": {"colour": "block"}},
        {"fields": (*ARVENPORT.fields, Field("BLOCK", "other_block"))},
    ],
)
def test_rejects_inconsistent_source_definition(mistake):
    with pytest.raises(ValueError, match="Arvenport"):
        replace(ARVENPORT, **mistake)


def test_get_source_resolves_city_name_or_slug():
    assert get_source("Bel Tarrow") is get_source("bel_tarrow") is BEL_TARROW
    with pytest.raises(ValueError, match="unknown city"):
        get_source("Atlantis")
