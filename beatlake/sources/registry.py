"""Registry of all city sources, with lookup by name."""

from collections.abc import Sequence

from beatlake.functions.text import normalize_name
from beatlake.sources.cities import CITIES
from beatlake.sources.spec import Source

ALL_SOURCES = (*CITIES,)


def get_source(city: str, sources: Sequence[Source] = ALL_SOURCES) -> Source:
    """Return the source for a city name or slug. Raise ``ValueError`` if the city is unknown."""
    for source in sources:
        if source.slug == normalize_name(city):
            return source
    known_cities = ", ".join(source.city for source in sources)
    raise ValueError(f"unknown city {city!r}; the declared cities are {known_cities}")
