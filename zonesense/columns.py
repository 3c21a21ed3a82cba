"""Feature column names, in schema order."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, fields

USAGE_FEATURES = (
    "call_count",
    "avg_call_duration",
    "nighttime_call_count",
    "avg_nighttime_call_duration",
    "incoming_call_count",
    "avg_incoming_call_duration",
)
MOBILITY_FEATURES = ("radius_of_gyration", "unique_tower_count", "spatial_entropy")
SOCIAL_FEATURES = (
    "avg_call_count_per_contact",
    "avg_call_duration_per_contact",
    "contact_count",
    "social_entropy",
)
MOBILE_FEATURES = USAGE_FEATURES + MOBILITY_FEATURES + SOCIAL_FEATURES

# Zone attributes derived from imagery and maps.
SATELLITE_FEATURES = (
    "travel_time_major_cities",
    "population_count_worldpop",
    "population_count_ciesin",
    "population_density",
    "aridity_index",
    "evapotranspiration",
    "nighttime_lights",
    "elevation",
    "vegetation",
    "distance_roadways_motorway",
    "distance_roadways_trunk",
    "distance_roadways_primary",
    "distance_roadways_secondary",
    "distance_roadways_tertiary",
    "distance_waterways",
    "urban_rural_fb",
    "urban_rural_ciesin",
    "global_human_settlement",
    "protected_areas",
    "land_cover_woodland",
    "land_cover_grassland",
    "land_cover_cropland",
    "land_cover_wetland",
    "land_cover_bareland",
    "land_cover_urban",
    "land_cover_water",
    "pregnancies",
    "births",
    "precipitation",
    "temperature",
)

# Skewed features that are transformed with ln(x) for modelling.
LOG_FEATURES = ("radius_of_gyration", "population_density", "pregnancies", "births")
# Skewed features that can be 0 and are transformed with ln(x + 1) for modelling.
LOG1P_FEATURES = (
    "travel_time_major_cities",
    "population_count_worldpop",
    "population_count_ciesin",
    "elevation",
    "distance_roadways_trunk",
    "distance_roadways_primary",
    "distance_roadways_secondary",
    "distance_roadways_tertiary",
    "distance_waterways",
    "urban_rural_fb",
    "global_human_settlement",
    "protected_areas",
    "land_cover_grassland",
    "land_cover_wetland",
    "land_cover_bareland",
    "land_cover_water",
)

# Census categories and their answers. Count columns are named <category>_<answer>, followed by <category>_total.
CENSUS_ANSWERS = {
    "age": ("0_14", "15_29", "30_59", "60_plus"),
    "gen": ("male", "female"),
    "edu": ("none", "primary", "secondary", "degree"),
    "emp": ("employed", "unemployed", "inactive"),
    "hou": ("single", "attached", "flat"),
    "coo": ("firewood", "kerosene", "gas", "electricity", "other"),
    "flo": ("cement", "tile", "mud", "other"),
    "lig": ("grid", "kerosene", "solar", "other"),
    "roo": ("tile", "sheet", "concrete", "thatch", "other"),
    "ten": ("owned", "rented", "rent_free", "other"),
    "wal": ("brick", "block", "mud", "plank", "other"),
    "was": ("collected", "burned", "buried"),
    "wat": ("piped", "well", "stream", "other"),
}
CENSUS_COUNTS = tuple(
    f"{category}_{answer}"
    for category, answers in CENSUS_ANSWERS.items()
    for answer in (*answers, "total")
)

# The census index matches categories by three-letter prefix. It excludes age, gender, house type and waste disposal,
# and ignores the answer "other" for cooking fuel, floor, lighting, roof, tenure, walls and water.
UNINDEXED_CATEGORIES = ("age", "gen", "hou", "was")
CATEGORIES_WITHOUT_OTHER = ("coo", "flo", "lig", "roo", "ten", "wal", "wat")

# The first principal component of a feature block. The census block's component is the models' target.
TARGET_COLUMN = "pc_1"

# Keywords that SQL parses as a literal or an operator in any position.
_SQL_KEYWORDS = frozenset("all case distinct false interval not null true".split())
# Columns that the models add alongside the predictors.
_RESERVED_MODEL_COLUMNS = frozenset("holders intercept is_train".split())


def plain_name(title: str) -> str:
    """Normalise a column header to the lower-case identifier used in all tables and generated SQL.

    Accents are stripped, other non-ASCII letters become their code points, and each run of other characters becomes
    an underscore. A name that is reserved, or does not start with a letter, gets the prefix ``x_``.
    """
    chars = (
        char
        for char in unicodedata.normalize("NFKD", title).lower()
        if not unicodedata.combining(char)
    )
    escaped = "".join(
        f"u{ord(char):x}" if char.isalnum() and not char.isascii() else char
        for char in chars
    )
    name = re.sub("[^a-z0-9_]+", "_", escaped.strip())
    return (
        name
        if re.match("[a-z]", name)
        and name not in _SQL_KEYWORDS | _RESERVED_MODEL_COLUMNS
        else f"x_{name}"
    )


def is_in_census_index(name: str) -> bool:
    """Return whether a census category or count column is included in the census index."""
    return not name.startswith(UNINDEXED_CATEGORIES)


def require_totals(count_columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if a census index category has no ``<category>_total`` in ``count_columns``."""
    required_totals = {
        f"{name.partition('_')[0]}_total"
        for name in count_columns
        if is_in_census_index(name)
    }
    if missing := sorted(required_totals - set(count_columns)):
        raise ValueError(f"the census columns lack {', '.join(missing)}")


@dataclass(frozen=True)
class ZoneColumns:
    """Column configuration for a study's census and satellite files. Headers are matched by ``plain_name``.

    If no columns are declared for a file, all of its columns are used. Census counts are named ``<category>_<answer>``,
    and each category in the index requires a ``<category>_total``. ``logged_columns`` and ``logged_plus_one_columns``
    list the satellite and mobile features that are transformed with ln(x) and ln(x + 1) respectively.
    """

    census_columns: Sequence[str] = ()
    satellite_columns: Sequence[str] = ()
    logged_columns: Sequence[str] = LOG_FEATURES
    logged_plus_one_columns: Sequence[str] = LOG1P_FEATURES

    def __post_init__(self) -> None:
        for field in fields(self):
            object.__setattr__(
                self, field.name, tuple(map(plain_name, getattr(self, field.name)))
            )
        for names in (
            self.census_columns,
            ("gnd_id", TARGET_COLUMN, *MOBILE_FEATURES, *self.satellite_columns),
        ):
            if duplicates := sorted({name for name in names if names.count(name) > 1}):
                raise ValueError(
                    f"these column names are taken twice: {', '.join(duplicates)}"
                )
        require_totals(self.census_columns)

    def predictor_sources(self) -> dict[str, str]:
        """Return a mapping from each predictor name to its source feature."""
        log_features = {*self.logged_columns, *self.logged_plus_one_columns}
        return {
            f"{name}_log" if name in log_features else name: name
            for name in (*MOBILE_FEATURES, *self.satellite_columns)
        }


# The columns of the tables read by the predefined queries.
STANDARD_COLUMNS = ZoneColumns(CENSUS_COUNTS, SATELLITE_FEATURES)
