"""Default vocabulary of the recommender.

Every value here is configuration: the operators take these as default
arguments, so a deployment for another city or another segmentation passes
its own.  The values below are the ones the recommendations must reproduce.
"""

from __future__ import annotations

# Audience segments in canonical order, each with the survey column prefix it
# reads and the place categories it likes.  Healing reads the Active columns.
ARCHETYPES: list[tuple[str, str, list[str]]] = [
    ("Active", "active", ["park", "playground", "recreation_ground"]),
    ("Creative", "creative", ["arts_centre", "gallery", "museum", "cafe"]),
    ("Healing", "active", ["park", "garden", "river_bank", "viewpoint"]),
    ("Intellectual", "intel", ["library", "university", "book_store", "school"]),
    ("Religius", "relig", ["place_of_worship", "mosque"]),
    ("Social Butterfly", "social", ["cafe", "food_court", "restaurant", "fast_food"]),
    ("Sporty", "sporty", ["gym", "park", "stadium", "sports_centre"]),
    ("Techie", "techie", ["electronics", "computer_shop", "cafe", "coworking_space"]),
]

ARCHETYPE_NAMES: list[str] = [name for name, _, _ in ARCHETYPES]

# Place labels used by the time rules, mapped to map-data categories.
LABEL_DICTIONARY: dict[str, list[str]] = {
    "kampus": ["university", "school", "college"],
    "perpustakaan": ["library"],
    "toko buku": ["book_store"],
    "museum": ["museum", "arts_centre", "gallery"],
    "cafe": ["cafe", "coffee_shop", "restaurant", "fast_food", "food_court"],
    "restoran": ["restaurant", "fast_food", "food_court"],
    "mall": ["mall", "department_store", "shop", "electronics", "clothes"],
    "taman kota": ["park", "garden", "playground", "recreation_ground", "viewpoint", "river_bank"],
    "tempat ibadah": ["place_of_worship", "mosque"],
    "gym": ["gym", "sports_centre", "stadium"],
    "art gallery": ["arts_centre", "gallery"],
    "thrift shop": ["shop", "clothes"],
    "car free day": ["park", "street"],
    "hotel": ["hotel"],
    "rumah": ["residential"],
    "kost": ["residential"],
}

# Categories that count as indoor when it rains.
INDOOR_CATEGORIES: list[str] = [
    "mall", "cafe", "library", "museum", "book_store", "restaurant", "fast_food",
    "food_court", "shop", "electronics", "clothes", "gym", "mosque", "place_of_worship",
]

# Advice texts and border colours: rain on an outdoor place, and everything else.
RAIN_MESSAGE = "Strategi : Cuaca hujan. Bawa payung atau cari opsi indoor."
RAIN_COLOUR = "#9d174d"
FAIR_MESSAGE = "Strategi : Cuaca mendukung. Segera meluncur!"
FAIR_COLOUR = "#f9a8d4"
RAIN_MARKER = "Rain"

# Map-data tags that carry the category, in priority order, and the default.
CATEGORY_TAGS: list[str] = ["amenity", "leisure", "shop", "tourism", "building"]
DEFAULT_CATEGORY = "other"

# Weekday names, Monday first.
DAY_NAMES: list[str] = ["Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu"]
HOLIDAY_DAY = "Minggu"

# The city's zone is UTC+8 without daylight saving.
UTC_OFFSET_MINUTES = 8 * 60

# Weather used when a reading is missing or unusable, at ingest and when serving.
INGEST_WEATHER_DEFAULT = ("Clouds", 29.5, "berawan (default)")
SERVING_WEATHER_DEFAULT = ("Unknown", 0.0, "Offline")

# Method labels of the two candidate branches.
PERSONALIZED = "Personalized"
FALLBACK = "Global Top (Fallback)"

# Archetype names that never count as real segments.
RESERVED_SEGMENTS: list[str] = ["IGNORE_ME", "Global"]
SERVING_FALLBACK_SEGMENT = "Global"
DEFAULT_SELECTION = "Sporty"

# Survey answers read as missing (the default missing-value tokens of common CSV readers).
NULL_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Limits of the ranking and serving steps.
TOP_PLACES = 300
FALLBACK_POOL = 20
TOP_PER_SEGMENT = 10
SHOWN_PER_REQUEST = 5
DEFAULT_SEED = 42

MAPS_URL_PREFIX = "https://www.google.com/maps?q="
EARTH_RADIUS_M = 6_371_000.0
