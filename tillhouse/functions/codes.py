"""Normalize the codes used by each regional source system to canonical values."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    initcap,
    lit,
    trim,
    try_element_at,
    when,
)

CodeAliases = Mapping[str, Sequence[str]]

# Map each canonical value to its upper-case aliases in the feeds.
SEGMENT_ALIASES: CodeAliases = {
    "Consumer": ("CONS", "CONSUMER", "COSUMER"),
    "Corporate": ("CORP", "CORPORATE"),
    "Home Office": ("HO", "HOME OFFICE"),
}
REGION_ALIASES: CodeAliases = {
    "East": ("E", "EAST"),
    "West": ("W", "WEST"),
    "North": ("N", "NORTH"),
    "South": ("S", "SOUTH"),
    "Central": ("C", "CENTRAL"),
}
RETURN_STATUS_ALIASES: CodeAliases = {
    "Approved": ("APPROVED",),
    "Pending": ("PENDING",),
    "Rejected": ("REJECTED", "RJCTD"),
}

# Map each ship mode to the substrings that identify it. The first matching mode takes precedence.
SHIP_MODE_ALIASES: CodeAliases = {
    "First Class": ("1ST", "FIRST"),
    "Second Class": ("2ND", "SECOND"),
    "Standard Class": ("STD", "STANDARD"),
    "Same Day": ("SAME",),
}

# Fixed surrogate keys for the regions. All other regions, including null, share one key.
REGION_KEYS = {"East": 1, "West": 2, "North": 3, "South": 4, "Central": 5}
OTHER_REGION_KEY = 99


def lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small, static mapping, returning null if it is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key)


def normalize_code(text: Column, code_aliases: CodeAliases) -> Column:
    """Map a code to its canonical value. Unmapped codes are only trimmed and title-cased."""
    canonical_by_alias = {
        alias: value for value, aliases in code_aliases.items() for alias in aliases
    }
    trimmed = trim(text)
    return coalesce(lookup(F.upper(trimmed), canonical_by_alias), initcap(trimmed))


def ship_mode(text: Column, fragments: CodeAliases = SHIP_MODE_ALIASES) -> Column:
    """Normalize a ship mode. Empty values become ``Unknown``; unmapped ones are title-cased."""
    trimmed = trim(text)
    upper = F.upper(trimmed)
    matches = [
        when(reduce(or_, map(upper.contains, substrings)), mode)
        for mode, substrings in fragments.items()
    ]
    return coalesce(*matches, when(trimmed == "", "Unknown"), initcap(trimmed))


def region_key(region: Column) -> Column:
    """Return the surrogate key for a canonical region."""
    return coalesce(lookup(region, REGION_KEYS), lit(OTHER_REGION_KEY))
