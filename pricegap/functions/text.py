"""Parsing of text fields: JSON price arrays, team names, matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Question text of a World Cup winner market; group 1 is the team as written.
WORLD_CUP_TEAM_PATTERN = "Will (.+) win the 2026 FIFA World Cup"

# The only outcome labels of a binary market that silver keeps, compared as text.
BINARY_OUTCOMES = '["Yes", "No"]'

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Anything else is not a price.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading or trailing Unicode space separators (includes the no-break space).
EDGE_SPACES_PATTERN = r"^\p{Zs}+|\p{Zs}+\z"


def json_string_array(text: Column) -> Column:
    """Parse text holding a JSON array into ``array<string>``.

    Malformed JSON, a non-array or NULL gives NULL; JSON nulls inside the
    array stay NULL elements.  The parser ignores whatever follows a complete
    value, so the text is parsed as the first of two list members: the second one
    is only found in its place if the text is one array and nothing more."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',["end"]]')), "array<array<string>>",
                       {"allowSingleQuotes": "false"})
    return F.when((F.size(pair) == 2) & (F.get(F.get(pair, 1), 0) == "end"), F.get(pair, 0))


def json_array_item(text: Column, index: int) -> Column:
    """Element ``index`` (from 0) of a JSON array held in text, as a string;
    NULL when absent, JSON null or malformed."""
    return F.get(json_string_array(text), index)


def parse_price(text: Column) -> Column:
    """Read a price text as a double; NULL unless it is a plain decimal number."""
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def extract_team(question: Column, pattern: str = WORLD_CUP_TEAM_PATTERN) -> Column:
    """Team named by a World Cup winner question, exactly as written.

    The pattern is case-sensitive, unanchored and greedy; no match or a NULL
    question gives NULL."""
    return F.nullif(F.regexp_extract(question, pattern, 1), F.lit(""))


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing Unicode space separators (not tabs)."""
    return F.regexp_replace(text, EDGE_SPACES_PATTERN, "")


def team_key(name: Column) -> Column:
    """Matching key of a team name: edge spaces removed, fully lower-cased."""
    return F.lower(trim_spaces(name))


def header_value(headers: Column, name: str, missing: str = "?") -> Column:
    """Value of an HTTP header, matching its name without regard to case.

    Looks the name up among the map entries rather than rebuilding the map, so
    two spellings of one header cannot collide; the first match wins and a
    missing header or map gives ``missing``."""
    wanted = name.lower()
    matches = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == F.lit(wanted))
    return F.coalesce(F.get(matches, 0)["value"], F.lit(missing))
