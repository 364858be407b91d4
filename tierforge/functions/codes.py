"""Code decoding and value standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierforge.functions.text import col, is_blank, norm, proper_case

UNKNOWN = "Unknown"

# Marital status codes of the CRM system.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
# Gender codes of the CRM system (single letters only).
CRM_GENDER = {"M": "Male", "F": "Female"}
# Product line codes.
PRODUCT_LINE = {"R": "Road", "M": "Mountain", "S": "Sport", "T": "Touring"}
# Gender as typed in the ERP system: letter or word.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country spellings unified to one name.
COUNTRY_ALIASES = {
    "DE": "Germany",
    "GERMANY": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
}

# Value domains that the quality checks accept.
MARITAL_DOMAIN = ("Married", "Single", UNKNOWN)
GENDER_DOMAIN = ("Male", "Female", UNKNOWN)
PRODUCT_LINE_DOMAIN = ("Road", "Mountain", "Sport", "Touring", UNKNOWN)


def map_codes(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Decodes ``norm(c)`` through ``mapping``; anything else, NULL included, is ``default``."""
    key = norm(c)
    expr = None
    for code, value in mapping.items():
        expr = (F.when(key == code, value) if expr is None
                else expr.when(key == code, value))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def standardize_country(c: str | Column, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Alias -> canonical name; blank or NULL -> Unknown; anything else proper-cased."""
    c = col(c)
    key = norm(c)
    expr = F.when(is_blank(c), F.lit(UNKNOWN))
    for code, value in aliases.items():
        expr = expr.when(key == code, value)
    return expr.otherwise(proper_case(c))


def prefer(primary: str | Column, fallback: str | Column, unknown: str = UNKNOWN) -> Column:
    """``primary`` unless it is ``unknown`` or NULL, then ``fallback``, then ``unknown``."""
    return F.coalesce(F.nullif(col(primary), F.lit(unknown)), col(fallback), F.lit(unknown))


def outside_domain(c: str | Column, domain: Sequence[str]) -> Column:
    """True when a non-NULL value lies outside ``domain`` (NULL passes)."""
    return ~col(c).isin(*domain)
