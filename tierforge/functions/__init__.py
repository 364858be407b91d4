"""Column-level rules: each function takes and returns a ``Column``."""

from tierforge.functions.amounts import amount_broken, line_amount, repair_price, repair_sales, truncating_div
from tierforge.functions.codes import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, GENDER_DOMAIN, MARITAL_DOMAIN, MARITAL_STATUS,
    PRODUCT_LINE, PRODUCT_LINE_DOMAIN, UNKNOWN, map_codes, outside_domain, prefer,
    standardize_country)
from tierforge.functions.dates import day_before, int_to_date, null_after, start_of_day
from tierforge.functions.text import (
    is_blank, key_norm, norm, proper_case, remove_chars, split_product_key, starts_with_space,
    strip_prefix, trim_spaces)

__all__ = [
    "amount_broken", "line_amount", "repair_price", "repair_sales", "truncating_div",
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "GENDER_DOMAIN", "MARITAL_DOMAIN",
    "MARITAL_STATUS", "PRODUCT_LINE", "PRODUCT_LINE_DOMAIN", "UNKNOWN", "map_codes",
    "outside_domain", "prefer", "standardize_country", "day_before", "int_to_date",
    "null_after", "start_of_day", "is_blank", "key_norm", "norm", "proper_case",
    "remove_chars", "split_product_key", "starts_with_space", "strip_prefix", "trim_spaces",
]
