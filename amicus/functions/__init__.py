"""Column expressions shared by the operators: id parsing, dates and ages, text renderers."""

from amicus.functions.columns import (
    age_years,
    utc_day,
    utc_hour_start,
    as_of_date,
    birth_date,
    event_kind,
    id_list_text,
    is_decimal_id,
    norm_state,
    pair_label,
    parse_id,
    profile_label,
)

__all__ = [
    "utc_day", "utc_hour_start", "age_years", "as_of_date", "birth_date", "event_kind", "id_list_text", "is_decimal_id",
    "norm_state", "pair_label", "parse_id", "profile_label",
]
