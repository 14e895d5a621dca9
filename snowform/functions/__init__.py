"""Column expressions used by the builders and checks."""

from snowform.functions.columns import (
    SEQ_POS_BITS,
    cut_date,
    empty_to_null,
    int32_or_null,
    record_seq,
    text_too_long,
    utc_day,
    utc_hour,
)

__all__ = [
    "SEQ_POS_BITS",
    "cut_date",
    "empty_to_null",
    "int32_or_null",
    "record_seq",
    "text_too_long",
    "utc_day",
    "utc_hour",
]
