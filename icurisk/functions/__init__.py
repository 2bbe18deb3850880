"""Column expressions used by the operators; all are native Spark expressions."""

from icurisk.functions.clinical import age_at, encode_gender, event_label, hours_after
from icurisk.functions.sampling import unit_draw
from icurisk.functions.text import counting_tokens, scoring_tokens

__all__ = [
    "age_at",
    "encode_gender",
    "event_label",
    "hours_after",
    "unit_draw",
    "counting_tokens",
    "scoring_tokens",
]
