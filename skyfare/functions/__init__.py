"""Column expressions shared by the operators."""

from skyfare.functions.numbers import (
    money_round_half_even,
    money_round_half_up,
    number_text,
    to_count,
    to_double,
    to_integral,
)
from skyfare.functions.routes import normalize_request, request_tokens, route_from_tokens, route_key

__all__ = [
    "money_round_half_even",
    "money_round_half_up",
    "normalize_request",
    "number_text",
    "request_tokens",
    "route_from_tokens",
    "route_key",
    "to_count",
    "to_double",
    "to_integral",
]
