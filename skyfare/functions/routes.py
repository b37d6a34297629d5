"""Route keys and free-text route requests.

A route is directed: ``JFK_LAX`` and ``LAX_JFK`` are different routes.  The key
is built with ``concat``, so a missing airport code gives a NULL key instead of
a half key such as ``JFK_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode white space: space, tab, line breaks, no-break space, the
# general punctuation spaces and the ideographic space.
UNICODE_SPACE_RUN = r"(?U)\s+"


def route_key(origin: Column | str, dest: Column | str) -> Column:
    """Directed route key ``ORIGIN_DEST``; NULL when either code is NULL."""
    return F.concat(F.col(origin) if isinstance(origin, str) else origin, F.lit("_"),
                    F.col(dest) if isinstance(dest, str) else dest)


def request_tokens(text: Column | str) -> Column:
    """Non-empty tokens of a request, split on runs of Unicode white space."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(col, UNICODE_SPACE_RUN), lambda t: F.length(t) > 0)


def route_from_tokens(tokens: Column | str) -> Column:
    """Route key from request tokens: exactly two, upper-cased; else NULL."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.when(F.size(t) == 2, F.concat(F.upper(t[0]), F.lit("_"), F.upper(t[1])))


def normalize_request(text: Column | str) -> Column:
    """Route key of a request such as ``" jfk\\tLAX "``, or NULL if invalid.

    Exactly two tokens are required.  Both are upper-cased with Unicode rules
    and nothing else is folded, so full-width letters stay full-width.  When
    the key feeds several columns, select :func:`request_tokens` once and
    apply :func:`route_from_tokens`, so the split runs once per row.
    """
    return route_from_tokens(request_tokens(text))
