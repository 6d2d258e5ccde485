"""Classify activities as sub-events or principals by event code.

Each predicate is null for a null code, so such an activity is neither a sub-event nor a principal.
"""

import re
from collections.abc import Sequence

from caseledger.functions.sql import literal, literals

# The event codes of follow-up entries in a workflow. Any other code marks a principal.
SUBEVENT_CODES = ("$CT", "$EP", "AEDP")


def is_subevent(
    code_expr: str = "evento", codes: Sequence[str] = SUBEVENT_CODES
) -> str:
    """Build a predicate that matches the event code exactly against ``codes``."""
    return f"({code_expr} IN ({literals(codes)}))"


def is_subevent_collated(
    code_expr: str = "evento", codes: Sequence[str] = SUBEVENT_CODES
) -> str:
    """Build a predicate that matches any of ``codes``, ignoring ASCII case and trailing spaces.

    This mirrors comparison in a database with a case-insensitive, PAD SPACE collation.
    """
    pattern = rf"(?i)\A(?:{'|'.join(map(re.escape, codes))}) *\z"
    return f"({code_expr} RLIKE {literal(pattern)})"


def event_kind(code_expr: str = "evento") -> str:
    """Classify the event code as ``'sub'``, ``'principal'`` or null."""
    return f"CASE {is_subevent(code_expr)} WHEN true THEN 'sub' WHEN false THEN 'principal' END"


IS_SUBEVENT = is_subevent()
