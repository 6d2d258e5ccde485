"""SQL expressions for cleaning free text."""

from caseledger.functions.sql import literal, literals

# Control characters that spreadsheets reject: U+0000 to U+001F except tab, LF and CR.
CONTROL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"

# Strings that the pandas CSV reader treats as null by default.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def without_control_characters(text: str) -> str:
    """Remove characters matching ``CONTROL_CHARACTERS``."""
    return f"regexp_replace({text}, {literal(CONTROL_CHARACTERS)}, '')"


def with_lf_newlines(text: str) -> str:
    """Normalize CRLF and CR line endings to LF."""
    return rf"replace(replace({text}, '\r\n', '\n'), '\r', '\n')"


def clean_text(text: str) -> str:
    """Remove control characters and normalize line endings for spreadsheet output.

    Control characters are removed first, so CR NUL LF becomes a single LF.
    """
    # Most text is already clean, and a regex check is several times cheaper than a rewrite.
    control_pattern = literal(r"[\x00-\x1F]")
    cleaned = with_lf_newlines(without_control_characters(text))
    return f"IF({text} RLIKE {control_pattern}, {cleaned}, {text})"


def is_null_token(text: str) -> str:
    """Check whether the text exactly matches one of ``NULL_TOKENS``."""
    return f"({text} IN ({literals(NULL_TOKENS)}))"


def extract_words(text: str) -> str:
    """Extract lowercased words of two or more letters, in order. Digits are dropped."""
    pattern = literal(r"[\p{L}\p{M}]{2,}+")
    return f"regexp_extract_all(lower(coalesce({text}, '')), {pattern}, 0)"
