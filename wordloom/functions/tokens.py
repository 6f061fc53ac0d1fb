"""Tokenisation rules and token classes as Spark column expressions.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions``, so it runs
inside whole-stage code generation and never leaves the JVM.

Two splitting rules exist, mirroring the two ways the original batch jobs split lines:

* :func:`space_tokens` splits at every single space, the way ``String.split(" ")`` does
  in Java: an empty line is one empty token, a line of spaces has none, trailing empty
  tokens vanish and a leading or doubled space yields an empty token.  Tabs and
  punctuation stay inside tokens.
* :func:`whitespace_tokens` splits at runs of ASCII whitespace, like ``split("\\s+")``.

Tokens are never cleaned: a token either matches a class pattern completely or is
rejected (``brown,`` is not ``brown``).  Patterns are anchored with ``\\A`` and ``\\z``
because ``$`` would also match before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased words of 5 to 25 ASCII letters, or numbers of 2 to 12 ASCII digits.
KEPT_PATTERN = r"\A(?:[a-z]{5,25}|[0-9]{2,12})\z"
# Case-sensitive alphabetic words.
WORD_PATTERN = r"\A[a-zA-Z]+\z"
# Runs of ASCII digits (no sign, point or comma; leading zeros kept).
NUMBER_PATTERN = r"\A[0-9]+\z"
# A word or a number, used by the number-word rules.
WORD_OR_NUMBER_PATTERN = r"\A(?:[a-zA-Z]+|[0-9]+)\z"
# The whitespace set of Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
TRAILING_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+\\z"

# The same classes without anchors, for matching whole tokens inside a line.
_CORES = {
    KEPT_PATTERN: "(?:[a-z]{5,25}|[0-9]{2,12})",
    WORD_PATTERN: "[a-zA-Z]+",
    NUMBER_PATTERN: "[0-9]+",
    WORD_OR_NUMBER_PATTERN: "(?:[a-zA-Z]+|[0-9]+)",
}
# What separates tokens under each splitting rule.
_SEPARATORS = {"space": " ", "whitespace": " \\t\\n\\x0B\\f\\r"}

TOKEN_CLASSES = {
    "kept": KEPT_PATTERN,
    "word": WORD_PATTERN,
    "number": NUMBER_PATTERN,
    "word_or_number": WORD_OR_NUMBER_PATTERN,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_tokens() -> Column:
    return F.array().cast("array<string>")


def space_tokens(text: Column | str) -> Column:
    """Split a line at single spaces with Java's rules for empty tokens.

    ``""`` gives ``[""]``, ``"   "`` gives ``[]``, ``" a  b  "`` gives ``["", "a", "", "b"]``
    and a null line gives ``[]``.
    """
    t = _col(text)
    trimmed = F.rtrim(t, F.lit(" "))
    return (
        F.when(t.isNull(), empty_tokens())
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), empty_tokens())
        .otherwise(F.split(trimmed, " ", -1))
    )


def whitespace_tokens(text: Column | str) -> Column:
    """Split a line at runs of ASCII whitespace, dropping trailing empty fields.

    A leading empty field is kept (``" a b"`` gives ``["", "a", "b"]``), as ``split("\\s+")``
    keeps it.  A null line gives ``[]``.
    """
    t = _col(text)
    stripped = F.regexp_replace(t, TRAILING_WHITESPACE, "")
    return (
        F.when(t.isNull(), empty_tokens())
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), empty_tokens())
        .otherwise(F.split(stripped, WHITESPACE_RUN, -1))
    )


def matches(token: Column | str, pattern: str) -> Column:
    """True when the whole token matches ``pattern``."""
    return _col(token).rlike(pattern)


def is_kept(token: Column | str) -> Column:
    """Lower-cased word of 5-25 letters or number of 2-12 digits (the token must be lower-cased)."""
    return matches(token, KEPT_PATTERN)


def is_word(token: Column | str) -> Column:
    return matches(token, WORD_PATTERN)


def is_number(token: Column | str) -> Column:
    return matches(token, NUMBER_PATTERN)


def is_word_or_number(token: Column | str) -> Column:
    return matches(token, WORD_OR_NUMBER_PATTERN)


def tokens_matching(text: Column | str, pattern: str, rule: str = "space") -> Column:
    """The tokens of a line that fully match a class pattern, in line order.

    Equal to splitting by ``rule`` and keeping the matching tokens, but done by one
    regular-expression scan of the line: a match must start at the line start or after
    a separator and end at the line end or before one, so it covers exactly one whole
    token.  A null line gives ``[]``.
    """
    sep = _SEPARATORS[rule]
    regex = f"(?<![^{sep}]){_CORES[pattern]}(?![^{sep}])"
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(regex), 0), empty_tokens())


def class_filter(tokens: Column, pattern: str) -> Column:
    """Keep only the array elements that fully match ``pattern``, in order."""
    return F.filter(tokens, lambda x: x.rlike(pattern))


def pair_key(first: Column | str, second: Column | str, sep: str = ":") -> Column:
    """The rendered key of an ordered pair, ``first:second``."""
    return F.concat_ws(sep, _col(first), _col(second))
