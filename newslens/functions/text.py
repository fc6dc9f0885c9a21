"""Tokenizing and cleaning text with native column expressions.

Rules:

* **Tokens.** Text is split at runs of ASCII white space (space, tab, line
  feed, vertical tab, form feed, carriage return); other spaces such as the
  no-break space do not split. In each piece a leading run and a trailing run
  of the edge characters ``. , ; : ! ? * - ( ) " '`` each become one token and
  what lies between is one token; a piece made only of edge characters is one
  token. Nothing is changed. Null or blank text gives an empty array.
* **Stop words** are removed before normalisation, matched on the lower case
  of the token, keeping order and repeats of the other tokens.
* **Normalisation** deletes every character matching a clean-up pattern
  (default: outside ``A-Z a-z 0-9``), then lower-cases, and drops tokens that
  become empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space and the characters split off the edges of a piece.
ASCII_WHITESPACE = " \t\n\x0b\f\r"
EDGE_CHARACTERS = ".,;:!?*()\"'-"

# The token rule as one regular expression, valid in Java and RE2: a token is
# either a run of edge characters, or a stretch of non-space characters that
# starts and ends with a non-edge character.
TOKEN_PATTERN = (
    r"""[^ \t\n\x0B\f\r.,;:!?*()"'-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"'-])?"""
    r"""|[.,;:!?*()"'-]+"""
)

# Characters kept by the default normalisation (ASCII letters and digits) and by the
# Unicode variant (letters and decimal digits); every other character is deleted.
ASCII_KEEP = "A-Za-z0-9"
UNICODE_KEEP = r"\p{L}\p{Nd}"
ASCII_CLEANUP_PATTERN = f"[^{ASCII_KEEP}]+"
UNICODE_CLEANUP_PATTERN = f"[^{UNICODE_KEEP}]+"

BLANK_PATTERN = r"^[ \t\n\x0B\f\r]*\z"
TRIM_PATTERN = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True for null text and for text that is empty after trimming ASCII white space."""
    t = _col(text)
    return t.isNull() | t.rlike(BLANK_PATTERN)


def trim_ascii(text: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(_col(text), TRIM_PATTERN, "")


def clean_label(value: Column | str, unknown: str = "unknown") -> Column:
    """Trim ASCII white space and lower-case; null or blank becomes ``unknown``."""
    v = F.lower(trim_ascii(value))
    return F.when(v.isNull() | (v == ""), F.lit(unknown)).otherwise(v)


def tokenize(text: Column | str) -> Column:
    """``array<string>`` of the tokens of ``text`` in order; empty for null or blank text."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def head_tokens(text: Column | str, n: int) -> Column:
    """The first ``n`` tokens of ``text``, tokenizing only a prefix of it.

    Every white-space-separated piece yields at least one token and pieces
    tokenize independently, so the first ``n`` tokens lie in the first ``n``
    pieces. Splitting with a limit stops after ``n + 1`` pieces (one spare for
    leading white space); the unsplit rest of a long text is never scanned.
    """
    pieces = F.split(F.coalesce(_col(text), F.lit("")), r"[ \t\n\x0B\f\r]+", n + 2)
    prefix = F.array_join(F.slice(pieces, 1, n + 1), " ")
    return F.slice(tokenize(prefix), 1, n)


def is_stopword(token: Column | str, stopwords: Sequence[str]) -> Column:
    """Membership of the token's lower case in the (already lower-cased) stop words."""
    if not stopwords:
        return F.lit(False)
    return F.lower(_col(token)).isin(list(stopwords))


def remove_stopwords(tokens: Column | str, stopwords: Sequence[str]) -> Column:
    """Drop stop words from a token array, keeping order and repeats of the rest."""
    if not stopwords:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~is_stopword(t, stopwords))


def normalize_token(token: Column | str, cleanup_pattern: str = ASCII_CLEANUP_PATTERN) -> Column:
    """Delete characters matching ``cleanup_pattern``, then lower-case."""
    return F.lower(F.regexp_replace(_col(token), cleanup_pattern, ""))


def normalize_tokens(tokens: Column | str, cleanup_pattern: str = ASCII_CLEANUP_PATTERN) -> Column:
    """Normalise every token of an array and drop the ones that become empty."""
    normalized = F.transform(_col(tokens), lambda t: normalize_token(t, cleanup_pattern))
    return F.filter(normalized, lambda w: w != "")


def tokens_with_words(tokens: Column | str, keep: str = ASCII_KEEP) -> Column:
    """Array of ``struct(token, word)``: every token next to its normalised form ('' if nothing is left).

    Tokens never contain ASCII white space, so the tokens of a document are
    joined with spaces, cleaned with one regex pass and one lower-casing over
    the whole document, and split again at the spaces; this gives the same
    words as normalising each token on its own, with one regex call per
    document instead of one per token.
    """
    toks = _col(tokens)
    words = F.split(F.lower(F.regexp_replace(F.array_join(toks, " "), f"[^{keep} ]+", "")), " ", -1)
    return F.arrays_zip(toks.alias("token"), words.alias("word"))


def clean_words(
    text: Column | str,
    stopwords: Sequence[str],
    keep: str = ASCII_KEEP,
) -> Column:
    """Tokenize, drop stop words, normalise: the cleaned word array of a text."""
    pairs = tokens_with_words(tokenize(text), keep)
    kept = F.filter(pairs, lambda p: p["token"].isNotNull() & ~is_stopword(p["token"], stopwords) & (p["word"] != ""))
    return F.transform(kept, lambda p: p["word"])
