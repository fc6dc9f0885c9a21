"""Replies packed into one comments field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions.text import is_blank

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
#: A JSON array of strings and nothing else. No quantifier gives back what it took, so long fields cost no stack.
_STRINGS = rf"^{_SPACE}\[{_SPACE}(?:{_STRING}{_SPACE}(?:,{_SPACE}{_STRING}{_SPACE})*+)?+\]{_SPACE}\z"
_BETWEEN = "\n---\n"


def replies(comments: Column) -> Column:
    """The replies of a comments field that aren't blank, in order; none for null.

    The field is a JSON array of strings, or replies with a line of three hyphens between them.
    """
    packed = F.when(comments.rlike(_STRINGS), F.from_json(comments, "array<string>")).otherwise(F.split(comments, _BETWEEN))
    return F.filter(F.coalesce(packed, F.array().cast("array<string>")), lambda reply: ~is_blank(reply))
