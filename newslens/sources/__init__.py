"""Readers for tables and change streams, and the feed specifications."""

from newslens.sources.feeds import ENGLISH, FEEDS, FORUM, GERMAN, FeedSpec, feed_by_name
from newslens.sources.tables import (
    read_archive,
    read_change_stream,
    read_changes,
    read_table,
    table_path,
)

__all__ = [
    "ENGLISH",
    "FEEDS",
    "FORUM",
    "GERMAN",
    "FeedSpec",
    "feed_by_name",
    "read_archive",
    "read_change_stream",
    "read_changes",
    "read_table",
    "table_path",
]
