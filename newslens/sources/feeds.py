"""Feed specifications.

A feed is data, not code: the change table it follows, the document fields it
declares (in declared order), the column order of its scored output, the
language of its lexicon entries, the model's input limit in tokens and the
spelling of its labels. The three sentiment jobs share one implementation
parameterised by a ``FeedSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LOWER_LABELS = ("positive", "negative", "neutral")
CAPITALISED_LABELS = ("Positive", "Negative", "Neutral")


@dataclass(frozen=True)
class FeedSpec:
    name: str
    table: str
    fields: tuple[str, ...]
    output_fields: tuple[str, ...]
    lang: str
    token_limit: int
    labels: tuple[str, str, str]

    @property
    def document_schema(self) -> T.StructType:
        """The declared document: every field a nullable string."""
        return T.StructType([T.StructField(f, T.StringType(), True) for f in self.fields])

    @property
    def change_schema(self) -> T.StructType:
        """A change event whose ``full_document`` carries only the declared fields.

        Reading with this schema prunes undeclared document fields at the scan
        and turns a missing declared field into null.
        """
        return T.StructType(
            [
                T.StructField("event_id", T.LongType(), True),
                T.StructField("cluster_time", T.TimestampType(), True),
                T.StructField("received_at", T.TimestampType(), True),
                T.StructField("operation_type", T.StringType(), True),
                T.StructField("document_key", T.StringType(), True),
                T.StructField("full_document", self.document_schema, True),
            ]
        )


# German news: lower-case labels, 512-token input limit.
GERMAN = FeedSpec(
    name="german",
    table="german_news_changes",
    fields=("source", "title", "text", "category", "date", "url"),
    output_fields=("source", "title", "text", "category", "date", "url"),
    lang="de",
    token_limit=512,
    labels=LOWER_LABELS,
)

# English news: capitalised labels, 128-token input limit; source comes last.
ENGLISH = FeedSpec(
    name="english",
    table="english_news_changes",
    fields=("title", "text", "category", "date", "url", "source"),
    output_fields=("title", "text", "category", "date", "url", "source"),
    lang="en",
    token_limit=128,
    labels=CAPITALISED_LABELS,
)

# Forum posts: scored with the English model; output order differs from input.
FORUM = FeedSpec(
    name="forum",
    table="forum_post_changes",
    fields=("source", "category", "url", "date", "text", "title", "comments"),
    output_fields=("category", "url", "date", "text", "title", "comments", "source"),
    lang="en",
    token_limit=128,
    labels=CAPITALISED_LABELS,
)

FEEDS = (GERMAN, ENGLISH, FORUM)
NEWS_FEEDS = (GERMAN, ENGLISH)

# The shared document columns used when the feeds are combined in one table.
SHARED_FIELDS = ("source", "title", "text", "category", "date", "url", "comments")


def feed_by_name(name: str) -> FeedSpec:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise KeyError(f"unknown feed {name!r}")
