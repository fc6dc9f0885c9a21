"""Connection settings of the sentiment jobs, from one TOML file.

::

    [connection]
    format = "mongodb"
    host = "db.example.org"
    port = 27017
    database = "news"
    user = "reader"
    password = "..."

    [connection.options]            # what the connector calls them; names in braces are filled in
    "connection.uri" = "mongodb://{user}:{password}@{host}:{port}"
    database = "{database}"

    [model]
    lexicon = "/models/lexicon.parquet"

    [feeds.german]
    source = "german_articles"
    results = "german_sentiment"
    checkpoint = "/checkpoints/german"

The password never appears in the command line, and it is left out when settings are printed.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import quote

from newslens.sources.feeds import FEEDS

CONNECTION = ("format", "host", "port", "database", "user", "password")
FEED = ("source", "results", "checkpoint")


class MissingSetting(KeyError):
    """A setting that the file lacks; its text is the setting's name."""


@dataclass(frozen=True)
class Settings:
    format: str
    lexicon: str
    feeds: dict[str, dict[str, str]]
    options: dict[str, str] = field(repr=False)


def _value(settings: dict, *names: str) -> object:
    for i, name in enumerate(names):
        if not isinstance(settings, dict) or settings.get(name) in (None, ""):
            raise MissingSetting(".".join(names[: i + 1]))
        settings = settings[name]
    return settings


def read_settings(path: str) -> Settings:
    """Read a settings file. The first missing setting is named in the error."""
    found = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    connection = {name: str(_value(found, "connection", name)) for name in CONNECTION}
    feeds = {feed.name: {name: str(_value(found, "feeds", feed.name, name)) for name in FEED} for feed in FEEDS}
    # Names and passwords may hold characters that end an address early.
    filled = {name: quote(value, safe="") if name in ("user", "password") else value for name, value in connection.items()}
    options = {}
    for name, value in found["connection"].get("options", {}).items():
        in_address = "://" in str(value)
        options[name] = str(value).format(**(filled if in_address else connection))
    return Settings(connection["format"], str(_value(found, "model", "lexicon")), feeds, options)
