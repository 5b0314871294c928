"""Extract the feed and version from a landed file's path."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from hourlake.feeds import FEEDS, Feed

# File name suffix: the UTC fetch time as yyyy-MM-dd_HH-mm-ss, followed by the extension.
FILE_TIMESTAMP_PATTERN = r"((?!0000)\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.json\z"


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def matches_feed(path: Column, feed: Feed) -> Column:
    """Check whether the file name matches the feed's glob (case-sensitive, ignoring the folder)."""
    return file_name(path).startswith(f"{feed.name}_") & path.endswith(".json")


def feed_name(path: Column) -> Column:
    """Return the name of the file's feed, or null if no feed matches."""
    return coalesce(*[when(matches_feed(path, feed), feed.name) for feed in FEEDS])


def file_version(path: Column, feed: Feed) -> Column:
    """Parse the UTC fetch time from the path suffix; null if missing or invalid for this feed."""
    timestamp = regexp_extract(path, f"{feed.name}_{FILE_TIMESTAMP_PATTERN}", 1)
    return regexp_replace(timestamp, r"_(\d\d)-(\d\d)-", " $1:$2:").try_cast(
        "timestamp_ntz"
    )


def infer_file_version(path: Column) -> Column:
    """Infer the feed from the path and return the file's version; null if no feed matches."""
    return coalesce(
        *[when(matches_feed(path, feed), file_version(path, feed)) for feed in FEEDS]
    )
