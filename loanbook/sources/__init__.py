"""Feed readers and table writers."""

from loanbook.sources.feeds import (
    FEED_SCHEMAS,
    Feeds,
    load_csv_feed,
    load_feeds,
    read_feed,
    received_before,
)
from loanbook.sources.tables import (
    append_new_columns,
    merge_upsert,
    overwrite_partitions,
    publish,
    read_table,
    write_table,
)

__all__ = [
    "FEED_SCHEMAS",
    "Feeds",
    "load_csv_feed",
    "load_feeds",
    "read_feed",
    "received_before",
    "append_new_columns",
    "merge_upsert",
    "overwrite_partitions",
    "publish",
    "read_table",
    "write_table",
]
