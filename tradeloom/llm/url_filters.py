"""Point-in-time filtering of web captures against the blocklist in effect at fetch time.

A blocklist is a table of timestamped entries: ``pattern``, ``action``, ``category`` and ``effective_at``. A pattern is
a host with an optional path, and also matches subdomains and subpaths. Hosts are case-insensitive; schemes, ports,
user info, queries and fragments are ignored. An entry is valid until the next entry for the same pattern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.documents import broadcast_if_small, pack_rows, unpack_rows
from tradeloom.plans.workspace import materialize

# In ascending priority, to break ties for the same pattern and timestamp. "clear" revokes the previous entry.
ACTIONS = ("clear", "allow", "block")

HOST_AND_PATH = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"

# Each pattern's history is bucketed into epochs of this length, so a capture joins to only one epoch's entries.
EPOCH_SECONDS = 7 * 24 * 3600


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching interval, as ``entry``, to each capture (``url``, ``fetched_at``).

    Among the entries active at fetch time, the longest host takes precedence, followed by the longest path.
    An entry's start time is inclusive. A capture with no host or timestamp matches nothing and is not blocked.
    Duplicate captures are looked up once and are all preserved in the output.
    """
    intervals = materialize(build_validity_intervals(entries))
    depths = intervals.agg(F.max("labels"), F.max("segments")).first()
    join_key = F.struct(
        "url", F.col("fetched_at").cast("timestamp").alias("fetched_at")
    )
    distinct_keys = captures.select(join_key.alias("key")).distinct()
    parsed = distinct_keys.select("key", *_parts(F.col("key.url")))
    lookups = parsed.select(
        "key",
        F.explode(_covering_patterns(depths[0] or 1, depths[1] or 0)).alias("pattern"),
    )

    entry = F.struct("pattern", "action", "category", "valid_from", "valid_to")
    active = _as_of_join(lookups, intervals, F.col("key.fetched_at")).filter(
        F.col("action") != "clear"
    )
    best_matches = active.groupBy("key").agg(
        F.max_by(entry, F.struct("labels", "segments")).alias("entry")
    )
    joined = pack_rows(captures, join_key).join(
        broadcast_if_small(materialize(best_matches)), "key", "left"
    )
    return unpack_rows(
        joined, blocked=F.col("entry.action").eqNullSafe("block"), entry=F.col("entry")
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return entries with a normalised ``pattern``, ``valid_from`` and exclusive ``valid_to`` (null if open-ended).

    Entries without a host, a timestamp or a known action are dropped. The next entry is looked up within each epoch
    and then across epochs, which avoids sorting a pattern's entire history when it is very long.
    """
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    valid_entries = entries.select(
        *_parts(F.col("pattern")),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.struct(
            priority.alias("strength"), F.lower("action").alias("action"), "category"
        ).alias("ruling"),
    ).filter(
        F.col("valid_from").isNotNull()
        & (F.col("ruling.strength") > 0)
        & (F.array_size("host") > 0)
    )
    deduplicated = valid_entries.groupBy(
        _build_pattern(F.col("host"), F.col("path")).alias("pattern"),
        F.array_size("host").alias("labels"),
        F.array_size("path").alias("segments"),
        F.floor(F.unix_seconds("valid_from") / EPOCH_SECONDS).alias("period"),
        "valid_from",
    ).agg(F.max("ruling").alias("ruling"))

    epochs = deduplicated.groupBy("pattern", "period").agg(
        F.min("valid_from").alias("epoch")
    )
    epochs = epochs.withColumn(
        "next_epoch",
        F.lead("epoch").over(Window.partitionBy("pattern").orderBy("period")),
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("pattern", "period").orderBy("valid_from")
    )
    valid_to = F.coalesce(next_valid_from, "next_epoch").alias("valid_to")
    return deduplicated.join(epochs, ["pattern", "period"]).select(
        "pattern",
        "ruling.action",
        "ruling.category",
        "valid_from",
        valid_to,
        "labels",
        "segments",
        "epoch",
    )


def _as_of_join(
    lookups: DataFrame, intervals: DataFrame, timestamp: Column
) -> DataFrame:
    """Join each row to the interval for its ``pattern`` that contains ``timestamp``, resolving the epoch first."""
    epoch_index = intervals.groupBy("pattern").agg(
        F.collect_set("epoch").alias("epochs")
    )
    matched = lookups.join(broadcast_if_small(materialize(epoch_index)), "pattern")
    with_epoch = matched.withColumn(
        "epoch", F.array_max(F.filter("epochs", lambda start: start <= timestamp))
    )
    joined = with_epoch.drop("epochs").join(
        broadcast_if_small(intervals), ["pattern", "epoch"]
    )
    return joined.filter(
        (F.col("valid_from") <= timestamp)
        & F.coalesce(timestamp < F.col("valid_to"), F.lit(True))
    )


def _parts(url: Column) -> tuple[Column, Column]:
    """Parse a URL into arrays of ``host`` labels and ``path`` segments."""
    host = F.lower(F.regexp_extract(url, HOST_AND_PATH, 1))
    path = F.regexp_extract(url, HOST_AND_PATH, 2)
    return F.array_remove(F.split(host, r"\."), "").alias("host"), F.array_remove(
        F.split(path, "/"), ""
    ).alias("path")


def _build_pattern(host: Column, path: Column) -> Column:
    return F.concat_ws("/", F.array_join(host, "."), path)


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Generate every pattern that matches a parsed URL, up to the blocklist's maximum host and path depths."""
    label_counts = F.sequence(
        F.lit(1), F.greatest(F.least(F.array_size("host"), F.lit(max_labels)), F.lit(1))
    )
    segment_counts = F.sequence(
        F.lit(0), F.least(F.array_size("path"), F.lit(max_segments))
    )

    def build_host_patterns(n_labels: Column) -> Column:
        host = F.slice("host", -n_labels, n_labels)
        return F.transform(
            segment_counts,
            lambda n_segments: _build_pattern(host, F.slice("path", 1, n_segments)),
        )

    return F.flatten(F.transform(label_counts, build_host_patterns))
