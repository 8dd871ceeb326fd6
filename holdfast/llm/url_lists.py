"""Filter web captures against URL blocklists as of each page's fetch time, using only built-in Spark functions.

A list entry has a ``list_name``, a ``pattern``, an ``action``, an ``effective_at`` and a nullable ``expires_at``.
The pattern is a host, which also matches its subdomains, with an optional path, which also matches its subpaths.
The action is ``block``, ``allow`` (an exception to a block) or ``remove`` (deletes the pattern from that list).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import BROADCAST_BYTES, join_results, skew_safe_join
from holdfast.sources.scratch import checkpoint_df

# In ascending priority, to break ties between entries with the same list, pattern and effective time.
ACTIONS = ["remove", "allow", "block"]

VERDICT_COLUMNS = (
    "blocked",
    "list_name",
    "pattern",
    "action",
    "valid_from",
    "valid_to",
)

# Optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def _extract_host_labels(url: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"^\*|\."), ""
    )


def _extract_path_segments(url: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``action`` and the interval ``[valid_from, valid_to)`` (null end if open).

    An entry is valid until it expires or is superseded by a later entry for the same list and pattern. Adjacent
    intervals with the same action are merged, so daily full snapshots of a list produce few intervals. Entries without
    a host, a start time or a known action are ignored. Entries are deduplicated and ties resolved before the window,
    so each window partition has at most one row per list release.
    """
    priority = F.array_position(F.lit(ACTIONS), F.lower(F.trim("action")))
    expiry = F.col("expires_at").try_cast("timestamp")
    changes_df = (
        entries.filter((F.size(_extract_host_labels("pattern")) > 0) & (priority > 0))
        .select(
            "list_name",
            _build_pattern(
                _extract_host_labels("pattern"), _extract_path_segments("pattern")
            ).alias("pattern"),
            F.col("effective_at").try_cast("timestamp").alias("valid_from"),
            F.struct(
                priority.cast("int").alias("strength"),
                expiry.isNull(),
                expiry.alias("expiry"),
            ).alias("entry"),
        )
        .filter(F.col("valid_from").isNotNull())
        .groupBy("list_name", "pattern", "valid_from")
        .agg(F.max("entry").alias("entry"))
    )
    history_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    intervals_df = changes_df.withColumns(
        {
            "action": F.element_at(F.lit(ACTIONS), F.col("entry.strength")),
            "valid_to": F.least(
                "entry.expiry", F.lead("valid_from").over(history_window)
            ),
        }
    ).filter(
        (F.col("action") != "remove")
        & F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    )
    extends_previous = (F.lag("action").over(history_window) == F.col("action")) & (
        F.lag("valid_to").over(history_window) == F.col("valid_from")
    )
    return (
        intervals_df.withColumn(
            "opens", F.when(extends_previous, None).otherwise(F.col("valid_from"))
        )
        .withColumn("opened", F.max("opens").over(history_window))
        .groupBy("list_name", "pattern", "action", "opened")
        .agg(F.max_by("valid_to", "valid_from").alias("valid_to"))
        .withColumnRenamed("opened", "valid_from")
    )


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Return every pattern that matches a URL, up to the given depths, each with its host and path depth.

    ``labels`` and ``segments`` must be precomputed columns. Spark would re-evaluate an expression for every pattern.
    """
    labels = F.col("labels")
    segments = F.col("segments")

    def build_host_patterns(n_labels: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments))),
            lambda n_segments: F.struct(
                n_labels.alias("n_labels"),
                n_segments.alias("n_segments"),
                _build_pattern(
                    F.slice(labels, -n_labels, n_labels),
                    F.slice(segments, 1, n_segments),
                ).alias("pattern"),
            ),
        )

    host_depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    return F.when(
        F.size(labels) > 0, F.flatten(F.transform(host_depths, build_host_patterns))
    )


def _time_bucket(time_col: str) -> Column:
    """Return a timestamp's bucket index: negative before the first bucket, the last index for later or null times."""
    last_start = F.col("last_start")
    first_start = F.col("first_start")
    bucket_width = (last_start - first_start + 1) / F.col("periods")
    return F.floor(
        (F.least(F.unix_micros(time_col), last_start) - first_start) / bucket_width
    )


def _join_candidate_intervals(
    candidates: DataFrame, intervals: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Join candidates to intervals on ``pattern`` and time bucket, returning a superset of the point-in-time matches.

    Each (list, pattern) history is split into as many equal-width buckets as it has intervals. The bucket is part of
    the join key, so a host's captures are not joined to its entire history, however often it was listed and removed.
    """
    intervals = intervals.withColumn("history", F.struct("list_name", "pattern"))
    start = F.unix_micros("valid_from")
    bounds_df = intervals.groupBy("history").agg(
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
        F.count("*").alias("periods"),
    )
    buckets = F.explode(
        F.sequence(_time_bucket("valid_from"), _time_bucket("valid_to"))
    ).alias("period")
    bucketed_df = intervals.join(bounds_df, "history").select(
        "history", buckets, "action", "valid_from", "valid_to"
    )

    pattern_bounds_df = bounds_df.select(
        "history.*", "first_start", "last_start", "periods"
    )
    matched_df = skew_safe_join(
        candidates, pattern_bounds_df, ["pattern"], "key", broadcast_bytes
    ).withColumns(
        {"history": F.struct("list_name", "pattern"), "period": _time_bucket("key.at")}
    )
    return skew_safe_join(
        matched_df, bucketed_df, ["history", "period"], "key", broadcast_bytes
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``blocked`` and the best matching interval to every capture, overwriting columns with the same names.

    Entries active at fetch time are ranked by longest host, then longest path, then ``block`` over ``allow``, then
    greatest list name. Hosts are case-insensitive; scheme, user, port, query and fragment are ignored.
    A capture with no matching entry, or without a valid URL or timestamp, is not blocked and has a null interval.
    Duplicate captures are preserved.

    Each distinct capture is exploded into its few candidate patterns, which makes the match an equi-join.
    The intervals are broadcast if smaller than ``broadcast_bytes``; otherwise each host is salted by capture.
    """
    intervals_df = checkpoint_df(build_validity_intervals(entries))
    max_labels, max_segments = intervals_df.agg(
        *(
            F.max(F.size(extract("pattern")))
            for extract in (_extract_host_labels, _extract_path_segments)
        )
    ).first()

    join_key = F.struct(
        F.col(url_col).alias("url"), F.col(time_col).try_cast("timestamp").alias("at")
    )
    keys_df = captures.select(join_key.alias("key")).distinct()
    parsed_df = keys_df.withColumns(
        {
            "labels": _extract_host_labels("key.url"),
            "segments": _extract_path_segments("key.url"),
        }
    )
    candidates_df = parsed_df.select(
        "key", F.inline(_candidate_patterns(max_labels or 1, max_segments or 0))
    )
    fetched_at = F.col("key.at")
    active_df = _join_candidate_intervals(
        candidates_df, intervals_df, broadcast_bytes
    ).filter(
        (F.col("valid_from") <= fetched_at)
        & (F.col("valid_to").isNull() | (fetched_at < F.col("valid_to")))
    )
    verdicts_df = (
        active_df.withColumn("blocked", F.col("action") == "block")
        .groupBy("key")
        .agg(F.max(F.struct("n_labels", "n_segments", *VERDICT_COLUMNS)).alias("best"))
        .select("key", *(f"best.{name}" for name in VERDICT_COLUMNS))
    )
    return join_results(captures, join_key, verdicts_df).withColumn(
        "blocked", F.coalesce("blocked", F.lit(False))
    )


def drop_blocked(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Drop the captures that :func:`flag_blocked_captures` marks as blocked, preserving the input columns."""
    wrapped_df = captures.select(
        F.col(url_col).alias("url"),
        F.col(time_col).alias("at"),
        F.struct("*").alias("row"),
    )
    return (
        flag_blocked_captures(wrapped_df, entries, "url", "at")
        .filter(~F.col("blocked"))
        .select("row.*")
    )
