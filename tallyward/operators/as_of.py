"""As-of join: match each event to the version that was valid at its timestamp.

A range join pairs every event of a key with every version of that key, which is prohibitively slow for a hot
key with a long history. Instead, versions and events are unioned into one sorted timeline, and each event takes
the most recently started version.

This is sufficient when validity intervals do not overlap. When they do, that version may have expired while an
older one is still valid. This only applies to the few versions that end after a newer one, so those are
resolved separately and added to the timeline as fallbacks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tallyward.operators.relational import semi_join, join_lookup, union_all
from tallyward.operators.running import (
    detect_hot_groups,
    max_before,
    min_after,
    with_running_aggregates,
)
from tallyward.scratch import materialize

# Times are epoch microseconds. 2**58 is past the year 9999 and is the sentinel for open-ended intervals.
_TIME_BITS = 58
_OPEN_END = 2**_TIME_BITS


@dataclass(frozen=True)
class AsOfTimeline:
    """A version history prepared for as-of lookups, with markers for version starts and fallback changes."""

    key: str
    starts: DataFrame
    fallbacks: DataFrame

    @classmethod
    def of(
        cls, history: DataFrame, key: str, attributes: Sequence[str]
    ) -> AsOfTimeline:
        """Build a timeline from rows valid over [valid_from, valid_to). A null ``valid_to`` is open-ended.

        When versions overlap, the latest start takes precedence, with ties broken by the greatest ``attributes``.
        """
        intervals = history.select(
            key,
            unix_micros("valid_from").alias("start"),
            coalesce(unix_micros("valid_to"), lit(_OPEN_END)).alias("end"),
            struct("valid_from", *attributes).alias("version"),
        ).filter(col("start") < col("end"))
        ranked = with_running_aggregates(
            intervals.distinct(),
            [key],
            ["version", "end"],
            hot=detect_hot_groups(history, key),
            newer_end=min_after("end"),
        )
        intervals = materialize(
            ranked.withColumn("outlasts", col("end") > col("newer_end")).drop(
                "newer_end"
            )
        )
        fallback_versions = materialize(
            _resolve_versions_at_boundaries(intervals.filter("outlasts"), key)
        )
        return cls(
            key,
            intervals.select(
                key,
                col("start").alias("_time"),
                struct("version", "end").alias("_started"),
            ),
            fallback_versions.select(
                key, "_time", struct("_time", "version").alias("_fallback")
            ),
        )

    def indexed(self) -> AsOfTimeline:
        """Return the timeline clustered by end time and key, enabling data skipping in ``narrowed_to``."""
        order = ["_started.end", self.key]
        return replace(
            self,
            starts=materialize(
                self.starts.repartitionByRange(*order).sortWithinPartitions(*order)
            ),
        )

    def narrowed_to(self, events: DataFrame, time_col: str) -> AsOfTimeline:
        """Filter the timeline to the markers relevant to a batch of ``events``, in a single scan.

        Versions that end before the batch's earliest timestamp or start after its latest cannot match any event.
        The time and key bounds are pushed down to the file scan to avoid rereading the full history for each batch.
        """
        key = self.key
        min_time, max_time, min_key, max_key = events.agg(
            F.min(unix_micros(time_col)),
            F.max(unix_micros(time_col)),
            F.min(key),
            F.max(key),
        ).first()
        markers = union_all(
            [self.starts.filter(col("_started.end") > min_time), self.fallbacks]
        )
        markers = markers.filter(
            (col("_time") <= max_time) & col(key).between(min_key, max_key)
        )
        markers = materialize(semi_join(markers, events, key))
        marker_dfs = (
            markers.select(key, "_time", name).dropna(subset=name)
            for name in ("_started", "_fallback")
        )
        return AsOfTimeline(key, *marker_dfs)

    def with_version(self, events: DataFrame, time_col: str) -> DataFrame:
        """Add a ``version`` struct (valid_from and the attributes) to each event, or null if no version is valid.

        Each event is returned exactly once. ``events`` is first scanned for hot keys, so materialize it if it
        is expensive to compute.
        """
        key = self.key
        hot = detect_hot_groups(events.select(key).union(self.starts.select(key)), key)
        if hot is not None and detect_hot_groups(events, key, time_col) is not None:
            # Sorting cannot split events with the same key and timestamp across tasks, so look up each pair once.
            version_lookup = self._follow(
                events.select(key, time_col).distinct(), time_col, hot
            )
            return join_lookup(events, version_lookup, [key, time_col], "left").select(
                *events.columns, "version"
            )
        return self._follow(events, time_col, hot)

    def _follow(
        self, events: DataFrame, time_col: str, hot: Column | None
    ) -> DataFrame:
        # Markers have a null _is_event, so they sort before events with the same timestamp.
        tagged_events = events.withColumns(
            {"_time": unix_micros(time_col), "_is_event": lit(True)}
        )
        timeline = with_running_aggregates(
            union_all([tagged_events, self.starts, self.fallbacks]),
            [self.key],
            ["_time", "_is_event"],
            hot=hot,
            _newest=max_before("_started"),
            _older=max_before("_fallback"),
        )
        latest = when(col("_newest.end") > col("_time"), col("_newest.version"))
        return timeline.filter("_is_event").select(
            *events.columns, coalesce(latest, "_older.version").alias("version")
        )


def _resolve_versions_at_boundaries(intervals: DataFrame, key: str) -> DataFrame:
    """Return the greatest valid version, or null, at each start and end of ``intervals``.

    Uses a dyadic decomposition of time into cells of 1, 2, 4, ... microseconds. An interval is exactly covered by
    at most two cells per level, and a timestamp falls in one cell per level. An equi-join on cells therefore
    resolves the version with work linear in the number of intervals, even if they all overlap.
    """
    levels = explode(sequence(lit(0), lit(_TIME_BITS))).alias("level")

    def to_cell_index(time: Column) -> Column:
        return call_function("shiftright", time, col("level"))

    first_cell = to_cell_index(col("start") - 1) + 1
    last_cell = to_cell_index(col("end")) - 1
    # Inner cells merge pairwise into the next level. Only an odd first cell and an even last cell remain unpaired.
    unpaired = array(
        when(first_cell % 2 != 0, first_cell), when(last_cell % 2 == 0, last_cell)
    )
    cells = (
        intervals.select("*", levels)
        .filter(first_cell <= last_cell)
        .select(key, "level", explode(unpaired).alias("cell"), "version")
        .filter(col("cell").isNotNull())
        .groupBy(key, "level", "cell")
        .agg(F.max("version").alias("version"))
    )
    boundaries = intervals.select(
        key, explode(array("start", "end")).alias("_time")
    ).distinct()
    probes = boundaries.select("*", levels).withColumn(
        "cell", to_cell_index(col("_time"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode into levels, so broadcasting is unsafe.
    matches = join_lookup(probes, cells.hint("merge"), [key, "level", "cell"]).select(
        key, "_time", "version"
    )
    return (
        union_all([matches, boundaries])
        .groupBy(key, "_time")
        .agg(F.max("version").alias("version"))
    )
