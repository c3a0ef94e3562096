"""Track each sanctioned name's listing time and each entity's latest daily counts in Spark's keyed state."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lower
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from watchglass.streaming.partials import aggregate_within_partitions

_DAILY_COUNT_COLUMNS = (
    "window_end_ms",
    "mention_count",
    "complaint_count",
    "risky_count",
)
_DAY_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*_DAILY_COUNT_COLUMNS, "listed_ms")
)
_DAY_PAIR_SCHEMA = (
    f"entity string, day struct<{_DAY_SCHEMA}>, previous struct<{_DAY_SCHEMA}>"
)


def with_listing_and_previous_day(
    daily_counts: DataFrame, sanctioned_names: DataFrame
) -> DataFrame:
    """Add ``listed_ms`` and the entity's ``previous`` day, as emitted then, to a stream of finalized daily counts.

    ``sanctioned_names`` streams ``(name_lc, first_listed_ms)``. A day counts as listed if a listing has been read
    by the time its window closes and predates the window end. Only names that occur in a batch are looked up.
    """
    listings = aggregate_within_partitions(
        sanctioned_names, ["name_lc"], {"first_listed_ms": "min"}
    )
    keyed_counts = daily_counts.select(
        lower("entity").alias("name_lc"), "entity", *_DAILY_COUNT_COLUMNS
    )
    day_pairs = (
        keyed_counts.unionByName(listings, allowMissingColumns=True)
        .groupBy("name_lc")
        .transformWithState(_PreviousDayProcessor(), _DAY_PAIR_SCHEMA, "append", "none")
    )
    return day_pairs.select("entity", "day.*", "previous")


class _PreviousDayProcessor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._listed = handle.getValueState("listed", "first_listed_ms bigint")
        self._last_days = handle.getListState(
            "last_days", f"entity string, {_DAY_SCHEMA}"
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        daily_counts, listings = [], []
        for row in rows:
            (listings if row.entity is None else daily_counts).append(row)
        listed_ms = min(
            [*(row.first_listed_ms for row in listings), *(self._listed.get() or ())],
            default=None,
        )
        if listings:
            self._listed.update((listed_ms,))
        if not daily_counts:
            return
        # Case variants of a name share its listing, but each is a separate entity with its own daily counts.
        last_day_by_entity = {
            entity: tuple(day) for entity, *day in self._last_days.get()
        }
        for row in sorted(daily_counts, key=lambda row: row.window_end_ms):
            is_listed = listed_ms is not None and listed_ms < row.window_end_ms
            day = *(row[name] for name in _DAILY_COUNT_COLUMNS), (
                listed_ms if is_listed else None
            )
            yield Row(
                entity=row.entity, day=day, previous=last_day_by_entity.get(row.entity)
            )
            last_day_by_entity[row.entity] = day
        self._last_days.put(
            [(entity, *day) for entity, day in last_day_by_entity.items()]
        )
