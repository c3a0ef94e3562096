"""Inactivity detection for frequently mentioned entities."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Row

from watchglass.functions.times import DAY
from watchglass.hooks.keyed_rules import KeyedRule, KeyState


@dataclass(frozen=True)
class InactivityDetector(KeyedRule):
    """Close a session after ``silence_ms`` without a mention, and alert if it had at least ``min_mentions``."""

    silence_ms: int = DAY
    min_mentions: int = 10

    memory = "first_seen_ms bigint, last_seen_ms bigint, mention_count bigint"
    columns = f"quiet_ms bigint, alert_type string, {memory}"

    @property
    def grain_ms(self) -> int:
        """Time bucket size. Equals the session gap, so no session can end between two mentions in one bucket."""
        return self.silence_ms

    def on_rows(self, state: KeyState, bucket: Row) -> Iterable[tuple]:
        first_seen_ms, _, mention_count = state.memory or (bucket.first_ms, None, 0)
        state.memory = first_seen_ms, bucket.last_ms, mention_count + bucket.row_count
        state.deadlines = {bucket.last_ms + self.silence_ms}
        return []

    def on_deadline(self, state: KeyState, deadline_ms: int) -> Iterable[tuple]:
        session, state.memory = state.memory, None
        return (
            [(deadline_ms, "ENTITY_QUIET", *session)]
            if session[-1] >= self.min_mentions
            else []
        )
