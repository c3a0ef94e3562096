"""Registry of the databases, tables and columns captured from the CDC stream, with their start times."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, coalesce, get, lit, when
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from watchglass.functions.numbers import parse_decimal, parse_integer
from watchglass.functions.times import epoch_ms, ingest_ms

# Columns present in every CDC table in addition to the registered ones.
RESERVED_COLUMNS = set(
    "msg_id row_index database_name table_name op ts_ms record_key old_values new_values".split()
)
_MIN_TIMESTAMP_MS = -(2**62)
_NAME_PATTERN = re.compile(r"\w[\w$-]*")

TableName = tuple[str, str]


@dataclass(frozen=True)
class Registration:
    """Table ``columns`` to capture, as DDL such as "id string, amount double", from ingestion time ``since`` (UTC).

    The first column of a table's first registration is its primary key. Later registrations add columns.
    """

    database: str
    table: str
    columns: str
    since: str | None = None


@dataclass(frozen=True)
class Field:
    name: str
    kind: DataType
    since_ms: int

    def of(self, record: Column) -> Column:
        """Parse this field from a string map. Null before ``since_ms``; otherwise missing or invalid numbers are 0."""
        value = record[self.name]
        if isinstance(self.kind, NumericType):
            is_number = (
                parse_integer if isinstance(self.kind, IntegralType) else parse_decimal
            )(value).isNotNull()
            value = coalesce(when(is_number, value.try_cast(self.kind)), lit(0))
        return when(ingest_ms() >= self.since_ms, value.try_cast(self.kind)).alias(
            self.name
        )


class Registry:
    """Registered ``tables`` and their fields. Database and table names are case-sensitive."""

    def __init__(self, registrations: Iterable[Registration]) -> None:
        self.registrations = tuple(registrations)
        self.tables: dict[TableName, list[Field]] = {}
        for entry in self.registrations:
            fields = self.tables.setdefault((entry.database, entry.table), [])
            since_ms = epoch_ms(entry.since) if entry.since else _MIN_TIMESTAMP_MS
            fields += (
                Field(column.name, column.dataType, since_ms)
                for column in StructType.fromDDL(entry.columns)
            )
            names = [field.name.lower() for field in fields]
            if not all(
                map(_NAME_PATTERN.fullmatch, (entry.database, entry.table, *names))
            ):
                raise ValueError(
                    f"{entry} has a name with other characters than letters, digits, _, $ and -"
                )
            if len(set(names) - RESERVED_COLUMNS) < len(names):
                raise ValueError(
                    f"{entry} repeats a column or takes one of {', '.join(sorted(RESERVED_COLUMNS))}"
                )

    @classmethod
    def from_json(cls, text: str) -> Registry:
        """Parse a registry from a JSON array of :class:`Registration` objects."""
        return cls(Registration(**entry) for entry in json.loads(text))

    def to_json(self) -> str:
        return json.dumps([asdict(entry) for entry in self.registrations], indent=1)

    def extends(self, previous: Registry) -> bool:
        """Return whether schema changes since ``previous`` are additive only, so existing data stays readable."""
        return all(
            self.tables.get(name, [])[: len(fields)] == fields
            for name, fields in previous.tables.items()
        )

    def key_field(self) -> Column:
        """Return the primary key name for each row's table, or null if it was not registered at ingestion time."""
        if not self.tables:
            return lit(None).cast("string")
        primary_keys = [fields[0] for fields in self.tables.values()]
        table_names = array(*(lit(list(name)) for name in self.tables))
        table_index = (
            array_position(table_names, array("database_name", "table_name")) - 1
        ).cast("int")
        since_ms = get(lit([key.since_ms for key in primary_keys]), table_index)
        return when(
            ingest_ms() >= since_ms,
            get(lit([key.name for key in primary_keys]), table_index),
        )
