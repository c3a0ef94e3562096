"""User-defined extractors that map each input row to zero or more output rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, udtf


@dataclass(frozen=True)
class Extractor:
    """A user-defined table function with its input expressions and output schema.

    ``function`` receives the values of the SQL expressions in ``reads`` and yields tuples matching
    the ``columns`` schema. Rows that fail the SQL predicate ``only_if`` are filtered out in the JVM
    and never reach Python.
    """

    function: Callable[..., Iterable[tuple]]
    reads: Sequence[str]
    columns: str
    only_if: str = "true"


def apply_extractor(
    df: DataFrame, extractor: Extractor, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the extracted rows with ``passthrough_cols`` and a zero-based ``item_no`` within each input row.

    Supports both batch and streaming DataFrames and requires no shuffle.
    """
    function = extractor.function

    @udtf(returnType=f"item_no int, {extractor.columns}", useArrow=True)
    class Extraction:
        def eval(self, *values) -> Iterator[tuple]:
            for item_no, item in enumerate(function(*values)):
                yield item_no, *item

    argument_cols = {
        f"_argument_{index}": expr(sql) for index, sql in enumerate(extractor.reads)
    }
    candidates_df = (
        df.where(extractor.only_if)
        .withColumns(argument_cols)
        .select(*passthrough_cols, *argument_cols)
    )
    return candidates_df.lateralJoin(
        Extraction(*(col(name).outer() for name in argument_cols))
    ).drop(*argument_cols)
