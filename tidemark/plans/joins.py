"""Join helpers for one-row totals and for aggregates that return to their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    A global aggregate has exactly one row by construction; it is read to
    the driver (a bounded result) and its values are attached as typed
    literals, so the plan needs no join at all.
    """
    row = one_row.first()
    fields = {f.name: f.dataType for f in one_row.schema.fields}
    return df.withColumns({name: F.lit(row[name]).cast(dtype) for name, dtype in fields.items()})


def join_back(rows: DataFrame, per_key: DataFrame, keys: tuple[str, ...] | list[str], how: str = "inner") -> DataFrame:
    """Join a per-key aggregate of ``rows`` back to them, NULL-safe on ``keys``.

    This is the skew-safe alternative to a window over ``keys``: the
    aggregate is partial on the map side, and the join is many-to-one, so
    adaptive execution can split a key that holds a large share of the rows
    over several tasks instead of buffering its whole group in one.
    """
    renamed = per_key.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return rows.join(renamed, same, how).drop(*[f"_k_{k}" for k in keys])
