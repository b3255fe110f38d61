"""Stack cleaned sources by column name into one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.sources.schemas import type_name


class SchemaConflictError(ValueError):
    """Two inputs give one column name different types."""


def check_stackable(frames: Sequence[DataFrame]) -> None:
    """Refuse, from the schemas alone and before any data is read, to stack columns whose
    types differ. ``unionByName`` would otherwise widen them and fail only at run time."""
    seen: dict[str, str] = {}
    for df in frames:
        for field in df.schema.fields:
            t = type_name(field.dataType)
            if seen.setdefault(field.name, t) != t:
                raise SchemaConflictError(
                    f"column {field.name!r} is {seen[field.name]} in one input and {t} in another"
                )


def stack_by_name(
    frames: Sequence[DataFrame],
    drop: Sequence[str] = (),
    labels: Sequence[str] | None = None,
    label_column: str = "source",
) -> DataFrame:
    """Every row of every input once, matched by column name; a column an input lacks is
    null in its rows. Column order: first appearance. ``labels`` adds a column naming the
    input each row came from. The union is a narrow operation: no shuffle."""
    check_stackable(frames)
    order: list[str] = []
    for df in frames:
        order.extend(c for c in df.columns if c not in order and c not in drop)
    parts = []
    for i, df in enumerate(frames):
        part = df.drop(*drop)
        if labels is not None:
            part = part.withColumn(label_column, F.lit(labels[i]))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    cols = order + ([label_column] if labels is not None else [])
    return out.select(*cols)
