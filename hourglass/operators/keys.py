"""Surrogate keys and dimension merges (slowly changing dimension, type 1).

Natural keys are compared null-safely, so a null key member (the 'Other' account
of a network) keeps its id across loads. Ids are dense and follow natural-key
order; on a rerun, matched members keep their id, retired members stay, and new
members are numbered above the largest id already stored, so no id is reused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def assign_ids(df: DataFrame, keys: list[str], id_col: str, offset: Column | int = 0) -> DataFrame:
    """Dense ids 1..n (plus ``offset``) in ascending natural-key order, nulls first.

    The ordered numbering runs over the members being numbered only; dimension
    members come from hand-kept registries, so that set stays small.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    order = [F.col(k).asc_nulls_first() for k in keys]
    w = Window.orderBy(*order)
    numbered = df.withColumn(id_col, (F.row_number().over(w) + off).cast("long"))
    return numbered.select(id_col, *[c for c in df.columns])


def merge_dimension(
    new: DataFrame,
    old: DataFrame | None,
    keys: list[str],
    id_col: str,
    keep_retired: bool = True,
    retired_col: str | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Merge incoming members into a stored dimension, keeping every stored id.

    Returns ``id_col``, the keys, then the attributes of ``new``; with ``retired_col``
    a boolean column tells which rows are stored members no longer incoming.
    New ids follow ``order_by`` (default: the keys).
    """
    order = order_by or keys
    attrs = [c for c in new.columns if c not in keys and c != id_col]
    cols = [id_col, *keys, *attrs]
    if old is None:
        out = assign_ids(new.select(*keys, *attrs), order, id_col).select(*cols)
        return out.withColumn(retired_col, F.lit(False)) if retired_col else out

    o = old.select(id_col, *keys, *[a for a in attrs if a in old.columns])
    n = new.select(*keys, *attrs)
    on = _null_safe_on(n, o, keys)
    matched = n.join(o.select(id_col, *keys), on, "inner").select(
        o[id_col], *[n[k] for k in keys], *[n[a] for a in attrs]
    )
    incoming = n.join(o.select(*keys), _null_safe_on(n, o, keys), "left_anti")
    max_id = o.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]
    added = assign_ids(incoming, order, id_col, offset=int(max_id)).select(*cols)
    parts = [matched.select(*cols), added]
    flags = [False, False]
    if keep_retired:
        gone = o.join(n.select(*keys), _null_safe_on(o, n, keys), "left_anti")
        for a in attrs:
            if a not in gone.columns:
                gone = gone.withColumn(a, F.lit(None).cast(new.schema[a].dataType))
        parts.append(gone.select(*cols))
        flags.append(True)
    if retired_col:
        parts = [p.withColumn(retired_col, F.lit(f)) for p, f in zip(parts, flags)]
    return reduce(lambda a, b: a.unionByName(b), parts)
