"""Keyed tables built from append-only messages.

A store that replaces rows by primary key holds, after ingesting a log, the
last write per key.  That is one grouped aggregate: ``max_by`` of the whole
row by a total order.  It combines map-side, so a key that holds a large share
of the log costs one partial row per map task rather than one overloaded task.
"""

from pyspark.sql import Column, DataFrame, functions as F

from tributary.schemas import VALUE_FIELDS

# Total order of messages of one key: producer time, then position.
WRITE_ORDER = ("timestamp", "partition", "offset")


def last_write(rows: DataFrame, key: Column | str, order=WRITE_ORDER,
               values=VALUE_FIELDS, keep_order: bool = False) -> DataFrame:
    """One row per non-NULL key holding the whole row of its last write.

    Columns never mix two writes: the values travel as one struct.  Rows with
    a NULL key are dropped (a keyed store rejects them); count them with
    ``null_key_rows``."""
    key_col = F.col(key) if isinstance(key, str) else key
    payload = [F.col(c) for c in values]
    if keep_order:
        payload += [F.col(c).alias(f"_order_{c}") for c in order]
    winner = F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in order]))
    out = (rows.where(key_col.isNotNull())
           .groupBy(key_col.alias("email"))
           .agg(winner.alias("_w")))
    cols = [F.col("email")] + [F.col(f"_w.{c}").alias(c) for c in values]
    if keep_order:
        cols += [F.col(f"_w._order_{c}").alias(c) for c in order]
    return out.select(*cols)


def null_key_rows(rows: DataFrame, key: str = "email") -> DataFrame:
    """Rows a keyed store would reject for a NULL primary key."""
    return rows.where(F.col(key).isNull())


def same_values(left: str, right: str, fields=VALUE_FIELDS) -> Column:
    """NULL-safe equality of two row versions over ``fields``.

    Spark's ``<=>`` treats NULL as equal to NULL and NaN as equal to NaN,
    and FLOAT columns compare as the 32-bit values they hold."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}"))
    return cond
