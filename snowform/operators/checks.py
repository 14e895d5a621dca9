"""Integrity checks that return every violation as rows.

A database stops at the first bad row; these checks report all of them so a
refresh can be refused (or bad rows quarantined) before anything is written.
Reports carry ids and column names only, never the offending values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowform.functions.columns import cut_date, int32_or_null, text_too_long
from snowform.model import DATE_FIELDS, FLAT_FIELDS, INTEGER_FIELDS, TEXT_LIMITS

RULE_LENGTH = "length"
RULE_INTEGER = "integer"
RULE_DATE = "date"


def field_rule(field: str) -> tuple[str, F.Column]:
    """The type rule of a flat field and a column true when it is broken.

    Null values break nothing.  Text must fit its column without trailing
    spaces; a street number must be a 32-bit integer; a non-empty date text
    must start with a valid ``yyyy-MM-dd``.
    """
    c = F.col(field)
    if field in INTEGER_FIELDS:
        return RULE_INTEGER, c.isNotNull() & int32_or_null(c).isNull()
    if field in DATE_FIELDS:
        return RULE_DATE, c.isNotNull() & (c != "") & cut_date(c).isNull()
    if field in TEXT_LIMITS:
        return RULE_LENGTH, c.isNotNull() & text_too_long(c, TEXT_LIMITS[field])
    raise ValueError(f"no type rule for {field}")


def rule_flags(flat: DataFrame, fields: Iterable[str] = FLAT_FIELDS) -> DataFrame:
    """Add one boolean column per rule: any field breaking that rule."""
    by_rule: dict[str, F.Column] = {}
    for f in fields:
        rule, broken = field_rule(f)
        broken = F.coalesce(broken, F.lit(False))
        by_rule[rule] = broken if rule not in by_rule else (by_rule[rule] | broken)
    return flat.withColumns({f"_breaks_{r}": v for r, v in by_rule.items()})


def column_type_violations(
    flat: DataFrame, id_cols: Iterable[str] = ("page_id", "pos"),
    fields: Iterable[str] = FLAT_FIELDS,
) -> DataFrame:
    """One row per (record, field) breaking its type rule: ids, field, rule.

    All fields are tested in one pass over the records; only violations
    leave the scan.
    """
    id_cols = list(id_cols)
    entries = []
    for f in fields:
        rule, broken = field_rule(f)
        entries.append(F.struct(
            F.lit(f).alias("field"), F.lit(rule).alias("rule"),
            F.coalesce(broken, F.lit(False)).alias("broken"),
        ))
    return (
        flat.select(*id_cols, F.explode(F.array(*entries)).alias("_e"))
        .where("_e.broken")
        .select(*id_cols, "_e.field", "_e.rule")
    )


def primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once, or are null: key, rows."""
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | F.col(key).isNull())


def foreign_key_violations(
    child: DataFrame, child_id: str, fk: str, parent: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Child rows whose non-null reference matches no parent row: child id."""
    parent_key = parent_key or fk
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (
        child.where(F.col(fk).isNotNull())
        .join(keys, F.col(fk) == F.col("_pk"), "left_anti")
        .select(F.col(child_id).alias("child_id"))
    )


def length_violation_count(table: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Number of values of ``table`` longer than their column allows: one row."""
    if not limits:
        return table.sparkSession.range(1).select(F.lit(0).cast("long").alias("violations"))
    terms = [
        F.when(text_too_long(c, n), 1).otherwise(0) for c, n in limits.items()
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return table.agg(F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("violations"))
