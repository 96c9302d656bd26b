"""Reports on the person portfolio by place, segment and month, and on what a load changes.

Facts are first reduced to one row for each person, or for each group and span of months,
so that joins and subtotals work on few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave.operators.joins import LookupTable, lookup_decode


def _with_region(persons: DataFrame, city: DataFrame, column: str) -> DataFrame:
    """``persons`` with the ``uf`` of the city that ``column`` names, null if there is none."""
    places = city.select(F.col("city_id").alias("_city"), F.col("city_uf").alias("uf"))
    return persons.join(places, F.col(column) == F.col("_city"), "left").drop("_city")


def amounts_by_region(inquiries: DataFrame, persons: DataFrame, city: DataFrame) -> DataFrame:
    """Inquiries, persons and requested amounts per city, per region (``uf``) and in all.

    ``inquiries`` has one row an inquiry, ``persons`` one a person.  ``level`` tells groups
    without a city or region from subtotals.
    """
    per_person = inquiries.groupBy(F.col("inquiry_pessoa_id").alias("_person")).agg(F.count(F.lit(1)).alias("_n"), F.sum("inquiry_amount").alias("_amount"))
    placed = per_person.join(persons.select("pessoa_id", F.col("pessoa_city_id").alias("city_id")), F.col("_person") == F.col("pessoa_id"), "left")
    # A person is in one city, so persons are distinct rows on every level.
    totals = _with_region(placed, city, "city_id").rollup("uf", "city_id").agg(
        F.grouping_id().alias("_open"), F.sum("_n").alias("n_inquiries"), F.count("_person").alias("n_persons"), F.sum("_amount").alias("amount")
    )
    level = F.when(F.col("_open") == 0, "city").when(F.col("_open") == 1, "uf").otherwise("all")
    return totals.select(level.alias("level"), "uf", "city_id", "n_inquiries", "n_persons", "amount")


def _month(at: str, first: int) -> Column:
    """Number of the UTC month of ``at``, counted from January of the year ``first``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))
    return (F.year(day) - first) * 12 + F.month(day) - 1


def portfolio_by_month(intervals: DataFrame, city: DataFrame, segments: LookupTable, first: int, months: int) -> DataFrame:
    """Persons and their mean score at the end of each month, by region and segment.

    ``intervals`` are person versions with ``valid_from`` and ``valid_to``; a person counts
    with the version in force when the month ends.  ``months`` run from January of ``first``.
    """
    # A version holds at the end of the months from that of its beginning to the one before its end's.
    since = F.greatest(_month("valid_from", first), F.lit(0))
    until = F.least(F.coalesce(_month("valid_to", first) - 1, F.lit(months - 1)), F.lit(months - 1))
    held = intervals.withColumn("_since", since).withColumn("_until", until).where("_since <= _until")
    held = lookup_decode(_with_region(held, city, "pessoa_city_id"), "pessoa_segment_id", segments)
    spans = held.groupBy("uf", F.col("pessoa_segment_id").alias("segment"), "_since", "_until").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("pessoa_score").alias("_sum"), F.count("pessoa_score").alias("_scored")
    )
    by_month = spans.withColumn("_month", F.explode(F.sequence("_since", "_until"))).groupBy("_month", "uf", "segment")
    totals = by_month.agg(F.sum("_n").alias("n_persons"), F.sum("_sum").alias("_sum"), F.sum("_scored").alias("_scored"))
    month = F.add_months(F.lit(dt.date(first, 1, 1)), F.col("_month"))
    return totals.select(month.alias("month"), "uf", "segment", "n_persons", F.try_divide("_sum", "_scored").alias("mean_score"))


def changed_fields(old: DataFrame, new: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """What differs between two loads with one row for each ``key``.

    A row for each key that only one side has (``change`` is 'added' or 'removed'), and one
    for each field of the others that differs ('changed'), with both values as text.  Nulls
    equal each other and nothing else.
    """
    sides = [load.select(F.col(key).alias(f"_{name}"), F.struct(*fields).alias(name)) for name, load in (("old", old), ("new", new))]
    met = sides[0].join(sides[1], F.col("_old") == F.col("_new"), "full_outer")
    text = lambda side, c: F.col(side)[c].cast("string")
    entry = lambda change, field, before, after: F.struct(F.lit(change).alias("change"), field.alias("field"), before.alias("old_value"), after.alias("new_value"))
    none = F.lit(None).cast("string")
    differing = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), entry("changed", F.lit(c), text("old", c), text("new", c))) for c in fields]
    found = (
        F.when(F.col("_old").isNull(), F.array(entry("added", none, none, none)))
        .when(F.col("_new").isNull(), F.array(entry("removed", none, none, none)))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    return met.select(F.coalesce("_new", "_old").alias(key), F.inline(found))
