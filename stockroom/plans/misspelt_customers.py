"""Customers entered more than once under misspelt names.

Names of one postal code belong together when one becomes the other by one
change. No two names are compared: each name lists what remains of it without
any one of its characters. Where the same remains, names that lost the
character at the same place differ by a replacement, those that lost the same
character at neighbouring places by a swap, and the name that is the remainder
itself by a dropped character. The work grows with the length of the names,
not with how many share a postal code. Remainders are kept as 96 bits of hash
and names as numbers, and they are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.graph import link_components
from stockroom.session import ensure_checkpoint_dir

#: Stands between postal code and name; it can't be typed into a name.
MARK = "\u0001"


def _entered_name(records: DataFrame) -> DataFrame:
    """``record_id`` and ``person``: the postal code and name as they are compared. Incomplete records are left out."""
    first, last, code = (F.trim(c) for c in ("first_name", "last_name", "postal_code"))
    padded = F.when(F.length(code) < 5, F.lpad(code, 5, "0")).otherwise(code)
    complete = (first != "") & (last != "") & (code != "")
    return records.where(complete).select("record_id", F.concat(padded, F.lit(MARK), F.lower(F.concat(first, F.lit(" "), last))).alias("person"))


def one_change_links(people: DataFrame) -> DataFrame:
    """Links (``first``, ``second``) that join the ids of all ``person`` values one change apart.

    ``people`` has distinct ``person`` values, each with its ``id``.
    """
    start = F.instr("person", MARK) + 1
    # Place 0 leaves the name whole.
    at = people.select("id", "person", F.explode(F.concat(F.array(F.lit(0)), F.sequence(start, F.length("person")))).alias("at"))
    rest = F.when(F.col("at") == 0, F.col("person")).otherwise(F.expr("left(person, at - 1) || substring(person, at + 1)"))
    lost = F.when(F.col("at") > 0, F.ascii(F.expr("substring(person, at, 1)")))
    remains = at.select("id", "at", lost.alias("lost"), F.xxhash64(rest).alias("one"), F.hash(rest).alias("two")).repartition("one", "two")
    same_rest = Window.partitionBy("one", "two")
    whole = F.min(F.when(F.col("at") == 0, F.col("id"))).over(same_rest.orderBy("at"))
    replaced = F.min("id").over(Window.partitionBy("one", "two", "at"))
    swapped = F.min("id").over(Window.partitionBy("one", "two", "lost").orderBy("at").rangeBetween(-1, -1))
    found = remains.select(F.array(whole, replaced, swapped).alias("found"), F.col("id").alias("second"))
    links = found.select(F.explode("found").alias("first"), "second")
    return links.where(F.col("first") != F.col("second"))


def misspelt_customer_groups(records: DataFrame) -> DataFrame:
    """Groups of records whose names are at most one change apart, directly or over others.

    ``records`` has ``record_id``, ``first_name``, ``last_name`` and
    ``postal_code``, all text. Returns ``record_id``, ``group_id`` (the group's
    smallest record_id) and ``group_size`` for each record with a match.
    """
    ensure_checkpoint_dir(records.sparkSession)
    entered = _entered_name(records)
    people = entered.select("person").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    groups = link_components(one_change_links(people), "first", "second")
    numbered = entered.join(people, "person").select("record_id", "id")
    placed = numbered.join(groups, F.col("id") == F.col("node"), "left").select("record_id", F.coalesce("component", "id").alias("group"))
    sizes = placed.groupBy("group").agg(F.min("record_id").alias("group_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return placed.join(sizes, "group").select("record_id", "group_id", "group_size")
