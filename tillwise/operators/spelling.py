"""Customers that a misspelt city splits in two.

Two names that differ by one edit are equal once that edit is taken out of both.  So
each name is filed under what is left when a character is removed, and under what two
neighbouring characters are when sorted; names to compare meet there, and no pair of
names is ever formed otherwise.  Only the customer with the most orders of each file
matters, since a customer is merged into the variant with the most orders.  A window
finds it, since the files hold far more rows than the customer table, which a join
would not know and copy them to the driver and every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _files(city: Column) -> Column:
    """Where a name is filed: the kind of edit, its place, and the rest of the name.

    ``replaced``: all names in a file differ in that one character.  ``swapped``: both
    names have the two characters in another order.  ``whole`` and ``shortened`` meet
    each other: one name lacks a character of the other."""
    def cut(i: Column, length: int) -> tuple[Column, Column]:
        return F.substring(city, F.lit(1), i - 1), F.substring(city, i + length, F.length(city))

    def file(kind: str, place: Column, *rest: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), place.cast("int").alias("place"), F.md5(F.concat(*rest)).alias("rest"))

    places = F.sequence(F.lit(1), F.length(city))
    pairs = F.when(F.length(city) > 1, F.sequence(F.lit(1), F.length(city) - 1)).otherwise(F.array().cast("array<int>"))

    def swapped(i: Column) -> Column:
        before, after = cut(i, 2)
        a, b = F.substring(city, i, F.lit(1)), F.substring(city, i + 1, F.lit(1))
        return file("swapped", i, before, F.least(a, b), F.greatest(a, b), after)

    return F.when(F.length(city) > 0, F.concat(
        F.transform(places, lambda i: file("replaced", i, *cut(i, 1))),
        F.transform(pairs, swapped),
        F.array_distinct(F.transform(places, lambda i: file("shortened", F.lit(0), *cut(i, 1)))),
        F.array(file("whole", F.lit(0), city)),
    )).otherwise(F.array(file("whole", F.lit(0), city)))


def spelling_variants(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers with a variant (same state, one edit between the cities) that has more
    orders, or as many and a smaller ``customer_id``, and which of them to merge into.

    ``customers`` is the customer table, ``lines`` the order lines that count for
    customers, whose postcodes show whether two customers may be one."""
    city = F.substring("customer_id", F.lit(1), F.length("customer_id") - F.length("state") - 1)
    # The smaller comes first: more orders, then the id.
    order = F.struct((-F.col("frequency")).alias("fewer"), "customer_id")
    filed = customers.select("state", order.alias("own"), F.explode(_files(city)).alias("file"))
    # Whole names look among the shortened ones and the other way round.
    kind = F.col("file.kind")
    place = F.when(kind == "whole", "shortened").otherwise(kind)
    file = Window.partitionBy("state", place, "file.place", "file.rest")
    whole, others = (F.min(F.when(side, F.col("own"))).over(file) for side in (kind == "whole", kind != "whole"))
    best = F.when(kind == "shortened", whole).otherwise(others)
    found = filed.select("own", best.alias("best")).where("best < own").groupBy("own").agg(F.min("best").alias("best"))
    pairs = found.select(
        "own.customer_id", F.col("best.customer_id").alias("merge_into"), (-F.col("own.fewer")).alias("orders"),
        (-F.col("best.fewer")).alias("merge_into_orders"),
    )
    postcode = F.regexp_replace("ship_postal_code", r"\.0$", "").alias("postcode")
    codes = lines.select("customer_id", postcode).where("postcode is not null").distinct()
    same = codes.select(F.col("customer_id").alias("merge_into"), "postcode", F.lit(1).alias("same"))
    return pairs.join(codes, "customer_id", "left").join(same, ["merge_into", "postcode"], "left").groupBy(
        "customer_id", "merge_into", "orders", "merge_into_orders"
    ).agg(F.count("same").alias("shared_postcodes"))
