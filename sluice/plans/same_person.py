"""Find people who hold several customer accounts, by birth date and nearly equal name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.groups import linked_groups


def name_links(names: DataFrame) -> DataFrame:
    """``a, b``: ids of rows of ``names`` (``id, birthdate, name``, no two alike) whose names are one edit apart.

    No two names are compared.  Names that are equal without their character
    at the same place differ by that one replaced; a name that equals another
    without one of its characters differs by that one deleted.  So names that
    share such a remainder are linked through the first of them.  The names
    that share one differ in a single character, so their number is bounded by
    the alphabet and the length of a name, however many customers there are.
    """
    places = names.select("id", "birthdate", "name", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("place"))
    rest = F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)"))
    without_one = places.select("id", "birthdate", "place", rest.alias("rest")).checkpoint()

    replaced = without_one.groupBy("birthdate", "place", "rest").agg(F.collect_set("id").alias("ids")).where("size(ids) > 1")
    deleted = without_one.join(names.select("birthdate", F.col("name").alias("rest"), F.col("id").alias("a")), ["birthdate", "rest"])
    return replaced.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).union(deleted.select("a", F.col("id").alias("b")))


def same_person(accounts: DataFrame) -> DataFrame:
    """``customer_id, person_id, n_accounts`` of every account that shares its person with another.

    ``accounts`` are rows of the customer dimension; rows with one id are one
    account.  Two accounts belong together if they have the same birth date and
    names at most one character apart, ignoring case, and so do accounts linked
    through others.  Rows without birth date or name link nothing.
    """
    name = F.lower(F.concat("first_name", F.lit(" "), "last_name"))
    rows = accounts.select(F.col("customer_id").alias("id"), "birthdate", name.alias("name"))
    rows = rows.where("id IS NOT NULL AND birthdate IS NOT NULL AND name IS NOT NULL").distinct().checkpoint()
    names = rows.groupBy("birthdate", "name").agg(F.min("id").alias("id")).checkpoint()
    equal = rows.join(names.withColumnRenamed("id", "a"), ["birthdate", "name"]).select("a", F.col("id").alias("b"))
    groups = linked_groups(equal.union(name_links(names)))
    sizes = groups.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("n_accounts"))
    members = groups.select(F.col("node").alias("customer_id"), "root").union(sizes.select("root", "root"))
    return members.join(sizes, "root").select("customer_id", F.col("root").alias("person_id"), "n_accounts")
