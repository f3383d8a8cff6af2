"""Entity resolution for beneficiary ids that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.functions.periods import month_start
from stipend.operators.graph import connected_components, follow_links
from stipend.operators.joins import lookup_join
from stipend.sources.scratch import materialize


def _successors(changes: DataFrame) -> DataFrame:
    min_id = F.min("new_person_id")
    max_id = F.max("new_person_id")
    return (
        changes.filter(F.col("old_person_id") != F.col("new_person_id"))
        .groupBy(F.col("old_person_id").alias("node"))
        .agg(min_id.alias("next"), (min_id != max_id).alias("forks"))
    )


def resolve_id_chains(changes: DataFrame) -> DataFrame:
    """Resolve each old person id to its current id by following its chain of changes.

    If an id has multiple successors, the lowest is used. Ids on or leading into a cycle are flagged
    `in_loop` and have null `final_person_id` and `hops`.
    """
    ended = F.col("ended")
    return follow_links(_successors(changes)).select(
        F.col("node").alias("old_person_id"),
        F.when(ended, F.col("end")).alias("final_person_id"),
        F.when(ended, F.col("hops")).cast("int").alias("hops"),
        (~ended).alias("in_loop"),
    )


def resolve_final_ids(changes: DataFrame) -> DataFrame:
    """Map each `old_person_id` to its final `new_person_id` where it resolves unambiguously.

    Otherwise `new_person_id` is null and `outcome` gives the reason: `ambiguous` if an id in the
    chain has multiple successors, or else `in_loop`.
    """
    successors = materialize(_successors(changes))
    forks = successors.filter("forks").selectExpr("node AS end", "forks")
    paths = follow_links(successors.filter("NOT forks")).select("node", "end", "ended")
    paths = paths.union(forks.selectExpr("end AS node", "end", "true AS ended"))
    outcome = F.when(F.col("forks"), "ambiguous").when(~F.col("ended"), "in_loop")
    return lookup_join(paths, forks, "end", "left").select(
        F.col("node").alias("old_person_id"),
        F.when(outcome.isNull(), F.col("end")).alias("new_person_id"),
        outcome.alias("outcome"),
    )


def _same_identity_links(persons: DataFrame) -> DataFrame:
    """Link each person to the lowest id with the same tax id and normalized name.

    Normalization ignores case and extra spaces. This yields the same connected components as
    linking all pairs, with only one edge per person.
    """
    normalized_name = F.regexp_replace(
        F.trim(F.lower("person_name")), " {2,}", " "
    ).alias("name")
    identities = persons.filter(F.col("tax_id") != "").select(
        "person_id", "tax_id", normalized_name
    )
    duplicates = (
        identities.groupBy("tax_id", "name")
        .agg(F.min("person_id").alias("lowest_id"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    linked = lookup_join(identities, materialize(duplicates), ["tax_id", "name"])
    return linked.select("person_id", "lowest_id")


def linked_persons(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """Group existing persons who are connected by id changes or by matching tax id and name.

    Returns one row per `person_id` in a group of two or more, with `group_id` (the group's lowest
    person id) and `group_size`.
    """
    edges = changes.select("old_person_id", "new_person_id").union(
        _same_identity_links(persons)
    )
    linked = connected_components(edges).select(
        F.explode(F.array("node", "component")).alias("person_id"), "component"
    )
    members = materialize(
        linked.distinct().join(persons.select("person_id"), "person_id")
    )
    groups = members.groupBy("component").agg(
        F.min("person_id").alias("group_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    return lookup_join(members, duplicate_groups, "component").drop("component")


def link_person_records(
    persons: DataFrame, changes: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return `linked_persons` with each group's count of months paid to more than one member."""
    members = materialize(linked_persons(persons, changes))
    double_paid = (
        lookup_join(payments, members, "person_id")
        .groupBy("group_id", month_start("reference_month"))
        .agg((F.min("person_id") != F.max("person_id")).alias("several"))
        .groupBy("group_id")
        .agg(F.count_if("several").alias("double_paid_months"))
    )
    with_counts = lookup_join(
        members, materialize(double_paid), "group_id", "left"
    ).fillna(0)
    return with_counts.select(*members.columns, "double_paid_months")
