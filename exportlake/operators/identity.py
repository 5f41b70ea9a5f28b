"""Identity resolution for customer ids linked by shared email addresses."""

from __future__ import annotations

from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, translate, trim, xxhash64

from exportlake.functions.cells import empty_to_null
from exportlake.operators import entities, joins
from exportlake.staging import scratch_folder, stage


def get_customer_emails(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return each customer id with all its current and past emails, normalized; missing emails are null."""
    customers = entities.customers(snapshot)
    for image_col in ("old_image", "new_image"):
        customers = customers.unionByName(
            entities.customers(change_log.select(f"{image_col}.*"))
        )
    normalized_email = empty_to_null(
        translate(trim("email"), ascii_uppercase, ascii_lowercase)
    )
    return (
        customers.filter("customer_id IS NOT NULL")
        .select("customer_id", normalized_email.alias("email"))
        .distinct()
    )


def resolve_identity_groups(emails: DataFrame) -> DataFrame:
    """Return each customer id with the smallest id and the size of its transitively linked group."""
    emails = stage(emails)
    with scratch_folder(emails.sparkSession) as scratch_dir:
        labels = stage(
            _label_connected_components(
                emails.toDF("member", "token").dropna(), scratch_dir
            )
        )
    groups = labels.groupBy("label").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    customer_groups = joins.lookup_join(labels, groups, ["label"]).withColumnRenamed(
        "member", "customer_id"
    )
    return (
        emails.select("customer_id")
        .distinct()
        .join(customer_groups, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _label_connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Assign a connected component `label` to every `member` that shares a `token` with another.

    Uses randomized contraction: each iteration draws a new random order and relabels every member with
    the first member it shares a token with. All members with the same token merge at once and chains
    roughly halve, so the iteration count is logarithmic and the data shrinks with each iteration.
    """
    label_mappings = []
    hot_tokens = joins.HotKeys(edges, ["token"])
    for iteration in count():
        priority = struct(
            xxhash64("member", lit(f"pass {iteration}")).alias("lot"), "member"
        )
        leaders = edges.groupBy("token").agg(
            F.min(priority).alias("leader"), F.count("*").alias("holders")
        )
        shared_edges = stage(
            hot_tokens.join(edges, leaders.filter("holders > 1")), scratch_dir
        )
        label_mappings.append(
            shared_edges.groupBy("member").agg(F.min("leader")["member"].alias("label"))
        )
        if shared_edges.isEmpty():
            break
        relabeled = joins.lookup_join(
            shared_edges.select("member", "token"), label_mappings[-1], ["member"]
        )
        edges = relabeled.select(col("label").alias("member"), "token").distinct()

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = joins.HotKeys(mapping, ["label"]).join(
            mapping, labels.toDF("label", "final"), "left"
        )
        labels = resolved.select("member", coalesce("final", "label").alias("label"))
    return labels
