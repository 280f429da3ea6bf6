"""Identity resolution: link customers through shared phone numbers and email addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.contacts import (
    folded,
    is_email_address,
    is_plausible_phone_number,
    trigrams,
)
from custory.functions.picks import last_non_null
from custory.operators.events import (
    extract_email_address,
    extract_phone_digits,
    is_kind,
    drop_null_keys,
)
from custory.operators.profiles import current_name
from custory.plans import graph
from custory.plans.similarity import similar_texts
from custory.plans.skew import lookup
from custory.plans.staging import stage
from custory.schemas import ARRIVAL_ORDER

ABUSE_VERDICT = "abuse"


def build_contact_memberships(updates: DataFrame) -> DataFrame:
    """Pair each key (`member`) with every valid phone number and email (`group`) it has used, staged for reuse."""
    phone = extract_phone_digits()
    email = extract_email_address()
    contact = F.coalesce(
        F.when(is_plausible_phone_number(phone), phone),
        F.when(is_email_address(email), folded(email)),
    )
    contacts = drop_null_keys(updates).select(
        F.col("record_key").alias("member"), F.explode(F.array(contact)).alias("group")
    )
    return stage(contacts.dropna(subset="group").distinct())


def build_identity_clusters(updates: DataFrame) -> DataFrame:
    """Return each key with the minimum key and size of its connected component in the shared-contact graph."""
    return _assign_clusters(
        _distinct_keys(updates),
        graph.find_connected_components(build_contact_memberships(updates)),
    )


def master_keys(updates: DataFrame) -> DataFrame:
    """Map each key to its `master_key`. Keys are duplicates if they share a contact and have the same full name."""
    full_name = F.array(
        folded("current_name.first_name"), folded("current_name.last_name")
    )
    names = (
        current_name(updates.where(is_kind("name")))
        .select(F.col("record_key").alias("member"), full_name.alias("name"))
        .where((F.col("name")[0] != "") & (F.col("name")[1] != ""))
    )
    named_contacts = lookup(build_contact_memberships(updates), names, ["member"])
    memberships = stage(
        named_contacts.select(
            "member", F.to_json(F.array_prepend("name", F.col("group"))).alias("group")
        )
    )
    clusters = _assign_clusters(
        _distinct_keys(updates), graph.find_connected_components(memberships)
    )
    return clusters.select("record_key", F.col("cluster_key").alias("master_key"))


def golden_records(updates: DataFrame, master_key_mapping: DataFrame) -> DataFrame:
    """Return one record per master key, with the latest non-null value of each field across its accounts."""
    fields = {
        "first_name": F.when(is_kind("name"), F.col("person.first_name")),
        "last_name": F.when(is_kind("name"), F.col("person.last_name")),
        "address": extract_email_address(),
        "phone_number": F.when(is_kind("phone"), F.col("phone.phone_number")),
    }

    def build_latest_aggs(name: str, value: Column) -> tuple[Column, Column]:
        seq = F.max(F.when(value.isNotNull(), F.col("seq")))
        return last_non_null(value, ARRIVAL_ORDER).alias(name), seq.alias(f"{name}_seq")

    accounts = (
        drop_null_keys(updates)
        .groupBy("record_key")
        .agg(*(c for field in fields.items() for c in build_latest_aggs(*field)))
    )
    return (
        accounts.join(master_key_mapping, "record_key")
        .groupBy("master_key")
        .agg(
            F.count("*").alias("account_count"),
            *(F.max_by(name, f"{name}_seq").alias(name) for name in fields),
        )
    )


def abuse_link_distance(updates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the keys connected to a confirmed abusive account, with the hop count to the nearest one."""
    flagged_keys = _get_abuse_flagged_keys(reviews).join(
        _distinct_keys(updates).toDF("member"), "member", "left_semi"
    )
    return graph.compute_seed_distances(
        build_contact_memberships(updates), flagged_keys
    ).toDF("record_key", "hops", "nearest_flagged")


def abuse_risk_scores(
    updates: DataFrame, reviews: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute a risk score from 0 to 1 for each key with a contact. Widely shared contacts propagate little risk."""
    scores = graph.propagate_scores(
        build_contact_memberships(updates),
        _get_abuse_flagged_keys(reviews),
        steps,
        damping,
    )
    return scores.toDF("record_key", "flagged", "risk")


def find_similar_emails(updates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find typos and look-alikes: all pairs of distinct addresses with trigram similarity of at least `threshold`."""
    addresses = updates.where(is_email_address(extract_email_address())).select(
        folded(extract_email_address()).alias("text")
    )
    return similar_texts(addresses, trigrams, threshold).toDF(
        "address_a", "address_b", "similarity"
    )


def _distinct_keys(updates: DataFrame) -> DataFrame:
    return drop_null_keys(updates).select("record_key").distinct()


def _assign_clusters(keys: DataFrame, components: DataFrame) -> DataFrame:
    return keys.join(
        components.withColumnRenamed("member", "record_key"), "record_key", "left"
    ).select(
        "record_key",
        F.coalesce("component", "record_key").alias("cluster_key"),
        F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
    )


def _get_abuse_flagged_keys(reviews: DataFrame) -> DataFrame:
    abuse_reviews = reviews.where(F.col("verdict") == ABUSE_VERDICT)
    return (
        abuse_reviews.select(F.explode(F.array("key_a", "key_b")).alias("member"))
        .dropna()
        .distinct()
    )
