"""Views of the updates in time order (`record_ts`, then `seq`), for analysis rather than for replay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custory.functions.contacts import folded, is_email_address
from custory.functions.instants import utc_date
from custory.operators.events import (
    extract_email_address,
    extract_phone_digits,
    has_phone_number,
    is_kind,
    drop_null_keys,
)
from custory.plans.ordered import (
    OrderedGroups,
    following,
    previous,
    running_max,
    running_sum,
)
from custory.plans.staging import stage
from custory.schemas import ARRIVAL_ORDER, TIME_ORDER


def repair_contact_history(updates: DataFrame) -> DataFrame:
    """Build email and phone histories per contact type, collapsing consecutive identical values into one entry."""
    history_key = ["record_key", "kind", "contact_type"]
    contact_type = F.when(is_kind("email"), F.col("email.email_type")).otherwise(
        F.col("phone.phone_type")
    )
    contact_updates = drop_null_keys(updates).where(
        has_phone_number() | extract_email_address().isNotNull()
    )
    contacts = contact_updates.select(
        "record_key",
        "kind",
        F.coalesce(folded(contact_type), F.lit("")).alias("contact_type"),
        F.coalesce(folded(extract_email_address()), extract_phone_digits()).alias(
            "contact"
        ),
        *TIME_ORDER,
    )
    histories = OrderedGroups.of(contacts, history_key, TIME_ORDER).distinct()
    runs = histories.runs("contact", "record_ts")
    return runs.select(
        *history_key,
        F.col("run_no").alias("entry_no"),
        "contact",
        F.col("record_ts").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("run_length").alias("update_count"),
    )


def phone_change_notices(updates: DataFrame) -> DataFrame:
    """Return each phone number change with the email address in effect at the time, for notifying the customer."""
    contact_updates = (
        drop_null_keys(updates)
        .where(is_kind("email") | has_phone_number())
        .select(
            "record_key",
            *TIME_ORDER,
            extract_phone_digits().alias("new_phone"),
            extract_email_address().alias("address"),
        )
    )
    with_previous = (
        OrderedGroups.of(contact_updates, ["record_key"], TIME_ORDER)
        .distinct()
        .annotate(
            old_phone=previous("new_phone"),
            last_email=previous(
                F.when(F.col("new_phone").isNull(), F.struct("address", "record_ts"))
            ),
        )
    )
    changes = with_previous.rows().where(F.col("new_phone") != F.col("old_phone"))
    return changes.select(
        "seq",
        "record_key",
        F.col("record_ts").alias("changed_at"),
        "old_phone",
        "new_phone",
        "last_email.address",
        F.col("last_email.record_ts").alias("address_since"),
    )


def compute_phone_tenures(updates: DataFrame) -> DataFrame:
    """Return one row per update that sets a phone number.

    `ended` holds the (record_ts, seq) of the key's next phone update, if any.
    """
    phone_updates = (
        drop_null_keys(updates)
        .where(is_kind("phone"))
        .select("record_key", *TIME_ORDER, extract_phone_digits().alias("phone"))
    )
    histories = OrderedGroups.of(phone_updates, ["record_key"], TIME_ORDER).distinct()
    tenures = histories.annotate(ended=following(F.struct(*TIME_ORDER)))
    return tenures.rows().dropna(subset="phone")


def concurrent_phone_sharing(updates: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent holders for each phone number used by multiple keys.

    A peak of 1 means the number was reassigned but never shared.
    """
    start = F.col("record_ts")
    end = F.col("ended.record_ts")
    boundary_events = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")),
    )
    holder_deltas = (
        stage(compute_phone_tenures(updates).where(~start.eqNullSafe(end)))
        .select("phone", "record_key", "seq", F.inline(boundary_events))
        .dropna(subset="at")
    )
    # Releases sort before acquisitions with the same timestamp, so the running sum never overcounts.
    running_counts = OrderedGroups.of(
        holder_deltas, ["phone"], ["at", "change", "seq"]
    ).annotate(holders=running_sum("change"))
    peak = F.min(F.struct((-F.col("holders")).alias("depth"), "at"))
    return (
        running_counts.rows()
        .groupBy("phone")
        .agg(
            F.count_distinct("record_key").alias("holder_count"),
            F.max("holders").alias("peak_holders"),
            peak["at"].alias("peak_at"),
            F.min(F.when(F.col("holders") > 1, F.col("at"))).alias("first_shared_at"),
            F.sum("change").alias("current_holders"),
        )
        .where(F.col("holder_count") > 1)
    )


def phone_handovers(updates: DataFrame) -> DataFrame:
    """Find phone number reassignments between keys. `released_at` is null if the previous key still held the number."""
    tenures = OrderedGroups.of(
        stage(compute_phone_tenures(updates)), ["phone"], TIME_ORDER
    )
    with_previous = tenures.annotate(
        before=previous(F.struct("record_key", "ended"))
    ).rows()
    return with_previous.where(
        F.col("before.record_key") != F.col("record_key")
    ).select(
        "seq",
        "phone",
        F.col("before.record_key").alias("from_key"),
        F.col("record_key").alias("to_key"),
        F.col("record_ts").alias("handed_at"),
        F.when(
            F.col("before.ended") < F.struct(*TIME_ORDER),
            F.col("before.ended.record_ts"),
        ).alias("released_at"),
    )


def update_lateness(updates: DataFrame) -> DataFrame:
    """Report the count and lateness of out-of-order updates per partition ID and day."""
    timestamps = updates.select(
        "partition_id", "seq", F.unix_millis("record_ts").alias("millis")
    )
    with_stream_time = (
        OrderedGroups.of(timestamps, ["partition_id"], ARRIVAL_ORDER)
        .distinct()
        .annotate(newest=running_max("millis"))
    )
    lateness = F.col("newest") - F.col("millis")
    return (
        with_stream_time.rows()
        .groupBy(
            "partition_id", utc_date(F.timestamp_millis("newest")).alias("stream_day")
        )
        .agg(
            F.count("*").alias("update_count"),
            F.count_if(lateness > 0).alias("late_count"),
            F.avg(F.when(lateness > 0, lateness)).alias("mean_lateness_ms"),
            F.max(lateness).alias("max_lateness_ms"),
        )
    )


def compute_daily_coverage(updates: DataFrame) -> DataFrame:
    """Compute daily counts of all profiles and of those with a name, email address and phone number on file.

    Each key contributes a delta only on days when its status changes; the totals are running sums of those deltas.
    Both windows run over one row per calendar day.
    """
    has_value = {
        "name": F.coalesce("person.first_name", "person.last_name").isNotNull(),
        "email": is_email_address(F.col("email.address")),
        "phone": F.col("phone.phone_number").rlike("[0-9]"),
    }

    def max_seq_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("seq")))

    daily_key_seqs = (
        drop_null_keys(updates)
        .groupBy("record_key", utc_date("record_ts").alias("report_day"))
        .agg(
            *(max_seq_where(is_kind(kind)).alias(f"last_{kind}") for kind in has_value),
            *(
                max_seq_where(is_kind(kind) & is_populated).alias(f"filled_{kind}")
                for kind, is_populated in has_value.items()
            ),
        )
    )
    key_window = Window.partitionBy("record_key").orderBy("report_day")

    def is_on_file(kind: str) -> Column:
        return F.max(f"last_{kind}").over(key_window) == F.max(f"filled_{kind}").over(
            key_window
        )

    coverage_flags = {
        f"with_{kind}": F.when(is_on_file(kind), 1).otherwise(0) for kind in has_value
    }
    status = daily_key_seqs.withColumns(coverage_flags).withColumns(
        {"profiles": F.lit(1), "complete": F.least(*coverage_flags)}
    )
    count_columns = ["profiles", *coverage_flags, "complete"]
    daily_deltas = (
        status.select(
            "report_day",
            *(
                (F.col(name) - F.lag(name, 1, 0).over(key_window)).alias(name)
                for name in count_columns
            ),
        )
        .groupBy("report_day")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    totals = [
        F.sum(name).over(Window.orderBy("report_day")).alias(name)
        for name in count_columns
    ]
    return daily_deltas.select(
        "report_day", totals[0], F.col("profiles").alias("new_profiles"), *totals[1:]
    )
