"""Read and validate a changelog of full profile documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.picks import position
from custory.operators.decode import decode_profiles
from custory.operators.events import drop_null_keys, filter_valid
from custory.plans.ordered import OrderedGroups, previous
from custory.plans.staging import stage
from custory.schemas import ATTRIBUTES, LOG_ORDER, NAME, RECORD_ID_COLUMNS

_HISTORY_COLUMNS = [attribute.history for attribute in ATTRIBUTES]


def read_profiles(records: DataFrame) -> DataFrame:
    """Return the valid documents of a profile changelog as typed rows, keeping duplicates and old versions."""
    return filter_valid(decode_profiles(records))


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest document for each key, by log order."""
    latest_row = F.max_by(F.struct(*profiles.columns), position(LOG_ORDER))
    return (
        drop_null_keys(profiles)
        .groupBy("record_key")
        .agg(latest_row.alias("row"))
        .select("row.*")
    )


def audit_documents(profiles: DataFrame) -> DataFrame:
    """Report rule violations in each document's histories. Documents without violations produce no rows."""

    def build_finding(list_name: str, finding: str, occurrences: Column) -> Column:
        labels = F.lit(list_name).alias("list_name"), F.lit(finding).alias("finding")
        return F.struct(*labels, occurrences.cast("bigint").alias("occurrences"))

    latest_name = F.try_element_at(NAME.history, F.lit(-1))["element"]
    findings = [
        *(
            build_finding(name, *check)
            for name in _HISTORY_COLUMNS
            for check in _check_history_entries(F.col(name)).items()
        ),
        build_finding(
            NAME.history,
            "name_mismatch",
            ~F.col("current_name").eqNullSafe(latest_name),
        ),
    ]
    return (
        profiles.select(*RECORD_ID_COLUMNS, "record_key", F.inline(F.array(*findings)))
        .where(F.col("occurrences") > 0)
        .select(*RECORD_ID_COLUMNS, "list_name", "finding", "record_key", "occurrences")
        .distinct()
    )


def diff_documents(profiles: DataFrame) -> DataFrame:
    """Count the entries added to and removed from each history since the previous document with the same key.

    Histories are compared as multisets of (start, element), so closing an entry does not count as a change.
    """
    versions = stage(
        drop_null_keys(profiles).select(
            *RECORD_ID_COLUMNS,
            "record_key",
            *(_serialize_sorted_entries(n).alias(n) for n in _HISTORY_COLUMNS),
        )
    )
    with_previous = (
        OrderedGroups.of(versions, ["record_key"], LOG_ORDER)
        .distinct()
        .annotate(before=previous(F.struct("log_offset", *_HISTORY_COLUMNS)))
        .rows()
    )

    def diff_history(name: str) -> Column:
        current_entries = F.col(name)
        previous_entries = F.coalesce(F.col("before")[name], F.array())
        arrays = {
            "entries": current_entries,
            "had": previous_entries,
            "added": F.array_except(
                _number_duplicates(current_entries),
                _number_duplicates(previous_entries),
            ),
        }
        return F.struct(
            F.lit(name).alias("list_name"),
            *(F.size(v).cast("bigint").alias(k) for k, v in arrays.items()),
        )

    diffs = with_previous.select(
        *RECORD_ID_COLUMNS,
        "record_key",
        F.col("before.log_offset").alias("previous_offset"),
        F.inline(F.array(*map(diff_history, _HISTORY_COLUMNS))),
    )
    return (
        diffs.withColumn("lost", F.col("had") + F.col("added") - F.col("entries"))
        .where((F.col("added") > 0) | (F.col("lost") > 0))
        .select(
            *RECORD_ID_COLUMNS,
            "list_name",
            "record_key",
            "previous_offset",
            "entries",
            "added",
            "lost",
        )
    )


def _check_history_entries(entries: Column) -> dict[str, Column]:
    def has_broken_link(entry: Column, index: Column) -> Column:
        is_contiguous = F.coalesce(
            entry["valid_to"] == F.get(entries, index + 1)["valid_from"], F.lit(False)
        )
        return (index + 1 < F.size(entries)) & ~is_contiguous

    return {
        "missing_start": F.size(
            F.filter(entries, lambda entry: entry["valid_from"].isNull())
        ),
        "inverted": F.size(
            F.filter(entries, lambda entry: entry["valid_to"] < entry["valid_from"])
        ),
        "broken_link": F.size(F.filter(entries, has_broken_link)),
        "closed_tail": F.try_element_at(entries, F.lit(-1))["valid_to"].isNotNull(),
    }


def _serialize_sorted_entries(name: str) -> Column:
    """Serialize entries to sorted JSON strings, as Spark's set functions hash strings but compare structs pairwise."""
    serialized = F.transform(
        name,
        lambda entry: F.to_json(
            F.struct(F.unix_micros(entry["valid_from"]), entry["element"])
        ),
    )
    return F.sort_array(serialized)


def _number_duplicates(items: Column) -> Column:
    """Make the items of a sorted array distinct by appending an occurrence number to each duplicate."""

    def add_suffix(item: Column, index: Column) -> Column:
        duplicate_no = (index + 1 - F.array_position(items, item)).cast("string")
        return F.when(
            F.get(items, index - 1) == item, F.concat(item, duplicate_no)
        ).otherwise(item)

    return F.transform(items, add_suffix)
