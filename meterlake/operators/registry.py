"""Process a log of meter register, rename and delete requests while enforcing unique names.

Names are trimmed and then compared exactly. Requests can only reference meters that existed
before the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from meterlake.functions.text import trimmed
from meterlake.operators.joins import lookup_join
from meterlake.operators.name_claims import MIN_TIME, MAX_TIME, find_rejected_claims
from meterlake.operators.ordered import OrderedGroups, nearest_before, with_row_number
from meterlake.schemas import METERS

MAX_NAME_LENGTH = 100


def _with_validated_name(requests: DataFrame) -> DataFrame:
    name = col("meter_name")
    error = when(name.isNull(), "blank").when(
        length(name) > MAX_NAME_LENGTH, "too_long"
    )
    return requests.withColumn("meter_name", nullif(trimmed(name), lit(""))).withColumn(
        "status", error
    )


def validate_registrations(requests: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the ``register`` requests with their validation ``status``.

    Names are never released here, so a name not used by a stored meter goes to its first request.
    """
    registrations = _with_validated_name(requests.filter(col("op") == "register"))
    claims = registrations.select("meter_name", "request_id").union(
        meters.select("meter_name", lit(MIN_TIME))
    )
    first_claims = claims.groupBy("meter_name").agg(F.min("request_id").alias("winner"))
    status = when(col("request_id") == col("winner"), "created").otherwise("duplicate")
    joined = lookup_join(registrations, first_claims, "meter_name", "left")
    return joined.withColumn("status", coalesce("status", status)).drop("winner")


def validate_meter_requests(requests: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the ``register``, ``rename`` and ``delete`` requests with their validation ``status``.

    ``stored_name`` is the target meter's name before the log is applied.
    """
    op, request_id = col("op"), col("request_id")
    is_new = op == "register"
    deletions = (
        requests.filter(op == "delete")
        .groupBy("meter_id")
        .agg(F.min(request_id).alias("end"))
    )
    lifetimes = meters.join(deletions, "meter_id", "left").select(
        "meter_id",
        col("meter_name").alias("stored_name"),
        coalesce("end", lit(MAX_TIME)).alias("until"),
    )

    meter_requests = _with_validated_name(
        requests.filter(op.isin("register", "rename", "delete"))
    )
    is_missing = col("until").isNull() | (col("until") < request_id)
    validated = lookup_join(meter_requests, lifetimes, "meter_id", "left").withColumn(
        "status",
        when(~is_new & is_missing, "not_found")
        .when(op == "delete", "deleted")
        .otherwise(col("status")),
    )

    stored_owner = concat(lit("meter "), "meter_id")
    new_owner = concat(lit("request "), request_id)
    existing_claims = lifetimes.select(
        lit(MIN_TIME).alias("at"),
        stored_owner.alias("owner"),
        col("stored_name").alias("name"),
        lit(True).alias("granted"),
        "until",
    )
    pending_claims = validated.filter(col("status").isNull()).select(
        request_id.alias("at"),
        when(is_new, new_owner).otherwise(stored_owner).alias("owner"),
        col("meter_name").alias("name"),
        lit(None).alias("granted"),
        when(is_new, MAX_TIME).otherwise(col("until")).alias("until"),
    )
    rejected_claims = find_rejected_claims(
        existing_claims.unionByName(pending_claims)
    ).select(col("at").alias("request_id"), lit("duplicate").alias("refusal"))
    status = coalesce("status", "refusal", when(is_new, "created").otherwise("updated"))
    outcomes = validated.join(rejected_claims, "request_id", "left").withColumn(
        "status", status
    )
    return outcomes.drop("until", "refusal")


def with_resulting_name(outcomes: DataFrame) -> DataFrame:
    """Add ``name_after``, the meter's name after each validated rename request."""
    new_name = when(col("status") == "updated", col("meter_name"))
    is_found = col("status") != "not_found"
    matched = outcomes.filter(is_found)
    with_previous_name = OrderedGroups.of(
        matched, ["meter_id"], ["request_id"]
    ).running(matched, earlier_name=nearest_before(new_name))
    name_after = coalesce(new_name, "earlier_name", "stored_name").alias("name_after")
    return with_previous_name.select(*outcomes.columns, name_after).unionByName(
        outcomes.filter(~is_found), allowMissingColumns=True
    )


def build_new_meters(outcomes: DataFrame, last_id: int) -> DataFrame:
    """Return new meters with their ``request_id``. IDs follow ``last_id`` in request order."""
    created = with_row_number(
        outcomes.filter(col("status") == "created"), [], ["request_id"], "place"
    )
    return created.select(
        (col("place") + last_id).alias("meter_id"),
        "meter_name",
        col("requested_at").alias("created_at"),
        "request_id",
    )


def get_remaining_meters(outcomes: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the stored meters that were not deleted, with their final names."""
    latest = max_by(struct("status", "meter_name"), "request_id").alias("last")
    changes = (
        outcomes.filter(col("status").isin("updated", "deleted"))
        .groupBy("meter_id")
        .agg(latest)
    )
    return (
        meters.join(changes, "meter_id", "left")
        .filter(~col("last.status").eqNullSafe("deleted"))
        .withColumn("meter_name", coalesce("last.meter_name", "meter_name"))
        .select(*METERS.columns)
    )
