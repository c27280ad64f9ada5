"""Change log processing for consumption records: inserts, partial updates and deletes.

The result is the same as applying the requests sequentially in ``request_id`` order. Only records
that existed before the change log can be patched or deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    json_object_keys,
    length,
    lit,
    max_by,
    schema_of_variant,
    when,
)

from meterlake.functions.dates import flexible_date
from meterlake.functions.once import select_without_inlining
from meterlake.functions.strict_json import parse_json_object
from meterlake.functions.text import number
from meterlake.operators.datasets import MAX_TIME_LENGTH
from meterlake.operators.joins import lookup_join, prefilter_by_keys
from meterlake.operators.ordered import with_row_number
from meterlake.schemas import CONSUMPTION, RECORD_FIELDS, RECORD_MEASURES, ddl

# Parse Time as a variant to distinguish the string "12" from the number 12.
_BODY_FIELDS = ddl(
    {**dict.fromkeys(RECORD_FIELDS.values(), "string"), "Time": "variant"}
)


def _has_field(column: str) -> Column:
    return col(f"has_{column}")


def _parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each field's value, with flags ``has_`` (present) and ``needs_`` (must be non-null)."""
    body = col("parsed")
    time = body["Time"].cast("string")
    has_valid_time = (schema_of_variant(body["Time"]) == "STRING") & (
        length(time) <= MAX_TIME_LENGTH
    )
    columns = {
        "is_object": body.isNotNull(),
        "rec_date": flexible_date(body["Date"]),
        "rec_time": when(has_valid_time, time),
        **{
            measure: number(body[RECORD_FIELDS[measure]]) for measure in RECORD_MEASURES
        },
    }
    for column, field in RECORD_FIELDS.items():
        is_present = array_contains("keys", field)
        is_nullable = column in RECORD_MEASURES
        columns[f"has_{column}"] = is_present
        columns[f"needs_{column}"] = (
            body[field].isNotNull() if is_nullable else is_present
        )

    parsed = requests.withColumns(
        {
            "parsed": parse_json_object(col("body"), _BODY_FIELDS),
            "keys": json_object_keys("body"),
        }
    )
    return select_without_inlining(
        parsed, ["request_id", "op", "record_id", "dataset_id"], columns
    )


def parse_changes(requests: DataFrame) -> DataFrame:
    """Parse and validate the request bodies in the change log.

    Each field yields a value and a ``has_<column>`` flag, because an explicit null clears a measure
    while an absent field leaves it unchanged. ``fault`` holds the validation error, if any.
    """
    op = col("op")
    invalid_field_error = coalesce(
        *[
            when(col(f"needs_{column}") & col(column).isNull(), f"bad {field}")
            for column, field in RECORD_FIELDS.items()
        ]
    )
    missing_field_error = (
        when(~_has_field("rec_date"), "no Date")
        .when(~_has_field("rec_time"), "no Time")
        .when(col("dataset_id").isNull(), "no dataset")
    )
    error = when(~col("is_object"), "body is no JSON object").otherwise(
        coalesce(invalid_field_error, when(op == "insert", missing_field_error))
    )
    return (
        _parse_bodies(requests.filter(op.isin("insert", "patch", "delete")))
        .withColumn("fault", when(op != "delete", error))
        .drop("is_object", *[f"needs_{column}" for column in RECORD_FIELDS])
    )


def validate_changes(requests: DataFrame, consumption: DataFrame) -> DataFrame:
    """Return the parsed changes with each request's ``status`` and the number of fields it sets."""
    op = col("op")
    first_delete = F.min(when(op == "delete", col("request_id"))).alias("deleted_by")
    targets = (
        requests.groupBy("record_id")
        .agg(first_delete)
        .join(
            consumption.select("record_id", lit(True).alias("is_stored")), "record_id"
        )
    )
    is_missing = col("is_stored").isNull() | (col("deleted_by") < col("request_id"))
    status = (
        when(col("fault").isNotNull(), "invalid")
        .when(op == "insert", "created")
        .when(is_missing, "not_found")
        .when(op == "patch", "updated")
        .otherwise("deleted")
    )
    field_count = sum(_has_field(column).cast("int") for column in RECORD_FIELDS)
    fields_set = when(col("status").isin("created", "updated"), field_count).otherwise(
        0
    )
    return (
        lookup_join(parse_changes(requests), targets, "record_id", "left")
        .withColumn("status", status)
        .withColumn("fields_set", fields_set)
        .drop("is_stored", "deleted_by")
    )


def compute_net_edits(validated_changes: DataFrame) -> DataFrame:
    """Return one row per patched or deleted record, with a delete flag and latest field values."""
    is_update = col("status") == "updated"
    field_aggs = []
    for column in RECORD_FIELDS:
        updates_field = is_update & _has_field(column)
        field_aggs.append(
            max_by(column, when(updates_field, col("request_id"))).alias(
                f"new_{column}"
            )
        )
        field_aggs.append(bool_or(updates_field).alias(f"has_{column}"))
    effective_changes = validated_changes.filter(
        col("status").isin("updated", "deleted")
    )
    return effective_changes.groupBy("record_id").agg(
        bool_or(~is_update).alias("is_deleted"), *field_aggs
    )


def apply_edits(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the updates and deletes from ``compute_net_edits`` to ``records``."""
    patched_columns = {
        column: when(_has_field(column), col(f"new_{column}")).otherwise(col(column))
        for column in RECORD_FIELDS
    }
    is_deleted = col("is_deleted").eqNullSafe(True)
    remaining = records.join(edits, "record_id", "left").filter(~is_deleted)
    return remaining.withColumns(patched_columns).select(*CONSUMPTION.columns)


def get_changed_records(
    validated_changes: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return before and after images of changed records, keyed by ``origin`` and ``origin_id``.

    ``origin_id`` is the record ID for ``stored`` records and the request ID for ``inserted`` ones.
    """

    def with_origin(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        key_columns = lit(origin).alias("origin"), col(id_column).alias("origin_id")
        return df.select(*key_columns, *CONSUMPTION.columns[1:])

    edits = compute_net_edits(validated_changes)
    before = prefilter_by_keys(records, edits, ["record_id"]).join(
        edits, "record_id", "left_semi"
    )
    after = with_origin(apply_edits(before, edits), "stored", "record_id")
    inserted = with_origin(
        validated_changes.filter(col("status") == "created"), "inserted", "request_id"
    )
    return with_origin(before, "stored", "record_id"), after.union(inserted)


def build_inserted_records(validated_changes: DataFrame, last_id: int) -> DataFrame:
    """Return new records with ``request_id``, assigning IDs after ``last_id`` in request order."""
    created = with_row_number(
        validated_changes.filter(col("status") == "created"),
        [],
        ["request_id"],
        "place",
    )
    return created.withColumn("record_id", col("place") + last_id).select(
        "request_id", *CONSUMPTION.columns
    )
