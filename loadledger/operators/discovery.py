"""Infer the fields and types of landed JSON and detect schema drift between deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions import json_text
from loadledger.functions.columns import first_matching_label, named
from loadledger.session import materialize
from loadledger.skew import skew_join
from loadledger.sources.landing import Landing

_TYPES = ("boolean", "long", "double", "string", "nested")
_KINDS = ("null", *_TYPES)
_GROUP_COLUMNS = ["folder", "delivery"]


def discover_fields(json_lines: Landing, documents: Landing) -> DataFrame:
    """Return value counts by type, ``field_type`` and ``drift`` per top-level folder, delivery and top-level key.

    Records are the objects parsed from lines and documents that are strict JSON. Drift is measured against the
    folder's previous delivery with records, so a ``dropped`` key also gets a row. The JSON is parsed once, and all
    later steps use the aggregated counts.
    """
    parsed_lines = json_lines.lines().withColumn(
        "objects", json_text.parse_objects(F.col("line"))
    )
    parsed_documents = documents.files().withColumn(
        "objects", json_text.parse_objects(F.col("file_text"), allow_array=True)
    )
    counts = materialize(
        _count_kinds(
            parsed_lines.select(_source_columns()).union(
                parsed_documents.select(_source_columns())
            )
        ),
        "json-fields",
    )

    delivery_window = Window.partitionBy("folder").orderBy("delivery")
    deliveries = counts.groupBy(_GROUP_COLUMNS).agg(F.sum("records").alias("records"))
    deliveries = deliveries.withColumns(
        {
            "next": F.lead("delivery").over(delivery_window),
            "rank": F.rank().over(delivery_window),
        }
    )
    fields = (
        counts.where(F.isnotnull("field_name"))
        .drop("records")
        .withColumn("type", _infer_field_type())
    )
    previous_fields = skew_join(
        fields, deliveries.where(F.isnotnull("next")), _GROUP_COLUMNS, "inner"
    ).select(
        "folder",
        F.col("next").alias("delivery"),
        "field_name",
        F.col("type").alias("type_before"),
    )
    joined = skew_join(
        fields.join(previous_fields, [*_GROUP_COLUMNS, "field_name"], "full"),
        deliveries,
        _GROUP_COLUMNS,
        "inner",
    )
    value_counts = {
        f"{json_type}_values": F.zeroifnull(json_type) for json_type in _KINDS
    }
    drift_conditions = {
        "first": F.col("rank") == 1,
        "added": F.isnull("type_before"),
        "dropped": F.isnull("type"),
        "retyped": F.col("type") != F.col("type_before"),
    }
    return joined.select(
        *_GROUP_COLUMNS,
        "field_name",
        *named(
            {"absent_values": F.col("records") - sum(value_counts.values())}
            | value_counts
        ),
        F.coalesce("type", F.lit("unknown")).alias("field_type"),
        first_matching_label(drift_conditions, "same").alias("drift"),
    )


def _source_columns() -> list[Column | str]:
    path = F.col("file_path")
    folder = F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise("")
    return [folder.alias("folder"), "delivery", "objects"]


def _count_kinds(parsed: DataFrame) -> DataFrame:
    """Count values by JSON type for each folder, delivery and field.

    Each record is counted once in ``records``, under its first key, or under a null key if it is empty.
    """
    records = parsed.select(
        *_GROUP_COLUMNS, F.explode_outer("objects").alias("object")
    ).where(F.isnotnull("object"))
    entries = F.posexplode_outer(json_text.deduplicate_map_keys(F.col("object"))).alias(
        "place", "field_name", "value"
    )
    typed_entries = records.select(*_GROUP_COLUMNS, entries).withColumn(
        "kind", json_text.infer_json_type(F.col("value"))
    )
    counts = {json_type: F.count_if(F.col("kind") == json_type) for json_type in _KINDS}
    counts["records"] = F.count_if(F.zeroifnull("place") == 0)
    return typed_entries.groupBy(*_GROUP_COLUMNS, "field_name").agg(*named(counts))


def _infer_field_type() -> Column:
    non_null_count = sum(F.col(json_type) for json_type in _TYPES)
    type_conditions = {
        json_type: F.col(json_type) == non_null_count for json_type in _TYPES
    } | {"double": F.col("long") + F.col("double") == non_null_count}
    return first_matching_label(
        {"unknown": non_null_count == 0} | type_conditions, "mixed"
    )
