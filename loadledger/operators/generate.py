"""Synthetic test data. Values are seeded hashes of their position, so they are stable across retries and partitions."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.columns import first_matching_label, named
from loadledger.operators.versions import has_non_null_key
from loadledger.schemas import Field, TableDefinition
from loadledger.session import materialize
from loadledger.tally import RowMetrics

DEFAULT_TEXT_LENGTH = 64
_HEX_DIGITS_PER_HASH = 16
_HASHES_PER_CHUNK = 8
_MAX_LONG = 2**63 - 1
_RANDOM_RANGE = 10**9


@dataclass(frozen=True)
class ChangeFractions:
    """The updates, omissions and inserts in a change batch, as fractions of the dataset's key count."""

    update: float = 0.1
    omit: float = 0.1
    insert: float = 0.1

    def __post_init__(self) -> None:
        if min(self.update, self.omit, self.insert) < 0 or self.update + self.omit > 1:
            raise ValueError(
                "shares cannot be negative, and no more than all keys can be updated or omitted"
            )


def generate_rows(
    spark: SparkSession,
    definition: TableDefinition,
    num_rows: int,
    partitions: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Generate exactly ``num_rows`` rows without nulls, numbered from 1 in the first key column that fits the IDs."""
    if num_rows < 0 or partitions < 1:
        raise ValueError(f"cannot generate {num_rows} rows in {partitions} partitions")
    row_number = F.col("id")
    values = _random_values(definition, row_number, seed)
    if definition.keys:
        id_fields = [
            field
            for field in definition.fields
            if field.name in definition.keys and _can_hold_unique_ids(field, num_rows)
        ]
        if not id_fields:
            raise ValueError(
                f"no column of the key {definition.keys} can take {num_rows} different values"
            )
        id_field = id_fields[0]
        row_id = row_number.cast(id_field.source_type)
        values[id_field.name] = (
            F.conv(row_id, 10, 36) if id_field.kind == "string" else row_id
        )
    return spark.range(1, num_rows + 1, 1, partitions).select(named(values))


def generate_change_batch(
    delivered_df: DataFrame,
    definition: TableDefinition,
    fractions: ChangeFractions,
    seed: int = 0,
) -> DataFrame:
    """Generate a change batch from the latest delivered row per key, labelling each row with its ``action``.

    Each key is assigned by hash to ``keep``, to ``update`` (which changes the first non-key string column), or is
    omitted. Each ``insert`` gets an ID in the first key column that no delivered row uses.
    """
    keys = definition.keys
    non_key_fields = [field for field in definition.fields if field.name not in keys]
    text_field = next(
        (field for field in non_key_fields if field.kind == "string"), None
    )
    if (
        text_field is None
        or not keys
        or definition.fields[definition.names.index(keys[0])].kind != "long"
    ):
        raise ValueError(
            "changes need a whole number as first key column and a text column outside the key"
        )

    latest_record = F.max(
        F.struct("delivery", *(field.name for field in non_key_fields))
    ).alias("_latest")
    base_df = (
        delivered_df.where(has_non_null_key(keys))
        .groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_latest.*")
    )
    metrics = RowMetrics({"keys": F.count("*")})
    base_df = materialize(metrics.watch(base_df), "change-base")

    key_hash = F.xxhash64(*keys, F.lit(seed))
    old_text = F.col(text_field.name)
    sample = F.pmod(key_hash, F.lit(_RANDOM_RANGE)) / _RANDOM_RANGE
    action = first_matching_label(
        {
            "update": sample < fractions.update,
            "omit": sample < fractions.update + fractions.omit,
        },
        "keep",
    )
    new_prefix = F.when(old_text.startswith("u"), "v").otherwise("u")
    new_text = F.concat(new_prefix, F.hex(F.xxhash64(key_hash, old_text))).substr(
        1, _get_max_text_length(text_field)
    )
    retained_df = (
        base_df.withColumn("action", action)
        .where(F.col("action") != "omit")
        .withColumn(
            text_field.name,
            F.when(F.col("action") == "update", new_text).otherwise(old_text),
        )
        .select(*definition.names, "action")
    )

    insert_count = math.floor(
        metrics.results()["keys"] * Fraction(str(fractions.insert))
    )
    new_id = F.col("id") + _find_unused_range_start(delivered_df, keys[0], insert_count)
    values = _random_values(definition, new_id, seed) | {
        keys[0]: new_id,
        "action": F.lit("insert"),
    }
    return retained_df.union(
        delivered_df.sparkSession.range(insert_count).select(named(values))
    )


def _find_unused_range_start(df: DataFrame, id_col: str, count: int) -> int:
    """Return the first of ``count`` consecutive unused IDs, starting above the column's maximum if they fit."""
    max_id = df.agg(F.max(id_col)).first()[0] or 0
    if max_id + count <= _MAX_LONG:
        return min(max_id + 1, _MAX_LONG)
    row_id = F.col(id_col)
    block_start = F.col("block")
    used_df = (
        df.where(row_id >= 0)
        .select((row_id - row_id % count).alias("block"))
        .distinct()
    )
    candidates_df = used_df.where(block_start <= _MAX_LONG - 2 * count).select(
        block_start + count
    )
    unused_df = (
        df.sparkSession.range(1)
        .toDF("block")
        .union(candidates_df)
        .join(used_df, "block", "left_anti")
    )
    range_start = unused_df.agg(F.min(block_start)).first()[0]
    if range_start is None:
        raise ValueError(f"{id_col} leaves no room for {count} consecutive new numbers")
    return range_start


def _random_values(
    definition: TableDefinition, row_number: Column, seed: int
) -> dict[str, Column]:
    return {
        field.name: _random_value(
            field, F.xxhash64(row_number, F.lit(position), F.lit(seed))
        )
        for position, field in enumerate(definition.fields)
    }


def _random_value(field: Field, hash_value: Column) -> Column:
    match field.kind:
        case "long":
            return F.pmod(hash_value, F.lit(_RANDOM_RANGE))
        case "double":
            return hash_value % _RANDOM_RANGE / 1e4
        case "boolean":
            return hash_value < 0
        case _:
            return _random_text(hash_value, _get_max_text_length(field))


def _random_text(hash_value: Column, max_length: int) -> Column:
    """Generate 1 to ``max_length`` random hex digits. Long strings are built in chunks to keep the query plan small."""
    length = F.pmod(hash_value, F.lit(max_length)).cast("int") + 1
    num_hashes = math.ceil(max_length / _HEX_DIGITS_PER_HASH)

    def build_chunk(index: Column) -> Column:
        blocks = (
            F.hex(F.xxhash64(hash_value, index, F.lit(i)))
            for i in range(min(num_hashes, _HASHES_PER_CHUNK))
        )
        return F.concat(*(F.lpad(block, _HEX_DIGITS_PER_HASH, "0") for block in blocks))

    if num_hashes <= _HASHES_PER_CHUNK:
        return F.left(build_chunk(F.lit(0)), length)
    chunk_indices = F.sequence(
        F.lit(0), (length / (_HASHES_PER_CHUNK * _HEX_DIGITS_PER_HASH)).cast("int")
    )
    return F.left(F.array_join(F.transform(chunk_indices, build_chunk), ""), length)


def _get_max_text_length(field: Field) -> int:
    if field.max_length is not None and field.max_length < 1:
        raise ValueError("generated text needs room for at least one character")
    return field.max_length or DEFAULT_TEXT_LENGTH


def _can_hold_unique_ids(field: Field, num_rows: int) -> bool:
    """Return whether a field can hold ``num_rows`` unique IDs. String IDs use base 36, where 13 digits fit any long."""
    if field.kind == "string":
        return num_rows < 36 ** min(_get_max_text_length(field), 13)
    return field.kind != "boolean"
