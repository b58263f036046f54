"""Flatten key-value event parameters into typed columns and profile their usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.nested import param_flag, param_number, param_value

INTEGER_PARAMS = ("ga_session_id", "ga_session_number", "engagement_time_msec")
TEXT_PARAMS = ("page_location", "page_title", "medium")
VALUE_FIELDS = ("string_value", "int_value", "float_value", "double_value")


def flatten_params(events: DataFrame) -> DataFrame:
    """Return one row per event with common parameters as columns; duplicate keys yield null."""
    return events.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        *(param_value(key, "int_value").alias(key) for key in INTEGER_PARAMS),
        *(param_value(key, "string_value").alias(key) for key in TEXT_PARAMS),
        param_number("value").alias("value"),
        param_flag("session_engaged").alias("session_engaged"),
    )


def profile_params(events: DataFrame) -> DataFrame:
    """Profile frequency, value types and shard range per event name and parameter key."""
    param_arrays = events.select(
        "event_name",
        "shard_suffix",
        "event_params",
        F.col("event_params.key").alias("keys"),
    )
    entries = param_arrays.select(
        "*", F.posexplode("event_params").alias("index", "entry")
    )
    values = {field: F.col(f"entry.value.{field}") for field in VALUE_FIELDS}
    # Using each key's occurrence index avoids a distinct count over event IDs.
    counts = {
        "entries": F.count("*"),
        "events": F.count_if(F.col("earlier") == 0),
        "events_with_repeats": F.count_if(F.col("earlier") == 1),
        **{f"{field}s": F.count(value) for field, value in values.items()},
        "empty_values": F.count_if(
            F.least(*(value.isNull() for value in values.values()))
        ),
    }
    # min/max on a string column forces a sort-based aggregate, so pre-aggregate per shard first.
    per_shard = (
        entries.withColumn("earlier", _count_prior_key_occurrences())
        .groupBy("event_name", F.col("entry.key").alias("param_key"), "shard_suffix")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return per_shard.groupBy("event_name", "param_key").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.min("shard_suffix").alias("first_shard"),
        F.max("shard_suffix").alias("last_shard"),
    )


def _count_prior_key_occurrences() -> Column:
    """Count preceding entries with the same key as the exploded entry, using null-safe equality."""
    key, index = F.col("entry.key"), F.col("index")
    prior_keys = F.slice("keys", 1, index)
    null_count = F.length(F.array_join(prior_keys, "", "?")) - F.length(
        F.array_join(prior_keys, "")
    )
    return (
        F.when(F.array_position("keys", key) == index + 1, 0)
        .when(key.isNull(), null_count)
        .otherwise(index - F.array_size(F.array_remove(prior_keys, key)))
    )
