"""Row-level accessors for an event's ``event_params`` and ``items`` arrays.

Each expression selects the leaf field first (``items.quantity``) and operates on the resulting
array, so nested column pruning reads only those fields from Parquet. A lambda over the full
structs would force Spark to read every field, including the long page URLs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.columns import SESSION


def param_count(key: str) -> Column:
    """Count the event's parameters with the given key."""
    keys = F.col("event_params.key")
    return F.coalesce(
        F.array_size(keys) - F.array_size(F.array_remove(keys, key)), F.lit(0)
    )


def param_value(key: str, field: str) -> Column:
    """Return a parameter's value ``field``, or null if the key is missing or duplicated."""
    keys = F.col("event_params.key")
    first = F.array_position(keys, key)
    last = F.array_size(keys) + 1 - F.array_position(F.reverse(keys), key)
    return F.get(
        f"event_params.value.{field}", F.when(first == last, first.cast("int") - 1)
    )


def param_number(key: str) -> Column:
    """Return a numeric parameter, which tracking tags may send in any of the numeric fields."""
    return F.coalesce(
        *(param_value(key, f) for f in ("double_value", "float_value", "int_value"))
    )


def param_flag(key: str) -> Column:
    """Parse a boolean parameter, which tracking tags send as 1 or 0, as an integer or a string."""
    int_str = param_value(key, "int_value").cast("string")
    raw_flag = F.coalesce(int_str, param_value(key, "string_value"))
    return F.try_element_at(
        F.create_map(*map(F.lit, ("1", True, "0", False))), raw_flag
    )


def session_id() -> Column:
    """Return the event's session ID, which is unique only in combination with the user ID."""
    return param_value(SESSION, "int_value")


def item_count() -> Column:
    """Return the size of the ``items`` array, or 0 if it is null."""
    return F.coalesce(F.array_size("items.quantity"), F.lit(0))


def has_quantities() -> Column:
    """Return whether any of the event's items has a non-null quantity."""
    return F.array_max("items.quantity").isNotNull()


def total_items() -> Column:
    """Sum the non-null item quantities, falling back to the item count if there are none."""
    total_quantity = F.aggregate(
        "items.quantity",
        F.lit(None).cast("bigint"),
        lambda acc, quantity: F.coalesce(acc + quantity, acc, quantity),
    )
    return F.coalesce(total_quantity, item_count())
