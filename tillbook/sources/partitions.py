"""Parse the Hive-style partition directory names written by Spark."""

from urllib.parse import unquote

# Represents both null and the empty string.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_value(dir_name: str) -> str:
    """Decode the value in a ``column=value`` directory name; empty for the default partition."""
    value = dir_name.partition("=")[2]
    return "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
