"""Labels such as an owner or a cost centre, stored as schema and table properties."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillbook.warehouse.tables import LABEL_PREFIX, format_sql_properties

Labels = Mapping[str, str]

# The catalog returns a schema's properties as a single string: "((key,value), (key,value))".
PROPERTY_SEPARATOR = "), ("


def validate_labels(labels: Labels) -> None:
    """Reject labels that would not round-trip through the catalog."""
    for key, value in labels.items():
        if not re.fullmatch(r"[\w.-]+", key) or PROPERTY_SEPARATOR in value:
            raise ValueError(f"{key}={value} cannot be a label")


def set_labels(spark: SparkSession, name: str, labels: Labels) -> None:
    """Add or update labels on a ``schema`` or ``schema.table``, preserving its other labels."""
    if labels:
        object_type, clause = (
            ("TABLE", "TBLPROPERTIES") if "." in name else ("SCHEMA", "DBPROPERTIES")
        )
        spark.sql(
            f"ALTER {object_type} {name} SET {clause} ({format_sql_properties({}, labels)})"
        )


def get_labels(spark: SparkSession, name: str) -> dict[str, str]:
    """Read the labels of a ``schema`` or ``schema.table`` from the catalog."""
    if "." in name:
        properties = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    else:
        raw_properties = dict(spark.sql(f"DESCRIBE SCHEMA EXTENDED {name}").collect())[
            "Properties"
        ]
        properties = [
            pair.partition(",")[::2]
            for pair in raw_properties[2:-2].split(PROPERTY_SEPARATOR)
        ]
    labels = ((key, value) for key, value in properties if key.startswith(LABEL_PREFIX))
    return {key.removeprefix(LABEL_PREFIX): value for key, value in labels}
