"""A directory of warehouse tables, registered under a data schema and an assertion schema."""

import json
import re
import uuid
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.scratch import new_scratch_path
from tillbook.session import configure_listing_parallelism
from tillbook.sources.files import Location
from tillbook.warehouse import specs
from tillbook.warehouse.dated import DatePartitionedTable
from tillbook.warehouse.labels import Labels, validate_labels, get_labels, set_labels
from tillbook.warehouse.specs import TableSpec
from tillbook.warehouse.tables import Table, format_sql_properties, quote_sql_string

DEFAULT_SCHEMA = "tillbook"

# Logical names of the schemas and tables created during setup.
MAIN_TABLES = {"facts": specs.FACTS, "report": specs.REPORT}
CATALOG_OBJECTS = ("data_schema", "assertion_schema", *MAIN_TABLES)


class Warehouse:
    """Provides the tables under ``root``, registering each in the catalog on first access.

    All state is stored under ``root``, so a warehouse can be reopened with a fresh catalog, such
    as Spark's default in-memory one. The schemas and tables it creates are tagged with ``labels``,
    such as an owner or a cost centre, plus a default label for their layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = DEFAULT_SCHEMA,
        labels: Labels | None = None,
    ):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", schema):
            raise ValueError(f"{schema!r} is not a plain schema name")
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.data_schema = schema
        self.assertion_schema = f"{schema}_assertions"
        self._labels = dict(labels or {})
        validate_labels(self._labels)
        self._label_file = Location(spark, self.root).child("labels.json")
        self._own_labels: dict[str, dict] = json.loads(
            self._label_file.read_text() or "{}"
        )
        self._tables: dict[str, Table] = {}
        configure_listing_parallelism(spark)
        self._create_schema(
            self.data_schema, "data", "Purchase facts and their reports."
        )
        self._create_schema(
            self.assertion_schema, "assertions", "Results of the data checks."
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory for standalone runs."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"{DEFAULT_SCHEMA}_{uuid.uuid4().hex}",
        )

    @property
    def facts(self) -> DatePartitionedTable:
        """The purchase fact table."""
        return self.table(specs.FACTS)

    @property
    def report(self) -> DatePartitionedTable:
        """The monthly report by traffic medium."""
        return self.table(specs.REPORT)

    def set_up(self, labels: Mapping[str, Labels] | None = None) -> None:
        """Create the fact and report tables if they do not exist, preserving existing data.

        ``labels`` maps names in ``CATALOG_OBJECTS`` to per-object labels, which override others
        with the same key. They are persisted under ``root`` so that a new catalog gets them too.
        """
        labels = labels or {}
        if not set(labels) <= set(CATALOG_OBJECTS):
            raise ValueError(f"only {CATALOG_OBJECTS} take labels of their own")
        for object_labels in labels.values():
            validate_labels(object_labels)
        for table in (self.facts, self.report):
            table.create(self._labels_for(table.name, table.spec.layer))
        for name, object_labels in labels.items():
            self._own_labels.setdefault(name, {}).update(object_labels)
            set_labels(self.spark, self._catalog_names()[name], object_labels)
        if any(labels.values()):
            self._label_file.write_text(json.dumps(self._own_labels))

    def labels(self) -> dict[str, dict[str, str]]:
        """Return the catalog labels for each of the ``CATALOG_OBJECTS``, including defaults."""
        return {
            name: get_labels(self.spark, qualified_name)
            for name, qualified_name in self._catalog_names().items()
        }

    def describe_labels(self) -> DataFrame:
        """Return the catalog value of each label passed to ``set_up``, with table row counts."""
        row_counts = {
            name: self.table(spec).read().count() for name, spec in MAIN_TABLES.items()
        }
        catalog_labels = self.labels()
        rows = [
            (name, key, catalog_labels[name].get(key), row_counts.get(name))
            for name, object_labels in self._own_labels.items()
            for key in object_labels
        ]
        schema = "object_name STRING, label_key STRING, label_value STRING, table_rows BIGINT"
        return self.spark.createDataFrame(rows, schema).coalesce(1)

    def table(self, spec: TableSpec) -> Table | DatePartitionedTable:
        """Get or create the table for ``spec``, as a ``DatePartitionedTable`` if partitioned by date."""
        if spec.name not in self._tables:
            table = self._declare(spec)
            table.create(self._labels_for(table.name, spec.layer))
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def for_writing(self, spec: TableSpec) -> Table | DatePartitionedTable:
        """Return the table ready for writing, after recovering any interrupted change."""
        table = self.table(spec)
        table.recover()
        return table

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``df`` and read it back."""
        table = self.for_writing(spec)
        table.overwrite(df)
        return table.read()

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table has ever been written."""
        return Location(self.spark, self._location(spec)).exists()

    def describe(self) -> DataFrame:
        """Return catalog metadata for each column of the fact and report tables, with row counts."""
        return reduce(
            DataFrame.unionByName, map(self._describe, (self.facts, self.report))
        )

    def _catalog_names(self) -> dict[str, str]:
        table_names = (
            f"{self.data_schema}.{spec.name}" for spec in MAIN_TABLES.values()
        )
        return dict(
            zip(
                CATALOG_OBJECTS, (self.data_schema, self.assertion_schema, *table_names)
            )
        )

    def _labels_for(self, qualified_name: str, layer: str) -> Labels:
        logical_names = {
            full_name: name for name, full_name in self._catalog_names().items()
        }
        return (
            {"layer": layer}
            | self._labels
            | self._own_labels.get(logical_names.get(qualified_name), {})
        )

    def _declare(self, spec: TableSpec) -> Table:
        is_assertion = spec.layer == specs.ASSERTIONS_LAYER
        name = (
            f"{self.assertion_schema if is_assertion else self.data_schema}.{spec.name}"
        )
        if not spec.is_dated:
            return Table(self.spark, spec, name, self._location(spec))
        changes_dir = f"{self.root}/changes/{spec.name}"
        return DatePartitionedTable(
            self.spark, spec, name, self._location(spec), changes_dir
        )

    def _location(self, spec: TableSpec) -> str:
        schema_dir = "assertions" if spec.layer == specs.ASSERTIONS_LAYER else "data"
        return f"{self.root}/{schema_dir}/{spec.name}"

    def _create_schema(self, name: str, layer: str, description: str) -> None:
        location = f"{self.root}/{layer}"
        self.spark.sql(f"""
            CREATE SCHEMA IF NOT EXISTS {name}
            COMMENT {quote_sql_string(description)}
            LOCATION {quote_sql_string(location)}
            WITH DBPROPERTIES ({format_sql_properties({"layer": layer}, self._labels_for(name, layer))})
        """)
        details = dict(self.spark.sql(f"DESCRIBE SCHEMA {name}").collect())
        registered_location = _unescape_location(details["Location"])
        if Location(self.spark, registered_location).absolute() != _unescape_location(
            location
        ):
            raise ValueError(
                f"schema {name} already belongs to the tables in {registered_location}"
            )

    def _describe(self, table: Table) -> DataFrame:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())
        required_columns = properties["required_columns"].split(",")
        columns = self.spark.catalog.listColumns(table.name)
        layout = {column.name: "partition" for column in columns if column.isPartition}
        layout[properties["cluster_by"]] = "cluster"
        column_structs = [
            F.struct(
                F.lit(properties["layer"]).alias("layer"),
                F.lit(column.name).alias("column_name"),
                F.lit(column.dataType).alias("data_type"),
                F.lit(column.name in required_columns).alias("required"),
                F.lit(layout.get(column.name)).cast("string").alias("layout"),
                F.lit(column.description).alias("description"),
            )
            for column in columns
        ]
        row_count_df = table.read().agg(F.count("*").alias("table_rows"))
        return row_count_df.select(F.inline(F.array(*column_structs)), "table_rows")


def _unescape_location(location: str) -> str:
    """URL-decode a location recursively, since Spark re-encodes it each time a schema is altered."""
    decoded = unquote(location)
    return decoded if decoded == location else _unescape_location(decoded)
