"""Catalog tables backed by Parquet directories. Only Spark overwrites ever delete data files.

Each table assumes a single writer at a time, which the pipeline's scheduler ensures.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.layout import PartitionSizes, grouped_for_writing
from tillbook.sources.files import Location
from tillbook.warehouse.specs import TableSpec

# A unique attempt ID prevents an append from committing files left behind by a killed append.
INSERT_APPEND = (
    "INTO {table} WITH ('mapreduce.job.application.attempt.id' = '{attempt}')"
)
INSERT_OVERWRITE_STATIC = "OVERWRITE {table} WITH (partitionOverwriteMode = 'static')"
INSERT_OVERWRITE_DYNAMIC = "OVERWRITE {table} WITH (partitionOverwriteMode = 'dynamic')"

# Prefixes of the directories where Spark stages output files before committing a write.
STAGING_DIR_PREFIXES = ("_temporary", ".spark-staging-")

# Avoids collisions between labels and Spark's reserved properties, such as "owner" and "location".
LABEL_PREFIX = "label."


def quote_sql_string(text: str) -> str:
    """Quote text as a SQL string literal, for DDL clauses that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_sql_properties(
    properties: Mapping[str, str], labels: Mapping[str, str] | None
) -> str:
    """Format catalog properties as a SQL property list, adding labels as ``label.<key>``."""
    label_properties = {
        LABEL_PREFIX + key: value for key, value in (labels or {}).items()
    }
    return ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(value)}"
        for key, value in (properties | label_properties).items()
    )


class Table:
    """A catalog table defined by a spec and written so that interrupted jobs are safe to rerun.

    For DataFrames read directly from files, pass ``partition_sizes`` to help balance the write.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, name: str, location: str):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = location

    def create(self, labels: Mapping[str, str] | None = None) -> None:
        """Create the table if it does not exist, registering any data already at its location."""
        if self.spark.catalog.tableExists(self.name):
            return
        spec = self.spec
        columns_ddl = ", ".join(
            f"{field.name} {field.data_type} COMMENT {quote_sql_string(field.description)}"
            for field in spec.fields
        )
        partition_clause = (
            f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
        )
        properties = {
            "layer": spec.layer,
            "cluster_by": spec.cluster_by or "",
            "required_columns": ",".join(spec.required_columns),
        }
        location_exists = Location(self.spark, self.location).exists()
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl})
            USING parquet {partition_clause}
            LOCATION {quote_sql_string(self.location)}
            COMMENT {quote_sql_string(spec.description)}
            TBLPROPERTIES ({format_sql_properties(properties, labels)})
        """)
        if location_exists and spec.partition_by:
            self._sync_partitions()

    def read(self) -> DataFrame:
        """Return all rows, with columns in the order declared by the spec."""
        return self.spark.table(self.name).select(*self.spec.columns)

    def append(
        self, df: DataFrame, partition_sizes: PartitionSizes | None = None
    ) -> None:
        """Append rows as new files. An interrupted append may be partially committed."""
        self._write(df, INSERT_APPEND, partition_sizes)

    def overwrite(
        self, df: DataFrame, partition_sizes: PartitionSizes | None = None
    ) -> None:
        """Overwrite the entire table. A rerun must be able to recompute ``df``."""
        self._write(df, INSERT_OVERWRITE_STATIC, partition_sizes)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which must be recomputable on rerun."""
        self._write(df, INSERT_OVERWRITE_DYNAMIC)

    def recover(self) -> None:
        """Complete an interrupted write. A no-op in the base class, which relies on a job rerun."""

    def leftovers(self) -> list[str]:
        """List staging directories left by killed writes. They hold data invisible to readers."""
        names = Location(self.spark, self.location).entry_names()
        return [
            f"{self.location}/{name}"
            for name in names
            if name.startswith(STAGING_DIR_PREFIXES)
        ]

    def _write(
        self,
        df: DataFrame,
        insert_template: str,
        partition_sizes: PartitionSizes | None = None,
    ) -> None:
        if self.spec.partition_by is None:
            self._insert(df, insert_template)
            return
        with grouped_for_writing(
            df, self.spec.partition_by, partition_sizes
        ) as grouped_df:
            self._insert(grouped_df, insert_template)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema and sort within partitions by any partition and cluster keys."""
        df = df.select(*(F.col(f.name).cast(f.data_type) for f in self.spec.fields))
        sort_columns = [
            name for name in (self.spec.partition_by, self.spec.cluster_by) if name
        ]
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def _insert(self, df: DataFrame, insert_template: str) -> None:
        df = self._as_stored(df)
        clause = insert_template.format(table=self.name, attempt=secrets.randbits(31))
        # Use the DataFrame's session, since a streaming micro-batch has its own SparkSession.
        df.sparkSession.sql(f"INSERT {clause} BY NAME SELECT * FROM {{rows}}", rows=df)
        self.spark.catalog.refreshTable(self.name)

    def _sync_partitions(self) -> None:
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
