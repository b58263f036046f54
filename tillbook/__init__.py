"""Purchase analytics by traffic medium over raw web events, on Apache Spark.

Raw events are flattened into a purchase fact table, which is aggregated into a monthly report.
Supporting packages load and validate the tables and provide further analyses of mediums, buyers
and visits. Each package's ``queries`` module runs its jobs end to end on a directory of input
tables.
"""

__version__ = "0.1.0"
