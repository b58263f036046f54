"""Identity resolution: group devices into persons through shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import visitor_events
from tillbook.operators.components import connected_components
from tillbook.operators.joins import salted_join
from tillbook.reports.monthly import medium
from tillbook.scratch import materialize


def resolve_identities(events: DataFrame) -> DataFrame:
    """Map each device to a person, with that person's device and account counts and first medium.

    A person is a connected component of devices linked transitively through shared accounts.
    The person ID is the smallest device ID in the component.
    """
    account = F.nullif("user_id", F.lit("")).alias("account")
    device_accounts = (
        visitor_events(events)
        .groupBy(F.col(USER).alias("node"), account, medium())
        .agg(F.min("event_timestamp").alias("instant"))
        .select(
            "node",
            "account",
            F.struct("instant", "traffic_source_medium").alias("first"),
        )
    )
    device_accounts = materialize(device_accounts, "sightings")

    # Represent each account by its smallest device ID so the graph contains only device nodes.
    logins = device_accounts.filter("account IS NOT NULL").select("node", "account")
    representatives = logins.groupBy("account").agg(F.min("node").alias("neighbour"))
    components = connected_components(salted_join(logins, representatives, ["account"]))

    account_markers = representatives.select(
        F.col("neighbour").alias("node"), F.lit(1).alias("anchored")
    )
    devices = (
        device_accounts.unionByName(account_markers, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("first").alias("first"), F.count("anchored").alias("accounts"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    devices = materialize(devices, "devices")
    persons = devices.groupBy("component").agg(
        F.min("node").alias("person_id"),
        F.count("*").alias("devices"),
        F.sum("accounts").alias("accounts"),
        F.min("first")["traffic_source_medium"].alias("first_medium"),
    )
    device_components = devices.select(F.col("node").alias(USER), "component")
    return salted_join(device_components, persons, ["component"]).drop("component")
