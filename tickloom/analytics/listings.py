"""Entity resolution for symbols with the same issuer, such as share classes and dual listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.graph import connected_components
from tickloom.operators.joins import lookup_join
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import COMPANIES

CONTACT_COLUMNS = ["phone", "website"]


def link_related_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components based on shared phone numbers or websites.

    Companies that share a value are each linked to the smallest key among them, so a very common
    value produces one edge per company rather than one per pair.
    """
    companies = read_table(spark, data_dir, COMPANIES)
    contacts = (
        companies.unpivot("stock_sk", CONTACT_COLUMNS, "kind", "contact")
        .withColumn("contact", F.lower(F.trim("contact")))
        .filter("contact != ''")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("stock_sk").alias("first_sk"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(contacts, shared_contacts, ["kind", "contact"], ["stock_sk"])
    components = connected_components(edges.select("stock_sk", "first_sk"))
    members = components.toDF("stock_sk", "group_sk")
    group_sizes = members.groupBy("group_sk").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = companies.join(members, "stock_sk", "left").withColumn(
        "group_sk", F.coalesce("group_sk", "stock_sk")
    )
    return (
        lookup_join(grouped, group_sizes, ["group_sk"], ["stock_sk"], "left")
        .fillna(1, "group_size")
        .select("stock_sk", "stock_symbol", "group_sk", "group_size")
    )
