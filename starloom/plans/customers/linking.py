"""Identity resolution: link customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from starloom.functions.text import normalise_email, normalise_phone
from starloom.operators.components import connected_components
from starloom.operators.groups import join_groups


def link_accounts(customers_df: DataFrame) -> DataFrame:
    """Return each account with its cluster's lowest id as ``master_id`` and size as ``accounts``.

    Accounts are clustered transitively by shared email addresses or phone numbers. Each account is
    linked only to the lowest id with the same contact, so the edge count grows linearly rather
    than quadratically with the number of accounts that share it.
    """
    identifiers = array(
        normalise_email("customeremail"), normalise_phone("customerphone")
    )
    contact_cols = ["kind", "identity"]
    contacts_df = customers_df.select(
        "customerid", posexplode(identifiers).alias(*contact_cols)
    ).dropna()
    shared_contacts_df = (
        contacts_df.groupBy(*contact_cols)
        .agg(F.min("customerid").alias("first_id"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges_df = join_groups(contacts_df, shared_contacts_df, contact_cols).select(
        "customerid", "first_id"
    )
    master_ids_df = connected_components(edges_df).toDF("customerid", "master_id")

    cluster_sizes_df = master_ids_df.groupBy("master_id").agg(
        (count("*") + 1).alias("accounts")
    )
    linked_df = customers_df.join(master_ids_df, "customerid", "left").select(
        "customerid", coalesce("master_id", "customerid").alias("master_id")
    )
    return join_groups(linked_df, cluster_sizes_df, ["master_id"], "left").fillna(
        {"accounts": 1}
    )
