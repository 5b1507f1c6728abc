"""Entity resolution for accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    isnotnull,
    lit,
    nullif,
    posexplode,
)

from casemart.catalog import job
from casemart.functions.phones import parse_phone_number
from casemart.functions.text import empty_as_null, folded
from casemart.operators.components import with_component_totals
from casemart.operators.joins import lookup_join
from casemart.sources.tables import keyed, read_table


def group_accounts(users: DataFrame) -> DataFrame:
    """Link users by shared contacts and add each connected component's minimum id and size."""
    phone = nullif(parse_phone_number("telephone_number"), lit(0)).cast("string")
    contacts = keyed(
        users,
        "user_id",
        posexplode(array(phone, empty_as_null(folded("email")))).alias("kind", "value"),
    )
    contacts = contacts.filter(isnotnull("value")).select(
        "user_id", concat_ws(":", "kind", "value").alias("contact")
    )
    # Linking each user to the contact's minimum user id gives the same components as all pairs.
    contact_stats = contacts.groupBy("contact").agg(
        F.min("user_id").alias("first"), count("*").alias("holders")
    )
    edges = lookup_join(
        contacts, contact_stats.filter("holders > 1"), "contact", spread_by="user_id"
    )
    return with_component_totals(
        keyed(users, "user_id"),
        "user_id",
        edges.select("user_id", "first"),
        F.min("user_id").alias("group_id"),
        count("*").alias("group_size"),
    )


@job
def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared phone numbers or email addresses."""
    return group_accounts(read_table(spark, source_dir, "users"))
