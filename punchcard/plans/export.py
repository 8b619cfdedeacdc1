"""Masked exports for users without access to PII."""

from pyspark.sql import DataFrame, SparkSession

from punchcard.functions.text import mask_email
from punchcard.sources.storage import Target, save_result
from punchcard.sources.tables import Source, open_tables


def masked_member_export(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``masked_members``: every member with a masked email and no other contact details.

    Columns are selected from an allowlist, so columns added to the source later cannot leak.
    """
    masked_df = open_tables(spark, source)["loyalty_members"].select(
        "member_id",
        mask_email("email").alias("email_masked"),
        "enrollment_date",
        "enrollment_source",
        "member_status",
        "tier",
        "opt_in_email",
        "opt_in_sms",
    )
    return save_result(masked_df, target, "masked_members")
