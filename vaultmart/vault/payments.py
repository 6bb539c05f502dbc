"""The payment vault model, linking users, accounts, billing periods and payment document types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vaultmart.functions.casts import MONEY_TYPE, to_label, to_money, to_time
from vaultmart.sources.tables import YEAR
from vaultmart.vault.model import Hub, Link, Satellite, Vault

# The vault's schedule starts later than the lake's.
VAULT_YEARS = (2018, 2019, 2020)

USER_HUB = Hub("dds_hub_user", "user", "user_id", "bigint")
ACCOUNT_HUB = Hub("dds_hub_account", "account", "account")
PERIOD_HUB = Hub("dds_hub_billing", "billing_period", "billing_period")
DOCUMENT_TYPE_HUB = Hub("dds_hub_paydoctype", "pay_doc_type", "pay_doc_type")

PAYMENT_LINK = Link(
    "dds_link_payment", "pay_pk", (USER_HUB, ACCOUNT_HUB, PERIOD_HUB, DOCUMENT_TYPE_HUB)
)

USER_SATELLITE = Satellite(
    "dds_sat_user_info",
    parent=USER_HUB,
    hashdiff="user_hashdiff",
    tracked={"phone": "string"},
    carried={"effective_date": "timestamp_ntz"},
)
PAYMENT_SATELLITE = Satellite(
    "dds_sat_link_payment",
    parent=PAYMENT_LINK,
    hashdiff="pay_hashdiff",
    tracked={
        "pay_doc_num": "string",
        "pay_date": "timestamp_ntz",
        "amount": MONEY_TYPE,
    },
    carried={"effective_date": "timestamp_ntz"},
)

PAYMENT_VAULT = Vault(
    "ods_payment_hashed",
    record_source="payment",
    hubs=PAYMENT_LINK.hubs,
    links=(PAYMENT_LINK,),
    satellites=(USER_SATELLITE, PAYMENT_SATELLITE),
)

LINK_COLUMNS = tuple(hub.column for hub in PAYMENT_LINK.hubs)
# The columns that uniquely identify a payment.
PAYMENT_COLUMNS = (*LINK_COLUMNS, *PAYMENT_SATELLITE.tracked)


def clean_payments(payments_df: DataFrame) -> DataFrame:
    """Clean staged payments for hashing. Requires the year column; text keys remain strings."""
    label_columns = (
        "account",
        "billing_period",
        "pay_doc_type",
        "pay_doc_num",
        "phone",
    )
    cleaned_df = payments_df.select(
        "user_id",
        *(to_label(name).alias(name) for name in label_columns),
        to_time(col("pay_date")).alias("pay_date"),
        to_money(col("amount")).alias("amount"),
        YEAR,
    )
    return cleaned_df.withColumn("effective_date", col("pay_date"))
