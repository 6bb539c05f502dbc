"""A layered warehouse for a telecom operator's raw feeds, built on Spark.

String-typed staging feeds are loaded year by year into a typed lake, a Data Vault and
dimensional marts. Every load can be rerun or resumed without losing or duplicating rows.
"""

from vaultmart.lake.run import run_lake
from vaultmart.marts.star import run_star
from vaultmart.metadata.run import run_warehouse
from vaultmart.session import build_session
from vaultmart.sources.feeds import read_staging
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.run import run_vault

__all__ = [
    "Warehouse",
    "build_session",
    "read_staging",
    "run_lake",
    "run_star",
    "run_vault",
    "run_warehouse",
]
