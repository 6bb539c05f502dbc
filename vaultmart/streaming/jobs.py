"""Registry of streaming jobs and the tables each one reads and appends to."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from vaultmart.lake.tables import LATE_TABLES, TYPED_TABLES
from vaultmart.sources.delimited import LATE_LINES
from vaultmart.sources.feeds import BILLING, PAYMENT, TRAFFIC
from vaultmart.sources.tables import Table
from vaultmart.streaming import payments, routing, traffic
from vaultmart.vault.payments import PAYMENT_LINK


class JobTables(NamedTuple):
    """A job's source tables, and the sink tables to which each micro-batch adds a subpartition."""

    inputs: Sequence[Table]
    appended: Collection[Table] = ()


JOB_TABLES = {
    traffic.ingest_traffic: JobTables([TRAFFIC.staging_table], [TYPED_TABLES[TRAFFIC]]),
    traffic.maintain_mart: JobTables([TRAFFIC.staging_table], [traffic.LIVE_MART]),
    traffic.maintain_hours: JobTables([TRAFFIC.staging_table], [traffic.USER_HOURS]),
    routing.route_lines: JobTables(
        [LATE_LINES],
        [
            *TYPED_TABLES.values(),
            *LATE_TABLES.values(),
            routing.REJECTED_LINES,
            routing.ROUTED_LINES,
        ],
    ),
    payments.pass_on_once: JobTables(
        [PAYMENT.staging_table], [payments.DISTINCT_PAYMENTS]
    ),
    payments.feed_vault_keys: JobTables(
        [PAYMENT.staging_table],
        [target.table for target in (*PAYMENT_LINK.hubs, PAYMENT_LINK)],
    ),
    payments.maintain_phones: JobTables(
        [PAYMENT.staging_table], [payments.CURRENT_PHONES]
    ),
    payments.maintain_settlements: JobTables(
        [BILLING.staging_table, PAYMENT.staging_table], [payments.SETTLEMENTS]
    ),
}
