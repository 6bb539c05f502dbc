"""Surrogate key generation without a global counter or sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, row_number, xxhash64

# Number of independent id sequences. An id belongs to sequence `id % NUM_SEQUENCES`.
NUM_SEQUENCES = 4096


def assign_surrogate_keys(
    new_df: DataFrame,
    existing_df: DataFrame,
    id_column: str,
    key: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Assign each row of `new_df` a positive id that is not used in `existing_df`.

    `new_df` must be unique by `key`. A hash of the key selects the sequence, and rows take its
    next ids, ordered by `order_by` and then `key`. Unlike plain hashes, the ids cannot collide;
    unlike partition-based ids, they are deterministic across task retries.
    """
    sequence_index = pmod(id_column, lit(NUM_SEQUENCES)).alias("_sequence")
    last_ids = existing_df.groupBy(sequence_index).agg(F.max(id_column).alias("_last"))
    position = row_number().over(
        Window.partitionBy("_sequence").orderBy(*order_by, key)
    )
    next_id = coalesce("_last", "_sequence") + position.cast("bigint") * NUM_SEQUENCES
    return (
        new_df.withColumn("_sequence", pmod(xxhash64(key), lit(NUM_SEQUENCES)))
        .join(last_ids, "_sequence", "left")
        .select(next_id.alias(id_column), *new_df.columns)
    )
