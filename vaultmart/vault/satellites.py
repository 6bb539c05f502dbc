"""Change detection for satellites.

A version is a (parent key, hashdiff) pair. A key's latest versions are those stored with its
maximum load date, including ties. A run appends the distinct source rows of all other versions.
Hub keys can be heavily skewed, so their rows are aggregated to versions before any per-key
processing. Link keys are composite, so their rows are already distributed evenly enough.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    lead,
    lit,
    map_from_arrays,
    rank,
    size,
    struct,
    transform,
    when,
)

from vaultmart.functions.hashing import pack_hashes, unpack_hashes
from vaultmart.functions.periods import Years, year_start
from vaultmart.operators.joins import join_on, union_all
from vaultmart.operators.rewrites import get_partition_values
from vaultmart.session import checkpointed
from vaultmart.sources.tables import YEAR
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.model import LOAD_DATE, ComparisonScope, Link, Satellite


def get_changed_rows(
    satellite: Satellite, source_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the new and changed rows that a single run appends to `stored_df`.

    Stored rows newer than the source's maximum load date are ignored, so a backfilled year
    is not compared against later loads.
    """
    stored_df = stored_df.filter(
        col(LOAD_DATE) <= source_df.agg(F.max(LOAD_DATE)).scalar()
    )
    version_key = satellite.version_key
    rows = _pack_source_rows(satellite, source_df)
    stored_df = pack_hashes(stored_df, version_key)
    if isinstance(satellite.parent, Link):
        changed_df = _get_changed_link_rows(satellite, rows, stored_df)
    else:
        versions_df = stored_df.groupBy(*version_key).agg(
            F.max(LOAD_DATE).alias(LOAD_DATE)
        )
        changed_df = join_on(
            rows, _get_latest_versions(satellite, versions_df), version_key, "left_anti"
        )
    # Most rows are unchanged, so deduplicate only after filtering them out.
    return unpack_hashes(changed_df.distinct(), version_key)


def get_backfill_rows(
    satellite: Satellite, source_df: DataFrame, years: Years
) -> DataFrame:
    """Return all rows that loading `years` in ascending order would append to an empty satellite.

    Sequential runs would scan the full history once per year. However, whether a run appends a
    version depends only on the years in which it and the other versions of its key occur.
    Each version's years are encoded as a bitmask, its `pattern`. The runs are simulated on
    each key's distinct patterns, of which there are fewer than 2 ** len(years) regardless of
    the number of versions, and the result is applied to the source rows.
    """
    year_bits = lit([1 << i for i in range(len(years))])
    year_bit = map_from_arrays(lit(list(years)), year_bits)[col(YEAR)]
    with_run_mask = (
        _with_link_run_mask
        if isinstance(satellite.parent, Link)
        else _with_hub_run_mask
    )
    rows = with_run_mask(
        satellite, _pack_source_rows(satellite, source_df), year_bit, year_bits
    )

    # In two's complement, negating a single bit sets that bit and all higher bits.
    visibility_mask = (
        -year_bit if satellite.compares is ComparisonScope.HISTORY else year_bit
    )
    append_count = bit_count(coalesce("runs", year_bit).bitwiseAND(visibility_mask))
    appended_df = rows.select(
        *satellite.table.columns, append_count.alias("copies")
    ).filter("copies > 0")
    exploded_copies = explode(array_repeat(lit(True), "copies"))
    replicated_df = appended_df.distinct().withColumn("copy", exploded_copies)
    return unpack_hashes(
        replicated_df.select(*satellite.table.columns), satellite.version_key
    )


def get_latest_as_of(
    satellite: Satellite, stored_df: DataFrame, years: Years
) -> DataFrame:
    """Return each key's latest distinct rows as of each year's start, with counts in `copies`."""
    hash_key = satellite.parent.hash_key
    next_load_date = lead(LOAD_DATE).over(
        Window.partitionBy(hash_key).orderBy(LOAD_DATE)
    )
    as_of = col("as_of")
    point_in_time_df = (
        stored_df.select(hash_key, LOAD_DATE)
        .distinct()
        .withColumn("superseded", next_load_date)
        .withColumn("as_of", explode(array(*(year_start(lit(year)) for year in years))))
        .filter(
            (col(LOAD_DATE) <= as_of) & ~(col("superseded") <= as_of).eqNullSafe(True)
        )
    )
    return join_on(
        _count_row_occurrences(stored_df),
        point_in_time_df.drop("superseded"),
        [hash_key, LOAD_DATE],
    )


def deduplicate_satellite(warehouse: Warehouse, satellite: Satellite) -> DataFrame:
    """Deduplicate a satellite in place and return its distinct rows with `copies_removed`.

    Only year partitions with duplicates are rewritten. An interruption never loses a version.
    """
    counts_df = checkpointed(_count_row_occurrences(warehouse.read(satellite.table)))
    years_with_duplicates = get_partition_values(
        counts_df.filter(col("copies") > 1), YEAR
    )
    if years_with_duplicates:
        warehouse.rewrite(
            satellite.table, counts_df.filter(col(YEAR).isin(years_with_duplicates))
        )
    return counts_df.withColumn("copies_removed", col("copies") - 1).drop("copies")


def _get_latest_versions(satellite: Satellite, stored_df: DataFrame) -> DataFrame:
    recency_rank = rank().over(
        Window.partitionBy(satellite.parent.hash_key).orderBy(desc(LOAD_DATE))
    )
    return stored_df.select(*satellite.version_key, recency_rank.alias("age")).filter(
        "age = 1"
    )


def _get_changed_link_rows(
    satellite: Satellite, rows: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return rows whose version is not among their key's latest, shuffling each input once."""
    hash_key = satellite.parent.hash_key
    versions_df = stored_df.select(
        *satellite.version_key, col(LOAD_DATE).alias("stored_at")
    )
    version_max_load_date = F.max("stored_at").over(
        Window.partitionBy(*satellite.version_key)
    )
    key_max_load_date = F.max("stored_at").over(Window.partitionBy(hash_key))
    return (
        union_all([rows, versions_df])
        .repartition(hash_key)
        .withColumn("version_at", version_max_load_date)
        .withColumn("key_at", key_max_load_date)
        .filter("stored_at IS NULL AND (version_at IS NULL OR version_at < key_at)")
        .select(*rows.columns)
    )


def _with_hub_run_mask(
    satellite: Satellite, rows: DataFrame, year_bit: Column, year_bits: Column
) -> DataFrame:
    """Add each version's `runs` bitmask to its rows, using a join that can split skewed keys."""
    hash_key = satellite.parent.hash_key
    versions_df = rows.groupBy(*satellite.version_key).agg(
        bit_or(year_bit).alias("pattern")
    )
    # Skip the simulation for keys that occur in only one year, since that year's run appends them.
    run_masks_df = (
        versions_df.groupBy(hash_key)
        .agg(
            collect_set("pattern").alias("patterns"),
            bit_or("pattern").alias("key_years"),
        )
        .filter(bit_count("key_years") > 1)
        .select(
            hash_key,
            inline(
                _compute_append_run_masks(
                    col("patterns"), year_bits, satellite.compares
                )
            ),
        )
    )
    version_masks_df = join_on(versions_df, run_masks_df, [hash_key, "pattern"]).select(
        *satellite.version_key, "runs"
    )
    return join_on(rows, version_masks_df, satellite.version_key, "left")


def _with_link_run_mask(
    satellite: Satellite, rows: DataFrame, year_bit: Column, year_bits: Column
) -> DataFrame:
    """Add each version's `runs` bitmask to its rows in a single shuffle.

    A link has about as many versions as rows, so joining them back would be too expensive.
    """
    hash_key = satellite.parent.hash_key
    run_masks = _compute_append_run_masks(
        col("patterns"), year_bits, satellite.compares
    )
    matching_masks = F.filter(run_masks, lambda state: state.pattern == col("pattern"))
    return (
        rows.repartition(hash_key)
        .withColumn(
            "pattern", bit_or(year_bit).over(Window.partitionBy(*satellite.version_key))
        )
        .withColumn(
            "patterns", collect_set("pattern").over(Window.partitionBy(hash_key))
        )
        .withColumn("runs", get(matching_masks, 0).runs)
    )


def _compute_append_run_masks(
    patterns: Column, year_bits: Column, scope: ComparisonScope
) -> Column:
    """For each of a key's patterns, compute the bitmask of the `runs` that append its versions.

    In the aggregation state, `offered` is the latest year of a pattern's rows in the run's source
    and `stored` is the latest year of its stored rows. Each is a single bit, or 0 for none.
    """

    def build_state(
        pattern: Column, source_bit: Column, stored_bit: Column, run_mask: Column
    ) -> Column:
        fields = {
            "pattern": pattern,
            "offered": source_bit,
            "stored": stored_bit,
            "runs": run_mask,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def simulate_run(states: Column, run_bit: Column) -> Column:
        def update_state(state: Column) -> Column:
            source_bit = state.pattern.bitwiseAND(run_bit)
            if scope is ComparisonScope.HISTORY:
                source_bit = greatest(source_bit, state.offered)
            is_latest = (state.stored > 0) & (state.stored == array_max(states.stored))
            appended_state = build_state(
                state.pattern, source_bit, source_bit, state.runs.bitwiseOR(run_bit)
            )
            skipped_state = build_state(
                state.pattern, source_bit, state.stored, state.runs
            )
            return when((source_bit > 0) & ~is_latest, appended_state).otherwise(
                skipped_state
            )

        return transform(states, update_state)

    zero = lit(0)
    initial_states = transform(
        patterns, lambda pattern: build_state(pattern, zero, zero, zero)
    )
    # Fast path for the many keys with one pattern: only its first year (lowest set bit) appends.
    single_pattern = patterns[0]
    fast_path_states = array(
        build_state(
            single_pattern, zero, zero, single_pattern.bitwiseAND(-single_pattern)
        )
    )
    return when(size(patterns) == 1, fast_path_states).otherwise(
        aggregate(year_bits, initial_states, simulate_run)
    )


def _pack_source_rows(satellite: Satellite, source_df: DataFrame) -> DataFrame:
    return pack_hashes(
        source_df.select(*satellite.table.columns), satellite.version_key
    )


def _count_row_occurrences(stored_df: DataFrame) -> DataFrame:
    return stored_df.groupBy(*stored_df.columns).agg(count("*").alias("copies"))
