"""Skew-resistant joins, row numbering and medians."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from gridharvest.functions.expressions import aliased_columns
from gridharvest.workspace import checkpointed, stored

MAX_INLINE_ROWS = 2_000
MAX_INLINE_BYTES = 1 << 20
BROADCAST_ROWS = 250_000

# `monotonically_increasing_id` stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
ROW_INDEX_IN_PARTITION = (
    f"(monotonically_increasing_id() & {(1 << _ROW_INDEX_BITS) - 1})"
)


def attach(
    rows: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate to rows that may contain hot keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, which an aggregate
    already partitioned by the join keys does not. Repartitioning the small side forces that shuffle, and using
    a hash keeps it deterministic across task retries. Spark can still broadcast that side if it is small enough.
    """
    return rows.join(
        summary.repartition(xxhash64(*([keys] if isinstance(keys, str) else keys))),
        keys,
        how,
    )


def skew_aware_lookup_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join a lookup table of any size to a much larger input that is skewed towards a few keys, such as common words.

    The lookup's `demand` column estimates how many rows match an entry and must be equal for all entries of a key. The
    hottest entries, fewer than `BROADCAST_ROWS`, are broadcast. Only rows with other keys are shuffled.
    """
    lookup = stored(lookup)
    (total_demand,) = lookup.selectExpr("coalesce(sum(demand), 0)").first()
    is_hot = col("demand") > total_demand / BROADCAST_ROWS
    hot_lookup, cold_lookup = (
        lookup.filter(condition).drop("demand") for condition in (is_hot, ~is_hot)
    )
    cold_rows = rows.join(broadcast(hot_lookup.select(key)), key, "left_anti")
    return rows.join(broadcast(hot_lookup), key).unionByName(
        cold_rows.join(cold_lookup, key)
    )


def prefilter_by_key_hash(
    rows: DataFrame, wanted: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter to rows whose keys appear in `wanted`, before any shuffle. False positives are possible.

    Only key hashes are compared. They are materialized so that Spark knows their actual size and can broadcast even a
    large set. Above the broadcast threshold, Spark injects a runtime Bloom filter before the shuffle, but only if the
    hash side has a filter, hence the always-true predicate.
    """
    key_hash = shiftrightunsigned(xxhash64(*keys), 1)
    hashes = stored(wanted.select(key_hash.alias("wanted"))).filter("wanted >= 0")
    return rows.join(hashes, key_hash == col("wanted"), "left_semi")


def json_if_small(
    lookup: DataFrame,
    max_rows: int = MAX_INLINE_ROWS,
    max_bytes: int = MAX_INLINE_BYTES,
) -> str | None:
    """Serialize a lookup table as a JSON array, or return None if it is too large to send to every task."""
    records = [
        record
        for (record,) in lookup.selectExpr("to_json(struct(*))").take(max_rows + 1)
    ]
    return (
        None
        if len(records) > max_rows or sum(map(len, records)) > max_bytes
        else f"[{','.join(records)}]"
    )


def inline_if_small(
    lookup: DataFrame, max_rows: int = MAX_INLINE_ROWS
) -> Column | None:
    """Return a lookup table as a literal array of structs, or None if it is too large for `json_if_small`."""
    lookup_json = json_if_small(lookup, max_rows)
    return lookup_json and from_json(lit(lookup_json), ArrayType(lookup.schema))


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given total order, without a single-partition window.

    The rows are range-partitioned, sorted and checkpointed, which fixes their partitioning. Each row number
    is then the row's index within its partition plus the sizes of all preceding partitions.
    """
    sorted_rows = checkpointed(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({name}, {_ROW_INDEX_BITS}))"
    partition_sizes = dict(sorted_rows.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    offset_expr = f"from_json('{list(offsets)}', 'array<bigint>')[{partition_id}]"
    return sorted_rows.withColumn(
        name, expr(f"{offset_expr} + ({name} & {(1 << _ROW_INDEX_BITS) - 1})")
    )


def compute_sorted_group_stats(
    numbered_rows: DataFrame, keys: list[str], value: str, row_number_col: str
) -> DataFrame:
    """Compute each group's `first_place`, `size` and exact `median` from rows numbered in key, then value order.

    The middle rows are looked up by row number, so no task has to hold all of a group's values.
    """
    groups = numbered_rows.groupBy(*keys).agg(
        *aliased_columns(first_place=f"min({row_number_col})", size="count(*)")
    )
    median_positions = groups.selectExpr(
        "*",
        f"explode(sequence(first_place + (size - 1) div 2, first_place + size div 2)) AS {row_number_col}",
    )
    return (
        median_positions.join(
            numbered_rows.select(row_number_col, value), row_number_col
        )
        .groupBy(*keys, "first_place", "size")
        .agg(avg(value).alias("median"))
    )


def build_range_predicates(rows: DataFrame, range_col: str, parts: int) -> list[str]:
    """Build predicates that split an integer or time column into at most `parts` ranges. Each row matches exactly one."""
    bounds = rows.selectExpr(f"min({range_col})", f"max({range_col})")
    low, high = bounds.first()
    if low is None or parts == 1:
        return ["true"]
    split_points = [
        f"CAST('{low + (high - low) * part // parts}' AS {bounds.dtypes[0][1]})"
        for part in range(1, parts)
    ]
    inner_predicates = [
        f"{range_col} > {lower} AND {range_col} <= {upper}"
        for lower, upper in pairwise(split_points)
    ]
    return [
        f"{range_col} <= {split_points[0]}",
        *inner_predicates,
        f"{range_col} > {split_points[-1]}",
    ]
