"""Deterministic bounded sampling for model training. Samples depend only on row content, not order or partitioning."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    floor,
    lit,
    log2,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    xxhash64,
)

MAX_STRATA = 1024

_CELLS_PER_OCTAVE = 16


def bounded_sample(df: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample about ``limit`` distinct rows with the smallest hashes, for each value of column ``per`` if given.

    The cutoff comes from a log-scale histogram of the hashes, so no task has to sort a stratum. The sample exceeds
    the limit only if the first bucket does, and that bucket typically holds one or two rows.
    """
    stratum = col(per) if per else lit("")
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    bucket = floor(log2(row_hash + 1.0) * _CELLS_PER_OCTAVE)
    histogram = df.groupBy(stratum.alias("stratum"), bucket.alias("cell")).agg(
        count_distinct(row_hash).alias("rows")
    )
    strata = (
        histogram.groupBy("stratum")
        .agg(collect_list(struct("cell", "rows")))
        .take(MAX_STRATA + 1)
    )
    if len(strata) > MAX_STRATA:
        raise ValueError(f"{per} has more than {MAX_STRATA} different values")
    cutoffs, cumulative_counts = {}, Counter()
    for stratum_value, buckets in strata:
        for bucket_id, count in sorted(buckets):
            cumulative_counts[stratum_value] += count
            if (
                cumulative_counts[stratum_value] <= limit
                or stratum_value not in cutoffs
            ):
                cutoffs[stratum_value] = bucket_id
    if not cutoffs:
        return df.limit(0)
    cutoff_map = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))
    return df.filter(bucket <= cutoff_map[stratum]).distinct()
