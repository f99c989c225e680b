"""Vector arithmetic on ``array<double>`` columns, referenced by name.

Spark interprets higher-order array functions but generates code for plain arithmetic, so operations
on short vectors are unrolled.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, size, split

MAX_UNROLLED_RANK = 32


def is_finite(value: str) -> Column:
    """Check that the value is not null, NaN or infinite."""
    return expr(f"{value} IS NOT NULL AND abs({value}) < double('inf')")


def all_finite(vector: str) -> Column:
    """Check that no element is null, NaN or infinite."""
    return expr(f"forall({vector}, x -> x IS NOT NULL AND abs(x) < double('inf'))")


def all_zero(vector: str) -> Column:
    """Check that all elements are zero. Assumes a finite, non-empty vector."""
    return expr(f"array_min({vector}) = 0 AND array_max({vector}) = 0")


def is_valid_vector(vector: str, rank: int) -> Column:
    """Return true if the vector has exactly ``rank`` values, all finite; else false or null."""
    if rank > MAX_UNROLLED_RANK:
        return (size(vector) == rank) & all_finite(vector)
    finite_checks = (
        f"abs(get({vector}, {factor})) < double('inf')" for factor in range(rank)
    )
    return expr(" AND ".join([f"size({vector}) = {rank}", *finite_checks]))


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product, summed in factor order, or null if either vector is null."""
    if rank > MAX_UNROLLED_RANK:
        products = f"zip_with({left}, {right}, (x, y) -> x * y)"
        return expr(f"aggregate({products}, 0D, (total, x) -> total + x)")
    return expr(
        " + ".join(f"get({left}, {f}) * get({right}, {f})" for f in range(rank))
    )


def build_factor_array(template: str, rank: int) -> Column:
    """Build an array by expanding a SQL template for each factor ``{f}``, e.g. ``avg(vec[{f}])``."""
    return expr(f"array({', '.join(template.format(f=f) for f in range(rank))})")


def coalesce_to_zeros(vector: str, rank: int) -> Column:
    """Replace a null vector with a zero vector of length ``rank``."""
    return expr(f"coalesce({vector}, array_repeat(0D, {rank}))")


def seeded_vector(seed: int, side: str, key: str, rank: int) -> Column:
    """Generate uniform values in [0, 1) that depend only on the seed and the given columns.

    Factor ``f`` comes from the first 32 bits of the MD5 of ``seed:side:key:f``. Unlike
    ``rand(seed)``, this is independent of partitioning, and a lower-rank vector is a prefix of a
    higher-rank one.
    """
    digest = f"md5(concat_ws(':', '{seed}', {side}, string({key}), string({{f}})))"
    uniform_sql = f"bigint(conv(left({digest}, 8), 16, 10)) / {2**32}"
    if rank > MAX_UNROLLED_RANK:
        return expr(
            f"transform(sequence(0, {rank - 1}), f -> {uniform_sql.format(f='f')})"
        )
    return build_factor_array(uniform_sql, rank)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array, passed to the JVM as a single string regardless of its length."""
    joined = ",".join(str(value) for value in values)
    return split(lit(joined), ",").cast(f"array<{element_type}>")
