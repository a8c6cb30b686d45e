"""Column expressions for currency amounts and storage sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024
PAGES_PER_MB = 128

# Whole dollars with thousands separators, like $12,500,000.
DOLLARS_PATTERN = r"\A\$[0-9]{1,3}(,[0-9]{3}){0,4}\z"


def parse_dollars(text: Column) -> Column:
    """Parse a whole-dollar amount like ``$12,500,000``, returning null for other formats."""
    return F.when(
        text.rlike(DOLLARS_PATTERN), F.translate(text, "$,", "").try_cast("bigint")
    )


def to_megabytes(units: Column, units_per_mb: int) -> Column:
    """Convert a byte or page count to MB using exact division, then round half up to two decimal places."""
    exact_mb = units.cast("decimal(20,0)") / F.lit(units_per_mb).cast("decimal(17,0)")
    return F.round(exact_mb, 2).cast("decimal(36,2)")


def target_file_count(size_bytes: Column, target_bytes: int) -> Column:
    """Return the number of target-sized files needed for ``size_bytes``, with a minimum of one."""
    return F.greatest(
        F.call_function("div", size_bytes - 1, F.lit(target_bytes)) + 1, F.lit(1)
    )
