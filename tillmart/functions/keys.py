"""Surrogate keys, derived by hashing natural keys so that they are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrogate key of a dimension's unknown member, used when a lookup finds no match.
UNKNOWN_KEY = "-1"


def hash_key(first_col: Column | str, *other_cols: Column | str) -> Column:
    """Return the MD5 hash of the columns joined by ``|``, or null if any of them is null."""

    def cast_to_string(column: Column | str) -> Column:
        return (F.col(column) if isinstance(column, str) else column).cast("string")

    return F.md5(
        F.concat(
            cast_to_string(first_col),
            *[F.concat(F.lit("|"), cast_to_string(column)) for column in other_cols]
        )
    )


def version_key(key: Column | str, valid_from: Column) -> Column:
    """Build a version's surrogate key by hashing the natural key and ``valid_from`` (yyyy-MM-dd HH:mm:ss.SSS)."""
    timestamp_str = valid_from.cast("string")
    milliseconds = F.rpad(F.substring(timestamp_str, 21, 3), 3, "0")
    return hash_key(
        key, F.concat(F.substring(timestamp_str, 1, 19), F.lit("."), milliseconds)
    )


def receipt_day(receipt_id: Column | str) -> Column:
    """Extract the date from a receipt or order ID, if any. Unlike the sale time, it is unaffected by corrections."""
    digits = F.regexp_extract(receipt_id, r"-([12][0-9]{7})-", 1)
    return F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    ).try_cast("date")
