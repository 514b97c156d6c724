"""Business rules exposed to analysts as named SQL functions.

Spark inlines SQL UDFs into the calling query, so they add no overhead compared with built-in functions.
"""

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "normalize_phone": """(phone STRING) RETURNS STRING
        COMMENT 'A plus sign and the digits of a phone number, or null if it has none'
        RETURN concat('+', nullif(regexp_replace(phone, '[^0-9]', ''), ''))""",
    "margin_pct": """(net DECIMAL(18,2), cost DECIMAL(18,2)) RETURNS DECIMAL(18,4)
        COMMENT 'Margin as a fraction of net sales, or null if those are 0'
        RETURN try_cast(try_divide(net - cost, net) AS DECIMAL(18,4))""",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register every rule as a temporary function in the session."""
    for name, definition in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
