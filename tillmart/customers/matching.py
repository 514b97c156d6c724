"""Phone number normalization and fuzzy matching of duplicate CRM accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.rules import register_sql_functions
from tillmart.operators.lookups import lookup_join
from tillmart.plans import staging
from tillmart.plans.models import Models
from tillmart.storage.scratch import materialize

MIN_PHONE_DIGITS = 7
# A number shared by more accounts than this is a placeholder or switchboard and does not identify a person.
MAX_ACCOUNTS_PER_PHONE = 50
MAX_NAME_DISTANCE = 2


def find_likely_duplicates(current_customers: DataFrame) -> DataFrame:
    """Return account pairs with the same personal phone number and similar names, with a confidence score.

    Confidence starts at 1 and drops by 0.15 per unit of name edit distance, and by 0.2 unless the cities match.
    """
    accounts = materialize(
        current_customers.select(
            F.regexp_replace("phone", "[^0-9]", "").alias("phone"),
            "customer_id",
            F.lower(F.concat("first_name", F.lit(" "), "last_name")).alias("name"),
            "city",
        ).where(F.col("name").isNotNull() & (F.length("phone") >= MIN_PHONE_DIGITS))
    )
    shared_phones = (
        accounts.groupBy("phone")
        .count()
        .where(F.col("count").between(2, MAX_ACCOUNTS_PER_PHONE))
    )
    candidates = lookup_join(accounts, shared_phones, ["phone"], "left_semi")

    def with_suffix(suffix: str) -> DataFrame:
        return candidates.withColumnsRenamed(
            {col: f"{col}_{suffix}" for col in ("customer_id", "name", "city")}
        )

    distance = F.levenshtein("name_a", "name_b")
    similar_length = F.abs(F.length("name_a") - F.length("name_b")) <= MAX_NAME_DISTANCE
    same_city = (F.col("city_a") == F.col("city_b")).eqNullSafe(True)
    return (
        with_suffix("a")
        .join(with_suffix("b"), "phone")
        .where(
            (F.col("customer_id_a") < F.col("customer_id_b"))
            & similar_length
            & (distance <= MAX_NAME_DISTANCE)
        )
        .select(
            "customer_id_a",
            "customer_id_b",
            distance.alias("name_distance"),
            same_city.alias("same_city"),
            F.round(F.when(same_city, 1.0).otherwise(0.8) - 0.15 * distance, 2).alias(
                "confidence"
            ),
        )
    )


def probabilistic_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate CRM accounts by name, phone and city."""
    return find_likely_duplicates(
        staging.current_customers(
            Models.open(spark, data_dir).staged(staging.CUSTOMER_CHANGES)
        )
    )


def phone_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw CRM record's original and normalized phone number, using the ``normalize_phone`` SQL function."""
    register_sql_functions(spark)
    raw = Models.open(spark, data_dir).raw[staging.CUSTOMER_CHANGES.source]
    return staging.parse_json_documents(
        raw, {"customer_id": "string", "phone": "string"}
    ).selectExpr(
        "customer_id", "phone AS raw_phone", "normalize_phone(phone) AS clean_phone"
    )
