"""Staging models: cast and clean raw rows, then keep the latest record per key, since sources resend files."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillmart.frames import ColumnTypes, repartition_for_parallelism, union_all
from tillmart.functions.json_fields import with_json_fields
from tillmart.functions.money import coalesce_zero
from tillmart.functions.values import null_if_empty, tidy_email
from tillmart.operators.dedupe import latest_per_key
from tillmart.operators.neighbours import with_lag_and_lead
from tillmart.operators.sieve import KeyBloomFilter
from tillmart.sources.feeds import LINEAGE_COLUMNS, LOAD_ORDER_COLUMNS

RETURN_PREFIX = "R-"

# Schemas of the JSON feeds.
CUSTOMER_FIELDS = {
    "customer_id": "string",
    "loyalty_id": "string",
    "email": "string",
    "phone": "string",
    "first_name": "string",
    "last_name": "string",
    "birth_date": "date",
    "city": "string",
    "country_code": "string",
    "segment": "string",
    "loyalty_tier": "string",
    "marketing_consent": "boolean",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}
WEB_EVENT_FIELDS = {
    "event_id": "string",
    "event_ts": "timestamp_ntz",
    "event_type": "string",
    "anonymous_id": "string",
    "customer_email": "string",
    "channel": "string",
    "utm_source": "string",
    "utm_medium": "string",
    "utm_campaign": "string",
    "page": "string",
    "order_id": "string",
}
AD_FIELDS = {
    "date": "date",
    "platform": "string",
    "campaign_id": "string",
    "campaign_name": "string",
    "ad_id": "string",
    "ad_name": "string",
    "spend": "decimal(12,2)",
    "currency": "string",
    "impressions": "bigint",
    "clicks": "bigint",
    "conversions": "bigint",
}
REVIEW_FIELDS = {
    "review_id": "string",
    "sku": "string",
    "customer_id": "string",
    "rating": "int",
    "review_text": "string",
    "topic": "string",
    "created_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Staging:
    """Cleaning and deduplication rules for the raw table ``source``.

    ``tidy`` cleans raw rows one-to-one. Rows with a null in any ``key`` column are dropped, and the rest are
    deduplicated to the latest record per key, ordered by ``newest_by``. ``lineage`` lists the lineage columns to
    retain. ``personal`` maps staged columns to their PII type.
    """

    name: str
    source: str
    key: Sequence[str]
    tidy: Callable[[DataFrame], DataFrame] = lambda raw: raw
    lineage: Sequence[str] = ("_loaded_at",)
    newest_by: Sequence[str] = LOAD_ORDER_COLUMNS
    personal: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, raw: DataFrame) -> DataFrame:
        return self._latest(self.tidy(raw))

    def sieved(self, raw: DataFrame) -> DataFrame:
        """Stage the table, using a Bloom filter to shuffle only rows whose key may be duplicated.

        Keys are scanned eagerly and each use of the result scans the table twice more, so this is best for tables
        that need no parsing.
        """
        cleaned_df = self.tidy(raw).drop("is_object").where(self._has_key())
        possible_duplicates_df, unique_df = KeyBloomFilter.of_repeats(
            cleaned_df, self.key
        ).split(cleaned_df)
        latest_df = self._latest(possible_duplicates_df)
        return union_all([latest_df, unique_df.select(*latest_df.columns)])

    def matching(
        self, raw: DataFrame, condition: Column, raw_hint: Column | None = None
    ) -> DataFrame:
        """Return the staged rows that match a selective condition, without deduplicating the whole table.

        Filtering raw rows alone would be incorrect, as a later version may no longer match. Instead, a Bloom filter
        of the keys with any matching version selects all versions of those keys. ``raw_hint`` is a looser predicate
        on the raw columns that, unlike ``condition``, can be pushed down to the scan.
        """
        candidates_df = self.tidy(raw if raw_hint is None else raw.where(raw_hint))
        versions_df, _ = KeyBloomFilter.of_keys(
            candidates_df.where(condition), self.key
        ).split(self.tidy(raw))
        return self._latest(versions_df).where(condition)

    def row_counts(self, raw: DataFrame) -> DataFrame:
        """Return one row that splits the raw row count into malformed, null-key, superseded and staged rows."""
        cleaned_df = self.tidy(raw)
        is_readable = (
            F.col("is_object") if "is_object" in cleaned_df.columns else F.lit(True)
        )
        key_counts_df = cleaned_df.groupBy(
            *self.key, is_readable.alias("readable")
        ).count()

        def count_rows_where(
            condition: Column, count: Column = F.col("count")
        ) -> Column:
            return coalesce_zero(F.sum(F.when(condition, count)), "bigint")

        return key_counts_df.agg(
            count_rows_where(F.lit(True)).alias("raw_rows"),
            count_rows_where(~F.col("readable")).alias("unreadable_rows"),
            count_rows_where(F.col("readable") & ~self._has_key()).alias(
                "keyless_rows"
            ),
            count_rows_where(self._has_key(), F.col("count") - 1).alias(
                "superseded_rows"
            ),
            F.count_if(self._has_key()).alias("staged_rows"),
        ).select(F.lit(self.name).alias("model"), "*")

    def observed(
        self,
        raw: DataFrame,
        raw_observation: Observation,
        staged_observation: Observation,
    ) -> DataFrame:
        """Return the staged rows with row count observations, populated by the first action that computes them."""
        cleaned_df = self.tidy(raw)
        is_readable = (
            F.col("is_object") if "is_object" in cleaned_df.columns else F.lit(True)
        )
        reject_conditions = {
            "unreadable_rows": ~is_readable,
            "keyless_rows": is_readable & ~self._has_key(),
        }
        reject_counts = [
            F.count_if(condition).alias(name)
            for name, condition in reject_conditions.items()
        ]
        latest_df = self._latest(
            cleaned_df.observe(
                raw_observation, F.count("*").alias("raw_rows"), *reject_counts
            )
        )
        return latest_df.observe(staged_observation, F.count("*").alias("staged_rows"))

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            df.drop("is_object").where(self._has_key()), self.key, self.newest_by
        )
        return latest_df.drop(
            *(column for column in LINEAGE_COLUMNS if column not in self.lineage)
        )

    def _has_key(self) -> Column:
        return reduce(and_, [F.col(column).isNotNull() for column in self.key])


def parse_json_documents(raw: DataFrame, fields: ColumnTypes) -> DataFrame:
    """Parse ``fields`` from a raw JSON table and return them with ``is_object`` and the lineage columns."""
    return with_json_fields(
        repartition_for_parallelism(raw, *LINEAGE_COLUMNS), "v", fields
    ).select(*fields, "is_object", *LINEAGE_COLUMNS)


def _clean_amounts(lines: DataFrame) -> DataFrame:
    filled_df = lines.withColumn("discount", coalesce_zero("discount", "decimal(12,2)"))
    return filled_df.withColumnsRenamed(
        {"qty": "quantity", "discount": "discount_amount"}
    )


def _clean_pos_lines(raw: DataFrame) -> DataFrame:
    return _clean_amounts(raw).select(
        "transaction_id",
        "line_no",
        "store_id",
        "sku",
        "quantity",
        "unit_price",
        "discount_amount",
        null_if_empty(F.trim("loyalty_id")).alias("loyalty_id"),
        "sold_at",
        null_if_empty(F.trim("promo_code")).alias("promo_code"),
        F.upper("tender_type").alias("tender_type"),
        F.col("transaction_id").startswith(RETURN_PREFIX).alias("is_return"),
        *LINEAGE_COLUMNS,
    )


def _clean_order_lines(raw: DataFrame) -> DataFrame:
    # Schema evolution: the source added this column later, so tables loaded only from older files lack it.
    delivery_method = (
        F.upper("delivery_method")
        if "delivery_method" in raw.columns
        else F.lit(None).cast("string")
    )
    return _clean_amounts(raw).select(
        "order_id",
        "order_line",
        "web_customer_id",
        tidy_email("customer_email").alias("customer_email"),
        "sku",
        "quantity",
        "unit_price",
        "discount_amount",
        "ordered_at",
        F.upper("order_status").alias("order_status"),
        "ship_city",
        "ship_country",
        delivery_method.alias("delivery_method"),
        *LINEAGE_COLUMNS,
    )


def _clean_customer_changes(raw: DataFrame) -> DataFrame:
    return parse_json_documents(raw, CUSTOMER_FIELDS).withColumns(
        {
            "loyalty_id": null_if_empty(F.col("loyalty_id")),
            "email": tidy_email("email"),
            "segment": F.upper("segment"),
            "loyalty_tier": F.upper("loyalty_tier"),
        }
    )


def _clean_web_events(raw: DataFrame) -> DataFrame:
    return parse_json_documents(raw, WEB_EVENT_FIELDS).withColumn(
        "customer_email", tidy_email("customer_email")
    )


def _clean_ad_performance(raw: DataFrame) -> DataFrame:
    parsed_df = parse_json_documents(raw, AD_FIELDS).withColumnRenamed(
        "date", "ad_date"
    )
    return parsed_df.withColumn("platform", F.lower("platform"))


def _clean_reviews(raw: DataFrame) -> DataFrame:
    return parse_json_documents(raw, REVIEW_FIELDS)


POS_LINES = Staging(
    "stage_pos_lines",
    "pos_sales_lines",
    ("transaction_id", "line_no"),
    _clean_pos_lines,
    LOAD_ORDER_COLUMNS,
)
ORDER_LINES = Staging(
    "stage_order_lines",
    "ecom_order_lines",
    ("order_id", "order_line"),
    _clean_order_lines,
    ("_file_name", "_loaded_at"),
    personal={"customer_email": "email"},
)
CUSTOMER_CHANGES = Staging(
    "stage_customer_changes",
    "crm_customer_docs",
    ("customer_id", "updated_at"),
    _clean_customer_changes,
    personal={
        "email": "email",
        "phone": "phone",
        "first_name": "name",
        "last_name": "name",
        "birth_date": "birth_date",
    },
)
WEB_EVENTS = Staging(
    "stage_web_events",
    "web_event_docs",
    ("event_id",),
    _clean_web_events,
    personal={"customer_email": "email"},
)
AD_PERFORMANCE = Staging(
    "stage_ad_performance",
    "ad_performance_docs",
    ("ad_date", "ad_id"),
    _clean_ad_performance,
)
REVIEWS = Staging("stage_reviews", "review_docs", ("review_id",), _clean_reviews)
CONTROL_TOTALS = Staging(
    "stage_control_totals", "pos_control_totals", ("business_date", "store_id")
)
PRODUCT_CHANGES = Staging(
    "stage_product_changes", "erp_products", ("sku", "updated_at")
)
STORES = Staging(
    "stage_stores",
    "erp_stores",
    ("store_id",),
    newest_by=("updated_at", *LOAD_ORDER_COLUMNS),
)
INVENTORY = Staging(
    "stage_inventory", "erp_inventory", ("snapshot_date", "store_id", "sku")
)

STAGING_MODELS = (
    POS_LINES,
    ORDER_LINES,
    CUSTOMER_CHANGES,
    WEB_EVENTS,
    AD_PERFORMANCE,
    REVIEWS,
    CONTROL_TOTALS,
    PRODUCT_CHANGES,
    STORES,
    INVENTORY,
)


def mark_latest_change(changes: DataFrame) -> DataFrame:
    """Add ``is_latest``, flagging each customer's latest staged change by ``updated_at``, regardless of load order."""
    lag_lead_df = with_lag_and_lead(
        changes, ["customer_id"], "updated_at", F.col("updated_at")
    )
    return lag_lead_df.select(
        *CUSTOMER_FIELDS, F.col("next").isNull().alias("is_latest"), "_loaded_at"
    )


def current_customers(changes: DataFrame) -> DataFrame:
    """Return the latest staged change record for each customer."""
    return latest_per_key(changes, ["customer_id"], ["updated_at"])
