"""Flatten nested order documents into line items and profile the JSON feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.frames import repartition_for_parallelism, union_all
from tillmart.functions.json_fields import elements, is_json, member, with_json_fields
from tillmart.plans.staging import parse_json_documents
from tillmart.sources.feeds import JSON_FEEDS, ORDER_DOCS
from tillmart.sources.landing import LandingZone, open_landing_zone
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize
from tillmart.warehouse import Warehouse

ORDER_ITEMS = "order_items"
UNREADABLE_ORDERS = "unreadable_order_docs"

_ORDER_FIELDS = {
    "order_id": "bigint",
    "channel": "string",
    "coupon": "string",
    "customer": "nested",
    "items": "nested",
}
_ITEM_FIELDS = {"sku": "string", "qty": "int", "price": "decimal(10,2)"}
_CODED_FIELDS = {
    "crm_customer_docs": ["segment", "loyalty_tier"],
    "ad_performance_docs": ["platform"],
    "web_event_docs": ["event_type", "channel"],
    "review_docs": ["rating"],
}

# Matches keys, strings and numbers. The groups capture a whole key, a string's quotes and a number's first digit.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_SHAPE_PATTERN = rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")|-?([0-9])[0-9.eE+-]*'

# JSON type by the first character of a masked value. Any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "OBJECT",
    "[": "ARRAY",
    "": "STRING",
    "t": "BOOLEAN",
    "f": "BOOLEAN",
    None: "NULL",
}


def order_items(orders: DataFrame) -> DataFrame:
    """Explode parsed orders into one row per line item. An order without items still produces one row."""
    order_columns = {
        "customer_id": member("customer", "id", "bigint"),
        "tier": member("customer", "tier"),
        "item_count": F.coalesce(F.array_size(elements("items")), F.lit(0)),
    }
    item_columns = [
        member("item", name, data_type).alias(name)
        for name, data_type in _ITEM_FIELDS.items()
    ]
    return (
        orders.withColumns(order_columns)
        .select("*", F.posexplode_outer(elements("items")).alias("line_index", "item"))
        .select(
            "file_path",
            "record_number",
            "line_index",
            "order_id",
            "channel",
            "coupon",
            *order_columns,
            *item_columns,
        )
        .withColumn(
            "line_amount", (F.col("qty") * F.col("price")).cast("decimal(20,2)")
        )
    )


def publish_order_items(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Publish the landed orders' line items. Records that are not JSON objects go to a quarantine table."""
    parsed_df = with_json_fields(
        landing.of([ORDER_DOCS]).records(), "record", _ORDER_FIELDS
    )
    invalid_df = parsed_df.where(~F.col("is_object")).select(
        "file_path", "record_number", "record"
    )
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            ORDER_ITEMS, order_items(parsed_df.where("is_object"))
        ),
        lambda: warehouse.publish(UNREADABLE_ORDERS, invalid_df),
    )[0]


def _explode_children(containers: DataFrame) -> DataFrame:
    """Count the direct children of JSON containers by path and type. Nested containers retain their JSON text."""
    path = F.col("path")

    def make_child(child_path: Column, text: Column) -> Column:
        return F.struct(child_path.alias("path"), text.alias("text"))

    object_members = F.transform(
        F.map_entries(F.from_json("container", "map<string,string>")),
        lambda entry: make_child(F.concat_ws(".", path, entry["key"]), entry["value"]),
    )
    array_elements = F.transform(
        F.from_json("container", "array<string>"),
        lambda item: make_child(F.concat(path, F.lit("[]")), item),
    )
    children = F.when(F.col("container").startswith("["), array_elements).otherwise(
        object_members
    )

    first_char = F.substring("text", 1, 1)
    type_cases = [
        F.when(first_char.eqNullSafe(char), type_name)
        for char, type_name in _TYPE_BY_FIRST_CHAR.items()
    ]
    return (
        containers.select("table_name", "occurrences", F.inline(children))
        .groupBy(
            "table_name",
            "path",
            F.coalesce(*type_cases, F.lit("NUMBER")).alias("value_type"),
            F.when(first_char.isin("{", "["), F.col("text")).alias("container"),
        )
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def discover_paths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count every key path and value type, at any depth, in the JSON objects in each table's ``v`` column.

    Values are masked first so that documents can be grouped by structure. A feed has few distinct structures, so
    the subsequent passes, one per nesting level, have little data to parse.
    """
    documents = union_all(
        df.select(F.lit(name).alias("table_name"), "v") for name, df in tables.items()
    )
    text = F.col("v")
    masked_json = F.when(
        text.rlike(r"\A\s*\{") & is_json(text),
        F.regexp_replace(text, _SHAPE_PATTERN, "$1$2$3$4"),
    )
    containers = (
        documents.groupBy("table_name", masked_json.alias("container"))
        .agg(F.count("*").alias("occurrences"))
        .withColumn("path", F.lit(None).cast("string"))
    )
    levels = []
    while not levels or not containers.isEmpty():
        levels.append(materialize(_explode_children(containers)))
        containers = levels[-1].where(F.col("container").isNotNull())
    return (
        union_all(levels)
        .groupBy("table_name", "path", "value_type")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def order_doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed order documents into line items."""
    return publish_order_items(
        open_landing_zone(spark, data_dir), Warehouse.scratch(spark)
    )


def json_path_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every key path and value type in the raw JSON feeds."""
    raw = RawTables(spark, data_dir)
    return discover_paths(
        {
            feed.table: repartition_for_parallelism(raw[feed.table], "v")
            for feed in JSON_FEEDS
        }
    )


def json_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unnormalized code in the categorical fields of the raw JSON feeds."""
    raw = RawTables(spark, data_dir)

    def unpivot_codes(table: str, fields: list[str]) -> DataFrame:
        documents = parse_json_documents(raw[table], dict.fromkeys(fields, "string"))
        return documents.unpivot(
            F.lit(table).alias("table_name"), fields, "field", "code"
        )

    codes_df = union_all(
        unpivot_codes(table, fields) for table, fields in _CODED_FIELDS.items()
    )
    return codes_df.groupBy(*codes_df.columns).agg(F.count("*").alias("documents"))
