"""Load the business's promotion and channel seed lists and propagate changes to the stored facts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.frames import union_all
from tillmart.functions.keys import hash_key
from tillmart.marts.dimensions import CHANNELS, PROMOTIONS
from tillmart.marts.sales import SALES_FACT
from tillmart.marts.touches import AD_FACT, TOUCHPOINT_FACT
from tillmart.operators.sieve import KeyBloomFilter
from tillmart.plans import dimensions, sales, staging, touches
from tillmart.sources import seeds
from tillmart.sources.raw import RawTables
from tillmart.storage.merge import replace_rows
from tillmart.storage.scratch import materialized
from tillmart.storage.table import Table
from tillmart.warehouse import TableSpec, Warehouse


def _find_promotion_changes(
    stored: DataFrame, raw: RawTables, promotions: DataFrame
) -> DataFrame:
    """Return the lines whose stored ``promotion_sk`` differs from ``listed_sk``, the current key for their POS code.

    Most lines have no promotion on either side, so they are filtered out before the join.
    """
    join_keys = list(SALES_FACT.key)
    no_promotion_sk = hash_key(F.lit(seeds.NO_PROMOTION))

    def select_promoted_lines(df: DataFrame, alias: str) -> DataFrame:
        return df.where(F.col("promotion_sk") != no_promotion_sk).select(
            *join_keys, F.col("promotion_sk").alias(alias)
        )

    lines = sales.with_measures(
        sales.conform_store_lines(
            staging.POS_LINES.sieved(raw[staging.POS_LINES.source])
        )
    )
    expected = select_promoted_lines(
        sales.with_promotion(lines, promotions), "listed_sk"
    )
    joined = select_promoted_lines(stored, "promotion_sk").join(
        expected, join_keys, "full"
    )
    filled = joined.withColumns(
        {
            name: F.coalesce(name, no_promotion_sk)
            for name in ("promotion_sk", "listed_sk")
        }
    )
    return filled.where("promotion_sk <> listed_sk")


def _rekey_sales(
    fact: Table, raw: RawTables, promotions: DataFrame, run_time: datetime
) -> None:
    """Update each line's ``promotion_sk`` from its POS promotion code, rewriting only the days with changes."""
    stored = fact.read()
    with materialized(_find_promotion_changes(stored, raw, promotions)) as changes:
        candidates, _ = KeyBloomFilter.of_keys(changes, SALES_FACT.key).split(stored)
        stale_df = candidates.join(changes, [*SALES_FACT.key, "promotion_sk"])
        rekeyed = stale_df.withColumns(
            {"promotion_sk": F.col("listed_sk"), "_updated_at": F.lit(run_time)}
        )
        with materialized(rekeyed.select(*stored.columns)) as updates:
            if not updates.isEmpty():
                replace_rows(fact, updates, updates, SALES_FACT.key)


def _rekey_channels(fact: Table, channels: DataFrame) -> None:
    stored = fact.read()
    rekeyed = touches.with_channel(
        stored.withColumnRenamed("channel_sk", "stored_sk"), channels
    )
    if not rekeyed.where("NOT channel_sk <=> stored_sk").isEmpty():
        fact.overwrite(rekeyed.select(*stored.columns))


def reload_seed_lists(
    seed_dir: str, raw: RawTables, warehouse: Warehouse, run_time: datetime
) -> None:
    """Overwrite the promotion and channel dimensions from the files in ``seed_dir`` and rekey existing facts.

    If either list fails validation, nothing changes. No fact rows are deleted, and an interrupted run is safe to retry.
    """
    spark = warehouse.spark
    promotion_seed = seeds.PROMOTIONS.read(spark, seed_dir)
    channel_seed = seeds.CHANNELS.read(spark, seed_dir)
    promotions = warehouse.publish(
        PROMOTIONS, dimensions.promotion_dimension(promotion_seed)
    )
    channels = warehouse.publish(CHANNELS, dimensions.channel_dimension(channel_seed))
    updates = [
        (
            warehouse.table(SALES_FACT),
            lambda fact: _rekey_sales(fact, raw, promotions, run_time),
        ),
        (
            warehouse.table(TOUCHPOINT_FACT),
            lambda fact: _rekey_channels(fact, channels),
        ),
        (warehouse.table(AD_FACT), lambda fact: _rekey_channels(fact, channels)),
    ]
    run_concurrently(
        spark, *(partial(update, fact) for fact, update in updates if fact.exists)
    )


def seed_usage(warehouse: Warehouse) -> DataFrame:
    """Count ``fact_rows`` per ``seed`` and ``member_sk``. ``code`` is null for keys missing from the seed list."""

    def count_usage(
        seed: seeds.SeedList, dimension: TableSpec, fact: TableSpec, key: str
    ) -> DataFrame:
        fact_counts = (
            warehouse.table(fact).read().dropna(subset=key).groupBy(key).count()
        )
        joined = (
            warehouse.table(dimension)
            .read()
            .join(fact_counts, key, "full")
            .fillna({"count": 0})
        )
        return joined.select(F.lit(seed.name), seed.code, key, "count").toDF(
            "seed", "code", "member_sk", "fact_rows"
        )

    return union_all(
        [
            count_usage(seeds.PROMOTIONS, PROMOTIONS, SALES_FACT, "promotion_sk"),
            count_usage(seeds.CHANNELS, CHANNELS, TOUCHPOINT_FACT, "channel_sk"),
        ]
    )
