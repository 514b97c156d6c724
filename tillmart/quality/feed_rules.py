"""Row-level validation of a raw feed against the versioned data contract agreed with its producer."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import union_all
from tillmart.functions.values import is_full_match
from tillmart.plans.models import Models
from tillmart.sources.feeds import LINEAGE_COLUMNS, LOAD_ORDER_COLUMNS, TENDER_TYPES
from tillmart.sources.raw import RawTables
from tillmart.sources.seeds import NO_PROMOTION, PROMOTIONS
from tillmart.storage.scratch import materialize


@dataclass(frozen=True)
class ColumnRules:
    """Validation rules for one column. Values are checked before cleaning, and nulls can only violate ``required``.

    ``references`` names the raw table whose column of the same name contains all valid values.
    """

    required: bool = True
    pattern: str | None = None
    minimum: int | None = None
    allowed: Sequence[str] = ()
    references: str | None = None

    def breaches(self, value: Column) -> dict[str, Column]:
        """Return a violation condition for each rule that needs no lookup, keyed by rule name."""
        conditions = {}
        if self.required:
            conditions["required"] = value.isNull()
        if self.pattern:
            conditions["pattern"] = ~is_full_match(value, self.pattern)
        if self.minimum is not None:
            conditions["min"] = value < self.minimum
        if self.allowed:
            conditions["allowed"] = ~value.isin(*self.allowed)
        return conditions


@dataclass(frozen=True)
class FeedContract:
    """A versioned data contract for a raw table. The ``unique`` columns must form a unique key."""

    table: str
    version: str
    columns: Mapping[str, ColumnRules]
    unique: Sequence[str] = ()


def _promotion_rules(promo_codes: Iterable[str]) -> ColumnRules:
    return ColumnRules(
        required=False, allowed=[code for code in promo_codes if code != NO_PROMOTION]
    )


POS_SALES_CONTRACT = FeedContract(
    table="pos_sales_lines",
    version="1.0.0",
    columns={
        "transaction_id": ColumnRules(pattern="[TR]-S[0-9]{3,}-[0-9]{8}-[0-9]{5}"),
        "line_no": ColumnRules(minimum=1),
        "store_id": ColumnRules(references="erp_stores"),
        "sku": ColumnRules(references="erp_products"),
        "qty": ColumnRules(),
        "unit_price": ColumnRules(minimum=0),
        "discount": ColumnRules(),
        "loyalty_id": ColumnRules(required=False),
        "sold_at": ColumnRules(),
        "promo_code": _promotion_rules(PROMOTIONS.parse()["promo_code"].to_pylist()),
        "tender_type": ColumnRules(allowed=TENDER_TYPES),
    },
    unique=("transaction_id", "line_no"),
)


def _violation_labels(column: str, rule: str) -> list[Column]:
    return [F.lit(column).alias("column_name"), F.lit(rule).alias("rule")]


def _find_orphan_rows(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return rows whose foreign key is missing from ``parent``. Only orphan keys, usually few, are joined back."""
    orphan_keys_df = (
        df.select(column)
        .distinct()
        .join(parent.select(column).distinct(), column, "left_anti")
    )
    return df.join(materialize(orphan_keys_df), column, "left_semi")


def _find_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all but the first row per key in load order. Only duplicate keys, usually few, are joined back."""
    load_order = F.struct(*LOAD_ORDER_COLUMNS)
    duplicate_keys_df = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.min(load_order).alias("_first"), F.count("*").alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    return df.join(materialize(duplicate_keys_df), list(key)).where(
        load_order > F.col("_first")
    )


def find_violations(raw: RawTables, contract: FeedContract) -> DataFrame:
    """Return one row per contract violation, with the raw row's lineage, the column name and the rule."""
    df = raw[contract.table]
    violation_exprs = [
        F.when(is_violated, F.struct(*_violation_labels(column, rule)))
        for column, column_rules in contract.columns.items()
        for rule, is_violated in column_rules.breaches(F.col(column)).items()
    ]
    violation_dfs = [
        df.select(*LINEAGE_COLUMNS, F.inline(F.array(*violation_exprs))).dropna(
            subset="rule"
        )
    ]
    for column, column_rules in contract.columns.items():
        if column_rules.references:
            orphans_df = _find_orphan_rows(df, column, raw[column_rules.references])
            violation_dfs.append(
                orphans_df.select(
                    *LINEAGE_COLUMNS, *_violation_labels(column, "references")
                )
            )
    if contract.unique:
        violation_dfs.append(
            _find_duplicate_rows(df, contract.unique).select(
                *LINEAGE_COLUMNS, *_violation_labels(contract.unique[0], "unique")
            )
        )
    return union_all(violation_dfs).distinct()


def pos_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract violations in the raw POS feed. Valid promo codes come from the current promotion dimension."""
    models = Models.open(spark, data_dir)
    promo_rules = _promotion_rules(
        row.promo_code for row in models.promotion_dimension.collect()
    )
    contract = replace(
        POS_SALES_CONTRACT,
        columns={**POS_SALES_CONTRACT.columns, "promo_code": promo_rules},
    )
    return find_violations(models.raw, contract)
