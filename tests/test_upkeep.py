"""Tests for warehouse maintenance: seed validation and incremental Data Vault loads."""

from hashlib import md5

import pyarrow as pa
import pytest

from tests.builders import count, customer, day, line, make_raw_tables
from tests.support import rows_of
from tillmart.defaults import RUN_TIME
from tillmart.marts import vault
from tillmart.plans.models import Models
from tillmart.sources import seeds

PROMOTION_HEADER = ",".join(seeds.PROMOTIONS.columns)


@pytest.mark.parametrize(
    "members",
    [["NONE,,,0", "NONE,,,0"], ["NONE,,,0", ",,,0"], ["NONE,,,much"], ["STAFF5,,,0"]],
)
def test_invalid_seed_list_is_rejected(members):
    with pytest.raises(seeds.InvalidSeedListError):
        seeds.PROMOTIONS.parse("\n".join([PROMOTION_HEADER, *members]))


def test_vault_backfills_sales_links_for_late_arriving_loyalty_card(spark, warehouse):
    lines = [
        line("T-20250801-1", loyalty_id="L2", _loaded_at="08-02"),
        line("T-20250901-1", loyalty_id="L1"),
    ]
    for customers in ([customer()], [customer(), customer("C2", loyalty_id="L2")]):
        raw = make_raw_tables(spark, pos_sales_lines=lines, crm_customer_docs=customers)
        vault.load_vault(Models(raw), warehouse, RUN_TIME)
    assert rows_of(warehouse.table(vault.SALES_LINK).read(), "receipt_day") == [
        (day("08-01"),),
        (day("09-01"),),
    ]
