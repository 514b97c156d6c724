"""Seed lists: small reference tables that the business maintains manually as CSV files with a header.

The files in ``seed_lists`` are the default marketing channels and promotions, used until a warehouse loads its own.
"""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession

from tillmart.storage.files import Folder

UNATTRIBUTED = "unattributed"
NO_PROMOTION = "NONE"

DEFAULT_SEED_DIR = Path(__file__).parent / "seed_lists"
# Seed lists are broadcast to every executor, so larger files are rejected.
MAX_SEED_LIST_BYTES = 8 << 20


class InvalidSeedListError(ValueError):
    """Raised when a seed list fails parsing or validation."""


@dataclass(frozen=True)
class SeedList:
    """A seed file ``<name>.csv``. Its first declared column is the key and must include all ``required`` codes."""

    name: str
    columns: dict[str, pa.DataType]
    required: tuple[str, ...] = ()

    @property
    def code(self) -> str:
        """The name of the key column."""
        return next(iter(self.columns))

    def parse(self, text: str | None = None) -> pa.Table:
        """Parse and validate CSV text with the declared schema, using the default seed file if ``text`` is None."""
        convert_options = csv.ConvertOptions(
            column_types=self.columns,
            include_columns=list(self.columns),
            null_values=[""],
            strings_can_be_null=True,
        )
        source = (
            DEFAULT_SEED_DIR / f"{self.name}.csv"
            if text is None
            else pa.py_buffer(text.encode())
        )
        try:
            table = csv.read_csv(source, convert_options=convert_options)
        except pa.ArrowException as error:
            raise InvalidSeedListError(f"{self.name}: {error}") from error
        codes = table[self.code].to_pylist()
        if None in codes or len(set(codes)) < len(codes):
            raise InvalidSeedListError(
                f"{self.name}: a {self.code} is empty or repeated"
            )
        if missing_codes := set(self.required) - set(codes):
            raise InvalidSeedListError(
                f"{self.name}: {sorted(missing_codes)} must stay listed"
            )
        return table

    def read(self, spark: SparkSession, seed_dir: str | None = None) -> DataFrame:
        """Read the seed list from ``seed_dir``, or the default seed file if no directory is given."""
        if seed_dir is None:
            return spark.createDataFrame(self.parse())
        folder = Folder(spark, seed_dir)
        file_name = f"{self.name}.csv"
        if folder.size(file_name) > MAX_SEED_LIST_BYTES:
            raise InvalidSeedListError(
                f"{self.name}: more than {MAX_SEED_LIST_BYTES} bytes"
            )
        return spark.createDataFrame(self.parse(folder.read_text(file_name)))


CHANNELS = SeedList(
    "channels",
    {
        "channel_code": pa.string(),
        "channel_name": pa.string(),
        "channel_group": pa.string(),
        "is_paid": pa.bool_(),
    },
)
PROMOTIONS = SeedList(
    "promotions",
    {
        "promo_code": pa.string(),
        "promo_name": pa.string(),
        "promo_type": pa.string(),
        "discount_pct": pa.decimal128(5, 2),
    },
    required=(NO_PROMOTION,),
)
