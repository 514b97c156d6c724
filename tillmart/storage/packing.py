"""Column encodings that reduce the size of wide rows during shuffles and sorts.

Hash keys do not compress and make up most of a fact row. Keys that can be derived from other columns are
recomputed after the shuffle, and the rest are shuffled as binary instead of hex strings.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGEST_BYTES = 16
# Prefix for non-digest values, so that they can be distinguished from digests by length.
_PADDING = bytes(_DIGEST_BYTES + 1)


def _digest_to_bytes(text: Column) -> Column:
    is_digest = (F.octet_length(text) == 2 * _DIGEST_BYTES) & (F.lower(text) == text)
    return F.coalesce(
        F.when(is_digest, F.unhex(text)), F.concat(F.lit(_PADDING), text.cast("binary"))
    )


def _digest_from_bytes(encoded: Column) -> Column:
    unpadded_text = F.substr(encoded, F.lit(len(_PADDING) + 1)).cast("string")
    return F.when(
        F.length(encoded) == _DIGEST_BYTES, F.lower(F.hex(encoded))
    ).otherwise(unpadded_text)


@dataclass(frozen=True)
class ColumnEncoding:
    """A lossless encoding of a table's columns that reduces shuffle size.

    ``formulas`` returns expressions over the ``inputs`` columns that give the expected value of derivable columns.
    A value is shuffled only if it differs from its formula. Columns in ``computed`` were just produced by their
    formulas, so the comparison is skipped. ``digests`` lists string columns that usually hold an MD5 digest.
    """

    formulas: Callable[[], Mapping[str, Column]] = dict
    inputs: Collection[str] = ()
    digests: Sequence[str] = ()
    computed: Collection[str] = ()

    def through(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        required_columns: Collection[str],
    ) -> DataFrame:
        """Encode, apply ``transform``, then decode. It must read only ``required_columns`` and pass the rest through."""
        column_types = {
            name: dtype for name, dtype in df.dtypes if name not in required_columns
        }
        encoded, decoded = {}, {}
        for name in self.digests:
            if column_types.get(name) == "string":
                encoded[name], decoded[name] = _digest_to_bytes(
                    F.col(name)
                ), _digest_from_bytes(F.col(name))
        for name, formula in self._fitting_formulas(df, column_types).items():
            value = F.col(name)
            if name in self.computed:
                encoded[name], decoded[name] = F.lit(None), formula
            else:
                encoded[name] = F.when(~value.eqNullSafe(formula), F.struct(value))
                decoded[name] = F.when(value.isNull(), formula).otherwise(value[name])
        if not encoded:
            return transform(df)
        decoded_with_metadata = {
            name: value.alias(name, metadata=df.schema[name].metadata)
            for name, value in decoded.items()
        }
        transformed_df = transform(df.withColumns(encoded))
        return transformed_df.select(
            *[
                decoded_with_metadata.get(name, f"`{name}`")
                for name in transformed_df.columns
            ]
        )

    def _fitting_formulas(
        self, df: DataFrame, column_types: Mapping[str, str]
    ) -> Mapping[str, Column]:
        """Return the formulas compatible with the schema. Older tables may lack some columns or use other types."""
        if not (formulas := self.formulas()) or not set(self.inputs) <= set(df.columns):
            return {}
        result_types = df.select(
            *[formula.alias(name) for name, formula in formulas.items()]
        ).dtypes
        return {
            name: formulas[name]
            for name, dtype in result_types
            if column_types.get(name) == dtype
        }
