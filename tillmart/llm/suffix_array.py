"""A distributed suffix array over many integer strings, using the difference cover modulo 3 (DC3) algorithm.

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006). The suffixes that start at
positions 1 and 2 modulo 3 are the sample. They are ranked by their first three symbols, and if there are ties, the
strings of ranks are sorted recursively. Any other suffix is one or two symbols followed by a sample suffix, which
provides its merge key. Every sort is a range-partitioned shuffle on distinct keys, so repeats cause no skew.

Input DataFrames have a numeric id in ``string`` and an array of non-negative ``symbols``. Suffixes are ordered by at
least their first ``depth`` symbols, and a suffix that is a prefix of another sorts first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.steps import with_running_totals
from tillmart.operators.lookups import lookup_join
from tillmart.operators.ranking import with_global_row_number
from tillmart.storage.scratch import materialize

_END_SENTINEL = -1
_TRIPLE_COLUMNS = ["first", "second", "third"]
_NEIGHBOURS_PER_BLOCK = 512


def _explode_indices() -> Column:
    return F.explode(
        F.when(F.size("symbols") > 0, F.sequence(F.lit(0), F.size("symbols") - 1))
    ).alias("index")


def _at(array_col: str, index: Column) -> Column:
    return F.coalesce(F.get(array_col, index), F.lit(_END_SENTINEL))


def _collect_in_index_order(value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("index", value_col)))[value_col]


def _rank_triples(strings: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Rank suffixes by how many have a smaller leading triple. Also return the triples with unresolved ties."""
    symbols = (
        _at("symbols", F.col("index") + offset).alias(name)
        for offset, name in enumerate(_TRIPLE_COLUMNS)
    )
    triples = (
        strings.select("*", _explode_indices())
        .where(predicate)
        .select("string", "index", *symbols)
    )
    counts = with_running_totals(
        triples.groupBy(*_TRIPLE_COLUMNS).agg(F.count("*").alias("n")),
        _TRIPLE_COLUMNS,
        up_to=F.col("n"),
    )
    ranked = lookup_join(triples, counts, _TRIPLE_COLUMNS, "inner")
    ties = counts.where((F.col("n") > 1) & (F.col("third") != _END_SENTINEL))
    return (
        ranked.select("string", "index", (F.col("up_to") - F.col("n")).alias("rank")),
        ties,
    )


def _rank_sample(strings: DataFrame, depth: int) -> DataFrame:
    triple_ranks, ties = _rank_triples(strings, F.col("index") % 3 != 0)
    if ties.isEmpty():
        return triple_ranks
    # Split each string in two: the triple ranks at positions 1 modulo 3, and those at 2 modulo 3.
    by_residue = triple_ranks.groupBy(
        (2 * F.col("string") + F.col("index") % 3 - 1).alias("string")
    )
    ranks = rank_suffixes(
        materialize(by_residue.agg(_collect_in_index_order("rank").alias("symbols"))),
        -(-depth // 3),
    )
    index = 3 * F.col("index") + (F.col("string") % 2).cast("int") + 1
    return ranks.select(
        F.shiftright("string", 1).alias("string"), index.alias("index"), "rank"
    )


def _merge_suffix_ranks(strings: DataFrame, sample: DataFrame) -> DataFrame:
    """Rank all suffixes, given the ranks within the sample.

    No single sort key compares all three residue classes, so non-sample suffixes are sorted in two groups: with the
    suffixes at 1 modulo 3, by one symbol and a sample rank, and with those at 2, by two symbols and a sample rank. A
    suffix's rank is the total number of suffixes preceding it across these sort groups (the ``contest`` column).
    """

    def get_sample_rank(position: Column) -> Column:
        return _at("ranks", position - (position / 3).cast("int") - 1)

    index = F.col("index")
    sort_group = F.col("contest")
    is_nonsample = F.col("index") % 3 == 0
    ranked = strings.join(
        sample.groupBy("string").agg(_collect_in_index_order("rank").alias("ranks")),
        "string",
        "left",
    )
    sort_groups = F.when(is_nonsample, F.lit([1, 2])).otherwise(F.array(index % 3))
    entries = ranked.select("*", _explode_indices()).select(
        "*", F.explode(sort_groups).alias("contest")
    )
    entries = entries.select(
        "contest",
        _at("symbols", index).alias("first"),
        F.when(sort_group == 2, _at("symbols", index + 1)).alias("second"),
        get_sample_rank(index + sort_group).alias("then"),
        "string",
        "index",
        F.when(~is_nonsample, get_sample_rank(index)).alias("own"),
    )
    running_counts = with_running_totals(
        entries, entries.columns[:-1], rest=is_nonsample, sampled=~is_nonsample
    )
    total_mod0, total_mod1 = strings.agg(
        *(F.sum(F.floor((F.size("symbols") + n) / 3)) for n in (2, 1))
    ).first()
    # The second group sorts after the first, so subtract the first group's entries from its running counts.
    num_nonsample = F.col("rest") - (sort_group - 1) * (total_mod0 or 0)
    num_sample = F.col("sampled") - (sort_group - 1) * (total_mod1 or 0)
    partial_rank = (
        F.when(~is_nonsample, F.col("own") + num_nonsample)
        .when(sort_group == 1, num_nonsample - 1 + num_sample)
        .otherwise(num_sample)
    )
    return running_counts.groupBy("string", "index").agg(
        F.sum(partial_rank).alias("rank")
    )


def rank_suffixes(strings: DataFrame, depth: int) -> DataFrame:
    """Return a ``rank`` for every ``string`` and ``index``. Suffixes with the same first ``depth`` symbols may tie."""
    if depth <= 3:
        return _rank_triples(strings, F.lit(True))[0]
    return _merge_suffix_ranks(strings, _rank_sample(strings, depth))


def suffix_array(strings: DataFrame, depth: int) -> DataFrame:
    """Return each suffix's 1-based ``position`` and its common prefix lengths with those ``before`` and ``after`` it.

    The greater of the two is the length of the longest prefix that occurs anywhere else, capped at ``depth``.
    """
    strings = strings.select("string", "symbols")
    ordered = with_global_row_number(
        rank_suffixes(strings, depth), ["rank", "string", "index"], "position"
    )
    with_prefixes = ordered.join(strings, "string").withColumn(
        "prefix", F.slice("symbols", F.col("index") + 1, depth)
    )

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / _NEIGHBOURS_PER_BLOCK)

    def compute_lcp(other_col: str) -> Column:
        mismatches = (
            F.coalesce(F.get("prefix", i) != F.get(other_col, i), F.lit(True))
            for i in range(depth)
        )
        return F.coalesce(
            *(F.when(differs, i) for i, differs in enumerate(mismatches)), F.lit(depth)
        )

    # Replicate boundary suffixes into the adjacent block, so every suffix has both neighbours in its window partition.
    replicated = with_prefixes.select(
        "*",
        F.explode(F.array_distinct(F.array(get_block_id(-1), get_block_id(1)))).alias(
            "block"
        ),
    )
    window_spec = Window.partitionBy("block").orderBy("position")
    with_neighbours = replicated.withColumns(
        {
            "before": F.lag("prefix").over(window_spec),
            "after": F.lead("prefix").over(window_spec),
        }
    )
    lcp_cols = (compute_lcp(side).alias(side) for side in ("before", "after"))
    return with_neighbours.where(F.col("block") == get_block_id(0)).select(
        "string", "index", "position", *lcp_cols
    )
