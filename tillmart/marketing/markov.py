"""Removal-effect attribution using a first-order Markov chain of customer journeys.

Removing a channel loses exactly the conversions that pass through it: the probability of reaching it times the
probability of converting from it. Both follow from the fundamental matrix N = I + Q + Q^2 + ..., which holds the
expected visit counts for the transition matrix Q, so a single solve covers all channels.

Channel names are not normalized, so there may be a long tail of rare channels. Low-degree states are eliminated
exactly, as in sparse Gaussian elimination, so only the densely connected core needs repeated squaring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import literal_frame, union_all
from tillmart.marketing.journeys import load_journey_steps
from tillmart.operators.ranking import with_global_row_number
from tillmart.plans.models import Models
from tillmart.storage.scratch import materialize

# Maximum number of paths through a state (in-degree * out-degree) for it to be eligible for elimination.
_MAX_ELIMINATION_PATHS = 25
_EPSILON = 1e-14
# Channel states are prefixed so that the empty string is reserved for the conversion state.
_PREFIX, _CONVERSION = ":", ""


def _matrix_product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the unsummed terms of a matrix product. Matrices have the columns ``row``, ``column`` and ``weight``."""
    paths = left.toDF("row", "via", "first").join(
        right.toDF("via", "column", "second"), "via"
    )
    return paths.select(
        "row", "column", (F.col("first") * F.col("second")).alias("weight")
    )


def _sum_terms(*terms: DataFrame) -> DataFrame:
    return materialize(
        union_all(terms).groupBy("row", "column").agg(F.sum("weight").alias("weight"))
    )


def _filter_to_transposed_entries(
    terms: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Keep the terms at (j, i) for which ``transitions`` has an entry at (i, j)."""
    return terms.join(
        transitions.toDF("column", "row", "other"), ["row", "column"], "left_semi"
    )


def _find_eliminable_states(transitions: DataFrame) -> DataFrame:
    """Return an independent set of low-degree states, so that no two are adjacent."""
    edges = transitions.where(F.col("row") != F.col("column")).select("row", "column")
    endpoints = edges.select(
        F.posexplode(F.array("row", "column")).alias("is_entry", "state")
    )
    path_count = F.count_if(F.col("is_entry") == 0) * F.count_if(F.col("is_entry") == 1)
    candidates = (
        endpoints.groupBy("state")
        .agg(path_count.alias("paths"))
        .where(F.col("paths") <= _MAX_ELIMINATION_PATHS)
    )
    candidates = candidates.where(F.col("state") != _CONVERSION).select("state")
    conflicts = edges.join(candidates.toDF("row"), "row").join(
        candidates.toDF("column"), "column"
    )
    excluded_state = F.greatest(
        *(
            F.struct(F.xxhash64(name), F.col(name).alias("state"))
            for name in ("row", "column")
        )
    ).state
    return materialize(
        candidates.join(
            conflicts.select(excluded_state.alias("state")), "state", "left_anti"
        )
    )


def _compute_reverse_visits(transitions: DataFrame) -> DataFrame:
    """Return N[j, i] for each transition i -> j. A zero-weight transition requests an entry without affecting N.

    Every state must have a self-transition.
    """
    eliminated = _find_eliminable_states(transitions)
    if eliminated.isEmpty():
        # Repeated squaring: (I + Q)(I + Q^2)(I + Q^4)... doubles the covered path length on each iteration.
        visits = transitions.where(F.col("row") == F.col("column")).withColumn(
            "weight", F.lit(1.0)
        )
        power = transitions
        while not power.where(F.col("weight") > _EPSILON).isEmpty():
            visits = _sum_terms(visits, _matrix_product_terms(visits, power))
            power = _sum_terms(_matrix_product_terms(power, power))
        return _filter_to_transposed_entries(visits, transitions)

    def get_block(row_join_type: str, column_join_type: str) -> DataFrame:
        return transitions.join(eliminated.toDF("row"), "row", row_join_type).join(
            eliminated.toDF("column"), "column", column_join_type
        )[transitions.columns]

    self_visits = get_block("semi", "semi").withColumn(
        "weight", 1 / (1 - F.col("weight"))
    )
    in_edges = get_block("anti", "semi")
    out_edges = get_block("semi", "anti")
    entering = _sum_terms(_matrix_product_terms(in_edges, self_visits))
    leaving = _sum_terms(_matrix_product_terms(self_visits, out_edges))
    core_visits = materialize(
        _compute_reverse_visits(
            _sum_terms(
                get_block("anti", "anti"), _matrix_product_terms(in_edges, leaving)
            )
        )
    )

    # Each path i -> state -> j is now a transition in the core matrix, so N[j, i] is available for back-substitution.
    paths = entering.toDF("i", "state", "entering").join(
        leaving.toDF("state", "j", "leaving"), "state"
    )
    paths = paths.join(core_visits.toDF("j", "i", "back"), ["i", "j"])
    entries = [
        ("j", "state", "entering"),
        ("state", "i", "leaving"),
        ("state", "state", "entering * leaving"),
    ]
    terms = (
        paths.selectExpr(row, column, f"back * {factor}").toDF(*transitions.columns)
        for row, column, factor in entries
    )
    return _sum_terms(
        _filter_to_transposed_entries(core_visits, transitions), self_visits, *terms
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions between states, self-joining on a global row number to avoid collecting whole journeys."""
    journey_key = F.struct("converted", "journey").alias("of")
    state = F.concat(F.lit(_PREFIX), "channel")
    numbered = with_global_row_number(
        steps, ["converted", "journey", "touched_at", "touchpoint_id"], "position"
    )
    next_steps = numbered.select(
        journey_key, (F.col("position") - 1).alias("position"), state.alias("next")
    )
    next_state = F.coalesce("next", F.when(F.col("converted"), _CONVERSION))
    step_pairs = numbered.select("*", journey_key).join(
        next_steps, ["of", "position"], "left"
    )
    grouped = step_pairs.groupBy(state.alias("row"), next_state.alias("column"))
    return materialize(
        grouped.agg(F.count("*").alias("moves"), F.sum("order_net").alias("revenue"))
    )


def removal_effects(steps: DataFrame) -> DataFrame:
    """Return each channel's removal effect, its share of the total effect, and the revenue attributed by that share."""
    transition_counts = _count_transitions(steps)
    is_conversion = F.col("column") == _CONVERSION
    conversions, revenue = (
        transition_counts.where(is_conversion)
        .agg(F.sum("moves"), F.sum("revenue"))
        .first()
    )
    if not conversions:
        schema = "channel string, removal_effect double, credit_share double, attributed_revenue double"
        return literal_frame(steps.sparkSession, [], schema)

    states = transition_counts.groupBy("row").agg(F.sum("moves").alias("visits"))
    transitions = (
        transition_counts.dropna(subset="column")
        .join(states, "row")
        .selectExpr("row", "column", "moves / visits weight")
    )
    state = F.col("row")
    conversion_state = F.lit(_CONVERSION)
    required_entries = [
        (state, state),
        (conversion_state, state),
        (conversion_state, conversion_state),
    ]
    placeholders = (
        states.select(*pair, F.lit(0.0)).toDF(*transitions.columns)
        for pair in required_entries
    )

    # A journey that reaches channel c visits it N[c, c] times on average, so visits / N[c, c] gives the journey count.
    journeys_reaching = F.first("visits") / F.sum(
        F.when(state == F.col("column"), F.col("weight"))
    )
    conversion_probability = F.sum(
        F.when(is_conversion, F.col("weight")).otherwise(0.0)
    )
    effects = materialize(
        _compute_reverse_visits(_sum_terms(transitions, *placeholders))
        .join(states, "row")
        .groupBy(F.substr(state, F.lit(len(_PREFIX) + 1)))
        .agg(journeys_reaching * conversion_probability / conversions)
        .toDF("channel", "removal_effect")
    )
    share = F.col("removal_effect") / effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumns(
        {
            "credit_share": share,
            "attributed_revenue": share * F.lit(revenue).cast("double"),
        }
    )


def attribution_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each marketing channel in proportion to the conversions that would be lost without it."""
    return removal_effects(load_journey_steps(Models.open(spark, data_dir)))
