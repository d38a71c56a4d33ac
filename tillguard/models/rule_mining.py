"""Mine short, interpretable fraud rule candidates using sequential covering."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import aggregate_to_rows, total, resolve_verdicts
from tillguard.operators.key_sets import KeySet
from tillguard.scratch import materialize

# Groups of candidate conditions, mapping descriptions to SQL predicates. A rule uses at most one from each group.
CATEGORICAL_CONDITIONS = (
    {
        "a withdrawal": "oper_type = 'WITHDRAW'",
        "a transfer": "oper_type = 'TRANSFER'",
        "a withdrawal or transfer": "oper_type IN ('WITHDRAW', 'TRANSFER')",
        "a payment": "oper_type = 'PAYMENT'",
    },
    {"declined": "declined", "not declined": "NOT declined"},
    {"for whole hundreds": "is_even_amount"},
    {"directly after a decline": "after_decline"},
)
# Each feature yields a group of threshold conditions: (SQL expression, description template, threshold quantiles).
NUMERIC_FEATURES = (
    ("double(amount_value)", "for {:,.10g} or more", (0.5, 0.75, 0.9)),
    (
        "exp(amount_excess)",
        "at least {:,.10g} times the card's usual amount",
        (0.75, 0.9, 0.97),
    ),
    ("exp(haste)", "after at most 1/{:,.10g} of the card's usual pause", (0.9, 0.97)),
)
# Tail fractions of the hour-of-day distribution, used to derive the early and late cutoffs of off-hour conditions.
OFF_HOUR_SHARES = (0.02, 0.05, 0.1)
# Hold out a quarter of the cards from the search to evaluate the rules.
HOLDOUT = "pmod(xxhash64(card_num), 4) = 0"


class Conditions:
    """Groups of rule conditions. A conjunction is encoded as a bitmask with one bit per condition."""

    def __init__(self, groups: Sequence[Mapping[str, str]]):
        self._groups = groups
        self.sql = {
            description: sql for group in groups for description, sql in group.items()
        }
        self._bits = {
            description: 1 << index for index, description in enumerate(self.sql)
        }

    @classmethod
    def learn(cls, training: DataFrame) -> Conditions:
        """Derive thresholds from the training quantiles, rounded to two significant digits for readability."""
        hour_levels = [
            level for share in OFF_HOUR_SHARES for level in (share, 1 - share / 4)
        ]
        quantile_exprs = (
            F.percentile_approx(F.expr(sql), list(levels))
            for sql, _, levels in NUMERIC_FEATURES
        )
        hours, *quantiles = training.agg(
            F.percentile_approx("hour", hour_levels), *quantile_exprs
        ).first()
        groups = [dict(_off_hour_conditions(hours or [])), *CATEGORICAL_CONDITIONS]
        for (sql, template, _), values in zip(NUMERIC_FEATURES, quantiles):
            thresholds = (float(f"{value:.2g}") for value in values or [])
            groups.append(
                {
                    template.format(threshold): f"{sql} >= {threshold}"
                    for threshold in thresholds
                }
            )
        return cls(groups)

    def pattern(self) -> Column:
        """Return the bitmask of all conditions that a fact satisfies."""
        return F.expr(
            " + ".join(
                f"if({self.sql[description]}, {bit}, 0)"
                for description, bit in self._bits.items()
            )
        )

    def conjunctions(self, max_conditions: int) -> list[int]:
        group_subsets = (
            subset
            for size in range(1, max_conditions + 1)
            for subset in combinations(self._groups, size)
        )
        return [
            sum(map(self._bits.get, conditions))
            for subset in group_subsets
            for conditions in product(*subset)
        ]

    def wordings(self, conjunction: int) -> list[str]:
        return [
            description for description, bit in self._bits.items() if conjunction & bit
        ]


def mine_rule_candidates(
    features: DataFrame,
    reviews: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_frauds: int = 5,
    min_precision: float = 0.6,
) -> DataFrame:
    """Mine rules that detect confirmed fraud from facts with behaviour features and an ``amount_value`` column.

    Each iteration selects the conjunction with the most true positives in excess of what ``min_precision``
    requires, among the facts not covered by an earlier rule. ``rule`` is its description, and ``rule_sql`` is its
    predicate over the columns of :func:`tillguard.models.features.with_behaviour_features`. ``alerts`` counts all
    matching facts, while precision is computed on reviewed facts only. The ``holdout`` metrics come from cards
    excluded from the search.
    """
    conditions = Conditions.learn(features.filter(f"NOT {HOLDOUT}"))
    # Pre-aggregate by condition bitmask so that the search input stays small regardless of the number of facts.
    pattern_counts = (
        KeySet(resolve_verdicts(reviews), ["transaction_id"])
        .beside(
            features.withColumns(
                {"pattern": conditions.pattern(), "holdout": F.expr(HOLDOUT)}
            )
        )
        .groupBy("pattern", "holdout")
        .agg(
            F.count("*").alias("facts"),
            F.count_if("is_fraud").alias("frauds"),
            F.count("is_fraud").alias("reviewed"),
        )
    )
    pattern_counts = materialize(pattern_counts, "condition-counts")

    candidates = F.from_json(
        F.lit(str(conditions.conjunctions(max_conditions))), "array<int>"
    )
    uncovered = pattern_counts.filter("reviewed > 0 AND NOT holdout")
    rules: list[int] = []
    while len(rules) < max_rules:
        best = (
            uncovered.withColumn("rule", F.explode(candidates))
            .filter("pattern & rule = rule")
            .groupBy("rule")
            .agg(
                F.sum("frauds").alias("caught"),
                (F.sum("frauds") - min_precision * F.sum("reviewed")).alias("gain"),
            )
            .filter((F.col("caught") >= min_frauds) & (F.col("gain") > 0))
            .orderBy(F.desc("gain"), F.bit_count("rule"), "rule")
            .first()
        )
        if best is None:
            break
        rules.append(best.rule)
        uncovered = uncovered.filter(~_matches_any_rule([best.rule]))
    # The empty conjunction at rank 0 preserves the output schema when no rule is found, and is then filtered out.
    metrics = (
        _rule_metrics(rules[:rank], conditions) for rank in range(len(rules) + 1)
    )
    return aggregate_to_rows(pattern_counts, metrics).filter("rule_rank > 0")


def _off_hour_conditions(quantiles: Sequence[int]) -> Iterator[tuple[str, str]]:
    for early, late in zip(quantiles[::2], quantiles[1::2]):
        yield f"before {early:02d}:00", f"hour < {early}"
        if late < 23:
            yield f"between {late + 1}:00 and {early:02d}:00", f"(hour < {early} OR hour > {late})"


def _matches_any_rule(rules: list[int]) -> Column:
    return F.expr(
        " OR ".join(f"pattern & {rule} = {rule}" for rule in rules) or "false"
    )


def _rule_metrics(rules: list[int], conditions: Conditions) -> dict[str, Column]:
    """Build the metric expressions for the last rule in ``rules``."""
    is_match = _matches_any_rule(rules[-1:])
    is_holdout = F.col("holdout")
    descriptions = conditions.wordings(rules[-1] if rules else 0)

    def sum_if(column: str, condition: Column) -> Column:
        return total(F.when(condition, F.col(column)))

    return {
        "rule_rank": F.lit(len(rules)),
        "rule": F.lit("; ".join(descriptions)),
        "rule_sql": F.lit(
            " AND ".join(conditions.sql[description] for description in descriptions)
        ),
        "alerts": sum_if("facts", is_match),
        "training_frauds": sum_if("frauds", is_match & ~is_holdout),
        "training_precision": F.try_divide(
            sum_if("frauds", is_match & ~is_holdout),
            sum_if("reviewed", is_match & ~is_holdout),
        ),
        "holdout_frauds": sum_if("frauds", is_match & is_holdout),
        "holdout_precision": F.try_divide(
            sum_if("frauds", is_match & is_holdout),
            sum_if("reviewed", is_match & is_holdout),
        ),
        "holdout_recall_so_far": F.try_divide(
            sum_if("frauds", _matches_any_rule(rules) & is_holdout),
            sum_if("frauds", is_holdout),
        ),
    }
