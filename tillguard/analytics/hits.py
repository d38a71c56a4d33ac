"""Analysis of fraud rule hits. ``evaluated_facts`` is the output of :func:`tillguard.rules.documented.judge`."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.analytics.measures import (
    aggregate_to_rows,
    operations,
    sum_successful_amounts,
    total,
    resolve_verdicts,
)
from tillguard.functions.amounts import sum_amounts
from tillguard.functions.times import to_business_day
from tillguard.operators.keys import lookup_join
from tillguard.operators.timelines import RunningTotal, Timelines
from tillguard.rules.definitions import DEFAULT_SETTINGS, RULE_CODES, RuleSettings
from tillguard.rules.documented import flag, is_flagged


def count_hits(report_counts: DataFrame) -> DataFrame:
    """Count report rows per rule and in total, weighting each input row by its ``times`` column."""
    hit_counts = {
        code: total(F.when(F.col("rule_code") == code, F.col("times")))
        for code in RULE_CODES
    }
    hit_counts["total"] = total("times")
    return aggregate_to_rows(
        report_counts,
        (
            {"rule_code": F.lit(code), "hits": count}
            for code, count in hit_counts.items()
        ),
    )


def summarize_daily_hits(
    evaluated_facts: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate hits, clients and successful amounts per day and rule, with the hit rate over all that day's facts."""
    # Every fact is also counted under a null rule code, which gives the daily total in the same pass.
    rule_structs = ", ".join(
        f"({flag(code)} AS counts, '{code}' AS rule_code)" for code in RULE_CODES
    )
    per_client_df = (
        evaluated_facts.filter("transaction_date IS NOT NULL")
        .selectExpr(
            "*",
            f"inline(array((true AS counts, string(NULL) AS rule_code), {rule_structs}))",
        )
        .filter("counts")
        .groupBy(
            to_business_day().alias("event_day"),
            "rule_code",
            F.expr("nvl2(rule_code, client_id, NULL)"),
        )
        .agg(operations(), sum_successful_amounts(settings))
    )
    per_rule_df = per_client_df.groupBy("event_day", "rule_code").agg(
        F.sum("operations").alias("hits"),
        F.count("*").alias("clients"),
        sum_amounts("success_amount").alias("success_amount"),
    )
    daily_total = F.max(F.when(F.isnull("rule_code"), F.col("hits"))).over(
        Window.partitionBy("event_day")
    )
    return per_rule_df.withColumn("hit_share", F.col("hits") / daily_total).filter(
        "rule_code IS NOT NULL"
    )


def build_client_cases(
    evaluated_facts: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one case per flagged client. The amount of a fact flagged by several rules is counted only once."""
    return (
        evaluated_facts.filter(is_flagged())
        .groupBy("client_id")
        .agg(
            *(F.count_if(flag(code)).alias(f"{code}_hits") for code in RULE_CODES),
            F.count("*").alias("flagged_transactions"),
            F.count_distinct("card_num").alias("cards"),
            F.min("transaction_date").alias("first_event_dt"),
            F.max("transaction_date").alias("last_event_dt"),
            sum_successful_amounts(settings),
        )
    )


def compute_rule_overlap(evaluated_facts: DataFrame) -> DataFrame:
    """For each ordered pair of rules, count the facts flagged by both and the subset flagged by no other rule."""
    flag_counts_df = (
        evaluated_facts.filter(is_flagged()).groupBy(*map(flag, RULE_CODES)).count()
    )

    def count_matching(conditions: list[str]) -> Column:
        return F.expr(
            f"coalesce(sum(count) FILTER (WHERE {' AND '.join(conditions)}), 0)"
        )

    def build_pair_metrics(pair: tuple[str, str]) -> dict[str, Column]:
        pair_flags = [flag(code) for code in pair]
        return {
            "rule_a": F.lit(pair[0]),
            "rule_b": F.lit(pair[1]),
            "shared_hits": count_matching(pair_flags),
            "exclusive_hits": count_matching(
                pair_flags
                + [f"NOT {flag(code)}" for code in RULE_CODES if code not in pair]
            ),
            "overlap_share": F.try_divide(
                count_matching(pair_flags), count_matching(pair_flags[:1])
            ),
        }

    return aggregate_to_rows(
        flag_counts_df, map(build_pair_metrics, product(RULE_CODES, repeat=2))
    )


def rank_terminals_by_risk(
    evaluated_facts: DataFrame, top_n: int = 10, min_operations: int = 20
) -> DataFrame:
    """Return the ``top_n`` terminals in each city by share of flagged facts.

    Spark applies the top-N limit within each task before the shuffle, so a large city is not a bottleneck.
    """
    risk_window = Window.partitionBy("city").orderBy(
        F.desc("flagged_share"), F.desc("operations"), "terminal"
    )
    return (
        evaluated_facts.filter("city IS NOT NULL")
        .groupBy("city", "terminal")
        .agg(operations(), F.count_if(is_flagged()).alias("flagged"))
        .filter((F.col("operations") >= min_operations) & (F.col("flagged") > 0))
        .withColumn("flagged_share", F.expr("flagged / operations"))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= top_n)
    )


def compute_precision_recall(
    evaluated_facts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute precision and recall against analyst verdicts, for each rule and for all rules combined (``any``)."""
    labeled_df = evaluated_facts.join(
        resolve_verdicts(reviews), "transaction_id", "left"
    )
    rule_flags = {code: F.col(flag(code)) for code in RULE_CODES} | {
        "any": is_flagged()
    }
    is_fraud = F.col("is_fraud")
    rule_metrics = (
        {
            "rule_code": F.lit(code),
            "flagged": F.count_if(flagged),
            "true_hits": F.count_if(flagged & is_fraud),
            "false_hits": F.count_if(flagged & ~is_fraud),
            "missed": F.count_if(~flagged & is_fraud),
        }
        for code, flagged in rule_flags.items()
    )
    return aggregate_to_rows(labeled_df, rule_metrics).selectExpr(
        "*",
        "try_divide(true_hits, true_hits + false_hits) AS hit_precision",
        "try_divide(true_hits, true_hits + missed) AS hit_recall",
    )


def diff_reports(coded_counts: DataFrame, documented_rows: DataFrame) -> DataFrame:
    """Return the events whose row counts differ between the coded and documented reports."""
    event_key = ("event_type", "passport", "event_dt")
    combined_df = coded_counts.selectExpr(
        *event_key, "times AS coded", "0 AS documented"
    ).union(documented_rows.selectExpr(*event_key, "0", "1"))
    counts_df = combined_df.groupBy(*event_key).agg(
        F.sum("coded").alias("coded_rows"), F.sum("documented").alias("documented_rows")
    )
    return counts_df.filter("coded_rows != documented_rows")


def get_passport_histories(
    report: DataFrame, staged_blacklist: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the stored report rows for passports in blacklist files delivered between two dates, inclusive.

    ``hit_number`` numbers each passport's rows in chronological order.
    """
    passports_df = (
        staged_blacklist.filter(F.col("file_date").between(start_date, end_date))
        .select("passport")
        .distinct()
    )
    hits_df = lookup_join(report, passports_df, "passport", "left_semi").withColumn(
        "one", F.lit(1)
    )
    running_count = RunningTotal("hit_number", "one", then_by=["rule_code"])
    return (
        Timelines.fit(report, "passport", "event_dt")
        .annotate(hits_df, running_count)
        .drop("one")
    )
