"""Rule codes, report labels, thresholds and the predicates shared by both rule editions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.times import is_within_duration
from tillguard.operators.keys import lookup_join
from tillguard.operators.timelines import Predecessors, RecentCounts, previous

# Maps each rule code to its label in the report.
EVENT_TYPES = {
    "passport": "операция с просроченным паспортом",
    "contract": "операция по недействующему договору",
    "city": "операции в разных городах в течение часа",
    "probing": "подбор суммы (последняя успешная после отказов)",
}
RULE_CODES = tuple(EVENT_TYPES)

# Result codes for successful and declined transactions.
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for the fraud rules.

    Attributes:
        city_window: using a card in two cities within this window is suspicious.
        probing_window: maximum time from the first decline in a probing chain to the final success.
        chain_length: number of transactions in a probing chain in the documented edition, including the success.
    """

    city_window: timedelta = timedelta(hours=1)
    probing_window: timedelta = timedelta(minutes=20)
    chain_length: int = 4
    success: str = SUCCESS
    failure: str = FAILURE

    def __post_init__(self) -> None:
        if self.chain_length < 2:
            raise ValueError(
                "a probing chain needs at least one decline and the success"
            )
        if min(self.city_window, self.probing_window) < timedelta(0):
            raise ValueError("a time limit cannot be negative")
        if self.success == self.failure:
            raise ValueError("a success and a decline need different result codes")

    @property
    def reach(self) -> timedelta:
        """The longest lookback window of any rule."""
        return max(self.city_window, self.probing_window)


DEFAULT_SETTINGS = RuleSettings()


def event_type(rule_code_column: str = "rule_code") -> Column:
    """Map a rule code column to its report label."""
    return F.create_map(
        *(F.lit(text) for pair in EVENT_TYPES.items() for text in pair)
    )[F.col(rule_code_column)]


def with_blacklist_start_date(owners: DataFrame, blacklist_df: DataFrame) -> DataFrame:
    """Add ``listed_from``, the earliest blacklist entry date for the owner's passport, or null if it has none."""
    earliest_entries_df = blacklist_df.groupBy("passport").agg(
        F.min("entry_dt").alias("listed_from")
    )
    return lookup_join(owners, earliest_entries_df, "passport", "left")


def with_earliest_contract_end(owners: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add the earliest end date among the owner's accounts, or null if any account has no end date."""
    earliest_end = F.expr(
        "if(count(valid_to) = count(*), min(valid_to), NULL) AS weakest_valid_to"
    )
    return lookup_join(
        owners,
        accounts_df.groupBy(F.col("client").alias("client_id")).agg(earliest_end),
        "client_id",
    )


def blacklisted(day: Column) -> Column:
    """Return whether the passport was blacklisted on or before ``day``."""
    return F.coalesce(F.col("listed_from") <= day, F.lit(False))


def passport_expired(day: Column) -> Column:
    """Return whether the passport expired before ``day``. A passport with a null expiry date never expires."""
    return F.coalesce(F.col("passport_valid_to") < day, F.lit(False))


def contract_invalid(day: Column, valid_to_column: str = "valid_to") -> Column:
    """Return whether the contract ended before ``day`` or has a null end date."""
    return F.coalesce(F.col(valid_to_column) < day, F.lit(True))


def other_city_counts(settings: RuleSettings, weight: str = "1") -> RecentCounts:
    """Build the ``earlier_count`` measure: the card's strictly earlier uses in other cities within the window."""
    return RecentCounts(
        {"earlier_count": settings.city_window}, differing_in="city", weight=weight
    )


def chain_predecessors(
    settings: RuleSettings, then_by: Sequence[str] = ()
) -> Predecessors:
    """Build the lag measure required by :func:`ends_chain`. It also covers any shorter chain or window."""
    lag_columns = ("amount_value", "oper_result", "transaction_date")
    return Predecessors(
        lag_columns, settings.chain_length - 1, then_by, settings.probing_window
    )


def ends_chain(settings: RuleSettings) -> Column:
    """Return whether a success ends a run of declines, with strictly decreasing amounts, within the window."""
    num_declines = settings.chain_length - 1
    condition = F.col("oper_result") == settings.success
    for offset in range(1, num_declines + 1):
        amount_decreases = F.expr(
            f"{previous('amount_value', offset)} > {previous('amount_value', offset - 1)}"
        )
        condition &= amount_decreases & (
            F.col(previous("oper_result", offset)) == settings.failure
        )
    return condition & is_within_duration(
        previous("transaction_date", num_declines),
        "transaction_date",
        settings.probing_window,
    )
