"""Analyses return the same results when custom result codes are configured in the rule settings."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.comparison import assert_same_rows
from tillguard.analytics import activity, hits
from tillguard.models.features import with_behaviour_features
from tillguard.models.segments import build_card_profiles
from tillguard.queries.inputs import Extracts
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.rules.documented import judge
from tillguard.streaming.traffic import decline_rates

ANALYSES = {
    "sessions": lambda bank, settings: activity.sessionize(
        bank.facts, bank.timelines, settings=settings
    ),
    "decline runs": lambda bank, settings: activity.find_decline_streaks(
        bank.facts, bank.timelines, settings=settings
    ).drop("next_result"),
    "turnover": lambda bank, settings: activity.turnover_rollup(
        bank.facts, bank.terminal_history, settings
    ),
    "cases": lambda bank, settings: hits.build_client_cases(
        judge(bank, settings), settings
    ),
    "profiles": lambda bank, settings: build_card_profiles(
        bank.facts, settings=settings
    ),
    "behaviour": lambda bank, settings: with_behaviour_features(
        bank.facts, bank.timelines, settings=settings
    ).select("transaction_id", "declined", "after_decline"),
    "decline rates": lambda bank, settings: decline_rates(bank.facts, settings),
}


@pytest.fixture(scope="module")
def bank(spark, small_data):
    return Extracts(spark, small_data).reusable_bank()


@pytest.mark.parametrize("analyse", ANALYSES.values(), ids=ANALYSES)
def test_custom_result_codes_produce_same_output(bank, analyse):
    recoded_bank = replace(
        bank,
        facts=bank.facts.replace(
            {"SUCCESS": "00", "FAILURE": "51"}, subset=["oper_result"]
        ),
    )
    actual = analyse(recoded_bank, RuleSettings(success="00", failure="51")).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, analyse(bank, DEFAULT_SETTINGS).toArrow())
