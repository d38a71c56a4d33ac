"""The two supported configurations of the nightly job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillguard.rules import coded, documented
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import RuleSettings


@dataclass(frozen=True)
class Preset:
    """A rule set and the load options it requires.

    Attributes:
        report_rows: returns the rule hits. An optional ``times`` column gives the number of hits each row represents.
        unique_facts: keep one fact per transaction id, not all rows of the id's first delivery.
        versioned_terminals: track terminal changes and deletions (SCD Type 2) instead of only inserting new terminals.
        report_once: skip hits that are already in the report instead of repeating them every night.
    """

    name: str
    report_rows: Callable[[Bank, RuleSettings], DataFrame]
    unique_facts: bool
    versioned_terminals: bool
    report_once: bool


CODED = Preset(
    "coded",
    coded.counted_rows,
    unique_facts=False,
    versioned_terminals=False,
    report_once=False,
)
DOCUMENTED = Preset(
    "documented",
    documented.report_rows,
    unique_facts=True,
    versioned_terminals=True,
    report_once=True,
)
PRESETS = {preset.name: preset for preset in (CODED, DOCUMENTED)}
