"""Deployment settings and their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import datetime, timedelta
from pathlib import Path

# Default timestamps for jobs: when the sources were extracted, and when the change feed that
# follows the extract ends.
EXTRACT_TIME = datetime(2024, 1, 1, 12)
FEED_END = datetime(2024, 1, 1, 14, 30)


@dataclass(frozen=True)
class DenyRule:
    """A Java regular expression that marks a comment line as dispatcher-only.

    ``literal`` is an optional prefilter: a substring that every match contains. Lines without it
    skip the regular expression, which makes a scan of the comment history several times faster.
    """

    rule_id: str
    pattern: str
    literal: str | None = None


# Internal text that must not be published: labels, record lookups, separators and radio codes.
DENY_RULES = (
    DenyRule("R1", r"^[A-Z,/]{3,}(\s[A-Z]{2,})?(\s[A-Z]{2,})?:", literal=":"),
    DenyRule("R2", r"[A-Z,^0-9]{3,}/", literal="/"),
    DenyRule("R3", r"END OF (K)?DOR RESPONSE", literal="DOR RESPONSE"),
    DenyRule("R4", r"-{3,}", literal="---"),
    DenyRule("R5", r"10-[0-9]{2}", literal="10-"),
    DenyRule("R6", r"LICENSE:", literal="LICENSE:"),
    DenyRule("R7", r"\*{3,}", literal="***"),
    DenyRule("R8", r"Field Event", literal="Field Event"),
)

# Proposed change: allow apartment numbers like 101/102, and match "license:" case-insensitively.
_AMENDED_RULES = {
    "R2": DenyRule("R2", r"[A-Z]{3,}/", literal="/"),
    "R6": DenyRule("R6", r"(?i)LICENSE:", literal=":"),
}
PROPOSED_DENY_RULES = tuple(
    _AMENDED_RULES.get(rule.rule_id, rule) for rule in DENY_RULES
)


@dataclass(frozen=True)
class AlertRules:
    """Criteria that trigger a notification for a call on the board."""

    urgent_types: Sequence[str] = (
        "BLDGFIRE",
        "BREATHING",
        "CHEST",
        "GASLEAK",
        "MISSING",
        "RESCUE",
        "ROBBERY",
        "UNCONSCIOUS",
    )
    urgent_phrases: Sequence[str] = (
        "not breathing",
        "turning blue",
        "trapped",
        "shots fired",
    )
    many_units: int = 3
    many_agencies: int = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and properties may hold secrets, so ``repr`` omits them.

    ``text_width`` sets the width of text columns in tables that the library creates. If unset,
    Spark picks a type, which in some databases is too narrow for a digest.

    ``binary_collation`` declares that the database sorts text by code point. A cutoff is then
    pushed down as a single comparison, which can use an index.

    ``arrivals`` gives the approximate lower and upper bounds of source row arrival times. An
    extract partitions that range across its connections. If unset, it queries the times first.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_width: int | None = None
    binary_collation: bool = False
    arrivals: Sequence[datetime] | None = None


@dataclass(frozen=True)
class Settings:
    """Refresh cycle settings, including lookback windows, retention and digest formatting.

    ``table_names`` maps logical table names to site-specific names, each of which can refer to a
    table or view in a database or the Spark catalog, or to a staging table.
    """

    call_lookback: timedelta = timedelta(minutes=8)
    comment_lookback: timedelta = timedelta(minutes=8)
    unit_lookback: timedelta = timedelta(minutes=20)
    retention: timedelta = timedelta(hours=2)
    refresh_interval: timedelta = timedelta(seconds=120)
    deny_rules: tuple[DenyRule, ...] = DENY_RULES
    proposed_deny_rules: tuple[DenyRule, ...] = PROPOSED_DENY_RULES
    separator: str = " "
    digest_cap: int = 4000
    alerts: AlertRules = AlertRules()
    database: Database | None = None
    table_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            if isinstance(value, (int, timedelta)) and value <= type(value)(0):
                raise ValueError(f"{setting.name} must be positive, not {value}")

    @property
    def longest_lookback(self) -> timedelta:
        return max(self.call_lookback, self.comment_lookback, self.unit_lookback)

    def name_of(self, table: str) -> str:
        return self.table_names.get(table, table)

    def with_lookback(self, lookback: timedelta) -> Settings:
        """Return a copy with all three lookbacks set to ``lookback``."""
        return replace(
            self,
            call_lookback=lookback,
            comment_lookback=lookback,
            unit_lookback=lookback,
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Read a TOML file whose keys are the field names. Durations are given in seconds."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        defaults = {setting.name: setting.default for setting in fields(cls)}
        if unknown_keys := sorted(values.keys() - defaults.keys()):
            raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
        for name, value in values.items():
            if isinstance(defaults[name], timedelta):
                values[name] = timedelta(seconds=value)
            elif name.endswith("deny_rules"):
                values[name] = tuple(DenyRule(**rule) for rule in value)
            elif name == "alerts":
                values[name] = AlertRules(**value)
            elif name == "database":
                values[name] = Database(**value)
        return cls(**values)


DEFAULTS = Settings()
