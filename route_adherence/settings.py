"""The business rules, read from ``spark.route_adherence.*`` properties of the session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.route_adherence."


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return a library setting from the session config, or None if it is unset."""
    return spark.conf.get(CONF_PREFIX + name, None)


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


@dataclass(frozen=True)
class Rules:
    """Rules for classifying visits as done and for formatting metrics and phone numbers.

    Attributes:
        valid_checkins: Check-in types that mark a visit as done, matched exactly.
        area_order: Areas listed first in reports, matched case-insensitively.
        low_band: Percentages below this threshold are in the lowest band.
        high_band: Percentages at or above this threshold are in the highest band.
        country_code: Dialling code prepended to national phone numbers.
        entries_per_message: If set, reports with more areas or collaborators than this are split across messages.
        preview_only: Forces preview mode on every run, so a staging environment cannot write to an outbox.
        override_phone: If set, every run addresses all its envelopes to this number.
        watched_groups, watched_chains: If either is non-empty, they override the ``watch_list`` table.
    """

    valid_checkins: tuple[str, ...] = ("Manual", "Manual e GPS")
    area_order: tuple[str, ...] = ("Centro Norte", "Filial", "Grandes Redes", "Trad")
    low_band: int = 70
    high_band: int = 90
    country_code: str = "55"
    entries_per_message: int | None = None
    preview_only: bool = False
    override_phone: str | None = None
    watched_groups: tuple[str, ...] = ()
    watched_chains: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.low_band > self.high_band:
            raise ValueError(
                f"low_band {self.low_band} is above high_band {self.high_band}"
            )
        if not self.country_code.isdigit():
            raise ValueError(
                f"country_code must be digits only, not {self.country_code!r}"
            )
        if self.entries_per_message is not None and self.entries_per_message < 1:
            raise ValueError(
                f"entries_per_message must be at least 1, not {self.entries_per_message}"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> Rules:
        """Load the rules from the session config, using defaults for unset properties."""
        properties = {
            "valid_checkins": ("validCheckins", _parse_names),
            "area_order": ("areaOrder", _parse_names),
            "low_band": ("lowBand", int),
            "high_band": ("highBand", int),
            "country_code": ("countryCode", str),
            "entries_per_message": ("entriesPerMessage", int),
            "preview_only": ("previewOnly", _parse_bool),
            "override_phone": ("overridePhone", str),
            "watched_groups": ("watchedGroups", _parse_names),
            "watched_chains": ("watchedChains", _parse_names),
        }
        overrides = {
            field: parse(value)
            for field, (name, parse) in properties.items()
            if (value := get_setting(spark, name)) is not None
        }
        return cls(**overrides)


DEFAULT_RULES = Rules()
