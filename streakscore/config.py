"""Parameters of a start/stop-rule analysis.

Everything a user would otherwise edit by hand lives here as frozen
dataclasses: the age bands used for norms, the designated run lengths and the
coverage targets used to choose them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class AgeBand:
    """One inclusive age band in months; ``lo=None`` means no lower bound."""

    label: str
    lo: float | None
    hi: float


# The norm bands in months, lowest first: label, lower bound, upper bound.
# Both bounds are inclusive; the first band has no lower bound.
DEFAULT_BANDS: tuple[AgeBand, ...] = (
    AgeBand("0-0 to 1-11", None, 23),
    AgeBand("2-0 to 3-11", 24, 47),
    AgeBand("4-0 to 5-11", 48, 71),
    AgeBand("6-0+", 72, 258),
)


@dataclass(frozen=True)
class RuleLengths:
    """Designated run lengths.

    ``x`` is the run of correct answers that marks a start item; the start
    rule (and the basal) needs ``x + 1`` in a row.  ``y`` is the run of misses;
    the stop rule (and the ceiling) needs ``y + 1`` in a row.
    """

    x: int = 4
    y: int = 4

    def __post_init__(self) -> None:
        if self.x < 1 or self.y < 1:
            raise ValueError("run lengths must be at least 1")

    @property
    def start_rule(self) -> int:
        return self.x + 1

    @property
    def stop_rule(self) -> int:
        return self.y + 1


@dataclass(frozen=True)
class AnalysisConfig:
    """Everything an analysis needs besides the data."""

    bands: tuple[AgeBand, ...] = DEFAULT_BANDS
    rules: RuleLengths = field(default_factory=RuleLengths)
    # Share of cases (percent) whose recovery run or ceiling gap a chosen run
    # length should cover.
    coverage_pct: int = 90
    # Share of a band's cases (percent) allowed to start below the band's
    # recommended start item.
    start_pct: int = 10


DEFAULT_CONFIG = AnalysisConfig()

# Column names of the canonical long response table.
CASE = "case_id"
POS = "pos"
ITEM = "item"
RESPONSE = "response"
AGE = "age_months"
STRATUM = "stratum"
