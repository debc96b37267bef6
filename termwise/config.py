"""Parameters and business rules for a report run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class CreditBand:
    """An inclusive range of earned credits. The last band has no upper bound."""

    label: str
    class_year: str
    low: Decimal
    high: Decimal | None


@dataclass(frozen=True)
class ReportConfig:
    """Report settings that a registrar can configure.

    The defaults reproduce the published report, including its known misspellings and credit band
    gaps, so that figures stay comparable. Use `corrected` to fix them.
    """

    year: int = 2021
    as_of: date = field(default_factory=date.today)
    cohort_floor: int = 202060

    degree_credits: int = 180
    credits_per_term: int = 15

    # Description prefixes that select reporting terms in `year` and the prior year, respectively.
    reporting_seasons: tuple[str, ...] = ("Fall", "Winter", "Ppring")
    carried_over_seasons: tuple[str, ...] = ("Summer",)
    # Season digits of the terms in which a full-time student is expected to enroll.
    regular_seasons: tuple[str, ...] = ("10", "30", "90")

    bachelor_degrees: tuple[str, ...] = ("BA", "BS")
    masters_levels: tuple[str, ...] = ("GE",)
    past_year_status: str = "DW"
    career_subject: str = "CAR"
    career_course_number: str = "218"

    # Partnerships whose students get a milestone and whose projections include summer terms.
    transfer_partnerships: tuple[str, ...] = (
        "Non-Partnership",
        "NCE Partnerships",
        "Day Time",
        "Helix Online",
        "University Online",
    )
    # (group, member partnerships) pairs used to roll up partnerships on the roster.
    partnership_groups: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("Transfer", ("Non-partnership", "NCE Partnerships", "Day Time")),
        ("University Online", ("Helix Online", "University Online")),
    )
    # (raw, canonical) spelling pairs, applied to enrollments and to every rule.
    partnership_spellings: tuple[tuple[str, str], ...] = ()

    credit_bands: tuple[CreditBand, ...] = (
        CreditBand("< 45", "Freshman", Decimal("0"), Decimal("44.9")),
        CreditBand("45 - 89.9", "Sophomore", Decimal("45"), Decimal("89.9")),
        CreditBand("90 - 134.9", "Junior", Decimal("90"), Decimal("134.9")),
        CreditBand(">= 135", "Senior", Decimal("135"), None),
    )
    # Whether each band extends to the next band's lower bound instead of ending at its `high`.
    close_band_gaps: bool = False

    def __post_init__(self) -> None:
        if self.credits_per_term <= 0:
            raise ValueError(
                f"credits_per_term must be positive, not {self.credits_per_term}"
            )
        lower_bounds = [band.low for band in self.credit_bands]
        if len(lower_bounds) < 2 or lower_bounds != sorted(set(lower_bounds)):
            raise ValueError(
                "credit_bands must hold at least two bands, in ascending order"
            )

    def respelled(self, partnerships: Iterable[str]) -> tuple[str, ...]:
        """Normalize partnership names using `partnership_spellings`."""
        spellings = dict(self.partnership_spellings)
        return tuple(spellings.get(name, name) for name in partnerships)

    def as_written(self, partnerships: Iterable[str]) -> tuple[str, ...]:
        """Return every raw spelling that normalizes to one of the given partnerships."""
        canonical_names = self.respelled(partnerships)
        spellings = dict(self.partnership_spellings)
        candidates = dict.fromkeys([*canonical_names, *spellings])
        return tuple(
            name for name in candidates if spellings.get(name, name) in canonical_names
        )

    def corrected(self) -> ReportConfig:
        """Return a copy with the misspellings, band gaps and graduate level code fixed."""
        return replace(
            self,
            reporting_seasons=("Fall", "Winter", "Spring"),
            partnership_spellings=(
                ("Non-partnership", "Non-Partnership"),
                ("Helix online", "Helix Online"),
            ),
            close_band_gaps=True,
            masters_levels=("GE", "GR"),
        )


# Config for academic year 2021 as of mid-February. Queries default to this rather than the
# current date, so that runs without parameters are reproducible.
WINTER_2021 = ReportConfig(as_of=date(2021, 2, 15))
