"""Validated report parameters: the age bands with their rates and the aging spec."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

SIDES = ("AR", "AP")
KINDS = ("invoice", "other", "cash", "refund")
# Report order of the four kinds of open item.
KIND_RANK = {"invoice": 1, "other": 2, "cash": 3, "refund": 4}

# Rates are stored as decimal(14,10); wider rates would make band interest inexact.
RATE_PRECISION, RATE_SCALE = 14, 10


@dataclass(frozen=True)
class Band:
    """One age band: items older than the previous bound and at most ``upper`` days old.

    ``upper`` None means no upper limit and is allowed on the last band only.
    """

    label: str
    upper: int | None
    rate: Decimal = Decimal("0")

    def __post_init__(self):
        rate = Decimal(str(self.rate))
        quantized = rate.quantize(Decimal(1).scaleb(-RATE_SCALE))
        if quantized != rate or abs(rate) >= Decimal(10) ** (RATE_PRECISION - RATE_SCALE):
            raise ValueError(f"rate {rate} does not fit decimal({RATE_PRECISION},{RATE_SCALE})")
        object.__setattr__(self, "rate", rate)


# The default scheme: 30, 60, 90 days and older, with the default interest rates.
DEFAULT_BANDS = (
    Band("0-30", 30, Decimal("0.01")),
    Band("31-60", 60, Decimal("0.02")),
    Band("61-90", 90, Decimal("0.03")),
    Band(">90", None, Decimal("0.05")),
)


def validate_bands(bands) -> tuple[Band, ...]:
    """Drop blank labels and require rising bounds with only the last band open."""
    kept = tuple(b for b in bands if b.label is not None and str(b.label).strip() != "")
    if not kept:
        raise ValueError("at least one band is needed")
    previous = None
    for i, band in enumerate(kept):
        if band.upper is None:
            if i != len(kept) - 1:
                raise ValueError("only the last band may be open")
            continue
        if previous is not None and band.upper <= previous:
            raise ValueError("band bounds must rise")
        previous = band.upper
    return kept


@dataclass(frozen=True)
class AgingSpec:
    """Parameters of an aging report.

    ``as_of`` is the report date; the cut is the midnight after it. ``basis`` is ``"due"``
    (age from the due date) or ``"bill"`` (age from the bill date).

    ``affiliation`` (affiliation id, root organisation) keeps its member organisations.
    ``org_grants`` (org_id) and ``party_grants`` (party_type, party_id) are tables of what the
    caller may see; None means no access rules, an empty table that nothing may be seen.
    ``multi_org`` False is single-organisation mode, which turns both intercompany scopes on.
    """

    as_of: dt.date = dt.date(2024, 6, 30)
    basis: str = "due"
    include_unapproved: bool = False
    locale: int = 2052
    bands: tuple = DEFAULT_BANDS
    by_base_currency: bool = False
    settle_orgs: tuple = ()
    party_type: str | None = None
    party_from: str | None = None
    party_to: str | None = None
    currency_id: int | None = None
    department: str | None = None
    internal: bool = False
    external: bool = False
    account_system: int | None = None
    where: object = None
    affiliation: tuple | None = None
    org_grants: object = None
    party_grants: object = None
    multi_org: bool = True

    def __post_init__(self):
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))
        if isinstance(self.as_of, dt.datetime):
            object.__setattr__(self, "as_of", self.as_of.date())
        if self.basis not in ("due", "bill"):
            raise ValueError("basis is 'due' or 'bill'")
        object.__setattr__(self, "bands", validate_bands(self.bands))

    @property
    def cut(self) -> dt.datetime:
        """Midnight after the report date: everything strictly before it counts."""
        return dt.datetime.combine(self.as_of + dt.timedelta(days=1), dt.time())
