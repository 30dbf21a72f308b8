"""Planning settings.

Every value the plans depend on (planning date, demand windows, brand codes,
branch successions, thresholds) lives in one frozen `Policy`. The two presets,
`NATIONAL` and `REGIONAL`, hold the settings of the national stock analysis
and of the regional purchase-order suggestion. Windows and months are derived
from `as_of` or the launch month unless overridden.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


def month_first(d: date) -> date:
    return d.replace(day=1)


def add_months(d: date, n: int) -> date:
    m = d.year * 12 + (d.month - 1) + n
    return date(m // 12, m % 12 + 1, 1)


def month_last(d: date) -> date:
    return add_months(d, 1) - timedelta(days=1)


# Brand names as the product master spells them, with the code a distributor's
# brand text uses for each.
BRAND_CODES = (
    ("KAVEX", "KVX"),
    ("LUMARA", "LMA"),
    ("ORBELLE", "ORB"),
    ("FENNIQ", "FN"),
    ("BRIZO", "BZ"),
)

# Predecessor branch -> successor branch whose sales history it continues.
BRANCH_SUCCESSORS = (
    ("CV LORADENT JAYA - HARBOR CITY", "PT ZELVORA NIAGA - HARBOR CITY"),
    ("PT QUASTIRA DAGANG - WEST RIDGE", "PT BELMARO SUPLAI - WEST RIDGE"),
)

# Brand name -> column of the wide target table holding that brand's target.
TARGET_COLUMNS = (
    ("KAVEX", "kavex_target"),
    ("LUMARA", "lumara_target"),
    ("ORBELLE", "orbelle_target"),
)

# Supply statuses under which no purchase order is suggested.
BLOCKED_STATUSES = ("DISCONTINUED", "STOP PO", "OOS")

# Assortment tiers by demand rank: (tier name, number of SKUs, cover weeks).
TIERS = (
    ("Must Have SKU", 16, 8.0),
    ("Best Selling SKU", 30, 6.0),
    ("Popular SKU", 66, 4.0),
)
OTHER_TIER = ("Others SKU", 4.0)

# Launch SKUs whose orders before their release date are not launch orders.
LAUNCH_EXCLUDED_SKUS = ("KVX-227", "KVX-228", "KVX-229", "KVX-230")


@dataclass(frozen=True)
class Policy:
    as_of: date = date(2025, 11, 20)
    # Month whose launch quota is split; the demand windows are the three full
    # months before it (recent) and the three before those (prior).
    launch_month: date | None = None
    recent_window: tuple[date, date] | None = None
    prior_window: tuple[date, date] | None = None
    brand_codes: tuple[tuple[str, str], ...] = BRAND_CODES
    successors: tuple[tuple[str, str], ...] = BRANCH_SUCCESSORS
    target_columns: tuple[tuple[str, str], ...] = TARGET_COLUMNS
    blocked_statuses: tuple[str, ...] = BLOCKED_STATUSES
    missing_status: str | None = "UNAVAILABLE"
    # Brand whose recent sales are subtracted from reported stock, and whose
    # launch quota is split by demand share.
    launch_brand: str = "KAVEX"
    launch_excluded_skus: tuple[str, ...] = LAUNCH_EXCLUDED_SKUS
    launch_release: date | None = date(2025, 11, 12)
    # Target month relative to the as_of month (-1: the previous month).
    target_month_offset: int = -1
    overstock_weeks: float = 24.0
    headroom_extra_weeks: float = 2.0
    headroom_tiers: tuple[str, ...] | None = ("MUST HAVE SKU", "BEST SELLING SKU")
    max_pack: int = 50
    tiers: tuple[tuple[str, int, float], ...] = TIERS
    other_tier: tuple[str, float] = OTHER_TIER
    # Regional plan output filter: region substrings and one brand.
    report_regions: tuple[str, ...] = ()
    report_brand: str | None = None

    @property
    def as_of_month(self) -> date:
        return month_first(self.as_of)

    @property
    def launch(self) -> date:
        return self.launch_month or self.as_of_month

    @property
    def recent(self) -> tuple[date, date]:
        if self.recent_window:
            return self.recent_window
        start = add_months(self.launch, -3)
        return start, month_last(add_months(self.launch, -1))

    @property
    def prior(self) -> tuple[date, date]:
        if self.prior_window:
            return self.prior_window
        start = add_months(self.launch, -6)
        return start, month_last(add_months(self.launch, -4))

    @property
    def previous_month(self) -> date:
        return add_months(self.as_of_month, -1)

    @property
    def target_month(self) -> date:
        return add_months(self.as_of_month, self.target_month_offset)

    @property
    def month_end(self) -> date:
        return month_last(self.as_of)

    def with_(self, **kw) -> Policy:
        return replace(self, **kw)


# National stock analysis: all five brands, branch successions, targets.
NATIONAL = Policy()

# Regional purchase-order suggestion: three brands, no successions, no
# launch-order exclusions, no missing-status default, two regions, one brand.
REGIONAL = Policy(
    brand_codes=BRAND_CODES[:3],
    successors=(),
    missing_status=None,
    launch_excluded_skus=(),
    launch_release=None,
    report_regions=("HARBOR CITY", "WEST RIDGE"),
    report_brand="KAVEX",
)
