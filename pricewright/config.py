"""Run configuration for the weekly markdown and price-book run.

Every business constant of the run lives here as a frozen dataclass, so a season change or a new
market is a configuration change rather than a code change. Operators turn these values into
native Spark ``Column`` expressions; nothing here touches data.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date


def _months(groups: dict[int, tuple[str, ...]]) -> dict[str, int]:
    """Flatten ``{month: (subcategory, ...)}`` into ``{subcategory: month}``."""
    return {subcat: month for month, subcats in groups.items() for subcat in subcats}


# Peak selling month of each subcategory (lower case) in the spring/summer calendar.
SPRING_SUMMER_MONTHS = _months({
    2: ("scarves", "gloves", "coats"),
    3: ("jackets", "sweatshirts", "knitwear", "pullovers", "boots"),
    4: ("shirts", "dresses", "blazers", "heels", "lace ups", "platforms"),
    5: ("hats", "t-shirts", "tops", "shorts", "polo shirts", "track pants", "slip ons", "flats",
        "sandals", "slides", "loafers"),
    6: ("sunglasses", "swimwear"),
})

# Peak selling month of each subcategory (lower case) in the autumn/winter calendar.
AUTUMN_WINTER_MONTHS = _months({
    9: ("sunglasses", "shorts", "swimwear", "slides"),
    10: ("t-shirts", "tops", "shirts", "sweatshirts", "dresses", "polo shirts", "track pants",
         "blazers", "slip ons", "flats", "sandals", "loafers", "platforms"),
    11: ("hats", "scarves", "gloves", "jackets", "knitwear", "coats", "pullovers", "boots", "heels",
         "lace ups"),
})

SEASONAL = "3. Seasonal"
SEASONAL_NO_MD = "2. Seasonal no MD"
CARRY_OVERS = "1. Carry-Overs"
RESTRICTED = "4. Restricted"


@dataclass(frozen=True)
class GroupGoal:
    """Sell-through goal, end-of-season margin floor and step cap for one season group."""

    eos_st_goal: float | None
    eos_tm: float
    max_reduction: float


@dataclass(frozen=True)
class PacePolicy:
    """Pace policy of an in-season segment: mark down when sell-through lags a linear goal.

    ``months`` maps a lower-cased subcategory to its peak month in ``calendar_year``; selling is
    assumed to start no earlier than the first day of that month. ``season_end`` is the end of
    the segment's own season, over which the goal is spread.
    """

    season: str
    season_end: str
    calendar_year: int
    months: dict[str, int]
    goals: dict[str, GroupGoal]
    default_goal: GroupGoal


@dataclass(frozen=True)
class Rung:
    """One rung of a sell-through ladder.

    Applies to ``group`` when sell-through is below ``st_below`` (or at most ``st_at_most``).
    ``calculated_tm`` of ``None`` means "keep the current gross margin".
    """

    group: str
    calculated_tm: float | None
    max_reduction: float
    st_below: float | None = None
    st_at_most: float | None = None


@dataclass(frozen=True)
class LadderPolicy:
    """Ladder policy of an aged segment; the first matching rung wins, else 0 / 0.

    With ``lift_to_target`` a margin below the rung's target is raised to it; without it the
    margin never rises.
    """

    season: str | None
    rungs: tuple[Rung, ...]
    lift_to_target: bool


@dataclass(frozen=True)
class CoverRule:
    """One carry-over rule: a status, an optional stock condition and a cover band.

    ``cover_above`` / ``cover_below`` bound weeks of cover; ``min_qty`` requires
    ``available_qty > min_qty``. ``calculated_tm`` of ``None`` with ``uplift`` set means
    "current gross margin plus ``uplift``". ``exempt_from_ceiling`` lets the revised margin exceed
    the current gross margin.
    """

    status: str
    calculated_tm: float | None
    max_reduction: float
    cover_above: float | None = None
    cover_below: float | None = None
    min_qty: int | None = None
    uplift: float | None = None
    exempt_from_ceiling: bool = False


@dataclass(frozen=True)
class CarryoverPolicy:
    rules: tuple[CoverRule, ...]
    margin_floor: float = -0.25
    days_in_month: int = 30


@dataclass(frozen=True)
class Market:
    """A reseller market: its reseller and retail books, their wide column names, cost key and
    currency conversion from EUR."""

    name: str
    reseller_book: str
    retail_book: str
    reseller_column: str
    retail_column: str
    cost_key: str
    fx: float


# The nine reseller markets: name, reseller book, retail book, their column names, variable cost
# key and EUR conversion factor.
MARKETS = (
    Market("row1", "09ROW1_AB", "09ROW1", "row1_ab", "row1", "ROW1", 1.0),
    Market("row", "09ROW_AB", "09ROW", "row_ab", "row_", "ROW", 1.0),
    Market("au", "09AU_AB", "09AU", "au_ab", "au", "AU", 1.0),
    Market("kr", "09KR_AB", "09KR", "kr_ab", "kr", "KR", 1.0),
    Market("cn", "09CN_AB", "09CN", "cn_ab", "cn", "CN", 1.0),
    Market("gb", "09GB_AB", "09GB", "gb_ab", "gb", "GB", 0.86),
    Market("us", "09US_AB", "09US", "us_ab", "us", "US", 1.08),
    Market("jp", "09JP_AB", "09JP", "jp_ab", "jp", "JP", 165.0),
    Market("hk", "09HK_AB", "09HKMO", "hk_ab", "hk", "HKMO", 1.0),
)

# The 18 price books the run reads, reseller books first, and the wide column each becomes.
PRICE_BOOK_COLUMNS = (
    ("09ROW1_AB", "row1_ab"), ("09ROW_AB", "row_ab"), ("09AU_AB", "au_ab"), ("09KR_AB", "kr_ab"),
    ("09CN_AB", "cn_ab"), ("09GB_AB", "gb_ab"), ("09US_AB", "us_ab"), ("09JP_AB", "jp_ab"),
    ("09HK_AB", "hk_ab"),
    ("09ROW1", "row1"), ("09ROW", "row_"), ("09AU", "au"), ("09KR", "kr"), ("09CN", "cn"),
    ("09GB", "gb"), ("09US", "us"), ("09JP", "jp"), ("09HKMO", "hk"),
)
PRICE_BOOKS = tuple(book for book, _ in PRICE_BOOK_COLUMNS)


def _new_season_policy() -> PacePolicy:
    # New-season goals: sell-through goal, margin floor, weekly step cap.
    return PacePolicy(
        season="SS26", season_end="2026-05-01", calendar_year=2026, months=SPRING_SUMMER_MONTHS,
        goals={SEASONAL: GroupGoal(0.60, 0.0, 0.05), SEASONAL_NO_MD: GroupGoal(0.55, 0.10, 0.05)},
        default_goal=GroupGoal(None, 0.10, 0.05),
    )


def _current_season_policy() -> PacePolicy:
    # Current-season goals: sell-through goal, margin floor, weekly step cap.
    return PacePolicy(
        season="AW25", season_end="2026-04-01", calendar_year=2025, months=AUTUMN_WINTER_MONTHS,
        goals={SEASONAL: GroupGoal(0.85, -0.05, 0.10), SEASONAL_NO_MD: GroupGoal(0.75, 0.05, 0.10)},
        default_goal=GroupGoal(None, 0.05, 0.10),
    )


def _last_season_policy() -> LadderPolicy:
    # Last-season ladder: (group, sell-through bound, target margin, step limit).
    return LadderPolicy(season="SS25", lift_to_target=False, rungs=(
        Rung(SEASONAL, -0.15, -0.15, st_below=0.30),
        Rung(SEASONAL, -0.13, -0.10, st_below=0.60),
        Rung(SEASONAL, -0.10, -0.10, st_below=0.95),
        Rung(SEASONAL, None, 0.0, st_at_most=1.0),
        Rung(SEASONAL_NO_MD, -0.07, -0.10, st_below=0.25),
        Rung(SEASONAL_NO_MD, -0.05, -0.10, st_below=0.40),
        Rung(SEASONAL_NO_MD, -0.02, -0.10, st_below=0.85),
        Rung(SEASONAL_NO_MD, None, 0.0, st_at_most=1.0),
    ))


def _old_season_policy() -> LadderPolicy:
    # Older-season ladder: (group, sell-through bound, target margin, step limit).
    return LadderPolicy(season=None, lift_to_target=True, rungs=(
        Rung(SEASONAL, -0.35, -0.15, st_below=0.30),
        Rung(SEASONAL, -0.30, -0.15, st_below=0.60),
        Rung(SEASONAL, -0.25, -0.10, st_below=0.95),
        Rung(SEASONAL, None, 0.0, st_at_most=1.0),
        Rung(SEASONAL_NO_MD, -0.25, -0.15, st_below=0.25),
        Rung(SEASONAL_NO_MD, -0.20, -0.10, st_below=0.40),
        Rung(SEASONAL_NO_MD, -0.15, -0.10, st_below=0.85),
        Rung(SEASONAL_NO_MD, None, 0.0, st_at_most=1.0),
    ))


def _carryover_policy() -> CarryoverPolicy:
    # Carry-over rules in order: status, stock condition, cover band, target margin, step limit.
    return CarryoverPolicy(rules=(
        CoverRule("Existing CO", 0.05, -0.10, cover_above=56, min_qty=2),
        CoverRule("Existing CO", 0.15, -0.10, cover_above=36, min_qty=2),
        CoverRule("Existing CO", None, 0.05, cover_below=20, uplift=0.05, exempt_from_ceiling=True),
        CoverRule("New CO", 0.05, -0.10, cover_above=56, min_qty=2),
        CoverRule("New CO", 0.15, -0.10, cover_above=36, min_qty=2),
        CoverRule("New CO", None, 0.05, cover_below=20, uplift=0.05),
        CoverRule("LS Existing CO", 0.0, -0.10, cover_above=56, min_qty=2),
        CoverRule("LS Existing CO", 0.05, -0.10, cover_above=36, min_qty=2),
        CoverRule("LS New CO", -0.05, -0.10, cover_above=56),
        CoverRule("LS New CO", 0.0, -0.10, cover_above=36),
        CoverRule("Discontinued CO", -0.20, -0.15, cover_above=56),
        CoverRule("Discontinued CO", -0.15, -0.15, cover_above=36),
    ))


@dataclass(frozen=True)
class RunConfig:
    """Everything one weekly run depends on besides its input tables."""

    calc_date: str = "2026-02-03"
    new: PacePolicy = field(default_factory=_new_season_policy)
    current: PacePolicy = field(default_factory=_current_season_policy)
    last: LadderPolicy = field(default_factory=_last_season_policy)
    old: LadderPolicy = field(default_factory=_old_season_policy)
    carryover: CarryoverPolicy = field(default_factory=_carryover_policy)
    # Catalogue filters: a future season, the restricted group and blocked brands drop out.
    blocked_season: str = "AW26"
    restricted_group: str = RESTRICTED
    blocked_brands: tuple[str, ...] = ("Torvane Outlet",)
    carryover_season: str = "CO"
    min_age_days: int = 14
    # Channel pricing: VAT divisor of list prices, CE surcharge bands.
    vat: float = 1.22
    ce_band_limit: float = 600.0
    ce_low_factor: float = 1.01
    ce_low_add: float = 7.5
    ce_high_add: float = 17.0
    # Brands whose cluster is "reduced"; empty by default, so every brand is "normal".
    reduced_brands: tuple[str, ...] = ()
    protected_ideal_tm: float = 0.30
    default_ideal_tm: float = 0.25
    # Reseller pricing.
    reseller_margin_offset: float = 0.05
    reseller_retail_share: float = 0.85
    reseller_sale_marker: str = "dded"
    # A NULL first sale flag hides a marker in the second (the established test); False gives a
    # plain OR over the three flags.
    reseller_flags_null_masks: bool = True
    reseller_segments: tuple[str, ...] = ("new", "current", "carryover", "old")
    markets: tuple[Market, ...] = MARKETS
    # End of the period over which pace segments spread their margin; None means the current
    # season's end, for the new season too.
    burn_end_date: str | None = None
    # Restricted-category margin floor: margin of this share of list price.
    restricted_floor_share: float = 0.8
    # Previous-run ratchet: a missing archived price counts as this.
    ratchet_missing_price: float = 100000.0
    ratchet_carryovers: bool = False

    @property
    def calc_day(self) -> date:
        return date.fromisoformat(self.calc_date)

    @property
    def segment_seasons(self) -> dict[str, str]:
        return {"new": self.new.season, "current": self.current.season, "last": self.last.season}

    def with_calc_date(self, calc_date: str) -> "RunConfig":
        return replace(self, calc_date=calc_date)


@dataclass(frozen=True)
class RestrictedOverride:
    """Optional override of deeply discounted restricted-category prices."""

    label: str = "4. Restricted Categories"
    share: float = 0.2
    ce_add: float = 15.0
