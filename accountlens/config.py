"""Business configuration: report time, cohort rules and top-coding limits."""

import tomllib
from dataclasses import dataclass
from datetime import datetime

# Snapshot time of the extracts. Like all their timestamps, it is timezone-naive and interpreted as UTC.
REPORT_TIME = datetime(2025, 6, 30, 12)
REPORT_MONTH = REPORT_TIME.date().replace(day=1)

# Billing state codes. An overdue customer still counts as paying.
STATE_NAMES = {1: "active", 2: "churned", 3: "trial", 4: "overdue", 5: "paused"}
PAYING_STATES = (1, 4)
CHURNED_STATES = (2,)

# Experiments are grouped by age into six 31-day buckets.
AGE_BUCKETS = 6
AGE_BUCKET_DAYS = 31

# A customer that creates more experiments than this is a heavy user.
MAX_LIGHT_EXPERIMENTS_PER_MONTH = 3


@dataclass(frozen=True)
class Territory:
    """A sales territory: the accounts served by staff in certain roles, plus one owner's accounts in a region."""

    role_ids: tuple[str, ...] = ("R0", "R1", "R2", "R3")
    owner_id: str = "U7"
    region: str = "EMEA"


@dataclass(frozen=True)
class CohortRules:
    """Rules that select the accounts included in the reports.

    Patterns use SQL ``LIKE`` syntax and omit the first letter to match both capitalisations.
    """

    covered_plans: tuple[int, ...] = (14, 5, 9, 7)
    plan_code_patterns: tuple[str, ...] = (
        "null",
        r"%\_d%_m%",
        "%nterprise%",
        "%latinum%",
    )
    excluded_type_patterns: tuple[str, ...] = ("%nternal%", "%artner%")
    territory: Territory = Territory()


@dataclass(frozen=True)
class TopCodeLimits:
    """Thresholds above which the churn report top-codes values, so that outliers do not distort its charts."""

    count: int = 20
    monthly_rate: int = 40
    mrr: int = 10_000
    mrr_label: str = "11000"


DEFAULT_RULES = CohortRules()
DEFAULT_TOP_CODES = TopCodeLimits()


def load_rules(path: str) -> CohortRules:
    """Load rules from the ``[cohort]`` and ``[territory]`` tables of a TOML file, using defaults for missing keys."""
    return CohortRules(
        **_load_settings(path, "cohort"),
        territory=Territory(**_load_settings(path, "territory")),
    )


def load_top_codes(path: str) -> TopCodeLimits:
    """Load limits from the ``[top_codes]`` table of a TOML file, using defaults for missing keys."""
    return TopCodeLimits(**_load_settings(path, "top_codes"))


def _load_settings(path: str, section: str) -> dict[str, object]:
    with open(path, "rb") as file:
        settings = tomllib.load(file).get(section, {})
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }
