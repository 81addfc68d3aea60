"""Generate random synthetic test extracts with a high rate of edge cases.

Values are drawn from small pools to produce duplicate keys, tied timestamps and timestamps on boundaries. Keys are
skewed: the first key in each pool accounts for about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from accountlens.config import REPORT_TIME
from accountlens.sources import schemas

NAMES = [
    "Acme",
    "acme",
    " Acme ",
    "",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "Ünï",
    "￮",
    "😀",
    "null",
]
AMOUNTS = [
    "0",
    "-0.40",
    "-12.50",
    "0.50",
    "99.99",
    "100",
    "100.01",
    "2500",
    "10000.49",
    "10000.50",
    "-1000000.00",
]
PLAN_CODES = [
    "null",
    "NULL",
    "gold_d12_m",
    "x_dm",
    "x_d\nm",
    "goldd12m",
    "Enterprise",
    "platinum",
    "bronze",
    None,
]
REASONS = [
    "Price",
    " price ",
    "PRICE",
    "Duplicate",
    "duplicate",
    "",
    "  ",
    "Ärger",
    "\tPrice",
    "note " * 300,
]
ANCHOR_TIMES = [
    REPORT_TIME,
    REPORT_TIME,
    datetime(2025, 4, 1),
    datetime(2025, 1, 31, 18),
    datetime(2024, 7, 1),
    datetime(2024, 2, 29),
    datetime(2018, 11, 4, 0, 30),
]
DAYS_BACK = [-40, -1, 0, 0, 0, 1, 2, 30, 31, 32, 62, 63, 93, 94, 124, 186, 187, 366]
TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, -1e-6, 1e-6, 1800, 3600, 4500)
]
OUTLIER_TIMES = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2031, 3, 1),
]
# Deliberately malformed values for the nightly delta files, keyed by field index.
BAD_FIELDS = {
    0: ["", r"\N", "-1", "1 ", "١٢", "1" * 19, "1\n"],
    1: ["x", r"\N", "+3"],
    6: ["", "1e3", ".5", "5.", "NaN", "1,5"],
    9: [
        "",
        "2025-02-30 00:00:00.000000",
        "2025-07-01 24:00:00.000000",
        "0000-01-01 00:00:00.000000",
        "2025-07-01",
    ],
}


class _DataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def pick(self, *values):
        """Return one of ``values``, skewed towards the first, or occasionally None."""
        return self.maybe(self.key(values))

    def key(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def time(self) -> datetime:
        if self.random() < 0.01:
            return self.choice(OUTLIER_TIMES)
        return (
            self.choice(ANCHOR_TIMES)
            - timedelta(days=self.choice(DAYS_BACK))
            + self.choice(TIME_OFFSETS)
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        return self.sample(with_duplicates, len(with_duplicates))


def generate_messy_tables(seed: int, num_accounts: int = 120) -> dict[str, list[dict]]:
    """Generate all extracts for ``num_accounts`` accounts, as rows keyed by table name."""
    rng = _DataGenerator(seed)
    account_ids = [f"{'aA'[i % 2]}{i // 2}" for i in range(num_accounts)]
    codes = [*(f"N{i}" for i in range(num_accounts * 2 // 3)), "", " N1", "n1"]
    project_ids = range(num_accounts)
    delta_experiment_ids = range(num_accounts * 14, num_accounts * 16)
    tables = {
        **_generate_crm_tables(rng, account_ids, codes),
        **_generate_billing_tables(rng, codes),
        schemas.PROJECTS: rng.with_copies(
            [
                _generate_project(rng, project_ids, codes)
                for _ in range(num_accounts * 2)
            ]
        ),
        schemas.EXPERIMENTS: rng.with_copies(
            [
                _generate_experiment(rng, i, project_ids)
                for i in range(num_accounts * 15)
            ]
        ),
        schemas.EXPERIMENT_LINES: [
            _generate_delta_line(rng, i, delta_experiment_ids, project_ids)
            for i in range(num_accounts * 4)
        ],
        schemas.REVENUE_ENTRIES: rng.with_copies(
            [
                _generate_revenue_entry(rng, i, account_ids)
                for i in range(num_accounts * 50)
            ]
        ),
    }
    return {
        table: [dict(zip(schemas.COLUMNS[table], row)) for row in rows]
        for table, rows in tables.items()
    }


def _generate_crm_tables(
    rng: _DataGenerator, account_ids: list[str], codes: list[str]
) -> dict[str, list[tuple]]:
    user_ids = ["U7", *(f"U{i}" for i in range(7))]
    referenced_ids = [*account_ids, "unlisted"]

    def generate_account(account_id: str) -> tuple:
        return (
            account_id,
            rng.pick(*NAMES),
            rng.maybe(rng.key(codes), 0.25),
            rng.maybe(rng.choice(codes), 0.7),
            rng.pick(*map(Decimal, rng.sample(AMOUNTS, 3))),
            rng.pick(*user_ids, "gone"),
            rng.pick("I0", "I1", "I2", "I3", "I4", "unlisted"),
            rng.pick("Y", "N", "y"),
            rng.pick(*PLAN_CODES),
            rng.pick("Customer", "Customer", "INTERNAL", "Internal", "Channel partner"),
            rng.pick("EMEA", "AMER", "emea"),
        )

    def generate_opportunity() -> tuple:
        return (
            rng.pick(*referenced_ids),
            rng.maybe(rng.time() - timedelta(days=rng.choice([0, 366]))),
            rng.pick(
                "Closed Won",
                "Closed Won",
                "Closed Lost",
                "Closed Lost",
                "Cancelled",
                "closed won",
            ),
            rng.pick("Vertical Expansion", "Renewal", "New Business"),
            rng.pick("Renewal", "New", "Early renewal", "RENEWAL"),
            rng.maybe(rng.time(), 0.03),
            rng.pick(*REASONS),
            rng.pick("Voluntary", "Gap churn"),
        )

    open_renewals = [
        (
            account_id,
            None,
            "Proposal",
            None,
            "Renewal",
            REPORT_TIME + timedelta(days=days_ahead),
            None,
            None,
        )
        for i, account_id in enumerate([*referenced_ids, None])
        for days_ahead in (i % 4 - 2, i % 7 - 4)
    ]
    roles = (
        "Customer Success Manager",
        "Account Executive",
        "customer success manager",
    )
    return {
        schemas.ACCOUNTS: rng.with_copies(list(map(generate_account, account_ids))),
        schemas.USERS: [
            (user_id, rng.pick(*NAMES), rng.pick("R9", "R0", "R3", "r1"))
            for user_id in user_ids
        ],
        schemas.INDUSTRIES: [
            ("I0", "Retail"),
            ("I1", "Retail"),
            ("I2", "retail"),
            ("I3", None),
            ("I4", "Media"),
        ],
        schemas.TEAM_MEMBERS: rng.with_copies(
            [
                (
                    rng.key(referenced_ids),
                    rng.key([*user_ids, "gone"]),
                    rng.pick(*roles),
                )
                for _ in account_ids * 3
            ]
        ),
        schemas.SUBSCRIPTIONS: rng.with_copies(
            [
                (
                    rng.pick(*referenced_ids),
                    rng.pick(*codes[::-1], "unlisted"),
                    rng.pick(*account_ids),
                )
                for _ in account_ids * 2
            ]
        ),
        schemas.OPPORTUNITIES: rng.with_copies(
            [generate_opportunity() for _ in account_ids * 8]
        )
        + open_renewals,
    }


def _generate_billing_tables(
    rng: _DataGenerator, codes: list[str]
) -> dict[str, list[tuple]]:
    def generate_plan_and_state() -> tuple:
        return rng.pick(14, 5, 9, 7, 3), rng.maybe(rng.choice([1, 2, 2, 3, 4]))

    def generate_change(change_id: int) -> tuple:
        return (
            change_id,
            rng.key([*codes[::2], "new"]),
            *generate_plan_and_state(),
            rng.random() < 0.1,
            rng.time(),
            rng.time(),
        )

    return {
        schemas.PLANS: [(14,), (5,), (9,), (3,)],
        schemas.CUSTOMERS: rng.with_copies(
            [(rng.choice(codes), *generate_plan_and_state()) for _ in codes * 2]
        ),
        schemas.CUSTOMER_CHANGES: rng.with_copies(
            list(map(generate_change, range(len(codes) * 6)))
        ),
    }


def _generate_project(
    rng: _DataGenerator, project_ids: range, codes: list[str]
) -> tuple:
    return (
        rng.key(project_ids),
        rng.pick(*codes, "self-service"),
        rng.pick("web", "web", "web", "web", "Web", "web,ios"),
        rng.pick("Active", "active", "Archived"),
        rng.pick(*range(50)),
        rng.pick(True, False),
        rng.pick(True, False),
        rng.pick(0, 1, 70_000, 70_001, 2**40, rng.randrange(10**6)),
        rng.pick(0, 2**33, 17),
    )


def _generate_experiment(
    rng: _DataGenerator, experiment_id: int, project_ids: range
) -> tuple:
    return (
        experiment_id,
        rng.key(project_ids),
        rng.pick(None, "C1"),
        rng.pick("", "new,returning", ' "quoted" '),
        rng.pick("immediate", "conditional", "manual", "Manual"),
        rng.pick("off", "on"),
        rng.pick(100.0, 0.0, -0.0, 12.5, -3.0),
        rng.pick("Running", "Paused", "Not started", "not started", "running"),
        rng.pick("ab", "multivariate", "multivariate", "multipage", "Multivariate"),
        rng.maybe(rng.time(), 0.03),
    )


def _generate_revenue_entry(
    rng: _DataGenerator, entry_id: int, account_ids: list[str]
) -> tuple:
    month = rng.time() - timedelta(days=31 * rng.choice([0, 1, 2, 12, 25]))
    amount = rng.pick(*map(Decimal, rng.sample(AMOUNTS, 3)))
    recorded_at = month.replace(
        day=1, hour=0, minute=0, second=0, microsecond=0
    ) + timedelta(days=rng.choice([9, 70]))
    return (
        entry_id,
        rng.pick(*account_ids, "unlisted"),
        rng.maybe(month, 0.03),
        amount,
        recorded_at,
    )


def _generate_delta_line(
    rng: _DataGenerator, line_id: int, experiment_ids: range, project_ids: range
) -> tuple:
    def serialize_field(value) -> str:
        if value is None:
            return r"\N"
        return (
            value.isoformat(" ", "microseconds")
            if isinstance(value, datetime)
            else str(value)
        )

    fields = list(
        map(
            serialize_field,
            _generate_experiment(rng, rng.key(experiment_ids), project_ids),
        )
    )
    for field_index, bad_values in BAD_FIELDS.items():
        if rng.random() < 0.06:
            fields[field_index] = rng.choice(bad_values)
    fields = rng.choices(
        [fields, fields[:-1], [*fields, ""], [""]], weights=[30, 1, 1, 1]
    )[0]
    export_day = rng.randrange(1, 6)
    return (
        line_id,
        f"experiments-{export_day}.tsv",
        datetime(2025, 7, export_day, 2),
        rng.maybe("\t".join(fields), 0.02),
    )
