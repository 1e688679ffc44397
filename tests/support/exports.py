"""Small CRM exports for tests. All names, addresses and text are synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dealwright.sources.schemas import COLUMNS

TODAY = date(2025, 6, 30)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(days_ago: int) -> date:
    return TODAY - timedelta(days_ago)


def timestamp_days_ago(days_ago: int, time_of_day: time = time(12)) -> datetime:
    return datetime.combine(day(days_ago), time_of_day)


COLUMN_DEFAULTS = {
    "sales_reps": {
        "name": "Rep",
        "email": "r@example.com",
        "region": "EMEA",
        "hire_date": day(900),
        "is_active": True,
    },
    "accounts": {
        "account_name": "Company",
        "region": "EMEA",
        "owner_rep_id": 1,
        "created_at": timestamp_days_ago(900),
    },
    "contacts": {"account_id": 1, "created_at": timestamp_days_ago(900)},
    "leads": {
        "created_at": timestamp_days_ago(10),
        "source": "inbound",
        "contact_id": 1,
        "account_id": 1,
        "owner_rep_id": 1,
        "status": "New",
        "status_changed_at": timestamp_days_ago(10),
    },
    "deals": {
        "deal_name": "Deal",
        "account_id": 1,
        "owner_rep_id": 1,
        "deal_type": "New Business",
        "product_tier": "Growth",
        "stage": "Prospecting",
        "probability_pct": 10,
        "expected_close_date": day(-30),
        "created_at": timestamp_days_ago(10),
        "stage_changed_at": timestamp_days_ago(10),
        "is_closed": False,
        "is_won": False,
    },
    "deal_stage_history": {
        "deal_id": 1,
        "changed_at": timestamp_days_ago(10),
        "change_type": "created",
        "to_stage": "Prospecting",
        "probability_pct": 10,
        "expected_close_date": day(-30),
        "owner_rep_id": 1,
    },
    "activities": {
        "activity_at": timestamp_days_ago(5),
        "activity_type": "email",
        "direction": "outbound",
        "rep_id": 1,
        "account_id": 1,
    },
    "stored_briefings": {
        "deal_id": 1,
        "deal_name": "Deal",
        "generated_on": day(1),
        "model": "scribe",
    },
    "export_info": {},
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write an export table to Parquet, filling in defaults for missing required columns."""
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in COLUMNS[table].items()}
    )
    assert all(row.keys() <= COLUMNS[table].keys() for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([COLUMN_DEFAULTS[table] | row for row in rows], schema),
        path,
    )


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Write an export as of `TODAY` and return its path. Omitted tables are written empty."""
    tables = {"export_info": [{"data_through": TODAY}]} | tables
    for table in COLUMNS:
        write_table(export_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(export_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate export tables with a high proportion of edge cases.

    Includes out-of-order and future dates, contradictory flags, negative and sparse IDs,
    orphaned foreign keys, duplicate rows, and category values that need escaping in SQL.
    """
    generator = _RandomDataGenerator(seed)
    leads = [generator.lead(lead_id) for lead_id in range(150)]
    deals = [generator.deal(deal_id) for deal_id in range(-5, 175)]
    history = [
        generator.change(deal, index)
        for deal in deals
        for index in range(generator.randrange(8))
    ]
    activities = [
        generator.activity(lead, "lead_id")
        for lead in leads
        for _ in range(generator.randrange(8))
    ]
    activities += [
        generator.activity(deal, "deal_id")
        for deal in deals
        for _ in range(generator.randrange(14))
    ]
    return {
        "sales_reps": [generator.rep(rep_id) for rep_id in range(6)],
        "accounts": [generator.account(account_id) for account_id in range(60)],
        "contacts": [generator.contact(contact_id) for contact_id in range(120)],
        "leads": leads,
        "deals": deals,
        "deal_stage_history": generator.logged(history, "history_id", spacing=300_001),
        "activities": generator.logged(activities, "activity_id", spacing=1),
        "stored_briefings": [generator.briefing(entry_id) for entry_id in range(250)],
    }


class _RandomDataGenerator(random.Random):
    OPEN_STAGES = ("Prospecting", "Qualified", "Demo", "Proposal", "Negotiation")
    DEAL_DURATIONS = (-4, 0, 1, 12, 30, 31, 55, 90, 130)

    def one_of(self, *values):
        return self.choice(values)

    def moment(self, days_ago: int) -> datetime:
        return timestamp_days_ago(
            days_ago, self.one_of(time.min, time.max, time(9, 30))
        )

    def id_below(self, count: int) -> int:
        """Return a skewed foreign key: 0 about a third of the time, and occasionally a nonexistent ID."""
        return (
            0 if self.random() < 1 / 3 else self.randrange(count + max(1, count // 20))
        )

    def amount(self) -> float | None:
        return self.one_of(
            None,
            0.0,
            -250.5,
            1000.5,
            4e9,
            *(round(self.uniform(1e3, 9e4), 2) for _ in range(12)),
        )

    def rep(self, rep_id: int) -> dict:
        termination_date = self.one_of(None, day(40))
        hire_date = day(self.one_of(700, -3))
        return {
            "rep_id": rep_id,
            "hire_date": hire_date,
            "termination_date": termination_date,
            "is_active": rep_id != 2,
        }

    def account(self, account_id: int) -> dict:
        return {
            "account_id": account_id,
            "account_name": self.one_of(
                " Acme ", "\tAcme", "\N{IDEOGRAPHIC SPACE}Bolt\N{NO-BREAK SPACE}", ""
            ),
            "domain": self.one_of(None, " ACME.example "),
            "industry": self.one_of(
                None, "Retail", "retail", "O'Hare; ${env:HOME} \\ %s", "", "Unknown"
            ),
            "employee_count": self.one_of(None, 0, 199, 200, 1999, 2000),
            "size_band": self.one_of(None, None, "SMB", "Enterprise", "Micro_1"),
            "region": self.one_of("EMEA", "APAC"),
            "owner_rep_id": self.id_below(6),
        }

    def contact(self, contact_id: int) -> dict:
        return {
            "contact_id": contact_id,
            "account_id": self.id_below(8),
            "first_name": self.one_of(
                None,
                "",
                " ",
                "Zoé",
                "ZOÉ\N{NO-BREAK SPACE}",
                "Zoe\N{COMBINING ACUTE ACCENT}",
            ),
            "last_name": self.one_of(None, "Ito", " ito", "Ito\t"),
            "email": self.one_of(None, " Z@Example.test"),
            "phone": self.one_of(None, None, "", "555 01", "555 02"),
            "job_title": self.one_of(
                None, None, "Buyer", "\N{FULLWIDTH TILDE}", "\N{ROCKET}"
            ),
            "seniority": self.one_of(None, None, "VP", "Manager"),
            "created_at": self.moment(self.one_of(600, 601)),
        }

    def lead(self, lead_id: int) -> dict:
        days_ago = self.one_of(
            self.randrange(-3, 130),
            self.randrange(400),
            self.one_of(59, 60, 61, 119, 120, 121, 180),
        )
        return {
            "lead_id": lead_id,
            "created_at": self.moment(days_ago),
            "source": self.one_of("inbound", "event", "web_form"),
            "contact_id": self.id_below(120),
            "account_id": self.id_below(60),
            "owner_rep_id": self.id_below(6),
            "status": self.one_of(
                "New",
                "Working",
                "Converted",
                "Converted",
                "Disqualified",
                "Nurture",
                "new",
            ),
            "status_changed_at": self.moment(
                days_ago - self.one_of(-2, 0, 1, 5, 20, 70)
            ),
            "disqualify_reason": self.one_of(None, "", "No budget"),
            "converted_deal_id": self.one_of(None, self.id_below(175)),
        }

    def state(self, days_ago: int) -> dict:
        return {
            "amount_usd": self.amount(),
            "probability_pct": self.one_of(0, 15, 30, 50, 70, 100),
            "expected_close_date": day(
                days_ago - self.one_of(-200, 0, 30, 31, 90, 300)
            ),
            "owner_rep_id": self.id_below(6),
        }

    def deal(self, deal_id: int) -> dict:
        recent_days_ago = self.randrange(-3, 40)
        days_ago = self.one_of(
            recent_days_ago,
            self.randrange(420),
            self.randrange(420),
            self.one_of(199, 200, 289, 290),
        )
        stage = (
            self.one_of(self.choice(self.OPEN_STAGES), "Closed Won", "Closed Lost")
            if deal_id % 25
            else "On Hold"
        )
        is_closed = stage.startswith("Closed") != (self.random() < 0.1)
        has_closed_at = is_closed != (self.random() < 0.1)
        return self.state(days_ago) | {
            "deal_id": deal_id,
            "deal_name": f'Deal "{deal_id}"',
            "account_id": self.id_below(60),
            "primary_contact_id": self.one_of(None, self.id_below(120)),
            "deal_type": self.one_of(
                "New Business", "New Business", "Expansion", "Renewal"
            ),
            "source": self.one_of(None, "inbound", "event"),
            "product_tier": (
                self.one_of("Starter", "Growth")
                if deal_id % 40
                else f"Custom {deal_id}"
            ),
            "stage": stage,
            "created_at": self.moment(days_ago),
            "closed_at": (
                self.moment(days_ago - self.choice(self.DEAL_DURATIONS))
                if has_closed_at
                else None
            ),
            "is_closed": is_closed,
            "is_won": (stage == "Closed Won") != (self.random() < 0.1),
            "lost_reason": self.one_of(None, "", "Price"),
        }

    def change(self, deal: dict, index: int) -> dict:
        days_ago = (TODAY - deal["created_at"].date()).days
        unchanged = {column: deal[column] for column in self.state(days_ago)} | {
            "to_stage": deal["stage"]
        }
        changed = self.state(days_ago) | {
            "to_stage": self.one_of(*self.OPEN_STAGES * 3, "On Hold", "Closed Lost")
        }
        update_types = ("stage_change", "close_date_change", "owner_change", "Created")
        return self.one_of(unchanged, changed, changed) | {
            "deal_id": deal["deal_id"],
            "changed_at": self.moment(days_ago - index * self.one_of(-1, 0, 3, 3, 9)),
            "change_type": (
                "created"
                if index == 0 and self.random() < 0.9
                else self.choice(update_types)
            ),
        }

    def activity(self, parent: dict, key_column: str) -> dict:
        days_ago = (TODAY - parent["created_at"].date()).days
        return {
            "activity_at": self.moment(
                days_ago
                - self.one_of(self.randrange(-3, 45), self.one_of(0, 7, 21, 22, 30))
            ),
            "activity_type": self.one_of("email", "call", "meeting"),
            "direction": self.one_of("inbound", "outbound", "outbound", "Inbound"),
            "outcome": self.one_of(None, "sent", "connected", "held", "Held "),
            "rep_id": self.id_below(6),
            "contact_id": self.one_of(None, self.id_below(120)),
            "account_id": parent["account_id"],
            "lead_id": self.one_of(None, None, self.id_below(150)),
            "deal_id": self.one_of(None, None, self.id_below(175)),
        } | ({key_column: parent[key_column]} if self.random() < 0.9 else {})

    def briefing(self, entry_id: int) -> dict:
        current = json.dumps(
            {
                "situation": f'Entry "{entry_id}" é',
                "why": "w",
                "action": "a",
                "notes": {"x": 1},
            }
        )
        legacy = json.dumps(
            {"headline": "h", "risks": [], "next_steps": ["b", "a"]}, indent=1
        )
        wrong_types = json.dumps(
            {"situation": 3, "why": None, "risks": "none", "next_steps": [1]}
        )
        return {
            "entry_id": entry_id,
            "deal_id": self.id_below(175),
            "generated_on": day(self.one_of(-1, 0, 1, 2, 6, 7, 30)),
            "model": self.one_of("scribe", "Scribe"),
            "body": self.one_of(
                current,
                current,
                legacy,
                wrong_types,
                current[:-2],
                None,
                "",
                "null",
                "[]",
                "text",
            ),
            "stale": self.one_of(None, True, False),
            "stale_reason": self.one_of(None, "timed out"),
            "input_tokens": self.one_of(None, 900),
            "output_tokens": self.one_of(None, 80),
        }

    def logged(self, rows: list[dict], key_column: str, spacing: int) -> list[dict]:
        """Assign increasing IDs to the rows, duplicate some, and return them in random order."""
        with_ids = [
            row | {key_column: (index - 20) * spacing} for index, row in enumerate(rows)
        ]
        with_duplicates = with_ids + self.choices(with_ids, k=len(with_ids) // 5)
        return self.sample(with_duplicates, len(with_duplicates))
