"""Generate small random tables with a high proportion of edge cases.

All values, including malformed ones, are synthetic test data.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from duebook import schemas
from tests.builders import make_arrow_table, timestamp_at, change, july, make_response

SCHEMAS = {
    "api_pages": schemas.API_RESPONSES,
    "api_sweeps": schemas.API_SWEEPS,
    "task_landings": schemas.TASK_LANDINGS,
    "weekly_landings": schemas.TASK_LANDINGS,
    "task_changes": schemas.TASK_CHANGES,
    "staged_tasks": schemas.STAGED_TASKS,
    "raw_tasks": schemas.CURRENT_STATE,
    "daily_task_snapshot": schemas.SNAPSHOT,
    "project_filters": schemas.PROJECT_FILTERS,
}

EDGE_CASE_IDS = [0, -1, 2**53 + 1, 2**63 - 1, -(2**63)]
STATUSES = ["todo", "todo", "in_progress", "blocked", "done", "done"]
EDGE_CASE_STATUSES = ["Done", "done ", "", "à faire", "～", "😀"]
NAMES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "(no project)",
    "__all__",
    "All projects",
    "",
    "Café",
    "Café",
    "😀",
    "～",
]
EDGE_CASE_TEXTS = [
    "",
    "NaN",
    "null",
    'two\nlines, "quoted" \\',
    "x" * 40_000,
    "x" * 39_999 + "y",
    "𝔘nicode ",
]
EDGE_CASE_DATE_STRINGS = [
    "",
    "soon",
    "2026-02-30",
    "2026-07",
    " 2026-07-01",
    "2026-07-01\n",
    "2026-07-01T00:00:00Z",
    "0000-01-01",
]
EDGE_CASE_DATE_STRINGS += ["٢٠٢٦-٠٧-٠١", "0001-01-01", "1582-10-10", "9999-12-31"]
EDGE_CASE_DATES = [None, date(1900, 1, 1), date.max]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "",
    "unknown",
    "2026-06-01T10:00:00",
    "2026-06-01 10:00:00Z",
    "2026-06-31T10:00:00Z",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "2026-06-01T24:00:00Z",
    "2026-06-01T10:00:00.1234567Z",
    "2026-06-01T10:00:00+18:01",
]
EDGE_CASE_TIMESTAMP_STRINGS += ["1969-12-31T23:59:59.5Z"]

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"results":[{"id":1}',
    '{"results":[]} trailing',
    "{'results':[]}",
]
MALFORMED_BODIES += [
    '{"results":[]}{"results":[]}',
    '[{"results":[]}]',
    "{}",
    '{"results":null}',
    '{"results":{}}',
]
MALFORMED_BODIES += [
    '{"results":"[]"}',
    '{"Results":[]}',
    '{"results":[{"id":1 "title":"x"}]}',
]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Return randomly generated rows, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    stored_tasks = generator.with_repeats([generator.stored_task() for _ in range(300)])
    return {
        "api_pages": generator.responses(),
        "task_landings": generator.landings(),
        "task_changes": generator.with_repeats(
            [generator.change(change_id) for change_id in range(500)]
        ),
        "staged_tasks": [generator.staged_task(row) for row in stored_tasks],
        "raw_tasks": stored_tasks,
        "daily_task_snapshot": generator.history(),
        "project_filters": [
            {"filter_id": filter_id, "selected_project": name}
            for filter_id, name in enumerate([None, " ", "Alpha", *NAMES])
        ],
    }


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, max_key: int) -> int:
        """Return a key from a skewed distribution, where one hot key accounts for a third of the values."""
        return 1 if self.random() < 1 / 3 else self.randint(2, max_key)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 8), len(rows) + len(rows) // 8
        )

    def instant(self):
        """Return a timestamp within a microsecond of a half-hour boundary. Values are often whole weeks apart."""
        day_offset = self.choice([-7, 0, 0, 6, 7, 7, 13, 14, 15])
        return timestamp_at(
            days=day_offset,
            minutes=30 * self.choice([0, 0, 1, 2, 4, 47]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def document(self, edge_case_rate: float = 0.08) -> dict:
        def generate_timestamp_string() -> str:
            suffix = self.choice(
                ["Z", "Z", ".25Z", ".999999+03:00", "-18:00", "+05:30"]
            )
            return self.mostly(
                f"{self.instant():%Y-%m-%dT%H:%M:%S}{suffix}",
                EDGE_CASE_TIMESTAMP_STRINGS,
                edge_case_rate,
            )

        due_date = july(1) + timedelta(days=self.randint(-3, 16))
        owner = {
            "id": self.mostly(self.key(6), [None, *EDGE_CASE_IDS], edge_case_rate),
            "email": self.mostly(
                self.choice(["a@team.example", "A@team.example"]),
                [None, ""],
                edge_case_rate,
            ),
            "full_name": self.choice(["Ada", "Bo", "", None]),
        }
        project = {
            "id": self.mostly(self.key(3), [None, *EDGE_CASE_IDS], edge_case_rate),
            "name": self.mostly(self.choice(NAMES), [None], edge_case_rate),
        }
        due_date_strings = [
            str(due_date),
            f"{due_date.year}-{due_date.month}-{due_date.day}",
            None,
        ]
        return {
            "id": self.mostly(self.key(30), EDGE_CASE_IDS, edge_case_rate),
            "title": self.mostly(
                self.choice(["Fix login", "Write notes"]),
                [None, *EDGE_CASE_TEXTS],
                edge_case_rate,
            ),
            "description": self.mostly("", [None, *EDGE_CASE_TEXTS], edge_case_rate),
            "status": self.mostly(
                self.choice(STATUSES), [None, None, *EDGE_CASE_STATUSES], edge_case_rate
            ),
            "due_date": self.mostly(
                self.choice(due_date_strings), EDGE_CASE_DATE_STRINGS, edge_case_rate
            ),
            "owner": owner,
            "project": self.mostly(
                self.mostly(project, [None], 0.15),
                [{"id": None, "name": None}],
                edge_case_rate / 2,
            ),
            "created_at": generate_timestamp_string(),
            "updated_at": generate_timestamp_string(),
        }

    def landings(self) -> list[dict]:
        rows, documents = [], []
        for day in (1, 2, 3, 6, 7, 8, 10, 14, 15):
            is_clean = day in (2, 7)
            unchanged = [] if is_clean else self.sample(documents, len(documents) // 3)
            documents = self.with_repeats(
                [self.document(0 if is_clean else 0.08) for _ in range(45)] + unchanged
            )
            rows += [{"run_date": july(day), **document} for document in documents]
        return [
            {"read_no": read_no, **row}
            for read_no, row in enumerate(self.sample(rows, len(rows)))
        ]

    def change(self, change_id: int) -> dict:
        changed_at = self.instant()
        published_at = changed_at + timedelta(hours=self.choice([0, 0, 1, 90, 400, -2]))
        published_at += timedelta(
            microseconds=self.choice([0, 1, self.randrange(10**7)])
        )
        op = self.choice(["create", "update", "update", "update", "delete", "Delete"])
        return change(
            change_id, op, changed_at, published_at=published_at, **self.document()
        )

    def stored_task(self) -> dict:
        owner_id = self.mostly(self.key(40), EDGE_CASE_IDS)
        return {
            "id": self.mostly(self.key(120), EDGE_CASE_IDS),
            "title": self.mostly("Fix login", EDGE_CASE_TEXTS),
            "description": self.mostly("", EDGE_CASE_TEXTS),
            "status": self.mostly(self.choice(STATUSES), EDGE_CASE_STATUSES),
            "due_date": self.mostly(
                july(1) + timedelta(days=self.randint(-20, 32)), EDGE_CASE_DATES
            ),
            "owner_id": owner_id,
            "owner_email": self.choice(
                ["a@team.example", "A@team.example ", "～", "😀"]
            ),
            "project_id": self.mostly(
                owner_id % 100 // 2 + self.mostly(0, [1]), [None, None, *EDGE_CASE_IDS]
            ),
            "project_name": self.choice([None, *NAMES]),
            "created_at": self.instant() - timedelta(days=self.choice([8, 39, 50])),
            "updated_at": self.instant() - timedelta(days=self.choice([0, 31, 38])),
        }

    def staged_task(self, stored_task: dict) -> dict:
        edge_case_doubles = [
            None,
            float("nan"),
            float("inf"),
            -float("inf"),
            1.5,
            -1.0,
            -0.0,
            2.0**53,
            2.0**53 - 1,
            1e300,
        ]
        null_overrides = self.mostly(
            {}, [{name: None} for name in stored_task if name != "id"], 0.2
        )
        return {
            **stored_task,
            "project_id": self.mostly(7.0, edge_case_doubles, 0.4),
            **null_overrides,
        }

    def history(self) -> list[dict]:
        rows = []
        for days_back in sorted(
            {0, 1, 8, 25, *self.sample(range(50), 34)} - set(range(30, 39))
        ):
            groups = [
                {
                    "snapshot_date": july(1) - timedelta(days=days_back),
                    "project_id": self.mostly(self.key(4), EDGE_CASE_IDS),
                    "project_name": self.choice(NAMES),
                    "owner_id": self.mostly(self.key(5), EDGE_CASE_IDS),
                    "owner_email": self.choice(["a@team.example", "～", "😀"]),
                    "status": self.mostly(self.choice(STATUSES), EDGE_CASE_STATUSES),
                    "task_count": self.randint(0, 5),
                    "overdue_count": self.mostly(self.randint(0, 2), [-2, 40]),
                }
                for _ in range(self.randint(1, 24))
            ]
            rows += self.with_repeats(groups) if days_back % 3 else groups
        return rows

    def record(self, resource: str) -> dict:
        project = {
            "id": self.mostly(self.key(25), [None, *EDGE_CASE_IDS]),
            "name": self.choice(NAMES),
        }
        project |= {
            "is_active": self.choice([True, False, None]),
            "owner_id": self.choice([None, 2**53 + 1]),
        }
        record = self.document() if resource == "tasks" else project
        extra_value = self.choice([1, 1.5, "x", None, [1], {"a": 1}, True])
        extra_field = {self.choice(["extra", "Status", "a.b", "NAME"]): extra_value}
        missing_field = self.mostly(None, list(record), 0.15)
        return {
            name: value
            for name, value in (record | self.mostly({}, [extra_field], 0.3)).items()
            if name != missing_field
        }

    def responses(self) -> list[dict]:
        """Generate paginated responses with shared URLs, out-of-order fetches, and links that break, loop or skip pages."""
        all_responses = []
        for listing_id, page_count in enumerate([40, 1, 1, 2, 3, 3, 5, 5, 8, 8, 4, 6]):
            resource = "projects" if listing_id >= 10 else "tasks"
            urls = [
                f"https://tasks.example/{listing_id % 8}?page={page_index + 1}"
                for page_index in range(page_count)
            ]
            listing_responses = []
            for url, expected_next_url in zip(
                urls, [*urls[1:], self.choice([None, ""])]
            ):
                for _ in range(self.choice([1, 1, 2])):
                    records = [self.record(resource) for _ in range(self.randint(0, 4))]
                    next_url = self.mostly(
                        expected_next_url, [*urls, "nowhere"], 0.15 if listing_id else 0
                    )
                    envelope = {
                        "count": self.choice([None, 3 * page_count]),
                        "next": next_url,
                        "results": records,
                    }
                    body = json.dumps(
                        envelope,
                        indent=self.choice([None, 2]),
                        ensure_ascii=self.random() < 0.5,
                    )
                    listing_responses.append(
                        (
                            url,
                            body,
                            self.mostly(200, [None, 503], 0.08 if listing_id else 0),
                        )
                    )
                if self.random() < 0.5:
                    listing_responses.append((url, self.choice(MALFORMED_BODIES), 200))
            remaining = (
                self.sample(listing_responses[1:], len(listing_responses) - 1)
                if listing_id % 2 == 0
                else listing_responses[1:]
            )
            all_responses += [
                (*response, listing_id % 11, resource)
                for response in listing_responses[:1] + remaining
            ]
        return [
            make_response(
                response_id,
                url,
                body,
                status,
                listing_id=listing_id,
                resource=resource,
                fetched_at=self.instant(),
            )
            for response_id, (url, body, status, listing_id, resource) in enumerate(
                all_responses
            )
        ]
