"""Small input tables of edge-case values. All people, numbers and texts are synthetic.

A third of the rows in each table share one hot key, any column may be null, and two member ids
collide on their 12-digit token under the demo salt.
"""

import random
from datetime import date, datetime, timedelta

from rxveil.schemas import CLAIM_FIELDS

HOT_KEY_ID = "M00000001"
COLLIDING_IDS = ("M12900628", "M17512205")
BLANK_IDS = (None, "", " ", "\t", "\N{NO-BREAK SPACE}")
VALID_IDS = [f"M{number:08d}" for number in range(2, 140)]
UNKNOWN_IDS = [
    "M00000900",
    "M00000901",
    "M00000902",
    " m00000002 ",
    "m00000003",
    "\n",
    "NA",
]

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "None",
    "NaN",
    ' a "b", c\\',
    "two\nlines",
    "cr\r\nlf",
    "#x",
    "𠮷羽",
    "é ",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "  ",
        "2025-02-30",
        "2024-13-01",
        "2025",
        "20250110",
        "01/02/2025",
        "0000-01-01",
    ),
    *("2024-03-15 00:00:00", "\t2024-01-01", "2024-01-01\n", "２０２４-01-01"),
    *(
        " 2024-11-14 ",
        "2024-3-5",
        "2024-02-29",
        "1900-01-01",
        "0001-01-01",
        "9999-12-31",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "inf",
        "$5",
        "1,5",
        "1_0",
        "0x1F",
        "1e",
        ".",
        "5d",
        "\t5",
        "1e30",
    ),
    *(
        "-3",
        ".5",
        "5.",
        "+7",
        "1.2e+02",
        "343e-3",
        " 0.72 ",
        "0.005",
        "-0.005",
        "0.7199995",
        "0",
    ),
]
NAMES = [
    "Ann Lee",
    "Anne Lee",
    "ann  lee",
    "Ann Lea",
    "Bo\tNyx",
    "Cy",
    "𠮷羽 Oda",
    "Dax, Eli",
    "Bo Nyz",
]
QUESTIONS = [
    *(
        "Which plan has the highest PBM spend?",
        "active members",
        "AVERAGE cost",
        "claims trend",
    ),
    *(
        "Executive summary",
        "pharmacy",
        "Total member months",
        "member\N{NO-BREAK SPACE}name",
    ),
    *(
        "Show me member names with diabetes.",
        "ＳＳＮ please",
        "SSN of m00000002.",
        "  claims\ntrend ",
    ),
    *(
        "Who has 900-11-0003?",
        "Is P7@Mail.Example. enrolled, or M00000005-x?",
        "padding " * 500 + "dob",
    ),
]
ROLES = [None, "", "Executive", "Analyst", "analyst "]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    return {
        "members": generator.numbered([generator.member() for _ in range(420)]),
        "enrollment": generator.numbered([generator.enrollment() for _ in range(500)]),
        "pharmacy_claims": generator.numbered(generator.claims(1500)),
        "claim_file_lines": generator.claim_file_lines(),
        "member_changes": generator.changes(300),
        "questions": [generator.question(question_id) for question_id in range(400)],
        "question_reviews": [
            {
                "question_id": question_id,
                "reviewed_intent": generator.choice([None, "", "blocked", "other"]),
            }
            for question_id in range(0, 420, 2)
        ],
        "audit_history": generator.with_copies(
            [generator.audit_event() for _ in range(200)]
        ),
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def one_of(self, *values):
        return self.mostly(self.choice(values), EDGE_CASE_STRINGS, 0.05)

    def member_id(self, unknown_ids=()):
        sampled_id = self.mostly(
            self.choice(VALID_IDS), [*BLANK_IDS, *COLLIDING_IDS * 2, *unknown_ids], 0.2
        )
        return HOT_KEY_ID if self.random() < 1 / 3 else sampled_id

    def day(self):
        return self.mostly(
            str(date(2024, 1, 1) + timedelta(days=self.randrange(730))), EDGE_CASE_DATES
        )

    def moment(self, start, interval_count, interval):
        return start + interval * self.randrange(interval_count)

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 20) + [rows[0]] * 30
        return self.sample(rows, len(rows))

    def numbered(self, rows):
        rows = self.with_copies(rows)
        row_numbers = self.sample(range(-5, 3 * len(rows)), len(rows))
        return [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)]

    def member(self, unknown_ids=()):
        return {
            "member_id": self.member_id(unknown_ids),
            "member_name": self.one_of(*NAMES),
            "email": self.mostly(
                f"p{self.randrange(300)}@mail.example",
                [" P7@mail.example", "a@b@c", "x", None],
            ),
            "phone": self.one_of("555-010-4321", "(555) 0109", "123", "1555-010-43210"),
            "ssn": self.mostly(
                f"900-11-{self.randrange(300):04d}",
                ["999-99-9999"] * 4 + ["123", None],
                0.25,
            ),
            "age_group": self.one_of("18-34", "18-34", "65+"),
            "county": self.one_of("Alder", "Alder", "Birch", "call 555-010-4321", "*"),
            "state": self.one_of("XA", "XA", "XB"),
            "risk_score": self.mostly(
                f"0.{self.randrange(1000):03d}", EDGE_CASE_NUMBERS, 0.25
            ),
            "chronic_condition": self.one_of(
                "None", "none", "Asthma", "High Blood Pressure"
            ),
        }

    def enrollment(self):
        start_date = date(2024, 1, 1) + timedelta(
            days=self.choice([30, 31]) * self.randrange(24)
        )
        end_date = start_date + timedelta(
            days=self.choice([-1, 0, 10, 29, 30, 59, 200])
        )
        return {
            "enrollment_id": self.one_of(f"E{self.randrange(10**6)}"),
            "member_id": self.member_id(UNKNOWN_IDS),
            "plan_id": self.one_of("P1", "P2"),
            "plan_name": self.one_of("Amber", "Basalt", "Coral"),
            "plan_type": self.one_of("PPO", "HMO"),
            "status": self.one_of("Active", "Active", "Terminated", "active"),
            "effective_date": self.mostly(str(start_date), EDGE_CASE_DATES),
            "termination_date": self.mostly(str(end_date), EDGE_CASE_DATES, 0.25),
        }

    def claim(self):
        return {
            "claim_id": self.mostly(
                self.one_of(f"C{self.randrange(1500)}"), ["C0"], 0.2
            ),
            "member_id": self.member_id(UNKNOWN_IDS),
            "drug_class": self.one_of("Thyroid", "Thyroid", "Biologic", "*"),
            "pharmacy_name": self.one_of("Dosewell", 'The "Corner", Inc.'),
            "claim_date": self.day(),
            "paid_amount": self.mostly(
                f"{self.lognormvariate(4, 1.5) - 10:.2f}", EDGE_CASE_NUMBERS
            ),
            "claim_status": self.one_of(
                "Paid", "Paid", "Paid", "Paid", "Rejected", "Reversed"
            ),
        }

    def claims(self, count):
        rows = [self.claim() for _ in range(count)]
        rows += [
            {**row, "claim_id": f"D{index}"}
            for index, row in enumerate(self.choices(rows, k=80))
        ]
        return [
            {
                **row,
                "received_at": self.moment(
                    datetime(2024, 1, 1), 73, timedelta(days=10)
                ),
            }
            for row in rows
        ]

    def claim_file_lines(self):
        standard_header = ",".join(CLAIM_FIELDS)
        headers = [
            *(
                standard_header,
                "\N{ZERO WIDTH NO-BREAK SPACE}" + standard_header,
                ",".join(reversed(CLAIM_FIELDS)),
            ),
            *(
                ",".join(f'"{name}"' for name in CLAIM_FIELDS),
                f'{standard_header},note,"a""b",note,claim_id,',
            ),
            *(
                standard_header.upper(),
                standard_header.replace(",", ";"),
                f'{standard_header},"open',
                "claim_id",
                "",
                None,
            ),
        ]
        malformed_lines = [
            None,
            "",
            " ",
            'a,b"c,d,e,f,g,h',
            '"a"x,b,c,d,e,f,g',
            'a,b,c,d,e,f,"g',
            "a,b",
            ",,,,,,",
        ]
        lines = [("headless.csv", 2, "a,b,c,d,e,f,g")]
        for index, header in enumerate(headers):
            lines.append((f"file{index}.csv", 1, header))
            for line_no in range(2, 1000 if index == 0 else 2 + 12 * (index != 8)):
                values = [value or "" for value in self.claim().values()] + [
                    "x"
                ] * 5 * (index == 4)
                fields = [
                    '"' + v.replace('"', '""') + '"' if set(v) & set(',"a') else v
                    for v in values
                ]
                lines.append(
                    (
                        f"file{index}.csv",
                        line_no,
                        self.mostly(",".join(fields), malformed_lines),
                    )
                )
        columns = ("line_id", "file_name", "line_no", "line_text")
        return [
            dict(zip(columns, (line_id, *line)))
            for line_id, line in enumerate(self.sample(lines, len(lines)))
        ]

    def changes(self, count):
        member_templates = [self.member() for _ in range(3)]
        rows = [
            {
                **self.choice(member_templates),
                "member_id": self.member_id(UNKNOWN_IDS),
                "change_id": change_id,
                "changed_at": self.moment(
                    datetime(2025, 12, 1), 120, timedelta(hours=5)
                ),
                "change_type": self.mostly(
                    self.choice(["upsert", "upsert", "delete"]), ["DELETE", ""]
                ),
            }
            for change_id in range(count)
        ]
        return self.with_copies(rows)

    def question(self, question_id):
        return {
            "question_id": question_id,
            "asked_at": self.moment(
                datetime(2025, 3, 29, 20), 200, timedelta(minutes=10)
            )
            + timedelta(microseconds=self.choice([0, 0, 0, 1])),
            "user_id": self.choice([None, 1, 1, 1, 2, 3, 4]),
            "user_role": self.choice(ROLES),
            "question": self.mostly(self.choice(QUESTIONS), EDGE_CASE_STRINGS),
        }

    def audit_event(self):
        return {
            "logged_at": self.moment(
                datetime(2024, 1, 31, 23, 59, 59), 40, timedelta(days=15)
            ),
            "user_role": self.choice(ROLES),
            "question_or_action": self.mostly(
                self.choice(QUESTIONS), EDGE_CASE_STRINGS
            ),
            "allowed_or_blocked": self.choice(
                ["Allowed", "Allowed", "Blocked", "blocked"]
            ),
            "reason": self.one_of("Because."),
            "tables_accessed": self.one_of("a", "a,b", "b, a,", "None"),
            "privacy_status": self.one_of("Totals only"),
        }
