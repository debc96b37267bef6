"""Synthetic test data with deliberate data quality issues.

Values are sampled from small pools to produce key collisions, duplicate and conflicting rows, and
combinations of edge cases. One student is a hot key with about 20% of the rows in the larger tables.
"""

import random
from datetime import date, datetime, timedelta

from tests.building import CURRENT, RULES, calendar, term_description

HOT_PIDM = 7
PIDMS = [*range(-1, 70), 2**31, 2**53 + 1, 2**63 - 1]
EDGE_CASE_TERMS = [202020, 20211, 999999, 2021100, 5, 202095]
TERMS = (
    [CURRENT] * 7
    + [202090] * 4
    + [202010] * 3
    + [202060, 202030, 202130, 202160, 201990]
)
TERMS += [201960, 201930, 201910, 201890]
CREDITS = [
    0,
    -3,
    15,
    44.9,
    44.95,
    45,
    89.9,
    89.95,
    90,
    134.9,
    134.95,
    135,
    150,
    164.999,
    165,
]
CREDITS += [167.999, 168, 170, 175, 179.999, 180, 180.001, 240]
PARTNERSHIPS = ["Pathways"] * 3 + [
    "Non-Partnership",
    "Non-partnership",
    "NCE Partnerships",
]
PARTNERSHIPS += [
    "Day Time",
    "Helix Online",
    "Helix online",
    "University Online",
    "pathways",
]
TEXTS = ["Ann", "ann", " Ann ", "Zoë", "ZOË", "e\u0301", "\U0001d49c", "\uff21"]
TEXTS += [" ", 'a,"b"\\\n\tc\r']


def generate_messy_tables(seed):
    """Return generated rows keyed by table name, for use with `write_source`."""
    generator = _RandomRowGenerator(seed)
    tables = dict(
        student_table=[generator.student() for _ in range(100)],
        enrollment_table=[generator.enrollment() for _ in range(500)],
        enrollment_changes=[
            generator.change(change_id) for change_id in range(1, 400, 3)
        ],
        gpa_table=[generator.standing() for _ in range(110)],
        gpa_term_table=[generator.standing() | generator.key() for _ in range(450)],
        hp3_table=[generator.key() for _ in range(160)],
        degree_apps=[generator.described() for _ in range(50)],
        graduation_table=[generator.described() for _ in range(45)],
        registration_table=[generator.registration() for _ in range(900)],
    )
    # A null pidm in the current Pathways list would blank every milestone; that is tested separately.
    pathways_rows = [
        row for row in tables["hp3_table"] if row != dict(pidm=None, term_code=CURRENT)
    ]
    tables["hp3_table"] = pathways_rows
    for rows in tables.values():
        rows += generator.random.choices(rows, k=len(rows) // 8)
        generator.random.shuffle(rows)

    keys = {
        (row["pidm"], row["term_code"])
        for row in pathways_rows[20:] + tables["degree_apps"]
    }
    tables["pathways_years"] = [
        dict(
            pidm=pidm,
            term_code=term,
            year_code=generator.text("Y1", "Y2", "Y4", "Y5", "Y7+", "Y0"),
        )
        for pidm, term in sorted(key for key in keys if None not in key)
    ]
    tables["termcodes"] = _calendar()
    tables["advisor_rules"] = [
        dict(rule_no=40, advisor="Nobody", program_in=[]),
        dict(
            rule_no=30,
            advisor="Business",
            campus_in=["NT", None],
            partnership_not_in=[None],
        ),
        dict(
            rule_no=2**40,
            advisor='Zoë, "Z"',
            partnership_not_in=["Non-partnership", "Pathways"],
        ),
        *RULES,
    ]
    return tables


def _calendar():
    terms = {row["term_code"]: row for row in calendar(first=201890)}
    terms[201910]["start_date"] = terms[202160]["start_date"] = None
    terms[201930]["start_date"] = date(2019, 8, 1)
    terms[201960]["academic_year"] = None
    terms[202230]["term_desc"] = ""
    terms[202310]["term_desc"] = terms[202290]["term_desc"]
    intersession = dict(
        term_code=202095, term_desc="Intersession 2020", start_date=date(2020, 12, 7)
    )
    return [intersession | dict(academic_year=2021), *reversed(terms.values())]


class _RandomRowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def value(self, *pool):
        return None if self.random.random() < 0.04 else self.random.choice(pool)

    def text(self, *pool):
        return "" if self.random.random() < 0.03 else self.value(*pool)

    def key(self):
        pidm = HOT_PIDM if self.random.random() < 0.2 else self.value(*PIDMS)
        terms = EDGE_CASE_TERMS if self.random.random() < 0.05 else TERMS
        return dict(pidm=pidm, term_code=self.value(*terms))

    def described(self):
        key = self.key()
        return key | dict(
            term_desc=self.text(*[term_description(key["term_code"])] * 9, "fall 2020")
        )

    def student(self):
        emails = [f"s{i}@campus.example" for i in range(90)]
        return dict(
            pidm=self.random.choice(PIDMS),
            id=self.text("N1", "007"),
            first=self.text(*TEXTS),
            last=self.text(*TEXTS[:5]),
            email=self.text(*emails, " S1@Campus.example ", *["none"] * 9),
            city=self.text(*TEXTS),
            zip=self.text(
                "01234", "01234-5678", " 01234", "9", "\U0001d49c23456", "60601"
            ),
            state=self.text("IL", "WI"),
        )

    def enrollment(self):
        return self.described() | dict(
            category=self.text("New", "Continuing", "Continuing", "Readmit", "new"),
            hours=self.value(0, -1, 5, 10, 12, 12, 15, 15.001, 20),
            status=self.text("DS", "DS", "DS", "DS", "DW", "ND", "DS "),
            level_code=self.text("UG", "UG", "UG", "UG", "UG", "GR", "GE", "ug"),
            degree=self.text("BA", "BA", "BS", "BS", "AAS"),
            program=self.text("BS MGT", "BA CJ", "BA OTHER", "\U0001d49c", "\uff21"),
            prog_desc=self.text(*TEXTS[-2:]),
            major=self.text("Art"),
            campus=self.text("CH", "CH", "NT", "WH", "TA"),
            coach=self.text("Coach 1", "Coach 2"),
            partnership=self.text(*PARTNERSHIPS),
            college=self.text("AS", "ED"),
        )

    def change(self, change_id):
        operation = self.random.choice(["I", "I", "U", "U", "D", "D", "D", "u", ""])
        change_ts = datetime(2021, 2, 20) - timedelta(minutes=change_id)
        return self.enrollment() | dict(
            chg_id=change_id, chg_op=operation, chg_ts=change_ts
        )

    def standing(self):
        gpas = ["3.149", "3.141", "3.999999999", "2.3", "4", "0", "-1.239"]
        return dict(
            pidm=self.value(*PIDMS),
            level_code=self.text("UG", "UG", "UG", "UG", "UG", "GR", "UG "),
            credits=self.value(*CREDITS),
            gpa=self.value(*gpas),
            term_gpa=self.value(*gpas),
        )

    def registration(self):
        # Cover term start dates and Chicago daylight saving time (DST) transitions.
        days = ["2021-01-01", "2020-03-08", "2020-11-01", "2019-07-20", "2001-01-01"]
        day = self.random.choice(days)
        minutes = self.random.choice(
            [-20, 0, 30, 60, 90, 110, 120, 135, 150, 181, 1439, 1440]
        )
        offset = timedelta(
            minutes=minutes, microseconds=self.random.choice([0, 0, 0, 1])
        )
        return self.key() | dict(
            subject=self.text("CAR", "CAR", "ENG", "MAT", "car", "CAR "),
            course_number=self.text("218", "218", "101", "305", "0218"),
            status=self.text("RE", "RE", "RE", "DD", "WD", "WL", "re"),
            hours=self.value(0, 2, 5, 5, 10),
            activity_ts=self.value(datetime.fromisoformat(day) + offset),
        )
