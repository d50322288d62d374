"""Source tables for tests. All names, addresses, numbers and corrupted values are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.sources.raw import SCHEMAS

RAW_LINES_SCHEMA = SCHEMAS["raw_order_items"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "tab\t",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "two\nlines",
    "dos\r\nline",
    "mac\rline",
    "\n",
    "back\\slash\\",
    '\\"',
    "#hash",
    "null",
    "NULL",
    "\\N",
    "Émile",
    "日本語",
    "\U0001f600",
    "～",
    "x" * 5000,
    "\0",
    "a\0b\0",
    "\ufeffmark",
    "\x1a",
    "\u2028",
    "\x85",
    "\uffff",
]
EDGE_CASE_COUNTS = [
    " 2 ",
    "\t4\n",
    "+5",
    "-1",
    "0",
    "Two",
    "2.0",
    "1e2",
    "",
    None,
    "2147483647",
    "2147483648",
    "٣",
]
EDGE_CASE_AMOUNTS = [
    "$1,049.50",
    "(8.99)",
    "1e2",
    "10-12",
    ".5",
    "5.",
    "-.5",
    "0.00005",
    "-0.00005",
    "12,50",
    " 7.25 USD",
    "110%",
    "0.10",
    "99999999.9999",
    "99999999.99995",
    "1" * 40,
    "0." + "3" * 40,
    "0" * 50 + "1.5",
    "",
    "n/a",
    "-",
    ".",
    None,
]
EDGE_CASE_MEASURES = [
    "18,5",
    " 7 ",
    "-3",
    "0",
    "1e2",
    "18 cm",
    "1,2,3",
    ",5",
    "NaN",
    "Infinity",
    "5d",
    "",
    None,
]
EDGE_CASE_DATES = [
    " 2025-12-24 ",
    "2025-02-30",
    "2025-1-5",
    "24-12-2025",
    "2025-12-24T10:00",
    "1999-12-31",
    "",
    None,
]
EDGE_CASE_PARAMETERS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "plain words",
    '{"client": "cut',
    '{"client": "a"} junk',
    "{'client': 'a'}",
    '{"client": 5, "rows": "7"}',
    '{"rows": 1.0}',
    '{"rows": 1e2}',
    '{"rows": -3}',
    '{"rows": 9223372036854775808}',
    '{"Client": "a", "via": {"client": "b"}}',
    ' {"client": "caf\\u00e9 \\"x\\""} ',
    '{"client": null}',
    "{},{}",
]

DAYS = [
    date(2025, 11, 1) + timedelta(days=offset)
    for offset in (0, 7, 14, 15, 29, 44, 60, 61, 64, 68, 71, 78, 91)
]
PRODUCTS = [f"P{number}" for number in range(16)]
CUSTOMERS = [f"C{number}" for number in range(30)]
BRANDS = ["ACME", "volt", " Nova ", "VOLT@"]
CATEGORIES = ["elec", "BKS", " toy "]
PRINCIPALS = ["ada", "bo", "cy", "loader"]
GROUPS = ["admins", "analysts", "staff", "everyone"]
TABLES = [
    "shop.bronze.lines",
    "shop.bronze.people",
    "shop.silver.lines",
    "shop.gold.revenue",
    "shop.gold.churn",
]
OWNERS = [
    ("shop.gold", "ANALYSTS"),
    ("shop.bronze.lines", "cy"),
    ("shop.bronze.lines", "cy"),
    ("shop", None),
]


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all source tables to ``folder`` as Parquet, empty unless rows are given. Needs an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def raw_line(order_id: int | None = 1, item_seq: int | None = 1, **overrides) -> tuple:
    """Build a valid raw order line totaling 10.00, with optional column overrides."""
    defaults = {
        "dt": "2025-11-03",
        "product_id": "P1",
        "customer_id": "C1",
        "channel": "web",
        "quantity": "1",
        "unit_price": "10.00",
        "discount_pct": "0%",
        "tax_amount": "0",
        "landing_date": date(2025, 11, 3),
    }
    return (order_id, item_seq, *(defaults | overrides).values())


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every source table, including nulls, duplicates, conflicts, ties and unparseable values."""
    generator = EdgeCaseRowGenerator(seed)
    rows_by_table = {
        "raw_order_items": generator.order_lines(),
        "raw_products": generator.products(),
        "raw_customers": [
            (generator.pick(CUSTOMERS, [None, "", " C1"]), *generator.contact())
            for _ in range(45)
        ],
        "raw_brands": generator.brands(),
        "raw_categories": generator.categories(),
        "raw_dates": generator.calendar(),
        "raw_orders": generator.orders(),
        "customer_updates": generator.customer_changes(),
        "product_snapshots": generator.snapshots(),
        "taxi_trips": generator.trips(),
        "audit_events": generator.audit_events(),
    }
    tables = {
        name: generator.with_copies(rows) for name, rows in rows_by_table.items()
    } | {"group_members": generator.memberships()}
    return tables | {
        "membership_periods": generator.with_copies(generator.membership_periods()),
        "object_owners": OWNERS,
    }


class EdgeCaseRowGenerator(random.Random):
    """Generate rows from low-cardinality key pools to produce duplicate keys and tied values."""

    def pick(
        self,
        typical_values: Sequence,
        edge_cases: Sequence = (None,),
        odd_share: float = 0.15,
    ):
        return self.choice(edge_cases if self.random() < odd_share else typical_values)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def moment(self) -> datetime:
        return datetime.combine(self.choice(DAYS), datetime.min.time()) + self.pause()

    def pause(self) -> timedelta:
        return timedelta(
            seconds=self.choice([0, 1, 899.999999, 900, 900.5, 901, 1800, 40_000, -0.5])
        )

    def contact(self) -> tuple:
        user_number = self.randrange(60)
        return (
            self.pick(["Ann Lee", "Bo Kim"], EDGE_CASE_TEXTS, 0.5),
            self.pick(
                [f"user{user_number}@example.com"],
                [None, "n/a", " USER1@example.com ", "É@example.com", "@"],
                0.3,
            ),
            self.pick(
                [f"555-01{self.randrange(60):02}"],
                [None, "none", "(555) 0101", "123456"],
                0.3,
            ),
            self.pick(["north", "south"], [None, "", "North"]),
        )

    def order_lines(self) -> list[tuple]:
        return [
            (
                self.pick(range(120), [None, 0, -7, 2**62], 0.08),
                self.pick(range(1, 6), [None, 0], 0.05),
                self.pick([day.isoformat() for day in DAYS], EDGE_CASE_DATES),
                self.pick(PRODUCTS, [None, "", "p1", "P1 ", "unlisted"]),
                self.pick(CUSTOMERS, EDGE_CASE_TEXTS),
                self.pick(
                    ["app", "web"], [None, "", "APP", "app ", " Web", "kiosk"], 0.3
                ),
                self.pick(["1", "2", "3"], EDGE_CASE_COUNTS),
                self.pick(["9.99", "$20.00", "0.125"], EDGE_CASE_AMOUNTS),
                self.pick(["0%", "10%", "12.5 %"], EDGE_CASE_AMOUNTS),
                self.pick(["0.00", "1.94"], EDGE_CASE_AMOUNTS),
                self.choice(DAYS),
            )
            for _ in range(1200)
        ]

    def codes(self) -> tuple:
        return self.pick(BRANDS, [None, "", "nobody"]), self.pick(
            CATEGORIES, [None, "", "BOOKS"]
        )

    def products(self) -> list[tuple]:
        return [
            (
                self.pick(PRODUCTS, [None, "", "p1"]),
                *self.codes(),
                self.pick(
                    ["420g", "1.5"], ["n/a", "1.2.3", "-5g", "0g", ".", None], 0.3
                ),
                *(self.pick(["10", "2.5"], EDGE_CASE_MEASURES, 0.3) for _ in range(3)),
                self.pick(["12", "7"], EDGE_CASE_COUNTS, 0.3),
                title,
            )
            for title in [
                *EDGE_CASE_TEXTS,
                "Red kettle",
                "Blue kettle",
                "A short novel",
                "Toy train",
            ]
        ]

    def brands(self) -> list[tuple]:
        codes = [*BRANDS, "ac-me", "***", "", None]
        names = ["Acme", " Volt ", "Nova", "volt"]
        return [
            (
                code,
                self.pick(names, [None, ""]),
                self.pick(CATEGORIES, [None, "BOOKS"], 0.4),
            )
            for code in codes
        ]

    def categories(self) -> list[tuple]:
        base_rows = [
            ("elec", "Electronics"),
            ("ELEC ", "Gadgets"),
            ("bks", None),
            ("bks", " Books "),
            ("toy", None),
        ]
        return [*base_rows, ("", "Blank"), (None, "Nameless"), ("idle", "Unused")]

    def calendar(self) -> list[tuple]:
        return [
            (
                self.pick(
                    [f"{day:%d-%m-%Y}"],
                    [
                        f" {day:%d-%m-%Y} ",
                        "31-02-2025",
                        "1-11-2025",
                        day.isoformat(),
                        None,
                    ],
                ),
                self.pick([str(day.year)], EDGE_CASE_COUNTS),
                self.pick(
                    [f"{day:%A}", f" {day:%A} ".lower()],
                    ["Funday", "Monday", None],
                    0.3,
                ),
                self.pick([str((day.month + 2) // 3)], EDGE_CASE_COUNTS, 0.3),
                self.pick([f"-{day:%V}", f"{day:%V}"], EDGE_CASE_COUNTS),
            )
            for day in DAYS[1:] * 2
        ]

    def orders(self) -> list[tuple]:
        amounts = [Decimal(text) for text in ("9.99", "20.00", "41.94")]
        return [
            (
                self.randrange(60, 200),
                self.pick(CUSTOMERS, EDGE_CASE_TEXTS),
                self.pick(
                    ["completed", "pending", "shipped"],
                    [None, "", "COMPLETED", " completed"],
                    0.3,
                ),
                self.pick(
                    amounts,
                    [None, Decimal(0), Decimal("-5.00"), Decimal("9999999999.99")],
                    0.08,
                ),
                self.pick([self.moment()], odd_share=0.02),
                self.choice(DAYS),
            )
            for _ in range(300)
        ]

    def customer_changes(self) -> list[tuple]:
        states = [(*self.contact(), self.pick(["gold", "basic"])) for _ in range(3)] + [
            (None,) * 5
        ]
        return [
            (
                seq * 3,
                self.pick(
                    ["INSERT", "UPDATE", "UPDATE", "DELETE"], ["delete", "UPSERT"]
                ),
                self.moment(),
                self.pick(CUSTOMERS[5:], ["C5", "C5", "newcomer", ""], 0.4),
                *self.choice(states),
            )
            for seq in range(-5, 150)
        ]

    def snapshots(self) -> list[tuple]:
        default_attrs = ("ACME", "elec", "420g", None)
        rows = [
            (
                self.pick(PRODUCTS),
                day,
                *self.pick(
                    [default_attrs], [(*self.codes(), "1g", "3"), (None,) * 4], 0.4
                ),
            )
            for day in DAYS[::3]
            for _ in range(22)
        ]
        return [*rows, (None, DAYS[1], *default_attrs)]

    def trips(self) -> list[tuple]:
        edge_cases = [None, 0.0, -4.0, float("nan"), float("inf"), 1e6]
        trips = []
        for _ in range(200):
            pickup_time = self.moment()
            miles = self.uniform(0.5, 12)
            timestamps = (
                self.pick([pickup_time]),
                self.pick([pickup_time + self.pause()]),
            )
            distance_and_fare = (
                self.pick([miles], edge_cases),
                self.pick([3 + 2.5 * miles], edge_cases, 0.08),
            )
            trips.append(
                (
                    *timestamps,
                    *distance_and_fare,
                    self.pick(range(10)),
                    self.pick(range(10)),
                )
            )
        return [*trips, (None, None, None, None, 99, None), (None,) * 6]

    def audit_events(self) -> list[tuple]:
        events = []
        for event_id in range(500):
            event_time = self.moment()
            grant = f'"grantee": "{self.choice(PRINCIPALS + GROUPS)}", "privilege": "{self.pick(["SELECT"], ["USE"])}"'
            events.append(
                (
                    event_id,
                    event_time,
                    event_time + self.pause(),
                    self.pick(
                        ["readTable", "readTable", "grant", "revoke"],
                        ["writeTable", "READTABLE", "login"],
                        0.1,
                    ),
                    self.pick(PRINCIPALS, [None, "stranger"]),
                    self.pick(
                        TABLES,
                        [
                            None,
                            "bronze.lines",
                            "a.bronze.b.c",
                            ".bronze.",
                            "shop.Bronze.lines",
                        ],
                    ),
                    self.pick([200, 200, 403], [None, 500]),
                    self.pick([[self.pick(TABLES) for _ in range(self.randrange(3))]]),
                    self.pick(
                        ["{" + grant + ', "client": "cli", "rows": 12}'],
                        EDGE_CASE_PARAMETERS,
                        0.3,
                    ),
                )
            )
        return events

    def memberships(self) -> list[tuple]:
        cyclic_groups = [
            ("analysts", "staff"),
            ("staff", "everyone"),
            ("everyone", "analysts"),
            ("staff", "staff"),
        ]
        admin_chain = [
            ("loader", "robots"),
            ("robots", "operations"),
            ("operations", "admins"),
        ]
        return [
            *cyclic_groups,
            *admin_chain,
            ("ada", "admins"),
            ("ada", "staff"),
            ("bo", "analysts"),
            ("cy", "Admins"),
        ]

    def membership_periods(self) -> list[tuple]:
        return [
            (*pair, self.moment(), self.pick([self.moment()], odd_share=0.4))
            for pair in self.memberships() * 2
        ]
