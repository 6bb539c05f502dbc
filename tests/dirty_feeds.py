"""Small synthetic feeds covering edge cases. Many values are deliberately malformed.

Values are sampled from short lists so that ties, duplicates and recurring keys are common.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

from tests.support import write_table
from vaultmart.metadata.specs import LAYER_TABLE, LAYERS, SPEC_TABLE, UNDATED_LAYERS
from vaultmart.sources.delimited import LATE_LINES
from vaultmart.sources.feeds import FEEDS, Feed

USERS = [7, 7, 7, 7, 1, 2, 3, 4, 5, 0, -6, 2**40, None]
TEXT_USERS = ["7", "007", "7.9", " 1 ", "+2", "3", "-6", "guest", "", None, "9" * 20]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "  ",
        "30.08.2015",
        "2019-02-30",
        "0000-00-00 00:00:00",
        "2019-03-01T10:00:00",
    ),
    *("2019-03-01 24:00:00", "2019-03-01 10:00", "2019", "2019-3-1", "\t2019-03-01"),
    *(
        "2019-03-01\n",
        "2019-03-01 10:00:00Z",
        "2019-03-01 10:00:00.1234567",
        "２０１９-03-01",
    ),
    *(
        "2011-12-31 23:59:59.999999",
        "2021-01-01",
        "1970-01-01",
        "9999-12-31",
        "0001-01-01",
    ),
]
DAYS = ["01-01", "01-02", "03-10", "06-15", "12-31"]
TIME_SUFFIXES = [
    "",
    "",
    " 00:00:00",
    " 02:30:00",
    " 03:00:00",
    " 03:00:00.5",
    " 23:59:59.999999",
]
INVALID_MILLIS = [
    None,
    "",
    " ",
    "0",
    "-1",
    "no-clock",
    "1.5e12",
    "1546300800",
    "9" * 16,
    "9" * 45,
]
BYTES = [
    "0",
    "5",
    "5",
    "70",
    "900",
    "-3.7",
    "1.9",
    " 12 ",
    "+8",
    "2147483647",
    "-2147483648",
]
INVALID_BYTES = [
    None,
    "",
    "err",
    "2147483648",
    "1.",
    ".5",
    "1e3",
    "0x10",
    "1_000",
    "\t5",
    "٣",
]
AMOUNTS = [
    "100.00",
    "100",
    " 100.0 ",
    "25.50",
    "-40.00",
    "10.555",
    "-10.555",
    "0.004",
    "0",
]
INVALID_AMOUNTS = [None, "", "n/a", "100,00", "1e2", "1" * 22, "9" * 18 + ".995"]
INVALID_PERIODS = [
    None,
    "",
    "2019-13",
    "2019-05-01",
    "2019/05",
    "n-a",
    "2019-00",
    "9999-12",
    "-12",
]
PHONES = [
    "+1",
    "+1",
    " +1 ",
    "+2",
    "+2",
    "+3",
    "ext я",
    "EXT Я",
    "～",
    "😀",
    "",
    " ",
    None,
]
IP_ADDRESSES = [
    *(
        "10.0.0.1",
        "10.0.0.2",
        " 10.0.0.255 ",
        "10.0.1.1",
        "0.0.0.0",
        "10.0.0.256",
        "10.00.0.1",
    ),
    *("10.0.0.1:80", "10.0.0", "fe80::a", "FE80::A", "", None),
]
SERVICES = ["tv", "TV ", "internet", "связь", "", None]

# Tables per layer in a valid set of load specifications.
LAYER_TABLES = {
    "ods": ["ods_payment", "ods_payment_hashed"],
    "hub": ["dds_hub_user", "dds_hub_billing", "dds_hub_paydoctype", "dds_hub_account"],
    "link": ["dds_link_payment"],
    "satellite": ["dds_sat_user_info", "dds_sat_link_payment"],
    "dmtmp": ["dm_tmp_payment"],
    "dmdim": [
        "dm_dim_user",
        "dm_dim_billing_period",
        "dm_dim_pay_doc_type",
        "dm_dim_account",
    ],
    "dmfct": ["dm_fct_payment"],
}
LAYER_ROWS = [*enumerate(LAYERS), (20, "Hub"), (21, "draft"), (22, None)]


def build_valid_specs() -> list[dict]:
    """Build one load specification per table, leaving gaps between the ids."""
    tables = [(layer, name) for layer, names in LAYER_TABLES.items() for name in names]
    specs = []
    for position, (layer, name) in enumerate(tables, start=1):
        date_filter = "" if layer in UNDATED_LAYERS else " where run_date = '{1}'"
        needs_delete = layer in ("ods", "dmtmp", "dmfct")
        insert_sql = (
            f"insert into {{0}}.{name} select * from {{0}}.src_{name}{date_filter}"
        )
        delete_sql = f"delete from {{0}}.{name}{date_filter}" if needs_delete else None
        values = 10 * position, name, LAYERS.index(layer), insert_sql, delete_sql
        specs.append(dict(zip(SPEC_TABLE.columns, values)))
    return specs


class DirtyRowGenerator:
    """Generates random staging rows for any feed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rows(self, feed: Feed, count: int) -> list[tuple]:
        generate_row = getattr(self, feed.name)
        rows = [generate_row() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 10)

    def billing(self) -> tuple:
        tariff = self.pick(["S", "s ", "M", "Ёж", "", None])
        service = self.pick(SERVICES)
        return (
            self.pick(USERS),
            self.period(),
            service,
            tariff,
            self.amount(),
            self.time(),
        )

    def issue(self) -> tuple:
        text = self.pick(["no signal", 'a "quoted"\ttab\nand a break 😀', "", None])
        return (
            self.pick(TEXT_USERS),
            self.time(),
            self.time(),
            text,
            text,
            self.pick(SERVICES),
        )

    def payment(self) -> tuple:
        doc_type = self.pick(["CARD", "CARD", "card ", "Чек", "", None])
        doc_number = self.pick(
            ["1", "01", "1.0", "2", "3", "-4", "N/A", "88001067801", "", None]
        )
        account = self.pick(["A", "a ", "B", "1:A", "-", "", None])
        keys = self.pick(USERS), doc_type, doc_number, account
        return *keys, self.pick(PHONES), self.period(), self.time(), self.amount()

    def traffic(self) -> tuple:
        start = (
            datetime.fromisoformat(self.good_time().strip())
            .replace(tzinfo=UTC)
            .timestamp()
        )
        millis = (
            int(start + self.pick([0, 0, 1, 1799, 1800, 1801, 3600, -10800, -14400]))
            * 1000
        )
        raw_millis = self.pick(
            [f"{millis}", f"{millis + 999}", f" +0{millis}.9 "], INVALID_MILLIS
        )
        device = self.pick(["d-1", "D-1 ", "d-2", "A", "", None])
        byte_counts = self.pick(BYTES, INVALID_BYTES), self.pick(BYTES, INVALID_BYTES)
        return (
            self.pick(USERS),
            raw_millis,
            device,
            self.pick(IP_ADDRESSES),
            *byte_counts,
        )

    def lines(self, count: int) -> list[tuple]:
        feed_lines = [("Payment", "7"), ("weather", "sunny")] if count else []
        for feed in FEEDS:
            for row in self.rows(feed, count):
                fields = [
                    r"\N" if cell is None else str(cell).replace("\n", "\r")
                    for cell in row
                ]
                malformed = [
                    [""],
                    fields[:4],
                    [*fields, "x"],
                    [",".join(fields)],
                    feed.staged_columns,
                ]
                malformed += [
                    [user_id, *fields[1:]]
                    for user_id in (" 7", "+7", "7.0", "9" * 20, '"7')
                ]
                feed_lines.append(
                    (feed.name, "\x01".join(self.pick([fields], malformed)))
                )
        file_times = {
            name: datetime(2021, 1, day) for name, day in (("a", 2), ("b", 1), ("я", 2))
        }
        file_names = self.random.choices(list(file_times), k=len(feed_lines))
        return [
            (name, line_number, feed, file_times[name], text)
            for line_number, (name, (feed, text)) in enumerate(
                zip(file_names, feed_lines), start=1
            )
        ]

    def good_time(self) -> str:
        year = self.pick(
            [2012, 2013, 2015, 2016, 2017, 2018, 2018, 2019, 2019, 2020, 2020]
        )
        padding = self.pick(["{}", "{}", " {} "])
        return padding.format(f"{year}-{self.pick(DAYS)}{self.pick(TIME_SUFFIXES)}")

    def time(self) -> str | None:
        return self.pick([self.good_time()], INVALID_TIMESTAMPS)

    def period(self) -> str | None:
        months = [
            "2018-12",
            "2019-01",
            "2019-05",
            "201905",
            " 2019-12",
            "2020-12",
            "2021-02",
        ]
        return self.pick(months, INVALID_PERIODS)

    def amount(self) -> str | None:
        return self.pick(AMOUNTS, INVALID_AMOUNTS)

    def pick(self, values: list, edge_cases: list | None = None):
        return self.random.choice(
            edge_cases if edge_cases and self.random.random() < 0.2 else values
        )


def write_feeds(folder: Path, rows_per_feed: int, seed: int = 0) -> str:
    """Write all tables to `folder`. If `rows_per_feed` is 0, only metadata tables are populated."""
    generator = DirtyRowGenerator(seed)
    for feed in FEEDS:
        write_table(folder, feed.staging_table, generator.rows(feed, rows_per_feed))
    write_table(folder, LATE_LINES, generator.lines(rows_per_feed // 20))
    unscheduled_specs = [
        (1, "by_date", 20, "fill {0} {1}", "clear {0}"),
        (2, "no_fill", 21, None, "clear {0}"),
        (3, None, 21, "fill {0}{0} '{1}' {2}", None),
        (4, "unnamed_layer", 22, "fill", None),
        (5, "unknown_layer", 99, "fill", None),
        (6, "no_layer", None, "fill", None),
    ]
    write_table(folder, SPEC_TABLE, [*build_valid_specs(), *unscheduled_specs])
    write_table(folder, LAYER_TABLE, LAYER_ROWS)
    return str(folder)
