"""A small fund dataset covering edge cases. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from tests.support import (
    Record,
    make_ledger_row,
    day,
    make_raw_line_records,
    make_ledger_line,
    write_parquet,
)
from tidebook.schemas import (
    AMOUNT_COLUMNS,
    FUND_YIELD,
    HOLIDAYS,
    INTERBANK_RATE,
    LEDGER,
    LEDGER_DELIVERIES,
    LEDGER_UPDATES,
    PROFILE,
    RAW_LINES,
    TENOR_COLUMNS,
    TableSchema,
)

MAX_AMOUNT = "999999999999999999.99"

PROFILES = [
    (1, 0, 10, "Heron"),
    (2, 1, 10, "heron"),
    (3, None, 20, ""),
    (4, 9, None, 'The "Big", Dipper'),
    (6, 1, 30, "Cafe\N{COMBINING ACUTE ACCENT}"),
    (7, 1, 30, "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"),
    (8, 0, 40, None),
    (9, 0, 50, "Heron "),
    (10, 0, 60, "Heron"),
    (99, 1, 70, "Unused"),
]
BAD_LEDGER_LINES = [
    "",
    ",".join(LEDGER.columns),
    make_ledger_line(900)[:-1],
    make_ledger_line(900) + ",",
    make_ledger_line('"900'),
    make_ledger_line('9"00'),
    make_ledger_line('"900"1'),
    make_ledger_line(""),
    make_ledger_line(" 900"),
    make_ledger_line("+900"),
    make_ledger_line("9223372036854775808"),
    make_ledger_line("\N{FULLWIDTH DIGIT NINE}"),
    make_ledger_line(900, r"\N"),
    make_ledger_line(900, 20140230),
    make_ledger_line(900, 15000229),
    make_ledger_line(900, "00000101"),
    make_ledger_line(900, "2014-01-05"),
    make_ledger_line(900, "20140105\n"),
    *(
        make_ledger_line(900, 20140105, text)
        for text in ("1.234", "1.", ".5", "1e3", "NaN", '"1,000"', '"1"""', "1" * 19)
    ),
    '"' + '""' * 20_000 + '",' * 3,
]


def _generate_account_rows(
    rng: random.Random, user_id: int, start_date: date, end_date: date, base_cents: int
) -> list[Record]:
    """Generate daily flows with weekly seasonality and occasional missing days, nulls, sign flips and inconsistent totals."""
    rows, balance = [], 0
    for offset in range((end_date - start_date).days + 1):
        report_date = start_date + timedelta(days=offset)
        mean_cents = base_cents * (3 if report_date.weekday() < 5 else 1)
        from_bank, from_balance, to_card, to_balance, consumed = (
            int(mean_cents * rng.uniform(0.7, 1.3)) for _ in range(5)
        )
        cents = dict.fromkeys(AMOUNT_COLUMNS, 0) | {
            "purchase_from_bank": from_bank,
            "purchase_from_balance": from_balance,
            "share_amt": 3,
        }
        cents |= {
            "direct_purchase": from_bank + from_balance,
            "purchase": from_bank + from_balance + 3,
            "consume": consumed,
            "category2": consumed,
        }
        cents |= {
            "transfer_to_card": to_card,
            "transfer_to_balance": to_balance,
            "transfer": to_card + to_balance,
        }
        cents |= {
            "redeem": to_card + to_balance + consumed,
            "balance_yesterday": balance,
        }
        balance = cents["balance_today"] = balance + cents["purchase"] - cents["redeem"]
        row = make_ledger_row(
            user_id,
            report_date,
            **{name: Decimal(value) / 100 for name, value in cents.items()},
        )
        random_draw = rng.random()
        corrupt_column = rng.choice([*AMOUNT_COLUMNS, *["purchase", "redeem"] * 4])
        if random_draw < 0.12:
            row[corrupt_column] = rng.choice([None, -row[corrupt_column], Decimal(0)])
        if random_draw < 0.93 or report_date in (start_date, end_date):
            rows.append(row)
    return rows


def ledger() -> list[Record]:
    rng = random.Random(7)
    rows = [
        *_generate_account_rows(rng, 1, day("2013-06-25"), day("2014-09-03"), 50_000),
        *_generate_account_rows(rng, 2, day("2013-11-11"), day("2014-08-10"), 9_000),
        *_generate_account_rows(rng, 3, day("2013-07-01"), day("2014-08-31"), 20_000),
        *_generate_account_rows(rng, 4, day("2014-08-27"), day("2014-08-31"), 700),
        *_generate_account_rows(rng, 5, day("2014-03-01"), day("2014-04-15"), 40),
        make_ledger_row(5, "2014-08-20", purchase="0.30", redeem="0.29"),
        make_ledger_row(
            6,
            "2014-01-22",
            balance_yesterday=MAX_AMOUNT,
            balance_today=MAX_AMOUNT,
            purchase=5,
        ),
        make_ledger_row(
            6, "2014-01-23", balance_yesterday=f"-{MAX_AMOUNT}", purchase=-5, redeem=-1
        ),
        make_ledger_row(7, "2014-01-22"),
        make_ledger_row(8, "2014-08-31", purchase=2, redeem=6),
        make_ledger_row(9, "2014-08-01", purchase=10, redeem=-12),
        make_ledger_row(9, "2014-08-08", purchase=10, redeem=-12),
        make_ledger_row(10, "1970-01-01", purchase=1),
        make_ledger_row(10, "2099-12-31", redeem=1),
        make_ledger_row(-(2**63), "2013-07-01", purchase="0.01"),
        *(
            make_ledger_row(user_id, "2014-01-22", purchase=1, redeem=90_000)
            for user_id in range(100, 115)
        ),
    ]
    rows = [row for row in rows if row["report_date"] != day("2014-02-02")]
    rows += rng.sample(rows, 60) + [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def updates() -> list[Record]:
    base_timestamp = datetime(2014, 9, 1, 12, tzinfo=timezone.utc)
    unchanged_row = next(row for row in ledger() if row["user_id"] == 3)
    change_feed = [
        (1, 5, make_ledger_row(1, "2014-03-03", purchase=1, redeem=2)),
        (2, 0, make_ledger_row(1, "2014-03-03", purchase=3)),
        (3, 0, make_ledger_row(2, "2014-05-05", purchase=7)),
        (4, 0, make_ledger_row(2, "2014-05-05")),
        (5, 0, make_ledger_row(2, "2013-10-01", redeem=4)),
        (6, 0, make_ledger_row(2, "2014-08-25", purchase=0)),
        (7, 0, make_ledger_row(500, "2014-02-02", purchase=9)),
        (8, 0, make_ledger_row(99, "2014-02-02", purchase=9)),
        (9, 0, make_ledger_row(None, "2014-02-02", purchase=9)),
        (10, 0, make_ledger_row(None, "2014-02-02", purchase=0)),
        (11, 0, make_ledger_row(3, None)),
        (12, 0, make_ledger_row(None, None)),
        (13, 0, make_ledger_row(10, "2099-12-31", redeem=8)),
        (14, 0, make_ledger_row(7, "2014-01-20")),
        (15, -9000, unchanged_row),
    ]
    rows = [
        {
            "update_id": update_id,
            "received_at": base_timestamp + timedelta(hours=hours),
            **row,
        }
        for update_id, hours, row in change_feed
    ]
    return rows + rows[::4]


def deliveries() -> list[Record]:
    """Generate early, on-time and late-arriving rows, some redelivered with changed amounts. None arrive after 30 August."""
    rng = random.Random(5)
    cutoff_date = day("2014-08-29")
    delays = [timedelta(days=days) for days in (0, 0, 0, 0, 1, 2, 9, -3)]
    rows = [
        row
        | {"delivered_on": min(row["report_date"] + rng.choice(delays), cutoff_date)}
        for row in ledger()
    ]
    return rows + [
        row | {"delivered_on": day("2014-08-30"), "purchase": None}
        for row in rows[::20]
    ]


def _generate_rate_rows(
    table: TableSchema, start_date: str, step_days: int
) -> list[Record]:
    rng = random.Random(step_days)
    rows = []
    for offset in range(0, 440, step_days):
        values = {
            name: None if rng.random() < 0.1 else round(rng.uniform(-1, 6), 4)
            for name in table.value_columns
        }
        rows.append(
            {"rate_date": day(start_date, offset), **values}
            | ({"rate_3m": 4.1} if "rate_3m" in values else {})
        )
    return rows


def _to_csv_line(row: Record, table: TableSchema) -> str:
    values = (row.get(name) for name in table.columns)
    fields = (
        value.strftime("%Y%m%d") if isinstance(value, date) else value
        for value in values
    )
    return ",".join(
        "" if field is None else '"' + str(field).replace('"', '""') + '"'
        for field in fields
    )


def build_raw_files(
    typed_tables: dict[str, list[Record]],
) -> dict[str, dict[str, list[str]]]:
    """Return CSV data lines keyed by raw input name, then by file name."""
    lines = {
        t.name: [_to_csv_line(row, t) for row in typed_tables[t.name]]
        for t in (LEDGER, PROFILE, FUND_YIELD, INTERBANK_RATE)
    }
    invalid_profiles = [
        "20,128,1,x",
        "21,0,2147483648,x",
        "22,0,1," + "x" * 21,
        '23,0,1,a"b',
        "24,0,1",
        r"\N,0,1,x",
    ]
    edge_case_profiles = [
        "25,-128,-1," + "\N{CRAB}" * 20,
        r'26,,,"\N"',
        r'29,\N,"","\N,"',
    ]
    duplicate_profiles = ["27,0,1,Same", "27,0,1,same", "028,0,,", '"28",00,,""']
    return {
        "ledger_csv": {
            "main.csv": [
                line.replace('"', "") if n % 3 else line
                for n, line in enumerate(lines[LEDGER.name])
            ],
            "broken.csv": BAD_LEDGER_LINES,
            "same/again.csv": [
                make_ledger_line(901, 20140105, "1.5"),
                make_ledger_line('"0901"', 20140105, "01.50", r"\N"),
            ],
            "clean=1.csv": [
                make_ledger_line(902, 20140105, 0),
                make_ledger_line(903, 19700101, f"-{MAX_AMOUNT}"),
            ],
            "clash.csv": [make_ledger_line(902, 20140105, "", 0)],
            "only header.csv": [],
        },
        "profile_csv": {
            "profiles.csv": lines[PROFILE.name]
            + invalid_profiles
            + edge_case_profiles
            + duplicate_profiles
        },
        "yield_csv": {
            "yield.csv": [
                *lines[FUND_YIELD.name],
                "20200101,1.50,-0",
                "20200101,1.5,0",
                "20200102,1%,2",
            ]
        },
        "interbank_csv": {
            "rates.csv": [
                *lines[INTERBANK_RATE.name],
                *(f"20200101{f',{n}' * len(TENOR_COLUMNS)}" for n in ("1", "", "1e1")),
            ]
        },
    }


def build_typed_tables() -> dict[str, list[Record]]:
    holidays = [
        "2012-12-25",
        "2013-10-01",
        "2013-10-02",
        "2014-05-01",
        "2014-08-30",
        "2014-09-07",
        "2014-10-01",
    ]
    return {
        LEDGER.name: ledger(),
        LEDGER_DELIVERIES.name: deliveries(),
        LEDGER_UPDATES.name: updates(),
        PROFILE.name: [
            dict(zip(PROFILE.columns, profile, strict=True)) for profile in PROFILES
        ],
        FUND_YIELD.name: _generate_rate_rows(FUND_YIELD, "2013-08-05", 1),
        INTERBANK_RATE.name: _generate_rate_rows(INTERBANK_RATE, "2013-06-20", 3),
        HOLIDAYS.name: [
            {"holiday_date": day(iso_date), "holiday_name": "Day off"}
            for iso_date in holidays
        ],
    }


def write(output_dir: Path) -> str:
    """Write all eleven input tables as Parquet files and return the directory path."""
    typed_tables = build_typed_tables()
    for table in (
        LEDGER,
        LEDGER_DELIVERIES,
        LEDGER_UPDATES,
        PROFILE,
        FUND_YIELD,
        INTERBANK_RATE,
        HOLIDAYS,
    ):
        write_parquet(
            output_dir / f"{table.name}.parquet", typed_tables[table.name], table
        )
    for name, files in build_raw_files(typed_tables).items():
        write_parquet(
            output_dir / f"{name}.parquet", make_raw_line_records(files), RAW_LINES
        )
    return str(output_dir)
