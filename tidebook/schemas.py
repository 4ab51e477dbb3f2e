"""Column names, types and keys of the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

DATE = "report_date"
USER_ID = "user_id"
TARGET_COLUMNS = ("purchase", "redeem")
CATEGORY_COLUMNS = ("category1", "category2", "category3", "category4")
AMOUNT_COLUMNS = (
    "balance_today",
    "balance_yesterday",
    "purchase",
    "direct_purchase",
    "purchase_from_balance",
    "purchase_from_bank",
    "redeem",
    "consume",
    "transfer",
    "transfer_to_balance",
    "transfer_to_card",
    "share_amt",
    *CATEGORY_COLUMNS,
)

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(30,2)"

# Common values for the `keys` argument: the grouping columns that identify a daily series.
FUND_KEYS: tuple[str, ...] = ()
CITY_KEYS = ("city",)
USER_KEYS = (USER_ID,)


@dataclass(frozen=True)
class TableSchema:
    """A table's columns in file order, with their SQL types.

    The `key` and `required` columns are non-nullable, and `text_limit` is the maximum length of text fields.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    text_limit: int | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def date_column(self) -> str | None:
        return next(
            (name for name, sql_type in self.columns.items() if sql_type == "date"),
            None,
        )

    def narrowed(self, name: str, columns: Iterable[str]) -> TableSchema:
        """Return a new schema called `name` with only the key and the given `columns`."""
        return TableSchema(
            name,
            {column: self.columns[column] for column in (*self.key, *columns)},
            self.key,
        )


LEDGER = TableSchema(
    "user_ledger",
    {USER_ID: "bigint", DATE: "date", **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE)},
    key=(USER_ID, DATE),
)
LEDGER_UPDATES = TableSchema(
    "ledger_updates",
    {"update_id": "bigint", "received_at": "timestamp", **LEDGER.columns},
    key=("update_id",),
)
LEDGER_DELIVERIES = TableSchema(
    "ledger_deliveries",
    {"delivered_on": "date", **LEDGER.columns},
    key=("delivered_on", *LEDGER.key),
)
PROFILE = TableSchema(
    "user_profile",
    {USER_ID: "bigint", "sex": "tinyint", "city": "int", "constellation": "string"},
    key=(USER_ID,),
    text_limit=20,
)
FUND_YIELD = TableSchema(
    "fund_yield",
    {"rate_date": "date", "yield_per_10k": "double", "yield_7d": "double"},
    key=("rate_date",),
)
TENOR_COLUMNS = (
    "rate_on",
    "rate_1w",
    "rate_2w",
    "rate_1m",
    "rate_3m",
    "rate_6m",
    "rate_9m",
    "rate_1y",
)
INTERBANK_RATE = TableSchema(
    "interbank_rate",
    {"rate_date": "date", **dict.fromkeys(TENOR_COLUMNS, "double")},
    key=("rate_date",),
)
HOLIDAYS = TableSchema(
    "holidays",
    {"holiday_date": "date", "holiday_name": "string"},
    key=("holiday_date",),
    required=("holiday_name",),
    text_limit=50,
)
CALENDAR = TableSchema("calendar", {DATE: "date"}, key=(DATE,))
RAW_LINES = TableSchema(
    "raw_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    key=("file_name", "line_no"),
)
