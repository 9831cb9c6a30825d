"""Declarative table specifications.

Every entity the ERP export delivers is described once here: its extract name,
the raw table it loads into, each column's Spark type, declared text length and
staging cleaning rule, and its logical key.  All jobs in the package are driven
by these specs, so adding an entity or a column is a configuration change.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "text"  # trim U+0020 at both ends, then empty -> NULL
CODE = "code"  # TEXT, then upper case

LINEAGE_COLUMNS = ("pipeline_run_id", "ingestion_timestamp", "source_file_name")
LINEAGE_DDL = (
    ("pipeline_run_id", "string"),
    ("ingestion_timestamp", "timestamp_ntz"),
    ("source_file_name", "string"),
)

# Day-first date format of business dates in the extracts.
DATE_FORMAT = "dd/MM/yyyy"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str  # Spark DDL type name
    length: int | None = None  # declared VARCHAR length, checked on load
    clean: str | None = None  # TEXT, CODE or None
    generated: bool = False  # identity column assigned by the load

    @property
    def is_text(self) -> bool:
        return self.dtype == "string"


@dataclass(frozen=True)
class TableSpec:
    entity: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    wide_fx: bool = False  # extract is the wide monthly FX sheet
    staged: bool = True  # has a stg_ view
    base_lineage: bool = False  # its base table keeps the lineage columns

    @property
    def extract(self) -> str:
        return f"erp_{self.entity}"

    @property
    def raw(self) -> str:
        return f"raw_{self.entity}"

    @property
    def stg(self) -> str:
        return f"stg_{self.entity}"

    @property
    def base(self) -> str:
        return self.entity

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def identity(self) -> ColumnSpec | None:
        for c in self.columns:
            if c.generated:
                return c
        return None

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.entity} has no column {name}")

    @property
    def base_columns(self) -> tuple[ColumnSpec, ...]:
        return self.columns + (lineage_columns() if self.base_lineage else ())

    def ddl(self, with_lineage: bool = True) -> str:
        cols = [f"`{c.name}` {c.dtype}" for c in self.columns]
        if with_lineage:
            cols += [f"`{n}` {t}" for n, t in LINEAGE_DDL]
        return ", ".join(cols)


def lineage_columns() -> tuple[ColumnSpec, ...]:
    """The lineage columns with their declared lengths."""
    lengths = {"source_file_name": 255}
    return tuple(ColumnSpec(n, t, lengths.get(n)) for n, t in LINEAGE_DDL)


def _c(name, dtype="string", length=None, clean=None, generated=False):
    return ColumnSpec(name, dtype, length, clean, generated)


@dataclass(frozen=True)
class KeptSpec(TableSpec):
    """A table that a job keeps up to date between runs; it has no extract and goes by its own name."""

    staged: bool = False

    @property
    def raw(self) -> str:
        return self.entity


BIGINT = "bigint"
DATE = "date"
TS = "timestamp_ntz"

CUSTOMER = TableSpec(
    "customer",
    (
        _c("customer_nsid", BIGINT),
        _c("customer_name", length=255, clean=TEXT),
        _c("customer_tier", length=100, clean=TEXT),
    ),
    key=("customer_nsid",),
)

ITEM_CATEGORY = TableSpec(
    "item_category",
    (
        _c("item_category_nsid", BIGINT),
        _c("item_category", length=255, clean=TEXT),
        _c("item_sub_category", length=255, clean=TEXT),
    ),
    key=("item_category_nsid",),
)

ITEM_PATTERN = TableSpec(
    "item_pattern",
    (
        _c("item_pattern_nsid", BIGINT),
        _c("item_pattern", length=255, clean=TEXT),
    ),
    key=("item_pattern_nsid",),
)

ITEM = TableSpec(
    "item",
    (
        _c("item_nsid", BIGINT),
        _c("item_category_nsid", BIGINT),
        _c("item_pattern_nsid", BIGINT),
        _c("item_name", length=255, clean=TEXT),
        _c("item_code", length=100, clean=TEXT),
        _c("item_type", length=100, clean=TEXT),
        _c("project_code", length=100, clean=TEXT),
    ),
    key=("item_nsid",),
)

SUBSIDIARY = TableSpec(
    "subsidiary",
    (
        _c("bu_nsid", BIGINT),
        _c("bu_code", length=50, clean=CODE),
        _c("bu_currency", length=3, clean=CODE),
        _c("bu_country_code", length=10, clean=CODE),
        _c("bu_legal_name", length=255, clean=TEXT),
        _c("bu_commercial_group", length=255, clean=TEXT),
    ),
    key=("bu_nsid",),
)

SALES_BUDGET = TableSpec(
    "sales_budget",
    (
        _c("sales_budget_id", BIGINT, generated=True),
        _c("customer_name", length=255, clean=TEXT),
        _c("bu_code", length=50, clean=CODE),
        _c("bu_currency", length=3, clean=CODE),
        _c("budget_year", "int"),
        _c("budget_version", length=100, clean=TEXT),
        _c("budget_date", DATE),
        _c("sales_amount_bu_currency", "decimal(18,2)"),
    ),
    key=("sales_budget_id",),
)

TRANSACTION = TableSpec(
    "transaction",
    (
        _c("transaction_nsid", BIGINT),
        _c("bu_nsid", BIGINT),
        _c("customer_nsid", BIGINT),
        _c("transaction_type", length=100, clean=TEXT),
        _c("transaction_status", length=100, clean=TEXT),
        _c("transaction_number", length=100, clean=TEXT),
        _c("transaction_date", DATE),
        _c("transaction_last_modified_date", TS),
        _c("expected_delivery_date", DATE),
    ),
    key=("transaction_nsid",),
)

TRANSACTIONLINE = TableSpec(
    "transactionline",
    (
        _c("transaction_nsid", BIGINT),
        _c("item_nsid", BIGINT),
        _c("transaction_line_nsid", BIGINT),
        _c("quantity", "decimal(18,4)"),
        _c("foreign_amount", "decimal(18,2)"),
        _c("foreign_currency", length=3, clean=CODE),
        _c("bu_rate", "decimal(18,8)"),
        _c("transaction_line_last_modified_date", TS),
    ),
    key=("transaction_nsid", "transaction_line_nsid"),
)

FX_AVG_RATE = TableSpec(
    "fx_avg_rate",
    (
        _c("original_currency", length=3, clean=CODE),
        _c("target_currency", length=3, clean=CODE),
        _c("rate_date", DATE),
        _c("avg_rate", "decimal(18,8)"),
    ),
    key=("original_currency", "target_currency", "rate_date"),
    wide_fx=True,
)

DELETED_RECORDS = TableSpec(
    "deleted_records",
    (
        _c("transaction_nsid", BIGINT),
        _c("deleted_date", DATE),
    ),
    key=("transaction_nsid",),
    base_lineage=True,
)

USER_RLS = TableSpec(
    "user_rls",
    (
        _c("user_email", length=255),
        _c("authorized_bu_code", length=500),
        _c("authorized_customer_name", length=255),
        _c("authorized_item_type", length=255),
    ),
    key=(),
    staged=False,
    base_lineage=True,
)

CURRENT_TRANSACTION = KeptSpec("current_transaction", TRANSACTION.columns, TRANSACTION.key)
CURRENT_TRANSACTIONLINE = KeptSpec("current_transactionline", TRANSACTIONLINE.columns, TRANSACTIONLINE.key)

ITEM_HISTORY = KeptSpec(
    "item_history",
    (
        _c("item_nsid", BIGINT),
        _c("item_name"),
        _c("item_code"),
        _c("item_type"),
        _c("item_category"),
        _c("item_sub_category"),
        _c("item_pattern"),
        _c("first_load", "int"),
        _c("last_load", "int"),
    ),
    key=("item_nsid", "first_load"),
)

MISSING_VALUES = KeptSpec("missing_values", (_c("check_no", "int"), _c("missing_key"), _c("child_rows", BIGINT)), key=("check_no", "missing_key"))

# Extracts that reports read as delivered; a full ingestion run does not load them.
LINE_ENTRY = TableSpec(
    "line_entry",
    (
        _c("transaction_nsid", BIGINT),
        _c("transaction_line_nsid", BIGINT),
        _c("line_type", clean=CODE),
        _c("entry_currency", clean=CODE),
    ),
    key=("transaction_nsid", "transaction_line_nsid"),
)

CUSTOMER_BUDGET = TableSpec(
    "customer_budget",
    (
        _c("customer_nsid", BIGINT),
        _c("bu_code", clean=CODE),
        _c("bu_currency", clean=CODE),
        _c("budget_year", "int"),
        _c("budget_version", clean=TEXT),
        _c("budget_date", DATE),
        _c("sales_amount_bu_currency", "decimal(18,2)"),
    ),
)

# Load order of a full ingestion run: extract name order.
ALL_SPECS: tuple[TableSpec, ...] = tuple(
    sorted(
        (
            CUSTOMER,
            ITEM_CATEGORY,
            ITEM_PATTERN,
            ITEM,
            SUBSIDIARY,
            SALES_BUDGET,
            TRANSACTION,
            TRANSACTIONLINE,
            FX_AVG_RATE,
            DELETED_RECORDS,
            USER_RLS,
        ),
        key=lambda s: s.extract,
    )
)

SPECS_BY_ENTITY = {s.entity: s for s in ALL_SPECS}
SPECS_BY_EXTRACT = {s.extract: s for s in ALL_SPECS}
STAGED_SPECS = tuple(s for s in ALL_SPECS if s.staged)


def spec(entity: str) -> TableSpec:
    return SPECS_BY_ENTITY[entity]


# FX sheet: identifying columns, the month-column header pattern (rate_31_01_2023,
# or 31/01/2023 in text files), and the widths of the currency codes.
FX_ID_COLUMNS = ("original_currency", "target_currency")
FX_MONTH_PATTERN = r"rate_(\d{2})_(\d{2})_(\d{4})|(\d{2})/(\d{2})/(\d{4})"
FX_CURRENCY_LENGTH = 3


@dataclass(frozen=True)
class ForeignKey:
    """A referential rule: non-null child keys must exist in the parent."""

    check_no: int
    name: str
    child: str
    parent: str
    child_keys: tuple[str, ...]
    parent_keys: tuple[str, ...]


@dataclass(frozen=True)
class Coverage:
    """An FX-coverage rule: distinct child currencies need a rate to target."""

    check_no: int
    name: str
    child: str
    column: str
    target: str = "USD"
    exempt_target: bool = False


# The nine relationship checks, in report order, with their report names.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey(1, "Transaction lines missing transactions", "transactionline", "transaction",
               ("transaction_nsid",), ("transaction_nsid",)),
    ForeignKey(2, "Transaction lines missing items", "transactionline", "item",
               ("item_nsid",), ("item_nsid",)),
    ForeignKey(3, "Transactions missing customers", "transaction", "customer",
               ("customer_nsid",), ("customer_nsid",)),
    ForeignKey(4, "Items missing item categories", "item", "item_category",
               ("item_category_nsid",), ("item_category_nsid",)),
    ForeignKey(5, "Items missing item patterns", "item", "item_pattern",
               ("item_pattern_nsid",), ("item_pattern_nsid",)),
    ForeignKey(6, "Transactions missing subsidiaries", "transaction", "subsidiary",
               ("bu_nsid",), ("bu_nsid",)),
    ForeignKey(7, "Sales budgets missing subsidiaries", "sales_budget", "subsidiary",
               ("bu_code",), ("bu_code",)),
)

COVERAGES: tuple[Coverage, ...] = (
    Coverage(8, "Transaction currencies missing USD FX rates", "transactionline", "foreign_currency"),
    Coverage(9, "Budget currencies missing USD FX rates", "sales_budget", "bu_currency"),
)
