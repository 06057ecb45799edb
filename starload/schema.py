"""Declared schemas of the ERP sources and of the warehouse tables.

Sources are read with these schemas (columns cast on read), so a type drift in
an extract surfaces as a cast rather than as a silent change of semantics.
Warehouse tables carry their primary key, required columns and text limits,
which the constraint checks enforce before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "array<int>": ArrayType(IntegerType()),
}


def struct(spec: str) -> StructType:
    """Builds a StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {
    "erp_branch": struct("branch_id bigint, branch_name string"),
    "erp_activity": struct("activity_id bigint, activity_desc string"),
    "erp_return_reason": struct("reason_id bigint, reason_desc string"),
    "erp_person": struct(
        "customer_id bigint, legal_name string, trade_name string, activity_id bigint, is_active int"
    ),
    "erp_staff": struct("salesrep_id bigint, salesrep_name string"),
    "erp_product": struct("product_id bigint, product_desc string, is_active int, group_id int"),
    "erp_order": struct(
        "branch_id bigint, series string, order_no bigint, customer_id bigint, salesrep_id bigint, "
        "nature string, status int, issue_date date, delivery_date date, gross_weight double, "
        "order_value double, subst_value double, changed_at timestamp"
    ),
    "erp_order_item": struct(
        "branch_id bigint, series string, order_no bigint, product_id bigint, line_no int, "
        "quantity double, gross_weight double, sale_price double, subst_value double"
    ),
    "erp_return": struct(
        "branch_id bigint, series string, order_no bigint, product_id bigint, line_no int, "
        "reason_id bigint, registered_at timestamp"
    ),
    "erp_person_log": struct(
        "log_id bigint, customer_id bigint, op string, changed_at timestamp, legal_name string, "
        "trade_name string, activity_id bigint, is_active int"
    ),
    "erp_order_log": struct("branch_id bigint, series string, order_no bigint, status int, changed_at timestamp"),
    "dw_customer_prior": struct(
        "customer_id bigint, legal_name string, trade_name string, activity_id bigint, is_active boolean"
    ),
}

# The nine operational tables one warehouse run reads.
ERP_TABLES: tuple[str, ...] = (
    "erp_branch",
    "erp_activity",
    "erp_person",
    "erp_staff",
    "erp_return_reason",
    "erp_product",
    "erp_order",
    "erp_order_item",
    "erp_return",
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, primary key, required columns and text limits."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


FACT_COLUMNS = (
    "item_key string, branch_id bigint, customer_id bigint, salesrep_id bigint, product_id bigint, "
    "reason_id bigint, nature string, order_no bigint, issue_date date, delivery_date date, "
    "quantity double, gross_weight double, sale_price double, subst_value double"
)

WAREHOUSE: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec("dim_branch", struct("branch_id bigint"), ("branch_id",), ("branch_id",)),
        TableSpec(
            "dim_activity",
            struct("activity_id bigint, activity_desc string"),
            ("activity_id",),
            ("activity_id", "activity_desc"),
            {"activity_desc": 200},
        ),
        TableSpec(
            "dim_customer",
            struct(
                "customer_id bigint, legal_name string, trade_name string, activity_id bigint, is_active boolean"
            ),
            ("customer_id",),
            ("customer_id", "legal_name", "is_active"),
            {"legal_name": 200, "trade_name": 200},
        ),
        TableSpec(
            "dim_customer_history",
            struct(
                "customer_id bigint, version int, legal_name string, trade_name string, activity_id bigint, "
                "is_active boolean, valid_from timestamp, valid_to timestamp"
            ),
            ("customer_id", "version"),
            ("customer_id", "version", "legal_name", "is_active", "valid_from"),
            {"legal_name": 200, "trade_name": 200},
        ),
        TableSpec(
            "dim_salesrep",
            struct("salesrep_id bigint, salesrep_name string"),
            ("salesrep_id",),
            ("salesrep_id", "salesrep_name"),
            {"salesrep_name": 200},
        ),
        TableSpec(
            "dim_return_reason",
            struct("reason_id bigint, reason_desc string"),
            ("reason_id",),
            ("reason_id", "reason_desc"),
        ),
        TableSpec(
            "dim_product",
            struct("product_id bigint, product_desc string, is_active boolean"),
            ("product_id",),
            ("product_id", "product_desc", "is_active"),
            {"product_desc": 250},
        ),
        TableSpec(
            "fact_order",
            struct(
                "order_key string, branch_id bigint, series string, order_no bigint, gross_weight double, "
                "order_value double, customer_id bigint, salesrep_id bigint, issue_date date, "
                "delivery_date date, nature string, status int, subst_value double"
            ),
            ("order_key",),
            (
                "order_key", "branch_id", "series", "order_no", "gross_weight", "order_value",
                "customer_id", "salesrep_id", "delivery_date", "status",
            ),
            {"order_key": 25, "series": 3, "nature": 3},
        ),
        TableSpec(
            "fact_sales_item",
            struct(FACT_COLUMNS),
            ("item_key",),
            (
                "item_key", "branch_id", "customer_id", "salesrep_id", "product_id", "reason_id",
                "nature", "order_no", "issue_date", "delivery_date", "quantity", "gross_weight",
                "sale_price",
            ),
            {"item_key": 61, "nature": 3},
            ("issue_year",),
        ),
    )
}

DIMENSIONS: tuple[str, ...] = (
    "dim_branch",
    "dim_activity",
    "dim_customer",
    "dim_salesrep",
    "dim_return_reason",
    "dim_product",
)
