"""The six data quality rules for raw sales.

Four rules are row-level checks. The other two apply across all rows with the same raw transaction
id. Null ids never match, so those two rules do not apply to them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.parsing import parse_date, parse_price, parse_quantity
from tillroll.operators.grouping import transform_by_key
from tillroll.operators.joins import sparse_lookup_join
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.tables import Table

# Default cutoff for the future-date rule, fixed so that reruns are reproducible.
AS_OF = date(2024, 6, 1)

# Maps each rule's flag column to its display name in reports.
RULE_NAMES = {
    "invalid_dates": "Invalid Dates",
    "future_dates": "Future Dates",
    "invalid_amounts": "Invalid Amounts",
    "invalid_quantity": "Invalid Quantity Sold",
    "invalid_price": "Invalid Price per Unit",
    "duplicate_records": "Duplicate Records",
}

# Counts per transaction id: total rows, and rows that fail each row-level check.
COUNT_COLUMNS = [
    "rows",
    "null_date",
    "future_date",
    "nonpositive",
    "null_quantity",
    "null_price",
]

# Maps each row-level rule to its underlying check.
_ROW_LEVEL_RULES = {
    "future_dates": "future_date",
    "invalid_amounts": "nonpositive",
    "invalid_quantity": "null_quantity",
    "invalid_price": "null_price",
}


def _row_violation_flags(as_of: date) -> dict[str, Column]:
    parsed_date = parse_date(F.col("transaction_date"))
    quantity = parse_quantity(F.col("quantity_sold"))
    price = parse_price(F.col("price_per_unit"))
    conditions = {
        "null_date": parsed_date.isNull(),
        "future_date": parsed_date > as_of,
        "nonpositive": (quantity <= 0) | (price <= 0),
        "null_quantity": quantity.isNull(),
        "null_price": price.isNull(),
    }
    return {name: condition.eqNullSafe(True) for name, condition in conditions.items()}


def _id_violation_flags() -> dict[str, Column]:
    """Return violation flags for the two id-level rules, evaluated on per-id counts."""
    has_id = F.isnotnull("transaction_id")
    return {
        "invalid_dates": has_id & (F.col("null_date") > 0),
        "duplicate_records": has_id & (F.col("rows") > 1),
    }


def flag_row_violations(raw_sales: DataFrame, as_of: date) -> DataFrame:
    """Return each row's ``transaction_id`` and a 0/1 flag for each of ``COUNT_COLUMNS``."""
    flags = {"rows": F.lit(True), **_row_violation_flags(as_of)}
    return raw_sales.select(
        "transaction_id", *[flags[c].cast("long").alias(c) for c in COUNT_COLUMNS]
    )


def tally_by_id(flags: DataFrame) -> DataFrame:
    return flags.groupBy("transaction_id").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def _violation_counts_by_rule() -> dict[str, Column]:
    """Map each rule name to an id's number of violating rows, evaluated on per-id counts."""
    counts = {rule: F.col(check) for rule, check in _ROW_LEVEL_RULES.items()}
    for rule, is_violated in _id_violation_flags().items():
        counts[rule] = F.when(is_violated, F.col("rows")).otherwise(0)
    return {name: counts[rule] for rule, name in RULE_NAMES.items()}


def count_violations(id_counts: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count violating rows and ids per rule from per-id counts. A weight of -1 retracts a count."""
    has_id = F.isnotnull("transaction_id")
    rule_totals = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.sum(row_count * weight).alias("violating_rows"),
            F.sum((has_id & (row_count > 0)).cast("long") * weight).alias(
                "violating_ids"
            ),
        )
        for name, row_count in _violation_counts_by_rule().items()
    ]
    return id_counts.agg(F.array(*rule_totals).alias("rules")).select(F.inline("rules"))


def rule_counts(raw_sales: DataFrame, as_of: date) -> DataFrame:
    """Count violating rows and distinct ids per rule, omitting rules with no violations."""
    id_counts = transform_by_key(
        flag_row_violations(raw_sales, as_of), ["transaction_id"], tally_by_id
    )
    return count_violations(id_counts).filter("violating_rows > 0")


def with_rule_flags(raw_sales: DataFrame, as_of: date) -> DataFrame:
    """Add a flag for each rule in ``RULE_NAMES``, plus the row-level ``null_date`` flag."""
    id_flags = _id_violation_flags()
    violating_ids = (
        transform_by_key(
            flag_row_violations(raw_sales, as_of), ["transaction_id"], tally_by_id
        )
        .select(
            "transaction_id", *[flag.alias(rule) for rule, flag in id_flags.items()]
        )
        .filter(F.greatest(*id_flags))
    )
    row_checks = _row_violation_flags(as_of)
    # Flag before the join so each value is parsed once, regardless of downstream filters.
    row_flags = {rule: row_checks[check] for rule, check in _ROW_LEVEL_RULES.items()}
    flagged = raw_sales.withColumns(row_flags | {"null_date": row_checks["null_date"]})
    return sparse_lookup_join(
        flagged, materialize(violating_ids), "transaction_id"
    ).withColumns({rule: F.col(rule).eqNullSafe(True) for rule in id_flags})


def _violated_rule_names() -> list[Column]:
    """Return one column per rule, sorted by name: the rule name if violated, otherwise null."""
    sorted_rules = sorted(RULE_NAMES, key=RULE_NAMES.get)
    return [F.when(F.col(rule), RULE_NAMES[rule]) for rule in sorted_rules]


def violations(raw_sales: DataFrame, as_of: date) -> DataFrame:
    """Return each raw row once per rule that it violates."""
    rule_name = F.explode(F.array(*_violated_rule_names())).alias("rule_name")
    exploded = with_rule_flags(raw_sales, as_of).select(rule_name, *raw_sales.columns)
    return exploded.filter(F.isnotnull("rule_name"))


def quarantine(
    raw_sales: DataFrame, folder: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the accepted and quarantined sales tables in ``folder`` and return both.

    Quarantined rows list their violations in ``broken_rules``. Rows without a parseable date are
    always quarantined, even when a null id exempts them from the id-level date rule.
    """
    spark = raw_sales.sparkSession
    accepted = Table(spark, f"{folder}/sales_accepted")
    quarantined = Table(spark, f"{folder}/sales_quarantine")
    with scratch_scope():
        validated = (
            with_rule_flags(raw_sales, as_of)
            .withColumn("invalid_dates", F.col("invalid_dates") | F.col("null_date"))
            .select(
                *raw_sales.columns,
                F.concat_ws(";", *_violated_rule_names()).alias("broken_rules"),
            )
        )
        is_valid = F.col("broken_rules") == ""
        run_concurrently(
            spark,
            lambda: accepted.replace(validated.filter(is_valid).drop("broken_rules")),
            lambda: quarantined.replace(validated.filter(~is_valid)),
        )
    return accepted.read(), quarantined.read()


def build_store_scorecard(raw_sales: DataFrame, as_of: date) -> DataFrame:
    """Return each store's violation count per rule and its share of rows with any violation."""
    store_counts = (
        with_rule_flags(raw_sales, as_of)
        .groupBy(F.trim("store_id").alias("store_id"))
        .agg(
            F.count("*").alias("total_rows"),
            *[F.count_if(rule).alias(rule) for rule in RULE_NAMES],
            F.count_if(F.greatest(*RULE_NAMES)).alias("bad_rows"),
        )
    )
    return store_counts.withColumn("bad_share", F.col("bad_rows") / F.col("total_rows"))
