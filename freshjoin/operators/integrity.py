"""Check relational integrity constraints and return the violations.

Parquet does not enforce constraints, so jobs validate first and then fail or quarantine rows.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from freshjoin.functions.labels import first_matching_label
from freshjoin.operators.joins import join_parents


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per null or duplicate key, with its `copies`, `agg_exprs` and `problem`."""
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in key_cols))
    violation_type = first_matching_label(
        {"null": has_null, "duplicate": col("copies") > 1}
    )
    counts_df = df.groupBy(*key_cols).agg(count("*").alias("copies"), *agg_exprs)
    return counts_df.withColumn("problem", violation_type).filter("problem IS NOT NULL")


def find_value_violations(
    df: DataFrame, row_id: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return `row_id`, `column_name` and `bad_value` for each value violating its column's rule.

    As with a SQL `CHECK` constraint, a rule is violated when it evaluates to false, but not null.
    """
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("bad_value"),
            rule.alias("holds"),
        )
        for name, rule in rules.items()
    ]
    return (
        df.filter(~reduce(operator.and_, rules.values()))
        .select(col(row_id).alias("row_id"), inline(array(*checks)))
        .filter("NOT holds")
        .drop("holds")
    )


def find_orphans(child_df: DataFrame, fk_col: str, parent_df: DataFrame) -> DataFrame:
    """Return `row_id` and `missing_id` for child rows whose non-null `fk_col` matches no parent."""
    references_df = child_df.selectExpr("id", fk_col).filter(f"{fk_col} IS NOT NULL")
    parent_ids_df = parent_df.selectExpr(f"id AS {fk_col}")
    unmatched_df = join_parents(references_df, {fk_col: parent_ids_df}, "left_anti")
    return unmatched_df.selectExpr("id AS row_id", f"{fk_col} AS missing_id")
