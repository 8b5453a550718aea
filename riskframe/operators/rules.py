"""Declarative row-level data quality rules and violation reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, when

from riskframe.functions.sql_text import Scalar, to_sql_literal, to_sql_literals, quoted
from riskframe.operators.keys import find_duplicate_keys


@dataclass(frozen=True)
class Rule:
    """A named check on one column. ``broken`` is a SQL predicate that is true for invalid rows."""

    name: str
    column: str
    broken: str


def satisfies(
    column: str, predicate: str, name: str = "allowed", null_passes: bool = True
) -> Rule:
    """Build a rule from a SQL predicate. Null results pass by default; see :func:`not_null`."""
    return Rule(
        name, column, f"({predicate}) IS {'FALSE' if null_passes else 'NOT TRUE'}"
    )


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule("not_null", column, f"{quoted(column)} IS NULL")


def one_of(column: str, values: Sequence[Scalar], null_passes: bool = True) -> Rule:
    """Require the column to equal one of ``values``."""
    return satisfies(
        column,
        f"{quoted(column)} IN ({to_sql_literals(values)})",
        null_passes=null_passes,
    )


def between(column: str, low: Scalar, high: Scalar) -> Rule:
    """Require the column to be between ``low`` and ``high``, inclusive."""
    return satisfies(
        column,
        f"{quoted(column)} BETWEEN {to_sql_literal(low)} AND {to_sql_literal(high)}",
    )


def greater_than(column: str, bound: Scalar) -> Rule:
    """Require the column to be strictly greater than ``bound``."""
    return satisfies(column, f"{quoted(column)} > {to_sql_literal(bound)}")


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Check whether the row violates any rule. Much cheaper than listing the violations."""
    return expr(" OR ".join(f"({rule.broken})" for rule in rules))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the row's violations as an array of ``column:rule``, empty for a valid row."""
    tags = (
        f"if({rule.broken}, {to_sql_literal(f'{rule.column}:{rule.name}')}, NULL)"
        for rule in rules
    )
    return expr(f"array_compact(array({', '.join(tags)}))")


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], unique: Sequence[str] = ()
) -> DataFrame:
    """Count the violations of every rule in a single pass.

    Each column in ``unique`` adds a ``unique`` rule, violated by every row of a key but the first.
    """
    violations = [
        (
            _rule_label_sql(rule.name, rule.column),
            f"sum(row_count) FILTER (WHERE test = {-n})",
        )
        for n, rule in enumerate(rules, start=1)
    ]
    violations += [
        (
            _rule_label_sql("unique", key),
            f"sum(row_count - 1) FILTER (WHERE key_{n} IS NOT NULL)",
        )
        for n, key in enumerate(unique)
    ]
    results_sql = ", ".join(
        f"struct({label_sql}, coalesce(sum(row_count) FILTER (WHERE test = 0), 0) AS checked_rows,"
        f" coalesce({count_sql}, 0) AS violations)"
        for label_sql, count_sql in violations
    )
    counts = _count_rows_by_check(df, rules, unique)
    report = counts.selectExpr(f"array({results_sql}) AS findings").select(
        inline("findings")
    )
    return report.withColumn("passed", expr("violations = 0"))


def failing_values(df: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame:
    """Return the distinct violations: key, column, rule and ``bad_value`` cast to string."""
    violations_sql = ", ".join(
        f"if({rule.broken}, struct({_rule_label_sql(rule.name, rule.column)},"
        f" string({quoted(rule.column)}) AS bad_value), NULL)"
        for rule in rules
    )
    violations = df.selectExpr(
        quoted(key), f"inline(array_compact(array({violations_sql})))"
    )
    return violations.select(key, "column_name", "rule", "bad_value").distinct()


def find_uniqueness_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys, with the same schema as :func:`failing_values`."""
    return find_duplicate_keys(df, key).selectExpr(
        quoted(key),
        f"{to_sql_literal(key)} AS column_name",
        "'unique' AS rule",
        f"string({quoted(key)}) AS bad_value",
    )


def build_column_report(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Report whether each declared column exists, has the declared type and contains no nulls."""
    actual_types = dict(df.dtypes)

    def build_check_sql(column: str) -> str:
        type_sql = (
            to_sql_literal(actual_types[column])
            if column in actual_types
            else "string(NULL)"
        )
        non_null_count_sql = (
            f"count({quoted(column)})" if column in actual_types else "0"
        )
        return (
            f"struct({to_sql_literal(column)} AS column_name, {to_sql_literal(types[column])} AS declared_type,"
            f" {type_sql} AS found_type, count(*) - {non_null_count_sql} AS null_rows)"
        )

    return (
        df.selectExpr(f"array({', '.join(map(build_check_sql, types))}) AS findings")
        .select(inline("findings"))
        .withColumn("passed", expr("found_type <=> declared_type AND null_rows = 0"))
    )


def _count_rows_by_check(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` per ``test`` ID: -1, -2, ... for rules, and 0, 1, ... for keys.

    A row counts under every rule it violates, and always under test 0. Test n is also grouped by
    ``key_n``. Rules are encoded as rows rather than columns to keep the shuffled key rows narrow.
    """
    base_ids = [lit(n) for n in range(max(len(keys), 1))]
    violated_ids = [
        when(expr(rule.broken), -n) for n, rule in enumerate(rules, start=1)
    ]
    is_invalid = violates_any_rule(rules) if rules else lit(False)
    check_ids = when(is_invalid, array(*base_ids, *violated_ids)).otherwise(
        array(*base_ids)
    )
    aliased_keys = [col(quoted(key)).alias(f"key_{n}") for n, key in enumerate(keys)]
    grouping_keys = [
        expr(f"if(test = {n}, key_{n}, NULL) AS key_{n}") for n in range(len(keys))
    ]
    return (
        df.select(*aliased_keys, explode(check_ids).alias("test"))
        .filter("test IS NOT NULL")
        .groupBy("test", *grouping_keys)
        .agg(expr("count(*) AS row_count"))
    )


def _rule_label_sql(rule_name: str, column: str) -> str:
    return (
        f"{to_sql_literal(rule_name)} AS rule, {to_sql_literal(column)} AS column_name"
    )
