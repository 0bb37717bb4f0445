"""An upsert that validates rows and quarantines the invalid ones."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from loadwright.functions.rows import (
    quoted_col,
    columns,
    select_non_null_keys,
    is_non_null_key,
)
from loadwright.functions.times import time_literal
from loadwright.operators.increments import with_load_timestamp
from loadwright.operators.joins import lookup_join
from loadwright.targets.table import Table
from loadwright.targets.versions import Step

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationRules:
    """Data quality rules that a valid row must satisfy.

    `known` maps a rejection reason to a single-column DataFrame of allowed values. A row is
    rejected with that reason if its column of the same name is non-null and not an allowed value.
    """

    keys: Sequence[str]
    change_column: str
    known: Mapping[str, DataFrame]


@dataclass(frozen=True)
class ValidationReport:
    rows_loaded: int
    rows_quarantined: int


def with_rejection_reason(
    batch: DataFrame, rules: ValidationRules, clock: datetime
) -> DataFrame:
    """Add a `reason` column with the first rule each row violates, or null for valid rows.

    Rules are checked in order: 'null_key', 'repeated_key' (duplicate within the batch),
    'future_change' (changed after `clock`), then the reasons in `rules.known`.
    """
    duplicate_keys_df = (
        select_non_null_keys(batch, rules.keys)
        .groupBy(*columns(rules.keys))
        .agg((count("*") > 1).alias("_repeated"))
        .where("_repeated")
    )
    flagged_df = lookup_join(batch, duplicate_keys_df, rules.keys)
    reason = (
        when(~is_non_null_key(rules.keys), "null_key")
        .when(col("_repeated"), "repeated_key")
        .when(quoted_col(rules.change_column) > time_literal(clock), "future_change")
    )
    for index, (rule_name, allowed_df) in enumerate(rules.known.items()):
        (value_column,), match_column = allowed_df.columns, f"_known_{index}"
        flagged_df = lookup_join(
            flagged_df,
            allowed_df.distinct().withColumn(match_column, lit(True)),
            [value_column],
        )
        reason = reason.when(
            quoted_col(value_column).isNotNull() & col(match_column).isNull(), rule_name
        )
    return flagged_df.select(*columns(batch.columns), reason.alias("reason"))


def validate_and_upsert(
    batch: DataFrame,
    target: Table,
    quarantine: Table,
    rules: ValidationRules,
    clock: datetime,
) -> ValidationReport:
    """Upsert the valid rows of `batch` and append the rest to `quarantine` with their reason.

    Quarantined rows never delete target rows. Rerunning the load with the same `clock` is
    idempotent for both tables.
    """
    step = Step.at(f"validated upsert into {target.path}", clock)
    is_valid = col("reason").isNull()
    with (
        target.staging.temporary(with_load_timestamp(batch, clock)) as staged,
        target.staging.temporary(
            with_rejection_reason(staged.rows, rules, clock)
        ) as validated,
    ):
        quarantine_report = quarantine.append(validated.rows.where(~is_valid), step)
        load_report = target.upsert_staged(
            validated.rows.where(is_valid).drop("reason"), rules.keys, step
        )
    report = ValidationReport(load_report.rows_loaded, quarantine_report.rows_loaded)
    log.info("%s: %s", target.path, report)
    return report
