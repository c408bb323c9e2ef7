"""Entitlements and the access-checked report.

A user's codes are the non-null ``economic_code_n`` values granted to exactly that user name.
Two access rules exist:

* ``entitled_rows`` - the row filter: only report rows whose code the user holds.
* ``gated_rows``    - the gate: *every* row matching the criteria, released as soon as one
  matching row of the gate table carries a code the user holds. One entitled match therefore
  exposes rows of other companies too. This is how the web report's permission check has always
  behaved, kept for its users on purpose; ``entitled_rows`` is the safe default for exports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apnlens.functions.criteria import criteria_predicate, parse_criteria

CODE = "economic_code_n"
USER = "user_name"

# The message the report screen shows for each search outcome, word for word.
STATUS_MESSAGES = {
    "found": "Some records were found!",
    "no_record": "There was no record!",
    "denied": "You don't have sufficient permission to see the results!",
}


def granted_codes(entitlements: DataFrame) -> DataFrame:
    """Distinct (user_name, economic_code_n) grants with a non-null code."""
    return entitlements.where(F.col(CODE).isNotNull()).select(USER, CODE).distinct()


def user_codes(entitlements: DataFrame, user: str) -> DataFrame:
    """The distinct codes granted to ``user`` (exact name match); empty for unknown users."""
    return (entitlements.where((F.col(USER) == F.lit(user)) & F.col(CODE).isNotNull())
            .select(CODE).distinct())


def filter_criteria(reports: DataFrame, criteria: Mapping[str, str | None],
                    collation: str | None = None) -> DataFrame:
    """Rows matching every supplied criterion; raises ``CriteriaError`` on bad criteria.
    ``collation`` loosens text comparisons (see ``criteria_predicate``)."""
    return reports.where(criteria_predicate(parse_criteria(criteria), collation))


def entitled_rows(reports: DataFrame, entitlements: DataFrame, user: str,
                  criteria: Mapping[str, str | None]) -> DataFrame:
    """Matching rows whose code the user holds (semi join: repeated grants add no rows)."""
    matching = filter_criteria(reports, criteria)
    return (matching.join(user_codes(entitlements, user), CODE, "left_semi")
            .select(*reports.columns))


def gate_rows(gate: DataFrame, entitlements: DataFrame, user: str,
              criteria: Mapping[str, str | None]) -> DataFrame:
    """Gate-table rows that match the criteria and carry one of the user's codes."""
    return entitled_rows(gate, entitlements, user, criteria)


def gated_rows(reports: DataFrame, gate: DataFrame, entitlements: DataFrame, user: str,
               criteria: Mapping[str, str | None]) -> DataFrame:
    """All matching report rows if the gate opens, otherwise none.

    The gate opens when some gate row matches the criteria with a code the user holds. The
    released rows are *not* restricted to the user's codes: the gate can release rows the user
    holds no grant for. Use ``entitled_rows`` when that is not intended.
    """
    opened = gate_rows(gate, entitlements, user, criteria).exists()
    return filter_criteria(reports, criteria).where(opened)


def report_status(spark: SparkSession, reports: DataFrame, gate: DataFrame,
                  entitlements: DataFrame, user: str,
                  criteria: Mapping[str, str | None]) -> DataFrame:
    """One row (status, message): 'denied' unless the gate opens, else 'found' or 'no_record'."""
    opened = gate_rows(gate, entitlements, user, criteria).exists()
    found = filter_criteria(reports, criteria).exists()
    status = (F.when(~opened, F.lit("denied"))
              .when(found, F.lit("found"))
              .otherwise(F.lit("no_record")))
    messages = F.create_map(*[F.lit(x) for kv in STATUS_MESSAGES.items() for x in kv])
    return (spark.range(1).select(status.alias("status"))
            .select("status", F.element_at(messages, F.col("status")).alias("message")))
