"""The credential directory and login attempts.

A login matches when the directory holds a row with the same user name and the same digest,
both compared exactly; a null digest on either side never matches, and a user with two rows
matches either digest. Digests are opaque: nothing here hashes or compares secrets in clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apnlens.functions.time import utc_day

USER, DIGEST = "user_name", "secret_digest"


def credential_keys(credentials: DataFrame) -> DataFrame:
    """Distinct (user_name, secret_digest) pairs with a digest."""
    return credentials.where(F.col(DIGEST).isNotNull()).select(USER, DIGEST).distinct()


def flag_attempts(attempts: DataFrame, credentials: DataFrame) -> DataFrame:
    """Every attempt row, repeats kept, with ``matched`` (existence join on both keys)."""
    keys = credential_keys(credentials).withColumn("_known", F.lit(True))
    return (attempts.join(keys, [USER, DIGEST], "left")
            .withColumn("matched", F.coalesce(F.col("_known"), F.lit(False)))
            .drop("_known"))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id; re-logged attempts are identical copies."""
    return attempts.dropDuplicates(["attempt_id"])


def ambiguous_credentials(credentials: DataFrame) -> DataFrame:
    """Users with more than one credential row or a missing digest."""
    return (credentials.groupBy(USER)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct(DIGEST).alias("digest_count"),
                 F.count_if(F.col(DIGEST).isNull()).alias("null_digests"))
            .where((F.col("row_count") > 1) | (F.col("null_digests") > 0)))


def grants_without_credentials(entitlements: DataFrame, credentials: DataFrame) -> DataFrame:
    """Distinct grants (null codes included) of user names absent from the directory."""
    return (entitlements.select(USER, "economic_code_n").distinct()
            .join(credentials.select(USER), USER, "left_anti"))


def daily_login_summary(flagged: DataFrame) -> DataFrame:
    """Per UTC day: attempts, matched, unmatched and distinct users, one count per attempt_id."""
    return (distinct_attempts(flagged)
            .groupBy(utc_day(F.col("attempted_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if("matched").alias("matched"),
                 F.count_if(~F.col("matched")).alias("unmatched"),
                 F.countDistinct(USER).alias("distinct_users")))


def failed_bursts(flagged: DataFrame, window: str = "10 minutes", threshold: int = 5) -> DataFrame:
    """Users with at least ``threshold`` distinct failed attempts in one tumbling window."""
    failed = distinct_attempts(flagged.where(~F.col("matched")))
    return (failed.groupBy(USER, F.window("attempted_at", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("failed"))
            .where(F.col("failed") >= threshold)
            .select(USER, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "failed"))


def last_logins(requests: DataFrame, flagged: DataFrame) -> DataFrame:
    """Every request with its user's last successful login at or before it.

    ``request_id, user_name, last_login_at`` (null if there is none) and ``logged_in``. Logins of
    the request's own day are searched in time order, earlier days by their last login alone, so
    even a user with very many attempts is spread over as many tasks as there are days.
    """
    day = utc_day(F.col("at")).alias("day")
    logins = flagged.where("matched").select(USER, F.col("attempted_at").alias("at"))
    events = (requests.select(USER, F.col("requested_at").alias("at"), "request_id", F.lit(True).alias("request"),
                              F.lit(None).cast("timestamp").alias("login_at"))
              .unionByName(logins.withColumns({"login_at": F.col("at"), "request": F.lit(False)}),
                           allowMissingColumns=True)
              .select("*", day))
    earlier_days = Window.partitionBy(USER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy(USER, "day").agg(F.max("login_at").alias("last"))
              .select(USER, "day", F.max("last").over(earlier_days).alias("before")))
    so_far = Window.partitionBy(USER, "day").orderBy("at")  # logins of the same instant count
    return (events.withColumn("same_day", F.max("login_at").over(so_far)).where("request")
            .join(before, [USER, "day"], "left")
            .select("request_id", USER, F.coalesce("same_day", "before").alias("last_login_at"))
            .withColumn("logged_in", F.col("last_login_at").isNotNull()))
