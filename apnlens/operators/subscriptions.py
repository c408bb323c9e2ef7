"""Phone numbers of the reports beside the subscribers that deliveries register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apnlens.operators.feed import ParsedFeed, loadable
from apnlens.operators.records import value_by_name

PHONE = "msisdn_nsk"


def report_phone(msisdn: Column) -> Column:
    """The phone number that reports use for a subscriber's msisdn: 999 and the nine digits after its
    leading 0. Null for an msisdn of any other form."""
    return F.when(msisdn.rlike(r"^0[0-9]{9}\z"), F.concat(F.lit("999"), F.substring(msisdn, 2, 9)).cast("bigint"))


def usage_by_subscriber(subscribers: DataFrame, reports: DataFrame) -> DataFrame:
    """Each phone number's registration beside its total use, for phones that only one side knows too.

    Rows are added up by phone and day before they are counted, so a phone with very many rows
    moves as one row for each day and task.
    """
    registered = subscribers.select(report_phone(F.col("msisdn")).alias(PHONE), F.lit(True).alias("registered"),
                                    "mvpn_status", "economic_code_").where(F.col(PHONE).isNotNull())
    daily = reports.groupBy(PHONE, "usage_day").agg(F.sum("data_volume_mb").alias("volume"), F.sum("session_count").alias("sessions"))
    used = daily.groupBy(PHONE).agg(F.count("usage_day").alias("usage_days"), F.sum("volume").alias("total_volume_mb"),
                                    F.sum("sessions").alias("total_sessions"), F.max("usage_day").alias("last_usage_day"))
    return registered.join(used, PHONE, "full").select(
        PHONE, F.coalesce("registered", F.lit(False)).alias("registered"), "mvpn_status", "economic_code_",
        F.coalesce("usage_days", F.lit(0)).cast("bigint").alias("usage_days"),
        F.coalesce("total_volume_mb", F.lit(0.0)).alias("total_volume_mb"),
        F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_sessions"), "last_usage_day")


def ownership(feed: ParsedFeed) -> DataFrame:
    """``msisdn_nsk, owner_code, from_day, to_day``: which company's code a phone had, from the day of
    a delivery up to, but not including, the day of the next one that has the phone.

    Only codes of 1 to 18 digits count. Of several records of a day the last delivery's last one does.
    """
    code = F.trim(value_by_name("economic_code_"))
    rows = loadable(feed.surviving).select(
        report_phone(value_by_name("msisdn")).alias(PHONE), F.to_date("modified_second").alias("from_day"),
        F.when(code.rlike(r"^[0-9]{1,18}\z"), code.cast("bigint")).alias("code"),
        F.struct("modified_second", "path", "line_no").alias("place")).where(F.col(PHONE).isNotNull() & F.col("code").isNotNull())
    return (rows.groupBy(PHONE, "from_day").agg(F.max_by("code", "place").alias("owner_code"))
            .withColumn("to_day", F.lead("from_day").over(Window.partitionBy(PHONE).orderBy("from_day"))))


def with_owner(reports: DataFrame, owners: DataFrame) -> DataFrame:
    """``reports`` with ``owner_code``, the code that each row's phone had on its usage day; null if no
    delivery had the phone by then. Periods of a phone don't overlap, so every row stays one row."""
    day, owner = F.col("usage_day"), owners.withColumnRenamed(PHONE, "owner_phone")
    return reports.join(owner, (F.col(PHONE) == F.col("owner_phone")) & (day >= F.col("from_day"))
                        & (F.col("to_day").isNull() | (day < F.col("to_day"))), "left").select(*reports.columns, "owner_code")


def kit_periods(reports: DataFrame) -> DataFrame:
    """``msisdn_nsk, kit_number_v, first_day, last_day, reported_days``: unbroken runs of a phone's
    reported days on which it used the same SIM kit.

    Days without any report don't end a run. A phone's days are first cut into stretches: successive
    days with the same single kit are one, a day with several kits is one of its own. A kit's run
    is made of stretches that follow each other. Windows over a phone hold one short row for each day,
    however many kits it has.
    """
    kit, day = "kit_number_v", "usage_day"
    kits = reports.where(F.col(PHONE).isNotNull() & F.col(day).isNotNull() & F.col(kit).isNotNull()) \
        .groupBy(PHONE, day).agg(F.collect_set(kit).alias("kits"))
    by_day = Window.partitionBy(PHONE).orderBy(day)
    stretches = kits.select(PHONE, day, F.when(F.size("kits") == 1, F.col("kits")[0]).alias("only_kit")) \
        .withColumn("goes_on", F.coalesce(F.col("only_kit") == F.lag("only_kit").over(by_day), F.lit(False))) \
        .withColumn("stretch", F.count_if(~F.col("goes_on")).over(by_day)).groupBy(PHONE, "stretch", "only_kit") \
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count("*").alias("days"))
    several = kits.where(F.size("kits") > 1).select(PHONE, F.col(day).alias("first_day"), F.explode("kits").alias(kit))
    by_kit = Window.partitionBy(PHONE, kit).orderBy("stretch")
    return (stretches.join(several, [PHONE, "first_day"], "left").withColumn(kit, F.coalesce("only_kit", kit))
            .withColumn("run", F.col("stretch") - F.row_number().over(by_kit)).groupBy(PHONE, kit, "run")
            .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("days").alias("reported_days"))
            .drop("run"))
