"""The MVPN prepaid feed: its columns, null tokens, fill defaults and batch label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 20 feed columns, in the order the staging table stores them.
FEED_COLUMNS = (
    "mesg_date_d", "profile_id", "serv_user_name_v", "company_name", "acc_link_code",
    "short_code", "group_code_n", "group_name_v", "mvpn_status", "ability_status",
    "msisdn", "package_code_v", "contract_type_v", "registration_date_d",
    "ability_activation_date", "mvpn_activation_date_d", "mvpn_status_change_date",
    "flat_flag", "profile_creation_date", "economic_code_",
)

# The staging table's batch-label column, appended after the feed columns.
FILE_DATE = "FileDate"
STAGING_COLUMNS = FEED_COLUMNS + (FILE_DATE,)

# Batch label the loader stamps on every staging row unless told otherwise.
DEFAULT_LABEL = "20230810_20230811"

# Field values read as missing (besides the empty field): the classic pandas defaults.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# What a missing value becomes in staging: '' for the message date, '0' everywhere else.
FILL_VALUES = {name: ("" if name == "mesg_date_d" else "0") for name in FEED_COLUMNS}

BOM = "﻿"


def filled(name: str, column: Column | None = None) -> Column:
    """``column`` (default: the column called ``name``) with nulls replaced by the default."""
    source = F.col(name) if column is None else column
    return F.coalesce(source, F.lit(FILL_VALUES[name])).alias(name)


def delivery_label(path: Column) -> Column:
    """The two 8-digit dates in a delivery's file name joined by '_' (null if absent)."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    pair = F.regexp_extract(name, r"(\d{8})_(\d{8})", 0)
    return F.when(pair != "", pair)
