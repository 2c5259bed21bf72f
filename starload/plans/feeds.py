"""Typed views of the raw feeds that most jobs and reports start from.

* online data lines: the landed ``OL`` pipe files, one row per data line;
* online orders: one typed row per online ``txn_id``;
* current store versions and store sales: the latest version of each
  store transaction, and those of them that are completed sales;
* registered consumers and registration rows: the consumer registration
  feed reduced to one row per consumer, as the registration dimension holds.

All of them are lazy DataFrames; they add no action of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import text as T
from starload.operators.latest import first_per_key, latest_per_key

GUEST_CONSUMER_ID = 3099999999  # the walk-in guest loyalty account
HOT_CONSUMER_IDS = (GUEST_CONSUMER_ID,)  # consumer ids known to carry a large share of sales

OL_FIELDS = ("txn_id", "consumer_id", "txn_date", "amount", "merchant_id", "channel")
CP_FIELDS = (
    "consumer_id", "consumer_name", "segment", "zip", "registered_on",
    "child_id", "child_name", "child_birth_date",
)
STORE_COLUMNS = (
    "txn_id", "consumer_id", "merchant_id", "txn_ts", "amount", "item_count",
    "payment_type", "status", "updated_at",
)
REGIS_ATTRS = ("consumer_name", "segment", "zip", "registered_on")


# --------------------------------------------------------------------------
# Online order lines (feed OL)
# --------------------------------------------------------------------------

def online_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of landed OL files with their six text fields.

    ``lines`` has one row per physical line: ``file_name``, ``line_no`` and
    ``line``.  Line 1 of each file is the header and is skipped, one trailing
    carriage return is dropped and empty lines are skipped.  Fields are split
    on ``|`` outside double quotes with the quotes removed; an empty field is
    NULL, missing fields are NULL and fields past the sixth are ignored.
    ``n_fields`` keeps the number of fields the line really had.
    """
    clean = lines.filter(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", T.drop_one_trailing_cr("line").alias("_clean")).filter(F.col("_clean") != "")
    # The array of fields comes out of a generator, so the line is split once:
    # neither the six fields nor later filters on them repeat the regular
    # expression, as they would if the optimizer could move them below it.
    split = clean.select("file_name", "line_no", "line", F.explode(F.array(T.split_pipe_fields("_clean"))).alias("_fields"))
    return split.select(
        "file_name", "line_no", "line", F.size("_fields").alias("n_fields"),
        *[T.nth_field(F.col("_fields"), i + 1).alias(name) for i, name in enumerate(OL_FIELDS)],
        T.file_date("file_name").alias("file_date"))


def online_orders(lines: DataFrame, require_consumer: bool = False) -> DataFrame:
    """One typed row per online ``txn_id`` from raw landed lines."""
    return orders_from_data_lines(online_data_lines(lines), require_consumer)


def orders_from_data_lines(data: DataFrame, require_consumer: bool = False) -> DataFrame:
    """One typed row per online ``txn_id`` from split data lines.

    ``data`` carries ``file_name``, ``line_no`` and the six text fields (the
    shape of :func:`online_data_lines` and of the staged OL dataset).  Lines
    whose trimmed ``txn_id`` is not all digits are dropped (and, with
    ``require_consumer``, lines whose consumer id is not all digits).  Among
    the remaining lines of a ``txn_id`` the one from the latest file date,
    then the greatest file name, then the greatest line number wins.  Ids
    are BIGINT when all digits, ``txn_date`` a DATE when a valid
    ``YYYY-MM-DD`` and ``amount`` a DECIMAL(18,2) when it reads as
    ``-?digits[.d[d]]``; anything else is NULL.
    """
    data = data.filter(T.is_digits("txn_id"))
    if require_consumer:
        data = data.filter(T.is_digits("consumer_id"))
    typed = data.select(
        T.digits_id("txn_id").alias("txn_id"),
        T.digits_id("consumer_id").alias("consumer_id"),
        T.digits_id("merchant_id").alias("merchant_id"),
        T.iso_date("txn_date", trim=True).alias("txn_date"),
        T.plain_amount("amount").alias("amount"),
        F.col("channel").alias("channel_text"),
        "file_name", "line_no", T.file_date("file_name").alias("file_date"),
    ).filter(F.col("txn_id").isNotNull())
    return first_per_key(
        typed, ["txn_id"],
        [F.col("file_date").desc_nulls_last(), F.col("file_name").desc(), F.col("line_no").desc()],
    )


# --------------------------------------------------------------------------
# Store transactions (feed SB)
# --------------------------------------------------------------------------

def current_store_versions(store_txn: DataFrame) -> DataFrame:
    """Per ``txn_id`` the version with the greatest ``updated_at``; copies collapse."""
    return latest_per_key(store_txn.select(*STORE_COLUMNS), ["txn_id"], "updated_at")


def store_sales(store_txn: DataFrame) -> DataFrame:
    """Current versions that are completed sales with a known amount."""
    return current_store_versions(store_txn).filter(
        (F.col("status") == "COMPLETED") & F.col("amount").isNotNull()
    )


def known_buyer_sales(store_txn: DataFrame) -> DataFrame:
    """Store sales of identified consumers (no NULL id, no guest account)."""
    return store_sales(store_txn).filter(
        F.col("consumer_id").isNotNull() & (F.col("consumer_id") != F.lit(GUEST_CONSUMER_ID))
    )


# --------------------------------------------------------------------------
# Consumer registrations (feed 1CP)
# --------------------------------------------------------------------------

def registered_consumers(consumer_feed: DataFrame) -> DataFrame:
    """Distinct all-digit consumer ids of the registration feed, as BIGINT."""
    return (
        consumer_feed.select(T.digits_id("consumer_id").alias("consumer_id"))
        .filter(F.col("consumer_id").isNotNull())
        .distinct()
    )


def _text_order(cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def registration_rows(consumer_feed: DataFrame) -> DataFrame:
    """One attribute row per consumer, from its latest registration file.

    Rows of the consumer's latest file date count; ties go to the greatest
    file name, then the smallest (name, segment, zip, registered_on) as text
    with NULL last.  ``registered_on`` becomes a DATE when it is a valid
    ``YYYY-MM-DD``.  Columns: consumer_id, the four attributes, file_name,
    file_date.
    """
    rows = consumer_feed.select(
        T.digits_id("consumer_id").alias("consumer_id"),
        *REGIS_ATTRS, "file_name", T.file_date("file_name").alias("file_date"),
    ).filter(F.col("consumer_id").isNotNull())
    latest = first_per_key(
        rows, ["consumer_id"],
        [F.col("file_date").desc_nulls_last(), F.col("file_name").desc(), *_text_order(REGIS_ATTRS)],
    )
    return latest.select(
        "consumer_id", "consumer_name", "segment", "zip",
        T.iso_date("registered_on").alias("registered_on"),
        "file_name", "file_date",
    )


def child_rows(consumer_feed: DataFrame) -> DataFrame:
    """One row per registered child, from the child's latest registration file."""
    rows = consumer_feed.select(
        T.digits_id("child_id").alias("child_id"),
        "consumer_id", "child_name", "child_birth_date", "file_name",
        T.file_date("file_name").alias("file_date"),
    ).filter(F.col("child_id").isNotNull())
    latest = first_per_key(
        rows, ["child_id"],
        [F.col("file_date").desc_nulls_last(), F.col("file_name").desc(),
         *_text_order(["consumer_id", "child_name", "child_birth_date"])],
    )
    return latest.select(
        T.digits_id("consumer_id").alias("consumer_id"),
        "child_id", "child_name",
        T.iso_date("child_birth_date").alias("child_birth_date"),
    )


def children_per_consumer(consumer_feed: DataFrame) -> DataFrame:
    """Distinct all-digit child ids per all-digit consumer id (consumers with none omitted)."""
    return (
        consumer_feed.select(
            T.digits_id("consumer_id").alias("consumer_id"),
            T.digits_id("child_id").alias("child_id"),
        )
        .filter(F.col("consumer_id").isNotNull() & F.col("child_id").isNotNull())
        .groupBy("consumer_id")
        .agg(F.countDistinct("child_id").cast("int").alias("children"))
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the same relations, used as independent
# checks of the Spark plans.  Each constant is a list of WITH-clause entries
# over the raw tables registered as views under their own names.
# --------------------------------------------------------------------------

ONLINE_DATA_LINES_SQL = r"""
ol_clean AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM online_lines WHERE line_no > 1
),
ol_split AS (
  SELECT file_name, line_no, line,
         regexp_extract_all('|' || clean, '\|((?:[^|"]|"[^"]*(?:"|$))*)', 1) AS f,
         try_strptime(regexp_extract(file_name, '_([0-9]{8})(?:_|\.|$)', 1), '%Y%m%d')::DATE AS file_date
  FROM ol_clean WHERE clean <> ''
),
ol_data AS (
  SELECT file_name, line_no, line, len(f) AS n_fields,
         nullif(replace(f[1], '"', ''), '') AS txn_id,
         nullif(replace(f[2], '"', ''), '') AS consumer_id,
         nullif(replace(f[3], '"', ''), '') AS txn_date,
         nullif(replace(f[4], '"', ''), '') AS amount,
         nullif(replace(f[5], '"', ''), '') AS merchant_id,
         nullif(replace(f[6], '"', ''), '') AS channel,
         file_date
  FROM ol_split
)"""

# Typed online orders, one per txn_id.  ``ol_orders_all`` keeps lines with any
# consumer id; ``ol_orders_known`` only lines whose consumer id is all digits.
ONLINE_ORDERS_SQL = ONLINE_DATA_LINES_SQL + r""",
ol_typed AS (
  SELECT try_cast(trim(txn_id) AS BIGINT) AS txn_id,
         CASE WHEN regexp_full_match(trim(consumer_id), '[0-9]+') THEN try_cast(trim(consumer_id) AS BIGINT) END AS consumer_id,
         CASE WHEN regexp_full_match(trim(merchant_id), '[0-9]+') THEN try_cast(trim(merchant_id) AS BIGINT) END AS merchant_id,
         CASE WHEN regexp_full_match(trim(txn_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(txn_date), '%Y-%m-%d')::DATE END AS txn_date,
         CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN try_cast(trim(amount) AS DECIMAL(18,2)) END AS amount,
         channel AS channel_text, file_name, line_no, file_date,
         regexp_full_match(coalesce(trim(consumer_id), ''), '[0-9]+') AS consumer_ok
  FROM ol_data WHERE regexp_full_match(coalesce(trim(txn_id), ''), '[0-9]+')
),
ol_orders_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id
              ORDER BY file_date DESC NULLS LAST, file_name DESC, line_no DESC) AS rn
    FROM ol_typed WHERE txn_id IS NOT NULL) WHERE rn = 1
),
ol_orders_known AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id
              ORDER BY file_date DESC NULLS LAST, file_name DESC, line_no DESC) AS rn
    FROM ol_typed WHERE txn_id IS NOT NULL AND consumer_ok) WHERE rn = 1
)"""

STORE_SALES_SQL = r"""
store_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT txn_id, consumer_id, merchant_id, txn_ts, amount, item_count, payment_type, status, updated_at,
           row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC) AS rn
    FROM store_txn) WHERE rn = 1
),
store_sales AS (
  SELECT * FROM store_current WHERE status = 'COMPLETED' AND amount IS NOT NULL
),
known_sales AS (
  SELECT * FROM store_sales WHERE consumer_id IS NOT NULL AND consumer_id <> 3099999999
)"""

REGISTRATION_SQL = r"""
cp_typed AS (
  SELECT CASE WHEN regexp_full_match(trim(consumer_id), '[0-9]+') THEN try_cast(trim(consumer_id) AS BIGINT) END AS cid,
         CASE WHEN regexp_full_match(trim(child_id), '[0-9]+') THEN try_cast(trim(child_id) AS BIGINT) END AS kid,
         *,
         try_strptime(regexp_extract(file_name, '_([0-9]{8})(?:_|\.|$)', 1), '%Y%m%d')::DATE AS file_date
  FROM consumer_feed
),
registered AS (SELECT DISTINCT cid AS consumer_id FROM cp_typed WHERE cid IS NOT NULL),
regis_rows AS (
  SELECT cid AS consumer_id, consumer_name, segment, zip,
         CASE WHEN regexp_full_match(registered_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(registered_on, '%Y-%m-%d')::DATE END AS registered_on,
         file_name, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY file_date DESC NULLS LAST, file_name DESC,
               consumer_name ASC NULLS LAST, segment ASC NULLS LAST, zip ASC NULLS LAST,
               registered_on ASC NULLS LAST) AS rn
        FROM cp_typed WHERE cid IS NOT NULL) WHERE rn = 1
),
child_rows AS (
  SELECT cid AS consumer_id, kid AS child_id, child_name,
         CASE WHEN regexp_full_match(child_birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(child_birth_date, '%Y-%m-%d')::DATE END AS child_birth_date
  FROM (SELECT *, row_number() OVER (PARTITION BY kid ORDER BY file_date DESC NULLS LAST, file_name DESC,
               consumer_id ASC NULLS LAST, child_name ASC NULLS LAST, child_birth_date ASC NULLS LAST) AS rn
        FROM cp_typed WHERE kid IS NOT NULL) WHERE rn = 1
)"""


def with_sql(*parts: str) -> str:
    """Join WITH-clause fragments into one ``WITH ...`` prefix."""
    return "WITH " + ",\n".join(p.strip() for p in parts)


def sql_hashed_key(namespace: str, *exprs: str) -> str:
    """DuckDB expression equal to :func:`starload.functions.keys.hashed_key`."""
    parts = [f"'{namespace}'"] + [
        f"coalesce(replace(replace(CAST({e} AS VARCHAR), '\\', '\\\\'), '|', '\\|'), '\\N')" for e in exprs]
    h = "md5(concat_ws('|', " + ", ".join(parts) + "))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")
