"""Customer cleaning jobs over a data folder holding ``raw_customers``.

Each function takes a Spark session and the folder of input tables and
returns a DataFrame; the ones that publish tables write them under the
session's shared folder (see ``salesops.sources.workspace``) and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.operators import customers as ops
from salesops.operators import identity
from salesops.operators.distributions import exact_percentiles
from salesops.plans.customer_batches import CustomerTable
from salesops.sources import tables
from salesops.sources.csv import read_csv_export, read_csv_table, write_csv_table
from salesops.sources.schemas import CLEAN_CUSTOMERS, RAW_CUSTOMERS
from salesops.sources.workspace import Run, finish_run, fresh_dir, start_run

# Reference instant for account ages, fixed so that reruns agree.
AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)
PREVIEW_ROWS = 12


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_customers(spark, data_dir)


def customer_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality problems of the raw export before any cleaning."""
    return ops.quality_audit(_raw(spark, data_dir))


def missing_value_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw line and column, whether the cell is NULL."""
    return ops.missing_mask(_raw(spark, data_dir))


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line in file order of each (customer_id, email) pair."""
    return ops.dedup_keep_first(_raw(spark, data_dir))


def standardize_customer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped, title-cased names and city, lower-cased email, stripped phone."""
    return ops.standardize_text(_raw(spark, data_dir).select("row_seq", *ops.TEXT_COLUMNS))


def fill_contact_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing phone and city replaced by their visible defaults; age untouched."""
    return ops.fill_defaults(_raw(spark, data_dir).select("row_seq", "phone", "city", "age"))


def valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with an ``@`` in the email and an age within 0..120."""
    return ops.filter_valid_customers(_raw(spark, data_dir))


def customer_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names built from the standardized first and last names."""
    names = ops.standardize_text(
        _raw(spark, data_dir).select("row_seq", "first_name", "last_name"),
        title=("first_name", "last_name"), lower=(), strip=("first_name", "last_name"),
    )
    return ops.add_full_name(names).select("row_seq", "full_name")


def parse_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration text as timestamps; unreadable dates become NULL."""
    return ops.parse_registration_dates(_raw(spark, data_dir).select("row_seq", "registration_date"))


def days_since_registration(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Whole days each customer has been registered at ``as_of``."""
    parsed = ops.parse_registration_dates(_raw(spark, data_dir).select("row_seq", "registration_date"))
    return ops.add_days_since(parsed, as_of).select("row_seq", "days_since_registration")


def completeness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Complete`` or ``Incomplete`` per raw line, from phone and city alone."""
    return ops.flag_completeness(_raw(spark, data_dir).select("row_seq", "phone", "city")).select(
        "row_seq", "data_quality_flag"
    )


def null_counts_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs left per column after deduplication, standardization and filling."""
    prepared = ops.prepare_customers(_raw(spark, data_dir))
    return ops.null_counts(prepared, ops.DATA_COLUMNS)


def clean_customers_frame(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The clean customer table, lazily, without writing it."""
    return ops.clean_customers(_raw(spark, data_dir), as_of)


def quality_flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers per quality flag, most frequent first."""
    return ops.value_distribution(clean_customers_frame(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in, repeated lines removed, invalid lines removed, lines out."""
    return ops.cleaning_summary(_raw(spark, data_dir))


def clean_customers_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twelve clean rows in export order."""
    return ops.preview(clean_customers_frame(spark, data_dir), PREVIEW_ROWS)


def _write_clean_and_quarantine(spark: SparkSession, raw: DataFrame, run: Run, as_of: dt.datetime) -> dict[str, str]:
    """Deduplicate once into a table of its own, and split that into clean and invalid lines."""
    paths = {"firsts": run.table("first_lines"), "clean": run.table("clean_customers"), "quarantine": run.table("quarantine")}
    ops.dedup_keep_first(raw).write.parquet(paths["firsts"])
    firsts = spark.read.schema(RAW_CUSTOMERS).parquet(paths["firsts"])
    ops.clean_customers_from_firsts(firsts, as_of).write.parquet(paths["clean"])
    ops.quarantine_from_firsts(firsts).write.parquet(paths["quarantine"])
    return paths


def run_customer_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.datetime = AS_OF,
    raw: DataFrame | None = None,
) -> dict[str, str]:
    """The whole cleaning run: audit, clean table, quarantine, summary and CSV export.

    Reads the raw export of ``data_dir``, or takes it as ``raw`` (read from CSV,
    say).  Writes the audit before cleaning, then the first line of each key,
    from it the clean table, the quarantined lines and the run summary, and
    last the CRM export, all in a new run folder under ``out_dir`` (default:
    the job's shared folder).  The run is published, and replaces
    the previous run as the current output, only once every table is
    complete.  Returns the output locations.
    """
    run = start_run(spark, "customer_cleaning", data_dir, out_dir)
    raw = _raw(spark, data_dir) if raw is None else raw
    paths = {name: run.table(table) for name, table in (("audit", "audit"), ("summary", "summary"), ("export", "clean_customers_csv"))}
    ops.quality_audit(raw).write.parquet(paths["audit"])
    original_records = spark.read.parquet(paths["audit"]).first()["total_record"]
    paths |= _write_clean_and_quarantine(spark, raw, run, as_of)
    firsts = spark.read.schema(RAW_CUSTOMERS).parquet(paths["firsts"])
    ops.summary_from_firsts(firsts, original_records).write.parquet(paths["summary"])
    clean = spark.read.schema(CLEAN_CUSTOMERS).parquet(paths["clean"])
    write_csv_table(clean, paths["export"])
    finish_run(spark, run)
    return paths


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the clean table it wrote."""
    paths = run_customer_cleaning(spark, data_dir)
    return spark.read.schema(CLEAN_CUSTOMERS).parquet(paths["clean"])


def quarantine_invalid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and, beside it, the invalid lines; return the invalid lines."""
    run = start_run(spark, "customer_quarantine", data_dir)
    paths = _write_clean_and_quarantine(spark, _raw(spark, data_dir), run, AS_OF)
    finish_run(spark, run)
    return spark.read.parquet(paths["quarantine"])


def clean_customers_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Run the cleaning job on a headed CSV export and return the clean table it wrote.

    ``row_seq`` is the position of each line in the export.
    """
    raw = read_csv_table(spark, csv_path, RAW_CUSTOMERS, row_seq="row_seq")
    paths = run_customer_cleaning(spark, csv_path, raw=raw)
    return spark.read.schema(CLEAN_CUSTOMERS).parquet(paths["clean"])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every export line, found through shared customer ids and email addresses."""
    return identity.identity_groups(_raw(spark, data_dir))


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean customer with orders, lifetime revenue and profit, first and last purchase."""
    return ops.purchase_history(clean_customers_frame(spark, data_dir), tables.sale_records(spark, data_dir))


def export_clean_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean table as a headed CSV folder (no row key) and read it back.

    Each run writes a new export folder and then publishes it as the current
    export, so readers of the latest run always see exactly one complete export.
    """
    run = start_run(spark, "customer_export", data_dir)
    path = run.table("clean_customers_csv")
    write_csv_table(clean_customers_frame(spark, data_dir), path)
    finish_run(spark, run)
    export_schema = type(CLEAN_CUSTOMERS)([f for f in CLEAN_CUSTOMERS.fields if f.name != "row_seq"])
    return read_csv_export(spark, path, export_schema)


def median_row_seq(raw: DataFrame):
    """The exact median ``row_seq``, without gathering the column in one task.

    Row numbers are counted in about 4,096 equal ranges first; only the range
    holding the middle rank is then read value by value.
    """
    bounds = raw.agg(F.min("row_seq").alias("lo"), F.max("row_seq").alias("hi")).first()
    if bounds.lo is None:
        return None
    width = max(1.0, float(bounds.hi - bounds.lo + 1) / 4096)
    keyed = raw.select(F.lit(0).alias("_all"), "row_seq")
    row = exact_percentiles(keyed, "_all", "row_seq", (0.5,), ("median",), bucket_width=width).first()
    return row["median"]


def upsert_customer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export in two arriving batches, merging each into the target table.

    The batches split the export at the median ``row_seq``.  The result equals
    cleaning the whole export at once.  Each call builds its table in a new
    folder, so the run always reflects the export as it is now.
    """
    raw = _raw(spark, data_dir)
    median = median_row_seq(raw)
    table = CustomerTable(spark, fresh_dir(spark, "customer_upsert"), AS_OF)
    table.merge_batch(1, raw.where(F.col("row_seq") <= F.lit(median)))
    table.merge_batch(2, raw.where(F.col("row_seq") > F.lit(median)))
    return table.read()


# Reference SQL (DuckDB) of the queries above, over views named like the tables.

CUSTOMER_QUALITY_AUDIT_SQL = """
WITH g AS (
  SELECT count(*) AS n, email, age
  FROM raw_customers
  GROUP BY customer_id, first_name, last_name, email, phone, city, age, registration_date
)
SELECT CAST(sum(n) AS BIGINT) AS total_record,
       CAST(sum(n - 1) AS BIGINT) AS duplicate_rows,
       CAST(sum(CASE WHEN email IS NULL OR NOT contains(email, '@') THEN n ELSE 0 END) AS BIGINT) AS invalid_emails,
       CAST(sum(CASE WHEN age < 0 OR age > 120 THEN n ELSE 0 END) AS BIGINT) AS invalid_ages
FROM g
"""

DEDUP_CUSTOMERS_SQL = """
SELECT * FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id, email ORDER BY row_seq) = 1
"""

VALID_CUSTOMERS_SQL = """
SELECT * FROM raw_customers
WHERE contains(email, '@') AND age BETWEEN 0 AND 120
"""

MISSING_VALUE_MASK_SQL = """
SELECT row_seq, customer_id IS NULL AS customer_id, first_name IS NULL AS first_name,
       last_name IS NULL AS last_name, email IS NULL AS email, phone IS NULL AS phone,
       city IS NULL AS city, age IS NULL AS age, registration_date IS NULL AS registration_date
FROM raw_customers
"""

FILL_CONTACT_DEFAULTS_SQL = """
SELECT row_seq, coalesce(phone, 'Not provided!') AS phone, coalesce(city, 'Unknown!') AS city, age
FROM raw_customers
"""

COMPLETENESS_FLAGS_SQL = """
SELECT row_seq,
       CASE WHEN coalesce(phone, 'Not provided!') = 'Not provided!'
              OR coalesce(city, 'Unknown!') = 'Unknown!' THEN 'Incomplete' ELSE 'Complete' END
         AS data_quality_flag
FROM raw_customers
"""

PARSE_REGISTRATION_DATES_SQL = """
SELECT row_seq,
       CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_cast(registration_date AS TIMESTAMP) AS TIMESTAMP) END AS registration_date
FROM raw_customers
"""

DAYS_SINCE_REGISTRATION_SQL = """
WITH p AS (
  SELECT row_seq,
         CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(registration_date AS TIMESTAMP) END AS t
  FROM raw_customers)
SELECT row_seq,
       CAST(floor(date_diff('microsecond', t, TIMESTAMP '2024-07-01 00:00:00') / 86400000000.0) AS BIGINT)
         AS days_since_registration
FROM p
"""

CLEANING_SUMMARY_SQL = """
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, email ORDER BY row_seq) AS rn
  FROM raw_customers),
t AS (
  SELECT count(*) AS original_records,
         count(*) FILTER (WHERE rn > 1) AS duplicates_removed,
         count(*) FILTER (WHERE rn = 1 AND NOT (coalesce(contains(email, '@'), false)
                                                AND coalesce(age BETWEEN 0 AND 120, false)))
           AS invalid_removed
  FROM firsts)
SELECT CAST(original_records AS BIGINT) AS original_records,
       CAST(duplicates_removed AS BIGINT) AS duplicates_removed,
       CAST(invalid_removed AS BIGINT) AS invalid_removed,
       CAST(original_records - duplicates_removed - invalid_removed AS BIGINT) AS clean_records,
       CAST(duplicates_removed + invalid_removed AS BIGINT) AS records_removed
FROM t
"""

QUARANTINE_INVALID_CUSTOMERS_SQL = """
WITH firsts AS (
  SELECT row_seq, customer_id, email, age
  FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, email ORDER BY row_seq) = 1),
s AS (
  SELECT row_seq, customer_id,
         lower(replace(regexp_replace(email, '^[\\s\\x1c-\\x1f\\xa0\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{85}\\x{1680}]+|[\\s\\x1c-\\x1f\\xa0\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{85}\\x{1680}]+$', '', 'g'), 'İ', 'i̇')) AS email,
         age
  FROM firsts),
f AS (
  SELECT *, NOT coalesce(contains(email, '@'), false) AS bad_email,
         NOT coalesce(age BETWEEN 0 AND 120, false) AS bad_age
  FROM s)
SELECT row_seq, customer_id, email, age,
       CASE WHEN bad_email AND bad_age THEN 'email_and_age' WHEN bad_email THEN 'email' ELSE 'age' END
         AS reason
FROM f WHERE bad_email OR bad_age
"""

_CLEAN_FIRSTS_SQL = """
SELECT customer_id, row_seq
FROM (SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id, email ORDER BY row_seq) = 1)
WHERE contains(email, '@') AND age BETWEEN 0 AND 120 AND customer_id IS NOT NULL
"""

# The figures of the purchase history, without the customers' texts.
CUSTOMER_PURCHASE_FIGURES_SQL = f"""
SELECT c.customer_id, count(s.customer_id) AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(amount), 0) - coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS gross_profit,
       CAST(min(sale_date) AS DATE) AS first_sale_date, CAST(max(sale_date) AS DATE) AS last_sale_date
FROM (SELECT DISTINCT customer_id FROM ({_CLEAN_FIRSTS_SQL})) c LEFT JOIN sale_records s USING (customer_id)
GROUP BY c.customer_id
"""
