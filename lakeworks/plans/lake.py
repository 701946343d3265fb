"""The step-sensor data lake: landing → trusted → curated zones, gated on research consent.

Only customers who agreed to share their data for research (a consent time
that is present and not 0) enter the trusted zone, and only their readings
follow.  Each zone is written as JSON files under ``<entity>/<zone>``; the
refresh job rebuilds them in dependency order, each stage reading the zone
written before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.functions import whole_number
from lakeworks.operators.joins import skew_safe_join
from lakeworks.plans.common import count_rows, table_name
from lakeworks.schemas import schema
from lakeworks.session import materialize, output_dir, read_table
from lakeworks.sinks.files import write_json_zone, write_parquet
from lakeworks.sources.json_files import read_concatenated_json, register_json_table
from lakeworks.sources.text import files_under, json_leftover, json_objects, json_value_map

CUSTOMER_SCHEMA = schema(
    "customerName string, email string, phone string, birthDay string, serialNumber string, "
    "registrationDate bigint, lastUpdateDate bigint, shareWithResearchAsOfDate bigint, "
    "shareWithPublicAsOfDate bigint, shareWithFriendsAsOfDate bigint")
ACCELEROMETER_SCHEMA = schema("user string, timeStamp bigint, x float, y float, z float")
STEP_TRAINER_SCHEMA = schema(
    "serialNumber string, sensorReadingTime bigint, distanceFromObject int")
CURATED_SCHEMA = schema(
    "serialNumber string, sensorReadingTime bigint, distanceFromObject int, user string, "
    "x float, y float, z float")
# Columns that identify a person and must not reach the research table.
PERSONAL_COLUMNS = ["customerName", "email", "user", "phone", "birthDay"]
CUSTOMER_EXPORT_PREFIX = "customer/landing/"


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "customer_landing"),
            read_table(spark, tables_dir, "accelerometer_landing"),
            read_table(spark, tables_dir, "step_trainer_landing"))


def zone_path(spark: SparkSession, tables_dir: str, entity: str, zone: str) -> str:
    """Folder of one lake zone: ``<entity>/<zone>``."""
    return output_dir(spark, tables_dir, "lake", entity, zone)


def _write_zone(spark: SparkSession, df: DataFrame, path: str, zone_schema: StructType) -> DataFrame:
    write_json_zone(df.select(*zone_schema.fieldNames()), path)
    return spark.read.schema(zone_schema).json(path)


# --------------------------------------------------------------------------- transforms

def consenting(customers: DataFrame) -> DataFrame:
    """Customer records with research consent: present and not 0."""
    consent = F.col("shareWithResearchAsOfDate")
    return customers.filter(consent.isNotNull() & (consent != 0))


def readings_of(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Readings whose ``user`` is the email of at least one of ``customers``.

    A semi join keeps each reading once however many records share an email.
    The emails are deduplicated first and broadcast when provably small;
    otherwise the join is salted so a user with a third of all readings is
    spread over many tasks.
    """
    emails = customers.select(F.col("email").alias("c_email"))
    return skew_safe_join(readings, emails.distinct(), [("user", "c_email")], "left_semi", size_probe=emails)


def customers_with_readings(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Customer records whose email has at least one reading (each record kept once)."""
    users = readings.select(F.col("user").alias("r_user")).distinct()
    return customers.join(users, customers["email"] == users["r_user"], "left_semi")


def device_readings_of(steps: DataFrame, customers: DataFrame,
                       customers_bound: DataFrame | None = None) -> DataFrame:
    """Step-trainer readings of devices owned by ``customers`` (each reading kept once).

    ``customers_bound`` is a cheaper superset of ``customers`` used for the
    broadcast size check.
    """
    serials = customers.select(F.col("serialNumber").alias("c_serial"))
    probe = serials if customers_bound is None else customers_bound
    return skew_safe_join(steps, serials.distinct(), [("serialNumber", "c_serial")], "left_semi",
                          size_probe=probe)


def paired_readings(accel: DataFrame, customers: DataFrame, steps: DataFrame,
                    customers_bound: DataFrame | None = None) -> DataFrame:
    """Each device reading paired with the owner's phone reading of the same millisecond.

    ``accel ⋈ customers`` on email (customers broadcast or salted against the
    hot user), then ``⋈ steps`` on (serial number, time), a key with so many
    values that it spreads evenly.  Multiplicities are those of the joins.
    ``customers_bound`` is a cheaper superset of ``customers`` used to decide
    whether they can be broadcast.
    """
    owners = customers.select(F.col("email").alias("c_email"), F.col("serialNumber").alias("c_serial"))
    with_device = skew_safe_join(accel, owners, [("user", "c_email")], "inner", size_probe=customers_bound)
    s = steps.select(F.col("serialNumber").alias("s_serial"), "sensorReadingTime", "distanceFromObject")
    joined = with_device.join(s, (with_device["c_serial"] == s["s_serial"])
                              & (with_device["timeStamp"] == s["sensorReadingTime"]), "inner")
    return joined.select(F.col("s_serial").alias("serialNumber"), "sensorReadingTime",
                         "distanceFromObject", "user", "x", "y", "z")


def strip_personal(df: DataFrame) -> DataFrame:
    """Drop every column that identifies a person."""
    return df.drop(*PERSONAL_COLUMNS)


# --------------------------------------------------------------------------- zone jobs

def customer_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted customer zone: records of customers who consented to research use."""
    customers, _, _ = _landing(spark, tables_dir)
    return _write_zone(spark, consenting(customers), zone_path(spark, tables_dir, "customer", "trusted"),
                       CUSTOMER_SCHEMA)


_CT = ("(SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL "
       "AND shareWithResearchAsOfDate <> 0)")
_AT = f"(SELECT a.* FROM accelerometer_landing a WHERE a.user IN (SELECT email FROM {_CT}))"
_CC = f"(SELECT * FROM {_CT} WHERE email IN (SELECT user FROM {_AT}))"
_ST = f"(SELECT * FROM step_trainer_landing WHERE serialNumber IN (SELECT serialNumber FROM {_CC}))"
_ML = f"""SELECT s.serialNumber, s.sensorReadingTime, s.distanceFromObject, a.user, a.x, a.y, a.z
FROM {_AT} a JOIN {_CC} c ON a.user = c.email
JOIN {_ST} s ON s.serialNumber = c.serialNumber AND s.sensorReadingTime = a.timeStamp"""

CUSTOMER_TRUSTED_SQL = f"SELECT * FROM {_CT}"


def accelerometer_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted accelerometer zone: readings of users whose email belongs to a consenting customer."""
    customers, accel, _ = _landing(spark, tables_dir)
    return _write_zone(spark, readings_of(accel, consenting(customers)),
                       zone_path(spark, tables_dir, "accelerometer", "trusted"), ACCELEROMETER_SCHEMA)


ACCELEROMETER_TRUSTED_SQL = f"SELECT * FROM {_AT}"


def reading_activity(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Number of readings and first and last reading time per distinct customer email (0 and NULL without any).

    Readings are counted per user before the join, so a user with a large
    share of them costs one row there.
    """
    per_user = readings.groupBy(F.col("user").alias("email")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("timeStamp").alias("first_reading"),
        F.max("timeStamp").alias("last_reading"))
    return customers.select("email").distinct().join(per_user, "email", "left").select(
        "email", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), "first_reading", "last_reading")


def customer_reading_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per consenting customer, asked of the trusted JSON zones through tables with declared columns."""
    customer_trusted(spark, tables_dir)
    accelerometer_trusted(spark, tables_dir)
    customers = register_json_table(spark, table_name(tables_dir, "customer_trusted"),
                                    zone_path(spark, tables_dir, "customer", "trusted"), CUSTOMER_SCHEMA)
    readings = register_json_table(spark, table_name(tables_dir, "accelerometer_trusted"),
                                   zone_path(spark, tables_dir, "accelerometer", "trusted"), ACCELEROMETER_SCHEMA)
    return reading_activity(customers, readings)


CUSTOMER_READING_ACTIVITY_SQL = f"""
SELECT c.email, count(a.user) AS readings, min(a.timeStamp) AS first_reading, max(a.timeStamp) AS last_reading
FROM (SELECT DISTINCT email FROM {_CT}) c LEFT JOIN {_AT} a ON a.user = c.email GROUP BY 1
"""


def customer_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated customer zone: consenting customers with at least one trusted reading."""
    customers, accel, _ = _landing(spark, tables_dir)
    trusted = consenting(customers)
    curated = customers_with_readings(trusted, readings_of(accel, trusted))
    return _write_zone(spark, curated, zone_path(spark, tables_dir, "customer", "curated"), CUSTOMER_SCHEMA)


CUSTOMER_CURATED_SQL = f"SELECT * FROM {_CC}"


def step_trainer_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted step-trainer zone: readings of devices owned by curated customers."""
    customers, accel, steps = _landing(spark, tables_dir)
    trusted = consenting(customers)
    curated = customers_with_readings(trusted, readings_of(accel, trusted))
    return _write_zone(spark, device_readings_of(steps, curated, trusted),
                       zone_path(spark, tables_dir, "step_trainer", "trusted"), STEP_TRAINER_SCHEMA)


STEP_TRAINER_TRUSTED_SQL = f"SELECT * FROM {_ST}"


def _curated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, accel, steps = _landing(spark, tables_dir)
    trusted = consenting(customers)
    trusted_accel = readings_of(accel, trusted)
    # The curated customers are few but used twice; computing them once keeps
    # the readings to one full scan plus one scan of the user column.
    curated = materialize(customers_with_readings(trusted, trusted_accel))
    return paired_readings(trusted_accel, curated, device_readings_of(steps, curated, trusted), trusted)


def machine_learning_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated research zone pairing device and phone readings of the same millisecond."""
    return _write_zone(spark, _curated_pairs(spark, tables_dir),
                       zone_path(spark, tables_dir, "machine_learning", "curated"), CURATED_SCHEMA)


MACHINE_LEARNING_CURATED_SQL = _ML


def research_readings_without_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated research table with personal columns removed."""
    return strip_personal(_curated_pairs(spark, tables_dir))


RESEARCH_READINGS_WITHOUT_PII_SQL = f"""
SELECT serialNumber, sensorReadingTime, distanceFromObject, x, y, z FROM ({_ML})
"""


def sensor_lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every trusted and curated zone from landing, in order, and report zone sizes.

    Each stage reads the zone written by the stage before, as separate jobs
    in a lake do; each zone is replaced, so a rerun gives the same zones.
    """
    return _zone_sizes(rebuild_zones(spark, tables_dir, read_table(spark, tables_dir, "customer_landing")))


def rebuild_zones(spark: SparkSession, tables_dir: str, customers: DataFrame) -> dict[str, DataFrame]:
    """Write all five zones for the landed ``customers`` and return them by name."""
    _, accel, steps = _landing(spark, tables_dir)

    def zone(entity: str, level: str) -> str:
        return zone_path(spark, tables_dir, entity, level)

    ct = _write_zone(spark, consenting(customers), zone("customer", "trusted"), CUSTOMER_SCHEMA)
    at = _write_zone(spark, readings_of(accel, ct), zone("accelerometer", "trusted"), ACCELEROMETER_SCHEMA)
    cc = _write_zone(spark, customers_with_readings(ct, at), zone("customer", "curated"), CUSTOMER_SCHEMA)
    st = _write_zone(spark, device_readings_of(steps, cc), zone("step_trainer", "trusted"),
                     STEP_TRAINER_SCHEMA)
    ml = _write_zone(spark, paired_readings(at, cc, st), zone("machine_learning", "curated"),
                     CURATED_SCHEMA)
    return {"customer_trusted": ct, "accelerometer_trusted": at, "customer_curated": cc, "step_trainer_trusted": st,
            "machine_learning_curated": ml}


def _zone_sizes(zones: dict[str, DataFrame]) -> DataFrame:
    return count_rows("zone_table", zones)


def research_withdrawal(spark: SparkSession, tables_dir: str, emails: DataFrame | None = None) -> DataFrame:
    """Withdraw customers from research: rewrite every zone without them and report rows before, removed and left.

    ``emails`` has one column of emails to withdraw; by default those with a
    record that does not consent.  Readings of a shared device stay while
    another curated customer owns it.  The landing tables do not change.
    """
    customers = read_table(spark, tables_dir, "customer_landing")
    if emails is None:
        consent = F.col("shareWithResearchAsOfDate")
        emails = customers.filter(consent.isNull() | (consent == 0)).select("email")
    gone = emails.toDF("gone").distinct()
    before = materialize(_zone_sizes(rebuild_zones(spark, tables_dir, customers)))
    staying = customers.join(gone, F.col("email") == F.col("gone"), "left_anti")
    left = materialize(_zone_sizes(rebuild_zones(spark, tables_dir, staying)))
    return before.withColumnRenamed("row_count", "rows_before").join(left, "zone_table").select(
        "zone_table", "rows_before", (F.col("rows_before") - F.col("row_count")).alias("rows_removed"),
        F.col("row_count").alias("rows_left"))


# --------------------------------------------------------------------------- landing checks

def orphan_device_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose user email or device serial number belongs to no landed customer."""
    customers, accel, steps = _landing(spark, tables_dir)
    report = None
    for name, readings, column, known in (("accelerometer_landing", accel, "user", "email"),
                                          ("step_trainer_landing", steps, "serialNumber", "serialNumber")):
        # One row per value joins the customers, however many readings carry it.
        values = readings.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("readings"))
        owners = customers.select(F.col(known).alias("owner"))
        orphans = values.join(owners, F.col("value") == F.col("owner"), "left_anti")
        part = orphans.agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("orphan_rows")).select(F.lit(name).alias("table_name"), "orphan_rows")
        report = part if report is None else report.unionByName(part)
    return report


ORPHAN_DEVICE_READINGS_SQL = """
SELECT 'accelerometer_landing' AS table_name, count(*) AS orphan_rows FROM accelerometer_landing
  WHERE user NOT IN (SELECT email FROM customer_landing WHERE email IS NOT NULL) OR user IS NULL
UNION ALL
SELECT 'step_trainer_landing', count(*) FROM step_trainer_landing
  WHERE serialNumber NOT IN (SELECT serialNumber FROM customer_landing WHERE serialNumber IS NOT NULL)
     OR serialNumber IS NULL
"""


def shared_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails held by two or more distinct customer records, with their record and device counts."""
    customers = read_table(spark, tables_dir, "customer_landing").distinct()
    return (customers.groupBy("email")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("serialNumber").alias("devices"))
            .filter(F.col("records") >= 2))


SHARED_CUSTOMER_EMAILS_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_landing)
SELECT email, count(*) AS records, count(DISTINCT serialNumber) AS devices FROM d
GROUP BY email HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- landed export files

def customer_export_records(lines: DataFrame) -> DataFrame:
    """One row per complete customer object of the landed export lines, with its file path.

    Objects are cut at JSON boundaries (``'}{'`` inside a string does not
    split one); keys map to columns by exact name; times stay epoch ms.
    """
    return customer_records(files_under(lines, CUSTOMER_EXPORT_PREFIX))


def customer_records(texts: DataFrame) -> DataFrame:
    """Customer records of texts (``path``, ``text``) that hold complete objects back to back."""
    objs = texts.select("path", F.explode(json_objects(F.col("text"))).alias("obj"))
    parsed = objs.select("path", json_value_map(F.col("obj")).alias("m")).filter(F.col("m").isNotNull())
    cols = []
    for field in CUSTOMER_SCHEMA.fields:
        value = F.try_element_at(F.col("m"), F.lit(field.name))
        if field.dataType.typeName() == "long":
            value = whole_number(value, "bigint")
        cols.append(value.alias(field.name))
    return parsed.select(*cols, "path")


def customer_export_rejects(lines: DataFrame) -> DataFrame:
    """Cut-off objects left at the end of export lines: ``path, line_no, fragment``."""
    exports = files_under(lines, CUSTOMER_EXPORT_PREFIX)
    tail = json_leftover(F.col("text"))
    return exports.select("path", "line_no", tail.alias("fragment")).filter(F.col("fragment") != "")


def parse_customer_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read landed customer exports written back to back on one line; record cut-off objects."""
    lines = read_table(spark, tables_dir, "landing_lines")
    write_parquet(customer_export_rejects(lines),
                  output_dir(spark, tables_dir, "lake", "customer", "landing_rejects"))
    return customer_export_records(lines)


def load_customer_exports(spark: SparkSession, files: str) -> DataFrame:
    """Customer records of the export files at ``files``, each a single line of any length that many tasks share."""
    return customer_records(read_concatenated_json(spark, files))


def consent_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer records by research-consent state (consented, refused with 0, absent)."""
    customers = read_table(spark, tables_dir, "customer_landing")
    consent = F.col("shareWithResearchAsOfDate")
    state = (F.when(consent.isNull(), F.lit("absent")).when(consent == 0, F.lit("refused"))
             .otherwise(F.lit("consented")))
    return customers.groupBy(state.alias("consent")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("email").alias("emails"))


CONSENT_PROFILE_SQL = """
SELECT CASE WHEN shareWithResearchAsOfDate IS NULL THEN 'absent'
            WHEN shareWithResearchAsOfDate = 0 THEN 'refused' ELSE 'consented' END AS consent,
       count(*) AS records, count(DISTINCT email) AS emails
FROM customer_landing GROUP BY 1
"""
