"""Household meter readings: raw text lines and the power-consumption topic.

Export files arrive as rows (file, line_no, line). Each file's first line is
its header. A reading line is accepted when it has at least nine fields and
its seven readings are decimal numbers; otherwise it is rejected as 'short'
or 'bad_number' and kept, with its reason, rather than lost.

Per-file facts that depend on neighbouring lines (the header, the line
before) are found with joins on (file, line_no), never with a window over a
whole file, so one very large file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketide.functions.avro import decode_avro, duckdb_decode_sql, encode_avro
from laketide.functions.meter import (
    READINGS,
    is_outage,
    normalize_date,
    parse_dmy,
    parse_hms,
    parse_reason,
    reading_time,
    split_fields,
    to_number,
)
from laketide.operators.sequences import previous_row, running_max_before
from laketide.schemas import POWER_CONSUMPTION_AVRO, SCHEMA_IDS
from laketide.session import cut_lineage
from laketide.sources.topics import read_topic

AVRO_FIELD_ORDER = [f["name"] for f in POWER_CONSUMPTION_AVRO["fields"]]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- raw lines


def reading_lines(lines: DataFrame, mark_repeated: bool = True) -> DataFrame:
    """Every line but each file's first, parsed and classified.

    Adds: fields (the split line), reason (null when accepted), outage,
    repeated (the line equals the one before it), and the typed Date and
    readings of accepted lines. Finding repeats takes a join of all lines;
    without ``mark_repeated`` there is neither that join nor the column.
    """
    first = lines.groupBy("file").agg(F.min("line_no").alias("_header"))
    body = lines.join(first, "file").filter(F.col("line_no") != F.col("_header")).drop("_header")
    repeated = []
    if mark_repeated:
        before = lines.select("file", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_before"))
        body = body.join(before, ["file", "line_no"], "left")
        repeated = [F.coalesce(F.col("line") == F.col("_before"), F.lit(False)).alias("repeated")]
    fields = split_fields("line")
    parsed = body.select(
        "file",
        "line_no",
        "line",
        fields.alias("fields"),
        parse_reason(fields).alias("reason"),
        is_outage(fields).alias("outage"),
        *repeated,
    )
    typed = [
        F.get(F.col("fields"), 0).alias("Date"),
        F.get(F.col("fields"), 1).alias("Time"),
        *[to_number(F.get(F.col("fields"), 2 + i)).alias(name) for i, name in enumerate(READINGS)],
    ]
    return parsed.select("*", *typed)


def accepted_readings(lines: DataFrame, drop_repeated: bool = True) -> DataFrame:
    acc = reading_lines(lines, mark_repeated=drop_repeated).filter(F.col("reason").isNull())
    return acc.filter(~F.col("repeated")) if drop_repeated else acc


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "meter_lines"))


def meter_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot become messages, with the reason."""
    r = reading_lines(read_lines(spark, tables_dir), mark_repeated=False)
    return r.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def meter_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines accepted, rejected by reason, outages, repeats, bad dates."""
    r = reading_lines(read_lines(spark, tables_dir))
    accepted = F.col("reason").isNull()
    return r.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(F.col("reason") == "short", 1)).alias("short"),
        F.count(F.when(F.col("reason") == "bad_number", 1)).alias("bad_number"),
        F.count(F.when(F.col("outage"), 1)).alias("outage"),
        F.count(F.when(accepted & F.col("repeated"), 1)).alias("repeated"),
        F.count(F.when(accepted & parse_dmy("Date").isNull(), 1)).alias("bad_date"),
    )


def meter_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active, reactive and sub-metered energy per file."""
    acc = accepted_readings(read_lines(spark, tables_dir)).withColumn("day", parse_dmy("Date"))
    acc = acc.filter(F.col("day").isNotNull())
    sums = acc.groupBy("file", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("Global_active_power") / 60).alias("active_kwh"),
        F.sum(F.col("Global_reactive_power") / 60).alias("reactive_kvarh"),
        F.sum(F.col("Sub_metering_1") / 1000).alias("sub1_kwh"),
        F.sum(F.col("Sub_metering_2") / 1000).alias("sub2_kwh"),
        F.sum(F.col("Sub_metering_3") / 1000).alias("sub3_kwh"),
    )
    return sums.withColumn(
        "other_kwh", F.col("active_kwh") - F.col("sub1_kwh") - F.col("sub2_kwh") - F.col("sub3_kwh")
    )


def meter_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and peak load per hour of day for each file."""
    acc = accepted_readings(read_lines(spark, tables_dir)).withColumn(
        "hour", (parse_hms("Time") / 3600).cast("int")
    )
    return (
        acc.filter(F.col("hour").isNotNull())
        .groupBy("file", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("Global_active_power").alias("avg_active_power"),
            F.avg("Voltage").alias("avg_voltage"),
            F.max("Global_active_power").alias("peak_active_power"),
        )
    )


def meter_outage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive outage lines in each file.

    A run starts at an outage line whose predecessor is not one, and ends at
    one whose successor is not one. Each end pairs with the latest start up
    to it, found by a scan in chunks of lines, so a long file is many tasks.
    """
    r = reading_lines(read_lines(spark, tables_dir), mark_repeated=False).filter("outage").select(
        "file", "line_no", "Date", "Time"
    )
    marks = r.select("file", "line_no")
    prev = marks.select("file", (F.col("line_no") + 1).alias("line_no"), F.lit(True).alias("_has_prev"))
    nxt = marks.select("file", (F.col("line_no") - 1).alias("line_no"), F.lit(True).alias("_has_next"))
    edges = r.join(prev, ["file", "line_no"], "left").join(nxt, ["file", "line_no"], "left")
    edges = edges.filter(F.col("_has_prev").isNull() | F.col("_has_next").isNull()).withColumn(
        "_start", F.when(F.col("_has_prev").isNull(), F.struct("line_no", "Date", "Time"))
    )
    ends = running_max_before(edges, ["file"], "line_no", "_start", "_earlier").filter(F.col("_has_next").isNull())
    start = F.coalesce("_start", "_earlier")
    return ends.select(
        "file",
        start["line_no"].alias("first_line"),
        F.col("line_no").alias("last_line"),
        (F.col("line_no") - start["line_no"] + 1).alias("lines"),
        start["Date"].alias("start_date"),
        start["Time"].alias("start_time"),
    )


def meter_power_factor_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares power factor per file: P ~ pf * (V * I).

    The fit needs only the sums of P*S, S*S and P*P, so it is one
    partially combined aggregation.
    """
    acc = accepted_readings(read_lines(spark, tables_dir))
    p = F.col("Global_active_power") * 1000
    s = F.col("Voltage") * F.col("Global_intensity")
    pts = acc.select(p.alias("p"), s.alias("s"), "file").filter(F.col("s") > 0)
    sums = pts.groupBy("file").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("p") * F.col("s")).alias("ps"),
        F.sum(F.col("s") * F.col("s")).alias("ss"),
        F.sum(F.col("p") * F.col("p")).alias("pp"),
    )
    pf = F.col("ps") / F.col("ss")
    sse = F.col("pp") - 2 * F.col("pf") * F.col("ps") + F.col("pf") * F.col("pf") * F.col("ss")
    return (
        sums.withColumn("pf", pf)
        .withColumn("rmse_w", F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("readings")))
        .select("file", "readings", "pf", "rmse_w")
    )


def reading_messages(lines: DataFrame) -> DataFrame:
    """Accepted lines, repeats included, as power-consumption messages."""
    acc = accepted_readings(lines, drop_repeated=False)
    record = F.struct(
        F.col("Date"),
        F.col("Global_active_power"),
        F.struct(F.col("Global_intensity").alias("member0"), F.lit(None).cast("int").alias("member1")).alias(
            "Global_intensity"
        ),
        *[F.col(c) for c in AVRO_FIELD_ORDER[3:]],
    )
    return acc.select(
        F.lit(None).cast("binary").alias("key"),
        encode_avro(record, POWER_CONSUMPTION_AVRO, SCHEMA_IDS["power-consumption"]).alias("value"),
    )


# ------------------------------------------------------------ topic records


def decode_meter(messages: DataFrame) -> DataFrame:
    """Meter messages decoded: kafka_timestamp, then the readings, with Date
    normalized to 'yyyy-MM-dd' text (null when not a real date)."""
    d = messages.withColumn("r", decode_avro("value", POWER_CONSUMPTION_AVRO))
    cols = [F.col(f"r.{c}").alias(c) for c in AVRO_FIELD_ORDER]
    cols[0] = normalize_date(F.col("r.Date")).alias("Date")
    return d.select(F.col("timestamp").alias("kafka_timestamp"), *cols)


def current_readings(messages: DataFrame) -> DataFrame:
    """Meter messages as rows of a table: metadata, then Date as a date, Time and the seven readings as numbers."""
    r = messages.withColumn("r", decode_avro("value", POWER_CONSUMPTION_AVRO))
    intensity = F.coalesce("r.Global_intensity.member0", F.col("r.Global_intensity.member1").cast("double"))
    return r.select(
        F.col("timestamp").alias("kafka_timestamp"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        normalize_date(F.col("r.Date")).cast("date").alias("Date"), F.col("r.Time").alias("Time"),
        *(intensity.alias(name) if name == "Global_intensity" else F.col(f"r.{name}").alias(name) for name in READINGS),
    )


def normalize_meter_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct Date text of the meter topic with its ISO form."""
    msgs = read_topic(spark, table_path(tables_dir, "meter_msgs"))
    raw = msgs.select(decode_avro("value", POWER_CONSUMPTION_AVRO).getField("Date").alias("raw"))
    return raw.filter(F.col("raw").isNotNull()).distinct().select("raw", normalize_date("raw").alias("iso"))


def meter_readings_with_time(messages: DataFrame) -> DataFrame:
    """Decoded meter messages with their reading time (UTC), where valid."""
    d = messages.withColumn("r", decode_avro("value", POWER_CONSUMPTION_AVRO))
    return d.select(
        "timestamp",
        reading_time(F.col("r.Date"), F.col("r.Time")).alias("reading_time"),
        F.col("r.Global_active_power").alias("Global_active_power"),
        F.col("r.Voltage").alias("Voltage"),
    )



# The same results stated in DuckDB SQL over the raw lines table ``meter_lines``,
# stating the parse rules independently of the Spark plans above.
METER_LINES_SQL = r"""
WITH hdr AS (SELECT file, min(line_no) AS h FROM meter_lines GROUP BY file),
body AS (
  SELECT l.file, l.line_no, l.line, string_split(l.line, ';') AS f,
         lag(l.line) OVER (PARTITION BY l.file ORDER BY l.line_no) AS prev_line,
         lag(l.line_no) OVER (PARTITION BY l.file ORDER BY l.line_no) AS prev_no
  FROM meter_lines l
),
parsed AS (
  SELECT b.*,
    CASE WHEN len(f) < 9 THEN 'short'
         WHEN NOT (list_bool_and([regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  FOR x IN f[3:9]])) THEN 'bad_number' END AS reason,
    coalesce(len(f) >= 9 AND list_bool_and([x = '?' OR x = '' FOR x IN f[3:9]])
             AND list_bool_or([x = '?' FOR x IN f[3:9]]), false) AS outage,
    coalesce(prev_no = line_no - 1 AND prev_line = line, false) AS repeated
  FROM body b JOIN hdr USING (file) WHERE b.line_no <> hdr.h
)
SELECT * FROM parsed
"""

METER_LINE_REJECTS_SQL = (
    "WITH p AS (" + METER_LINES_SQL + ") SELECT file, line_no, line, reason FROM p WHERE reason IS NOT NULL"
)

METER_DAILY_ENERGY_SQL = (
    "WITH p AS ("
    + METER_LINES_SQL
    + r""")
, a AS (
  SELECT file, try_strptime(f[1], '%d/%m/%Y')::date AS day,
         trim(f[3])::double AS gap, trim(f[4])::double AS grp,
         trim(f[7])::double AS s1, trim(f[8])::double AS s2, trim(f[9])::double AS s3
  FROM p WHERE reason IS NULL AND NOT repeated
    AND regexp_full_match(f[1], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
SELECT file, day, count(*) AS readings, sum(gap / 60) AS active_kwh, sum(grp / 60) AS reactive_kvarh,
       sum(s1 / 1000) AS sub1_kwh, sum(s2 / 1000) AS sub2_kwh, sum(s3 / 1000) AS sub3_kwh,
       sum(gap / 60) - sum(s1 / 1000) - sum(s2 / 1000) - sum(s3 / 1000) AS other_kwh
FROM a WHERE day IS NOT NULL GROUP BY file, day
"""
)


# ------------------------------------------------------------- forecasting

def _hours(n: int):
    return F.expr(f"INTERVAL {n} HOURS")


def hourly_load(lines: DataFrame) -> DataFrame:
    """(file, hour, load): mean active power of each meter's clock hours."""
    acc = accepted_readings(lines).withColumn("t", reading_time(F.col("Date"), F.col("Time")))
    acc = acc.filter(F.col("t").isNotNull() & F.col("Global_active_power").isNotNull())
    # Whole UTC hours, whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("t") / 3600) * 3600)
    return acc.groupBy("file", hour.alias("hour")).agg(
        F.avg("Global_active_power").alias("load")
    )


def _with_lags(hourly: DataFrame) -> DataFrame:
    """Adds the load one hour and one day earlier, by joins on (file, hour)."""
    prev = hourly.select("file", (F.col("hour") + _hours(1)).alias("hour"), F.col("load").alias("lag1"))
    day = hourly.select("file", (F.col("hour") + _hours(24)).alias("hour"), F.col("load").alias("lag24"))
    return hourly.join(prev, ["file", "hour"]).join(day, ["file", "hour"])


def _fit(samples: DataFrame) -> DataFrame:
    """Per file, least-squares coefficients of load ~ a + b*lag1 + c*lag24.

    The normal equations need only nine sums, so fitting is one partially
    combined aggregation; the 3x3 system is solved by Cramer's rule. A
    singular system falls back to persistence (load = lag1).
    """
    x1, x2, y = F.col("lag1"), F.col("lag24"), F.col("load")
    s = samples.groupBy("file").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(x1).alias("s1"),
        F.sum(x2).alias("s2"),
        F.sum(y).alias("sy"),
        F.sum(x1 * x1).alias("s11"),
        F.sum(x2 * x2).alias("s22"),
        F.sum(x1 * x2).alias("s12"),
        F.sum(x1 * y).alias("s1y"),
        F.sum(x2 * y).alias("s2y"),
    )
    c = {k: F.col(k) for k in ["n", "s1", "s2", "sy", "s11", "s22", "s12", "s1y", "s2y"]}

    def det3(m):
        return (
            m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
            - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
            + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
        )

    a_mat = [[c["n"], c["s1"], c["s2"]], [c["s1"], c["s11"], c["s12"]], [c["s2"], c["s12"], c["s22"]]]
    rhs = [c["sy"], c["s1y"], c["s2y"]]
    det = det3(a_mat)
    coef = []
    for j in range(3):
        m = [[rhs[i] if k == j else a_mat[i][k] for k in range(3)] for i in range(3)]
        coef.append(det3(m) / det)
    ok = F.abs(det) > F.lit(1e-9) * F.greatest(F.lit(1.0), c["n"] * c["n"] * c["n"])
    return s.select(
        "file",
        F.col("n").cast("bigint").alias("trained_hours"),
        F.when(ok, coef[0]).otherwise(0.0).alias("a"),
        F.when(ok, coef[1]).otherwise(1.0).alias("b"),
        F.when(ok, coef[2]).otherwise(0.0).alias("c"),
    )


def meter_load_forecast(spark: SparkSession, tables_dir: str, holdout_hours: int = 24) -> DataFrame:
    """Each meter's forecast of active power for the hour after its last reading.

    The model is refit on all hours for the forecast; its accuracy is
    measured on the last ``holdout_hours`` hours with a model fit only on the
    hours before them, next to a persistence baseline (next hour = this hour).
    """
    # One row per meter and hour: small, and read by every branch below.
    hourly = cut_lineage(hourly_load(read_lines(spark, tables_dir)))
    samples = _with_lags(hourly)
    last = hourly.groupBy("file").agg(F.max("hour").alias("last_hour"))
    cut = F.col("last_hour") - _hours(holdout_hours)
    tagged = samples.join(last, "file").withColumn("held_out", F.col("hour") > cut)

    early = _fit(tagged.filter(~F.col("held_out")))
    scored = tagged.filter("held_out").join(early, "file")
    pred = F.col("a") + F.col("b") * F.col("lag1") + F.col("c") * F.col("lag24")
    holdout = scored.groupBy("file").agg(
        F.avg(F.abs(pred - F.col("load"))).alias("holdout_mae"),
        F.avg(F.abs(F.col("lag1") - F.col("load"))).alias("persistence_mae"),
        F.count(F.lit(1)).alias("holdout_hours"),
    )

    model = _fit(samples)
    now = hourly.join(last, "file").filter(F.col("hour") == F.col("last_hour")).select("file", "last_hour", F.col("load").alias("now"))
    day_ago = hourly.select("file", (F.col("hour") + _hours(23)).alias("last_hour"), F.col("load").alias("day_ago"))
    inputs = now.join(day_ago, ["file", "last_hour"], "left")
    forecast = inputs.join(model, "file").select(
        "file",
        (F.col("last_hour") + _hours(1)).alias("forecast_hour"),
        (F.col("a") + F.col("b") * F.col("now") + F.col("c") * F.coalesce(F.col("day_ago"), F.col("now"))).alias(
            "forecast_active_power"
        ),
        "trained_hours",
    )
    return forecast.join(holdout, "file", "left")


def meter_minute_series(spark: SparkSession, tables_dir: str, longest_gap: int = 1440) -> DataFrame:
    """An even series of each meter's minutes, with gaps of up to ``longest_gap`` minutes bridged by straight lines."""
    readings = accepted_readings(read_lines(spark, tables_dir)).withColumn("t", reading_time(F.col("Date"), F.col("Time")))
    minute = F.floor(F.unix_seconds("t") / 60)
    values = F.struct(F.col("Global_active_power").alias("active_kw"), F.col("Voltage").alias("voltage"))
    minutes = readings.where("t is not null").groupBy("file", minute.alias("minute")).agg(F.max_by(values, "line_no").alias("now"))
    series = previous_row(minutes, ["file"], "minute", ["minute", "now"], "before", chunk=100_000)
    gap = F.coalesce(F.col("minute") - F.col("before.minute") - 1, F.lit(0))
    bridged = F.when(gap <= longest_gap, gap).otherwise(0).cast("int")
    # Step 0 is the reading itself, step k the k-th minute of the gap before it.
    steps = series.select("*", bridged.alias("gap"), F.explode(F.sequence(F.lit(0), bridged)).alias("step"))
    share = F.col("step") / (F.col("gap") + 1)
    value = lambda name: F.when(F.col("step") == 0, F.col(f"now.{name}")).otherwise(
        F.col(f"before.now.{name}") + (F.col(f"now.{name}") - F.col(f"before.now.{name}")) * share
    ).alias(name)
    at = F.when(F.col("step") == 0, F.col("minute")).otherwise(F.col("before.minute") + F.col("step"))
    return steps.select(
        "file", F.timestamp_seconds(at * 60).alias("minute"), value("active_kw"), value("voltage"),
        F.when(F.col("step") == 0, 0).otherwise(F.col("gap")).alias("gap_minutes"),
    )


def meter_load_forecast_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's load, forecast from the hour before by a line fitted to its earlier hours.

    The last fifth of a meter's hours (with an hour before them) is held out
    and forecast beside its actual load; one more row forecasts the hour after
    the last. The slope's square is added to the squared errors, which keeps
    it small where the load hardly varies.
    """
    hourly = hourly_load(read_lines(spark, tables_dir))
    before = hourly.select("file", (F.col("hour") + _hours(1)).alias("hour"), F.col("load").alias("lag1"))
    pairs = hourly.join(before, ["file", "hour"])
    # A meter's hours are few beside its minute readings: they fit into one row.
    hours = F.sort_array(F.collect_list("hour"))
    held_from = pairs.groupBy("file").agg(F.element_at(hours, -F.ceil(F.size(hours) / 5).cast("int")).alias("held_from"))
    pairs = pairs.join(held_from, "file")
    slope = F.regr_sxy("load", "lag1") / (F.regr_sxx("load", "lag1") + 1)
    model = pairs.where(F.col("hour") < F.col("held_from")).groupBy("file").agg(
        slope.alias("b"), (F.avg("load") - slope * F.avg("lag1")).alias("a")
    )
    held = pairs.where(F.col("hour") >= F.col("held_from")).select("file", "hour", "lag1", "load")
    last = hourly.groupBy("file").agg(F.max(F.struct("hour", "load")).alias("last"))
    following = last.select("file", (F.col("last.hour") + _hours(1)).alias("hour"), F.col("last.load").alias("lag1"), F.lit(None).cast("double").alias("load"))
    return held.unionByName(following).join(model, "file").select(
        "file", "hour", (F.col("a") + F.col("b") * F.col("lag1")).alias("forecast_kw"), F.col("load").alias("actual_kw")
    )


METER_FILE_QUALITY_SQL = (
    "WITH p AS ("
    + METER_LINES_SQL
    + r""")
SELECT file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'short') AS short,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE outage) AS outage,
       count(*) FILTER (WHERE reason IS NULL AND repeated) AS repeated,
       count(*) FILTER (WHERE reason IS NULL AND try_strptime(f[1], '%d/%m/%Y') IS NULL
                        OR reason IS NULL AND NOT regexp_full_match(f[1], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AS bad_date
FROM p GROUP BY file
"""
)

METER_HOURLY_PROFILE_SQL = (
    "WITH p AS ("
    + METER_LINES_SQL
    + r"""),
a AS (
  SELECT file, CAST(substr(f[2], 1, 2) AS INTEGER) AS hour,
         trim(f[3])::double AS gap, trim(f[5])::double AS voltage
  FROM p WHERE reason IS NULL AND NOT repeated
    AND regexp_full_match(f[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT file, hour, count(*) AS readings, avg(gap) AS avg_active_power, avg(voltage) AS avg_voltage,
       max(gap) AS peak_active_power
FROM a GROUP BY file, hour
"""
)

METER_OUTAGE_INTERVALS_SQL = (
    "WITH p AS ("
    + METER_LINES_SQL
    + """),
o AS (SELECT file, line_no, f[1] AS d, f[2] AS t,
             line_no - row_number() OVER (PARTITION BY file ORDER BY line_no) AS grp
      FROM p WHERE outage)
SELECT file, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS lines,
       arg_min(d, line_no) AS start_date, arg_min(t, line_no) AS start_time
FROM o GROUP BY file, grp
"""
)

METER_POWER_FACTOR_FIT_SQL = (
    "WITH p AS ("
    + METER_LINES_SQL
    + """),
a AS (
  SELECT file, 1000 * trim(f[3])::double AS pw, trim(f[5])::double * trim(f[6])::double AS s
  FROM p WHERE reason IS NULL AND NOT repeated
),
fit AS (SELECT file, count(*) AS readings, sum(pw * s) / sum(s * s) AS pf FROM a WHERE s > 0 GROUP BY file)
SELECT fit.file, fit.readings, fit.pf, sqrt(avg((a.pw - fit.pf * a.s) * (a.pw - fit.pf * a.s))) AS rmse_w
FROM fit JOIN a ON a.file = fit.file AND a.s > 0 GROUP BY ALL
"""
)


# The meter topic decoded in DuckDB SQL (view ``meter_msgs``), and the jobs
# over it.
DECODED_METER_SQL = duckdb_decode_sql(
    "SELECT * FROM meter_msgs", POWER_CONSUMPTION_AVRO, '"timestamp" AS kafka_timestamp'
)

_ISO_DATE = (
    "CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN strftime(try_strptime(Date, '%d/%m/%Y'), '%Y-%m-%d') END"
)

NORMALIZE_METER_DATES_SQL = f"""
SELECT DISTINCT Date AS raw, {_ISO_DATE} AS iso FROM ({DECODED_METER_SQL}) WHERE Date IS NOT NULL
"""

METER_TOPIC_TO_FILES_SQL = f"""
SELECT kafka_timestamp, {_ISO_DATE} AS Date, Global_active_power, Global_intensity, Global_reactive_power,
       Sub_metering_1, Sub_metering_2, Sub_metering_3, Time, Voltage
FROM ({DECODED_METER_SQL})
"""
