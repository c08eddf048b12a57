from pyspark.sql import functions as F

from laketide.functions.meter import normalize_date, parse_hms
from laketide.plans.meter import reading_lines


def test_lines_accept_and_reject(spark):
    # Made-up export file in the household meter format.
    text = [
        "Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Sub_metering_1;Sub_metering_2;Sub_metering_3",
        "16/12/2006;17:24:00;4.216;0.418;234.840;18.400;0.000;1.000;17.000",
        "1/2/2007;00:00:00;0.326;0.128;243.150;1.400;0.000;0.000;0.000;extra",
        "21/12/2006;11:23:00;?;?;?;?;?;?;",
        "22/12/2006;11:24:00;1.0",
        "",
        "1/2/2007;00:00:00;0.326;0.128;243.150;1.400;0.000;0.000;0.000;extra",
        "2/2/2007;00:01:00; 4,216;0.1;240;1;0;0;0",
    ]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(text)], "file string, line_no bigint, line string")
    got = {r["line_no"]: (r["reason"], r["outage"], r["repeated"]) for r in reading_lines(lines).collect()}
    assert 1 not in got
    assert got[2] == (None, False, False)
    assert got[3] == (None, False, False)
    assert got[4] == ("bad_number", True, False)
    assert got[5] == ("short", False, False)
    assert got[6] == ("short", False, False)
    assert got[7][0] is None and got[7][2] is False
    assert got[8][0] == "bad_number"


def test_normalize_date(spark):
    raw = ["16/12/2006", "1/2/2007", "04/05/2026", "31/2/2007", "x/1/2007", "1/2007", "12/13/2026", "29/2/2024", "29/2/2023"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(normalize_date(F.col("raw"))).collect()]
    assert got == ["2006-12-16", "2007-02-01", "2026-05-04", None, None, None, None, "2024-02-29", None]


def test_dates_and_times_end_with_their_last_digit(spark):
    row = spark.createDataFrame([("4/5/2026\n", "10:11:12\n")], "d string, t string")
    assert tuple(row.select(normalize_date("d"), parse_hms("t")).first()) == (None, None)
