from pyspark.sql import functions as F
from laketide.operators.transforms import parse_rows
from laketide.sources.files import read_delimited

COLUMNS = ["Date", "Time", "Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity",
           "Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]


def test_read_delimited_and_parse_rows(spark, tmp_path):
    # A meter export put together for the test: usual readings, a bad one, a short line and an extra field.
    text = "\n".join(
        [
            ";".join(COLUMNS),
            "16/12/2006;17:24:00;4.216;0.418;234.840;18.400;0.000;1.000;17.000",
            "1/2/2007;00:00:00;0.326;0.128;243.150;1.400;0.000;0.000;0.000;extra",
            "21/12/2006;11:23:00;?;?;?;?;?;?;",
            "22/12/2006;11:24:00;1.0",
        ]
    )
    (tmp_path / "readings.txt").write_text(text + "\n")
    rows = read_delimited(spark, str(tmp_path), COLUMNS)
    good, rejected = parse_rows(rows, {c: "double" for c in COLUMNS[2:]})
    assert sorted(r["Date"] for r in good.collect()) == ["1/2/2007", "16/12/2006"]
    assert rejected.count() == 2
    assert dict(good.dtypes)["Voltage"] == "double"


def test_transforms_of_decoded_messages(spark):
    from laketide.operators.transforms import drop_transport, map_values, rekey

    rows = spark.createDataFrame([("t", 0, 5, "old", 7, 1.5)], "kafka_timestamp string, kafka_partition int, kafka_offset int, kafka_key string, user_id int, feature1 double")
    assert drop_transport(rows).columns == ["kafka_timestamp", "user_id", "feature1"]
    assert tuple(map_values(rows, feature1=F.col("feature1") * 1000).first()) == ("t", 0, 5, "old", 7, 1500.0)
    assert rekey(rows, "user_id").first()["kafka_key"] == 7
