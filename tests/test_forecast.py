import math

from laketide.plans import meter

HEADER = "Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Sub_metering_1;Sub_metering_2;Sub_metering_3"


def _daily_load(hour):
    return 1.0 + math.sin(hour / 24 * 2 * math.pi)


def test_periodic_load_is_forecast_exactly(spark, tmp_path):
    # Made-up meter export: four days, two readings per hour, a daily cycle.
    lines = [HEADER]
    for day in range(4):
        for hour in range(24):
            for minute in (0, 30):
                p = _daily_load(hour)
                lines.append(f"{day + 1}/5/2026;{hour:02d}:{minute:02d}:00;{p:.6f};0.1;240;1;0;0;0")
    rows = [("m", i + 1, t) for i, t in enumerate(lines)]
    folder = tmp_path / "meter_lines.parquet"
    spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(str(folder))
    result = meter.meter_load_forecast(spark, str(tmp_path), holdout_hours=12).first()
    assert result["holdout_mae"] < 1e-6 < result["persistence_mae"]
    assert result["forecast_hour"].hour == 0
    assert abs(result["forecast_active_power"] - _daily_load(0)) < 1e-6


def test_fixed_forecast_matches_a_plain_fit(spark, data_dir):
    import datetime as dt
    import math

    from laketide.plans import meter

    folder = f"{data_dir}/odd"
    loads = {}
    for r in meter.hourly_load(meter.read_lines(spark, folder)).collect():
        loads.setdefault(r["file"], {})[r["hour"]] = r["load"]
    expected = {}
    one = dt.timedelta(hours=1)
    for file, y in loads.items():
        pairs = sorted(h for h in y if h - one in y)
        train = pairs[: len(pairs) - math.ceil(len(pairs) / 5)]
        if not train:
            continue
        xs, ys = [y[h - one] for h in train], [y[h] for h in train]
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        b = sum((x - mx) * (v - my) for x, v in zip(xs, ys)) / (sum((x - mx) ** 2 for x in xs) + 1)
        for h in pairs[len(train):]:
            expected[file, h] = (my + b * (y[h - one] - mx), y[h])
        expected[file, max(y) + one] = (my + b * (y[max(y)] - mx), None)
    got = {(r["file"], r["hour"]): (r["forecast_kw"], r["actual_kw"]) for r in meter.meter_load_forecast_fixed(spark, folder).collect()}
    assert set(got) == set(expected) and len(got) > 3
    for key, (forecast, actual) in expected.items():
        assert abs(got[key][0] - forecast) < 1e-9 and got[key][1] == actual
