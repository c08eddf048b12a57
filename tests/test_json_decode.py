from laketide.functions.json_codec import decode_json, json_object, mistyped
from laketide.schemas import POST
from pyspark.sql import functions as F
from pyspark.sql import types as T


def test_declared_schema_rules(spark):
    values = [
        '{"id":"a","preview":{"images":[{"source":{"w":1}}]},"score":3}',
        '{"id":"a","preview":{"images":[{"source":{"w":1},"id":"q"}],"enabled":true},"score":3}',
        '{"id":"a","created_utc":1.5E9,"score":"3","title":{"x":1}}',
        "{oops",
    ]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    rows = df.select(decode_json("value", POST).alias("p"), json_object("value").alias("raw")).collect()
    assert rows[0]["p"]["preview"] == {"images": [{"source": {"w": "1"}}]} and rows[0]["p"]["score"] == 3
    assert rows[1]["p"]["preview"] is None and rows[1]["p"]["id"] == "a" and rows[1]["p"]["score"] == 3
    assert rows[2]["p"]["created_utc"] is None and rows[2]["p"]["score"] is None
    assert rows[2]["p"]["title"] == '{"x":1}'
    assert rows[3]["raw"] is None and all(v is None for v in rows[3]["p"])


def test_mistyped_fields(spark):
    df = spark.createDataFrame([(b'{"created_utc":1.5,"score":4}',)], "value binary")
    raw, typed = json_object("value"), decode_json("value", POST)
    row = df.select(mistyped(raw, typed, "created_utc").alias("c"), mistyped(raw, typed, "score").alias("s")).first()
    assert row["c"] is True and row["s"] is False
    assert df.select(F.lit(1)).count() == 1


def test_text_beside_the_object_is_malformed(spark):
    # Made-up messages: trailing text, two objects, single quotes, a list, stray brackets, and two good ones.
    bad = [
        '{"id":"a"} garbage', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'a'}", '[{"id":"a"}]',
        '{"id":"a"}]', '{"id":"a"} ] garbage', '{"id":"a"}],[{"id":"b"}', '{"id":"a"}] }', '{"id":"a"}} garbage', '{"id":"a"},', "],[",
    ]
    values = [*bad, '{"id":"a"}', ' \n{"id":"a", "x":[{"y":{}} ]}\t']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, value string")
    schema = T.StructType([T.StructField("id", T.StringType())])
    got = rows.select("n", decode_json("value", schema)["id"].alias("id"), json_object("value").isNull().alias("bad")).orderBy("n")
    assert [(r["id"], r["bad"]) for r in got.collect()] == [(None, True)] * len(bad) + [("a", False)] * 2
