import datetime as dt

from laketide.functions.json_paths import field_kinds
from laketide.plans import reports
from laketide.schemas import COMMENT, ENVELOPE


def test_kinds_and_types(spark):
    # Made-up messages, the last six of which are not one JSON object.
    values = [
        b'{"a": 1, "b": {"c": [1, 2.0, null]}, "a": "last", "n": null}', b' {"a": 5, "b": {"c": []}, "big": 9223372036854775808, "t": true}\n',
        b'{"a": null, "b": {}, "d": 1e3, "big": 1, "/x": {"*": 1}}', b'[{"a": 1}]', b'{"a": 1}{}', b'{"a": NaN}', b'{"a": 1}]', b"\xff", None,
    ]
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 5, 4)) for i, v in enumerate(values)]
    got = {r["path"]: (r["present"], r["type"]) for r in field_kinds(spark.createDataFrame(rows, ENVELOPE).repartition(3)).collect()}
    assert got == {
        "/a": (3, "string"), "/b": (3, "object"), "/b/c": (2, "array"), "/b/c/*": (3, "double"), "/n": (1, "string"), "/t": (1, "boolean"),
        "/big": (2, "double"), "/d": (1, "double"), "//x": (1, "object"), "//x/*": (1, "bigint"),
    }


def test_discovered_fields_are_the_declared_ones(spark, data_dir):
    found = [r for r in reports.topic_schema_discovery(spark, f"{data_dir}/sf0.01").collect() if r["topic"] == "reddit-comments"]
    top = {r["path"][1:] for r in found if r["path"].count("/") == 1}
    assert top == set(COMMENT.names)
    assert all(sum(r[k] for k in ("nulls", "booleans", "integers", "decimals", "strings", "objects", "arrays")) == r["present"] for r in found)
