"""Members of made-up catalogue documents, compared with the declared schema."""

from __future__ import annotations

from cragcast.plans.schema_drift import catalogue_schema_drift, declared_schema, schema_drift

BODIES = [
    '{"crags": [{"id": 1, "id": "2", "latitude": 5, "extra": {"a.b": [1, 2.0, 1e3]}}, null]}',
    '{"crags": [{"id": 7, "latitude": "5.0", "routes": {"sectors": [{"sector_name": null}]}}], "version": true}',
    '{"crags": null}', "[]", "", None, '{"crags": [', '{"crags": NaN}', '{"crags": []} x', "[" * 200_000,
    '{"a": "\\ud800", "\\ud800": ' + "9" * 5000 + "}"]


def test_members_types_and_status(spark):
    files = spark.createDataFrame([(body, "x") for body in BODIES], "body string, path string")
    found = {(r["path"], r["json_type"]): (r["value_count"], r["file_count"], r["status"])
             for r in schema_drift(files).collect()}
    missing = {path for (path, kind) in found if kind is None}
    assert {key: value for key, value in found.items() if key[1]} == {
        ("$", "object"): (4, 4, "declared"), ("$", "array"): (1, 1, "type"),
        ("$.crags", "array"): (2, 2, "declared"), ("$.crags", "null"): (1, 1, "type"),
        ("$.crags[]", "object"): (2, 2, "declared"), ("$.crags[]", "null"): (1, 1, "declared"),
        ("$.crags[].id", "string"): (1, 1, "type"), ("$.crags[].id", "integer"): (1, 1, "declared"),
        ("$.crags[].latitude", "integer"): (1, 1, "declared"), ("$.crags[].latitude", "string"): (1, 1, "type"),
        ("$.crags[].extra", "object"): (1, 1, "undeclared"), ("$.crags[].extra.a.b", "array"): (1, 1, "undeclared"),
        ("$.crags[].extra.a.b[]", "integer"): (1, 1, "undeclared"),
        ("$.crags[].extra.a.b[]", "number"): (2, 1, "undeclared"),
        ("$.crags[].routes", "object"): (1, 1, "declared"), ("$.crags[].routes.sectors", "array"): (1, 1, "declared"),
        ("$.crags[].routes.sectors[]", "object"): (1, 1, "declared"),
        ("$.crags[].routes.sectors[].sector_name", "null"): (1, 1, "declared"),
        ("$.version", "boolean"): (1, 1, "undeclared"), ("$.a", "string"): (1, 1, "undeclared"),
        ("$.?", "integer"): (1, 1, "undeclared")}
    assert missing == {path for path, _ in declared_schema()} - {path for path, kind in found if kind}
    assert all(found[path, None] == (0, 0, "missing") for path in missing)


def test_stored_files(spark, sf_small):
    rows = catalogue_schema_drift(spark, sf_small).collect()
    assert len({(r["path"], r["json_type"]) for r in rows}) == len(rows) and rows
