"""Schema evolution: defaults by writer version and compatibility verdicts."""

from ripplog.operators import schemas
from ripplog.operators.schemas import Field

from .helpers import at
from ripplog.sources.schemas import TOPIC_RECORDS

V1 = [Field("id", "int"), Field("name", "string")]
V2 = [Field("email", '["null","string"]', True, '""'), Field("id", "int"), Field("name", "string")]
VERSIONS = {1: (101, V1), 2: (102, V2)}


def profiles(spark, rows):
    return spark.createDataFrame(
        [("user-profiles", 0, i, at(i), "u", v, [("schema-id", sid)] if sid else None, None, None)
         for i, (sid, v) in enumerate(rows)], TOPIC_RECORDS)


def test_defaults_only_where_the_writer_lacks_the_field(spark):
    recs = profiles(spark, [("101", '{"id":1,"name":"a"}'), ("102", '{"id":2,"name":"b","email":null}'),
                            ("102", '{"id":3,"name":"c","email":"c@x"}'), ("999", '{"id":4}'), ("101", "nope")])
    decoded, dead = schemas.versioned_decode(recs, VERSIONS)
    got = sorted((r.id, r.name, r.email) for r in decoded.collect())
    assert got == [(1, "a", ""), (2, "b", None), (3, "c", "c@x")]
    assert [r.offset for r in dead.collect()] == [3]


def test_candidate_fails_backward(spark):
    recs = profiles(spark, [("101", '{"id":1,"name":"a"}'), ("102", '{"id":2,"name":"b"}')])
    cand = [Field("id", "int"), Field("name", "string"), Field("age", "int")]
    got = sorted((r.version, r.compatible, r.bad_fields, r.records)
                 for r in schemas.schema_compat_audit(recs, VERSIONS, "s", cand).collect())
    assert got == [(1, False, "age", 1), (2, False, "age", 1)]
    v3 = [Field("id", "int"), Field("name", "string"), Field("email", '["null","string"]', True, '""')]
    assert schemas.compat_issues(v3, V1) == [] and schemas.compat_issues(V1, V2) == []
    assert schemas.promotes("int", "long") and not schemas.promotes("long", "int")
    assert schemas.promotes("string", '["null","string"]')


def test_validation(spark):
    recs = profiles(spark, [("101", '{"id":1,"name":"a","extra":true}'), ("101", '{"id":"1","name":"a"}'),
                            ("102", '{"id":2,"name":"b"}'), (None, '{"id":2,"name":"b"}'), ("101", '{"id":1.5,"name":"a"}')])
    got = [r.ok for r in schemas.validate_records(recs, {101: V1, 102: V2}).orderBy("offset").collect()]
    assert got == [True, False, True, False, False]
