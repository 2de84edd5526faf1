"""Schema evolution: decoding records of several writer versions, compatibility audits and validation.

Payloads are JSON records whose header ``schema-id`` names a version in the
schema registry table (subject, version, schema_id, field, type, has_default,
default_json). The registry is small, fixed-size metadata, so its field lists
are read on the driver to build column expressions; records never leave the
executors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import is_json_object, json_kind, json_node, json_number, json_string, json_value, json_whole

# Avro primitive types and the Spark types records are read into.
AVRO_TO_SPARK = {"int": "int", "long": "bigint", "float": "float", "double": "double",
                 "string": "string", "boolean": "boolean"}

# Avro's standard type promotions: writer type -> reader types that can read it.
PROMOTIONS = {"int": {"long", "float", "double"}, "long": {"float", "double"}, "float": {"double"},
              "string": {"bytes"}, "bytes": {"string"}}


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    has_default: bool = False
    default_json: str | None = None


def union_members(avro_type: str) -> list[str]:
    """Members of a union type written as JSON (``["null","string"]``), or the type itself."""
    t = avro_type.strip()
    if t.startswith("["):
        return [str(m) for m in json.loads(t)]
    return [t]


def base_type(avro_type: str) -> str:
    """The non-null member of a nullable union, or the type itself."""
    members = [m for m in union_members(avro_type) if m != "null"]
    return members[0] if members else "null"


def promotes(writer: str, reader: str) -> bool:
    """True when data of the writer's type can be read as the reader's type."""
    if writer == reader:
        return True
    w_members, r_members = union_members(writer), union_members(reader)
    if len(w_members) > 1:
        return all(any(promotes(w, r) for r in r_members) for w in w_members)
    w = w_members[0]
    if len(r_members) > 1:
        return any(promotes(w, r) for r in r_members)
    return reader in PROMOTIONS.get(w, set())


def registry_versions(schema_fields: DataFrame, subject: str) -> dict[int, tuple[int, list[Field]]]:
    """{version: (schema_id, fields)} of one subject, read from the registry table."""
    rows = (schema_fields.where(F.col("subject") == subject)
            .select("version", "schema_id", "field", "type", "has_default", "default_json").distinct().collect())
    out: dict[int, tuple[int, list[Field]]] = {}
    for r in rows:
        sid, fields = out.get(r["version"], (r["schema_id"], []))
        fields.append(Field(r["field"], r["type"], bool(r["has_default"]), r["default_json"]))
        out[r["version"]] = (sid, fields)
    return {v: (sid, sorted(fs, key=lambda f: f.name)) for v, (sid, fs) in out.items()}


def schema_id_of(headers: Column, header: str = "schema-id") -> Column:
    """The integer schema id carried in the record headers; null when missing or not a number."""
    found = F.filter(headers, lambda h: h["key"] == header)
    return F.get(found, 0)["value"].try_cast("int")


def _typed(v: Column, field: Field) -> Column:
    path = f"$.{field.name}"
    t = AVRO_TO_SPARK.get(base_type(field.type), "string")
    if t in ("int", "bigint"):
        return json_whole(v, path, t)
    if t in ("float", "double"):
        return json_number(v, path).cast(t)
    if t == "boolean":
        node = json_node(v, path)
        return F.when(json_kind(node) == "BOOLEAN", F.try_variant_get(node, "$", "boolean"))
    return json_string(v, path)


def _default(field: Field) -> Column:
    t = AVRO_TO_SPARK.get(base_type(field.type), "string")
    if not field.has_default or field.default_json is None:
        return F.lit(None).cast(t)
    return F.try_variant_get(F.parse_json(F.lit(field.default_json)), "$", t)


def versioned_decode(records: DataFrame, versions: dict[int, tuple[int, list[Field]]],
                     reader_version: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Read records of mixed writer versions as one table in the reader version.

    A reader field the writer version lacks takes the reader's default; a field the
    writer has keeps the record's value (a null stays null); writer-only fields are
    dropped. Returns (decoded rows, dead letters): records whose schema id is not
    registered are set aside with a reason; values that are not JSON objects give no row.
    """
    reader_version = max(versions) if reader_version is None else reader_version
    _, reader = versions[reader_version]
    writers = {sid: {f.name for f in fs} for sid, fs in versions.values()}
    sid = schema_id_of(F.col("headers"))
    d = records.withColumn("schema_id", sid).withColumn("_v", json_value(F.col("value")))
    known = F.coalesce(F.col("schema_id").isin(list(writers)), F.lit(False))
    cols = []
    for f in reader:
        has = [s for s, names in writers.items() if f.name in names]
        writer_has = F.col("schema_id").isin(has) if has else F.lit(False)
        cols.append(F.when(writer_has, _typed(F.col("_v"), f)).otherwise(_default(f)).alias(f.name))
    decoded = d.where(known & is_json_object(F.col("value"))).select("partition", "offset", "schema_id", *cols)
    dead = d.where(~known).select("partition", "offset", "schema_id", "value",
                                  F.lit("unknown_schema_id").alias("reason"))
    return decoded, dead


def compat_issues(reader: Sequence[Field], writer: Sequence[Field]) -> list[str]:
    """Reader fields that cannot read the writer's data: missing without a default,
    or of a type the writer's type does not promote to."""
    w = {f.name: f for f in writer}
    bad = []
    for f in reader:
        if f.name not in w:
            if not f.has_default:
                bad.append(f.name)
        elif not promotes(w[f.name].type, f.type):
            bad.append(f.name)
    return sorted(bad)


def schema_compat_audit(records: DataFrame, versions: dict[int, tuple[int, list[Field]]], subject: str,
                        candidate: Sequence[Field], mode: str = "BACKWARD") -> DataFrame:
    """Check a candidate schema against every registered version of a subject.

    BACKWARD: the candidate reads each version's data; FORWARD: each version reads
    the candidate's; FULL: both; NONE: anything goes. One row per version with the
    breaking field names (sorted, comma-joined) and the stored records it governs.
    """
    rows = []
    for version, (sid, fields) in sorted(versions.items()):
        bad: set[str] = set()
        if mode in ("BACKWARD", "FULL"):
            bad |= set(compat_issues(candidate, fields))
        if mode in ("FORWARD", "FULL"):
            bad |= set(compat_issues(fields, candidate))
        if mode not in ("BACKWARD", "FORWARD", "FULL", "NONE"):
            raise ValueError(f"unknown compatibility mode {mode!r}")
        rows.append((subject, version, sid, ",".join(sorted(bad))))
    spark = records.sparkSession
    verdicts = spark.createDataFrame(rows, "subject string, version int, schema_id int, bad_fields string")
    counts = (records.select(schema_id_of(F.col("headers")).alias("schema_id"))
              .where(F.col("schema_id").isNotNull()).groupBy("schema_id").agg(F.count(F.lit(1)).alias("records")))
    return (verdicts.join(counts, "schema_id", "left")
            .select("subject", "version", (F.col("bad_fields") == "").alias("compatible"), "bad_fields",
                    F.coalesce(F.col("records"), F.lit(0)).alias("records")))


def _conforms(v: Column, field: Field) -> Column:
    node = json_node(v, f"$.{field.name}")
    kind = json_kind(node)
    members = union_members(field.type)
    checks = []
    for m in members:
        if m == "null":
            checks.append(kind == "VOID")
        elif m in ("int", "long"):
            checks.append(_typed(v, Field(field.name, m)).isNotNull())
        elif m in ("float", "double"):
            checks.append(json_number(v, f"$.{field.name}").isNotNull())
        elif m == "string":
            checks.append(kind == "STRING")
        elif m == "boolean":
            checks.append(kind == "BOOLEAN")
        else:
            checks.append(F.lit(False))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok | c
    return F.coalesce(ok, F.lit(False))


def validate_records(records: DataFrame, registry: dict[int, list[Field]]) -> DataFrame:
    """Per record: schema id and whether it conforms to that registered version (a JSON
    object holding every field without a default, each of its declared type)."""
    sid = schema_id_of(F.col("headers"))
    d = records.withColumn("schema_id", sid).withColumn("_v", json_value(F.col("value")))
    ok = F.lit(False)
    for schema_id, fields in registry.items():
        required = [f for f in fields if not f.has_default]
        cond = is_json_object(F.col("value"))
        for f in required:
            cond = cond & _conforms(F.col("_v"), f)
        ok = F.when(F.col("schema_id") == schema_id, cond).otherwise(ok)
    return d.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("_v")


def avro_decode(records: DataFrame, writer_schema_json: str, reader_schema_json: str | None = None) -> DataFrame:
    """Decode Avro-encoded values (binary) with Spark's ``from_avro``, resolving the writer schema to
    an optional reader schema. Needs the spark-avro package on the classpath."""
    from pyspark.sql.avro.functions import from_avro
    options = {"mode": "PERMISSIVE"}
    if reader_schema_json is not None:
        options["avroSchema"] = reader_schema_json
    decoded = from_avro(F.col("value").cast("binary"), writer_schema_json, options)
    return records.withColumn("record", decoded)
