"""Patient monitoring: typed observations, device installs, enrichment, vitals and alarms.

Observations are joined to install intervals with an as-of merge per device
(never by pairing each reading with every install), and to nurse assignments
with a range join bucketed by day, so a busy patient or device does not
multiply rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import (document_is_object, document_node, from_json_text, iso_instant, json_document, node_number, node_string,
                               node_whole)
from .delivery import OBSERVATION_TYPES
from .log import day_of, scalar
from .ordered import time_bucket, with_filled, with_next, with_previous, with_running_max

OBS_ORDER = ["observed_at", "partition", "offset"]
VITALS = ["weight_kg", "pulse", "systolic", "diastolic"]
_DAY_US = 86_400_000_000
# Readings of one device or patient are ordered by ranges of this length. One task holds a whole range, so that a device which
# sends much of the log bounds the length; shorter ranges than usual readings are apart only add carried values.
_READINGS_S = 4 * 3600
_INSTALL = "struct<event: variant, deviceId: variant, patientId: variant, at: variant>"


def observation_parse(records: DataFrame) -> DataFrame:
    """Typed observations from device-event JSON with a common header.

    Readable: a JSON object whose header has a string deviceId, an ISO-8601 UTC
    observedAt and type 'weight' or 'bloodPressure'. Body numbers that are
    missing, null or not JSON numbers are null; integer fields must be whole.
    Fields of the other type are null. Unreadable records give no row.
    """
    kept = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    documents = _once(records, kept, json_document(F.col("value")))
    document = F.col("_r")
    nodes = _once(documents, kept, F.struct(
        document_node(document, "header.deviceId").alias("device_id"),
        # The text of any other node than a string is neither an instant nor one of the types.
        *(document_node(document, f"header.{c}", "string").alias(c) for c in ("observedAt", "type")),
        *(document_node(document, f"body.{c}").alias(c) for c in ("weightKg", "pulse", "systolic", "diastolic")),
        document_is_object(document).alias("is_object")))
    kind = F.col("_r.type")
    readings = _once(nodes, kept, F.struct(
        node_string(F.col("_r.device_id")).alias("device_id"), iso_instant(F.col("_r.observedAt")).alias("observed_at"), kind.alias("type"),
        F.when(kind == "weight", node_number(F.col("_r.weightKg"))).alias("weight_kg"),
        *(F.when(kind == "bloodPressure", node_whole(F.col(f"_r.{c}"))).alias(c) for c in ("pulse", "systolic", "diastolic")),
        F.col("_r.is_object").alias("is_object")))
    good = F.col("_r.is_object") & F.col("_r.device_id").isNotNull() & F.col("_r.observed_at").isNotNull() & kind.isin(OBSERVATION_TYPES)
    return readings.where(good).select(*kept, *(f"_r.{c}" for c in ("device_id", "observed_at", "type", *VITALS)))


def _once(rows: DataFrame, kept: list[str], fields: Column) -> DataFrame:
    """The ``kept`` columns and ``fields`` as ``_r``, computed once for each row however often later steps read them.

    As the only item of an exploded array they are compiled code that no later filter or projection repeats.
    """
    return rows.select(*kept, F.explode(F.array(fields)).alias("_r"))


def _readable(records: DataFrame, fields: Column, good: Callable[[Column], Column]) -> DataFrame:
    """Records with their ``fields`` as ``_r``, without those that are not good.

    As items of an array the fields are read once for each record. A plain filter would be moved before
    the reading and parse the text again for each of its conditions.
    """
    return records.select(*[c for c in records.columns if c != "value"], F.explode(F.filter(F.array(fields), good)).alias("_r"))


def install_events(records: DataFrame) -> DataFrame:
    """Readable install records: (device_id, patient_id, event, at, partition, offset)."""
    event = from_json_text(F.col("value"), _INSTALL, lambda v, is_object: F.struct(
        node_string(v["event"]).alias("event"), node_string(v["deviceId"]).alias("device_id"),
        node_whole(v["patientId"], "bigint").alias("patient_id"),
        iso_instant(node_string(v["at"])).alias("at"), is_object.alias("_obj")))
    good = _readable(records.select("partition", "offset", "value"), event, lambda r: (
        r["_obj"] & r["event"].isin("installed", "uninstalled") & r["device_id"].isNotNull() & r["patient_id"].isNotNull() & r["at"].isNotNull()))
    return good.select("partition", "offset", "_r.event", "_r.device_id", "_r.patient_id", "_r.at")


def install_intervals(events: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Install intervals per device: (device_id, patient_id, installed_at, closed_at).

    In (at, offset) order an install opens an interval for its patient (closing
    another patient's open one; repeated for the same patient it is ignored) and an
    uninstall closes the open interval. So after each event the device belongs to
    its patient (install) or to nobody (uninstall); intervals are the runs of one
    patient, closed by the next change. closed_at is null while open.
    """
    order = ["at", "offset", "partition"]
    bucket = time_bucket(F.col("at"), bucket_seconds)
    s = events.select("device_id", "at", "offset", "partition",
                      F.when(F.col("event") == "installed", F.col("patient_id")).alias("holder"))
    prev = with_previous(s, ["device_id"], order, ["holder"], bucket)
    changes = prev.where(~F.col("holder").eqNullSafe(F.col("prev_holder")))
    nxt = with_next(changes.drop("prev_holder"), ["device_id"], order, ["at"], time_bucket(F.col("at"), bucket_seconds))
    return nxt.where(F.col("holder").isNotNull()).select(
        "device_id", F.col("holder").alias("patient_id"), F.col("at").alias("installed_at"),
        F.col("next_at").alias("closed_at"))


def patient_enrich(obs: DataFrame, intervals: DataFrame, patients: DataFrame,
                   bucket_seconds: int = _READINGS_S) -> DataFrame:
    """Attach to each observation the patient whose install interval of its device covers
    observed_at (installed <= t < closed), and that patient's hospital (null if unknown).

    The intervals of a device never overlap, so the only candidate is the latest
    interval starting at or before t: an as-of merge per device finds it. Intervals
    closed at the time they opened cover no moment and take no part.
    """
    lasting = intervals.where(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("installed_at")))
    starts = lasting.select("device_id", F.col("installed_at").alias("_t"), F.lit(0).alias("_kind"),
                              F.struct("patient_id", "installed_at", "closed_at").alias("_iv"))
    rows = obs.select("device_id", F.col("observed_at").alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(starts.schema["_iv"].dataType).alias("_iv"),
                      F.struct(*[F.col(c) for c in obs.columns]).alias("_obs"))
    merged = starts.withColumn("_obs", F.lit(None).cast(rows.schema["_obs"].dataType)).unionByName(rows)
    filled = with_filled(merged, ["device_id"], ["_t", "_kind"], ["_iv"], time_bucket(F.col("_t"), bucket_seconds),
                         "cur", forward=True, inclusive=True)
    covered = filled.where((F.col("_kind") == 1) & F.col("cur_iv").isNotNull()
                           & (F.col("cur_iv.closed_at").isNull() | (F.col("_t") < F.col("cur_iv.closed_at"))))
    out = covered.select("_obs.*", F.col("cur_iv.patient_id").alias("patient_id"))
    return out.join(patients.select("patient_id", "hospital_id"), "patient_id", "left")


def assigned_nurses(rows: DataFrame, assignments: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """Pair each row with every nurse whose assignment to its patient covers ``time_col``
    (assigned_at <= t < unassigned_at, open-ended when null); repeats give one pair.

    A bucketed range join: each assignment is spread over the UTC days it spans
    within the rows' time span, and rows meet only the assignments of their own
    patient and day.
    """
    lo = scalar(rows, F.min(time_col))
    hi = scalar(rows, F.max(time_col))
    day = F.floor(F.unix_micros(time_col) / F.lit(_DAY_US)).cast("bigint")
    a = assignments.where(F.col("assigned_at") <= hi).where(
        F.col("unassigned_at").isNull() | (F.col("unassigned_at") > lo))
    first_day = F.floor(F.unix_micros(F.greatest(F.col("assigned_at"), lo)) / F.lit(_DAY_US)).cast("bigint")
    last_day = F.floor(F.unix_micros(F.least(F.coalesce(F.col("unassigned_at"), hi), hi)) / F.lit(_DAY_US)).cast("bigint")
    spread = a.select("nurse_id", "patient_id", "assigned_at", "unassigned_at",
                      F.explode(F.sequence(first_day, F.greatest(first_day, last_day))).alias("_day"))
    r = rows.withColumn("_day", day)
    j = r.join(spread.withColumnRenamed("patient_id", "_pid"),
               (r["patient_id"] == F.col("_pid")) & (r["_day"] == spread["_day"]))
    covers = (F.col("assigned_at") <= F.col(time_col)) & (
        F.col("unassigned_at").isNull() | (F.col(time_col) < F.col("unassigned_at")))
    return j.where(covers).drop("_pid", "_day", "assigned_at", "unassigned_at")


def nurse_feed(enriched: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every observation once for each nurse assigned to its patient at that time."""
    j = assigned_nurses(enriched.select("partition", "offset", "patient_id", "observed_at"), assignments)
    return j.select("nurse_id", "partition", "offset", "patient_id", "observed_at").dropDuplicates(
        ["nurse_id", "partition", "offset"])


def install_as_of(events: DataFrame) -> Column:
    """The latest 'at' among readable install records, as a literal."""
    return scalar(events, F.max("at"))


def monitored_time(intervals: DataFrame, as_of: Column, bucket_seconds: int = 86400) -> DataFrame:
    """Per patient: seconds covered by the union of its install intervals (cut at
    ``as_of``, open ones ending there) and the distinct devices used.

    The union is a sweep in start order: each interval adds what reaches past the
    largest end seen before it.
    """
    iv = intervals.where(F.col("installed_at") <= as_of).select(
        "patient_id", "device_id", F.unix_micros("installed_at").alias("_s"),
        F.unix_micros(F.least(F.coalesce(F.col("closed_at"), as_of), as_of)).alias("_e"))
    bucket = F.floor(F.col("_s") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    run = with_running_max(iv, ["patient_id"], ["_s", "_e", "device_id"], F.col("_e"), bucket, "_reach")
    prev = with_previous(run, ["patient_id"], ["_s", "_e", "device_id"], ["_reach"],
                         F.floor(F.col("_s") / F.lit(bucket_seconds * 1_000_000)).cast("bigint"))
    gain = F.greatest(F.col("_e") - F.greatest(F.col("_s"), F.coalesce(F.col("prev__reach"), F.col("_s"))), F.lit(0))
    return prev.groupBy("patient_id").agg(
        F.floor(F.sum(gain) / F.lit(1_000_000)).cast("bigint").alias("seconds"),
        F.count_distinct("device_id").alias("devices"))


def hospital_monitored_time(monitored: DataFrame, intervals: DataFrame, patients: DataFrame) -> DataFrame:
    """Billing per hospital: monitored seconds, patients and distinct devices; patients
    unknown to the register or without a hospital form one group with null hospital_id."""
    hosp = patients.select("patient_id", "hospital_id")
    per = monitored.join(hosp, "patient_id", "left")
    devs = (intervals.select("patient_id", "device_id").join(monitored.select("patient_id"), "patient_id", "left_semi")
            .join(hosp, "patient_id", "left").groupBy("hospital_id")
            .agg(F.count_distinct("device_id").alias("devices")))
    tot = per.groupBy("hospital_id").agg(F.sum("seconds").cast("bigint").alias("seconds"),
                                         F.count(F.lit(1)).alias("patients"))
    return tot.join(devs, tot["hospital_id"].eqNullSafe(devs["hospital_id"]), "left").select(
        tot["hospital_id"], "seconds", "patients", F.coalesce(devs["devices"], F.lit(0)).alias("devices"))


def installed_devices(intervals: DataFrame, as_of: Column) -> DataFrame:
    """Devices installed at ``as_of``: interval started by then and not yet closed."""
    return intervals.where((F.col("installed_at") <= as_of)
                           & (F.col("closed_at").isNull() | (F.col("closed_at") > as_of))).select(
        "device_id", "patient_id", "installed_at")


def patient_vitals(enriched: DataFrame, bucket_seconds: int = _READINGS_S) -> DataFrame:
    """Each patient's picture (latest non-null weight, pulse, systolic, diastolic) after
    every observation, emitted only when it changes (nulls equal).

    One scan gives both the picture after each observation and the one before it.
    """
    bucket = time_bucket(F.col("observed_at"), bucket_seconds)
    filled = with_filled(enriched.select("patient_id", *OBS_ORDER, *VITALS), ["patient_id"], OBS_ORDER, VITALS,
                         bucket, "pic_", previous_prefix="prev_")
    same = None
    for c in VITALS:
        e = F.col(f"pic_{c}").eqNullSafe(F.col(f"prev_{c}"))
        same = e if same is None else same & e
    return filled.where(~same).select("partition", "offset", "patient_id", "observed_at",
                                      *[F.col(f"pic_{c}").alias(c) for c in VITALS])


def bp_alarm(enriched: DataFrame, modes=("edge", "level"), systolic_max: int = 150, diastolic_max: int = 100,
             bucket_seconds: int = _READINGS_S, extra: tuple[str, ...] = ()) -> DataFrame:
    """Blood-pressure alarms: 'edge' on a move from normal (or no reading) to high,
    'level' on every high reading. High is systolic > 150 or diastolic > 100.
    ``extra`` names further columns of the reading to keep."""
    bp = enriched.where((F.col("type") == "bloodPressure") & F.col("systolic").isNotNull()
                        & F.col("diastolic").isNotNull())
    bp = bp.withColumn("_high", (F.col("systolic") > systolic_max) | (F.col("diastolic") > diastolic_max))
    prev = with_previous(bp, ["patient_id"], OBS_ORDER, ["_high"], time_bucket(F.col("observed_at"), bucket_seconds))
    edge = F.col("_high") & ~F.coalesce(F.col("prev__high"), F.lit(False))
    cols = ["partition", "offset", "patient_id", "observed_at", "systolic", "diastolic", *extra]
    parts = []
    for m in modes:
        cond = edge if m == "edge" else F.col("_high")
        parts.append(prev.where(cond).select(F.lit(m).alias("mode"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nurse_alarm_feed(alarms: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every edge alarm once for each nurse assigned to the patient at the reading's time."""
    j = assigned_nurses(alarms.select("partition", "offset", "patient_id", "observed_at", "systolic", "diastolic"),
                        assignments)
    return j.select("nurse_id", "partition", "offset", "patient_id", "observed_at", "systolic", "diastolic") \
        .dropDuplicates(["nurse_id", "partition", "offset"])


def hospital_alarm_routing(alarms: DataFrame, patients: DataFrame) -> DataFrame:
    """Per hospital and UTC day: alarms and distinct alarmed patients."""
    j = alarms.join(patients.select("patient_id", "hospital_id"), "patient_id", "left")
    return j.groupBy("hospital_id", day_of(F.col("observed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("alarms"), F.count_distinct("patient_id").alias("patients"))


def patient_latest_vitals(vitals: DataFrame) -> DataFrame:
    """The last emitted picture of every patient, with its time as updated_at."""
    last = vitals.groupBy("patient_id").agg(F.max(F.struct(*OBS_ORDER, *VITALS)).alias("_v"))
    return last.select("patient_id", F.col("_v.observed_at").alias("updated_at"),
                       *[F.col(f"_v.{c}").alias(c) for c in VITALS])


def nurse_dashboard(enriched: DataFrame, assignments: DataFrame, patients: DataFrame,
                    systolic_max: int = 150, diastolic_max: int = 100) -> DataFrame:
    """Every nurse's current patients with hospital, latest vitals, blood-pressure state and alarms so far.

    Patients without readings appear with null vitals and no alarms. ``high_now`` judges the last
    complete blood-pressure reading.
    """
    current = assignments.where(F.col("unassigned_at").isNull()).select("nurse_id", "patient_id").distinct()
    readings = enriched.join(current.select("patient_id"), "patient_id", "left_semi")
    high = (F.col("systolic") > systolic_max) | (F.col("diastolic") > diastolic_max)
    complete = F.col("systolic").isNotNull() & F.col("diastolic").isNotNull() & (F.col("type") == "bloodPressure")
    state = readings.where(complete).groupBy("patient_id").agg(F.max(F.struct(*OBS_ORDER, high.alias("high"))).alias("_s"))
    alarms = bp_alarm(readings, ("edge",), systolic_max, diastolic_max).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("alarms"), F.max("observed_at").alias("last_alarm_at"))
    board = current.join(patients.select("patient_id", "hospital_id"), "patient_id", "left")
    for part in (patient_latest_vitals(patient_vitals(readings)), state.select("patient_id", F.col("_s.high").alias("high_now")), alarms):
        board = board.join(part, "patient_id", "left")
    return board.select("nurse_id", "patient_id", "hospital_id", "updated_at", *VITALS, "high_now",
                        F.coalesce("alarms", F.lit(0).cast("bigint")).alias("alarms"), "last_alarm_at")
