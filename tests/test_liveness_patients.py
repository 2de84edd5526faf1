"""Heartbeat rules and patient monitoring on small hand-made inputs."""

from pyspark.sql import functions as F

from ripplog.operators import liveness, patients

from .helpers import at, elapsed, log_rows, rows_of


def beats(spark, pairs):
    return liveness.heartbeats(log_rows(spark, [("device-heartbeat", 0, i, s, d, "x") for i, (d, s) in
                                                 enumerate(pairs)]))


AB = [("A", 0), ("A", 20), ("A", 50), ("B", 10), (None, 5), ("A", 50)]


def as_of(seconds=60):
    return F.lit(at(seconds)).cast("timestamp")


def secs(rows):
    return [(d, round(elapsed(t)), e) for d, t, e in rows]


def test_alerts_without_and_with_checks(spark):
    b = beats(spark, AB)
    plain = rows_of(liveness.heartbeat_events(b, 20, None, as_of()), "device", "ts", "event")
    assert secs(plain) == [("A", 40, "OFFLINE"), ("A", 50, "ONLINE"), ("B", 30, "OFFLINE")]
    checked = rows_of(liveness.heartbeat_events(b, 20, 5, as_of()), "device", "ts", "event")
    assert secs(checked) == [("A", 45, "OFFLINE"), ("A", 50, "ONLINE"), ("B", 35, "OFFLINE")]
    msgs = {r.event: r.message for r in liveness.heartbeat_events(b, 20, 5, as_of()).where("device = 'A'").collect()}
    assert msgs == {"OFFLINE": "A is OFFLINE (last heartbeat 25s ago)", "ONLINE": "A is back ONLINE"}


def test_presence_and_status(spark):
    b = beats(spark, AB)
    pres = rows_of(liveness.heartbeat_events(b, 20, 5, as_of(), announce_first=True, style="presence"),
                   "device", "ts", "event")
    assert secs(pres) == [("A", 0, "ONLINE"), ("A", 45, "OFFLINE"), ("A", 50, "ONLINE"), ("B", 10, "ONLINE"),
                          ("B", 35, "OFFLINE")]
    status = rows_of(liveness.device_status(b, 20, as_of()), "device", "age_s", "status")
    assert status == [("A", 10, "ONLINE"), ("B", 50, "OFFLINE")]
    first = liveness.heartbeat_events(b, 20, 5, as_of(), announce_first=True, style="presence") \
        .where("device = 'B' and event = 'OFFLINE'").first()
    assert first.message == "B offline since 2026-03-01T00:00:10.000Z"


def test_escalation_hours(spark):
    b = beats(spark, [("D", 0), ("D", 2.5 * 3600), ("D", 6 * 3600)])
    got = rows_of(liveness.heartbeat_escalation(b, as_of=F.lit(at(6 * 3600)).cast("timestamp")), "ts", "event")
    hours = [(elapsed(t) / 3600, e) for t, e in got]
    assert hours == [(2.0, "warning"), (2.5, "online"), (4.5, "warning"), (5.5, "failure"), (6.0, "online")]


def obs_rows(spark, readings):
    vals = []
    for i, (dev, secs_, s, d) in enumerate(readings):
        ts = at(secs_).strftime("%Y-%m-%dT%H:%M:%SZ")
        vals.append(("device-event", 0, i, secs_, dev,
                     f'{{"header":{{"deviceId":"{dev}","observedAt":"{ts}","type":"bloodPressure"}},'
                     f'"body":{{"pulse":70,"systolic":{s},"diastolic":{d}}}}}'))
    return patients.observation_parse(log_rows(spark, vals).select("partition", "offset", "value"))


def installs(spark, events):
    vals = [("device-installation", 0, i, s, dev, f'{{"event":"{e}","deviceId":"{dev}","patientId":{p},'
             f'"at":"{at(s).strftime("%Y-%m-%dT%H:%M:%SZ")}"}}') for i, (e, dev, p, s) in enumerate(events)]
    return patients.install_events(log_rows(spark, vals).select("partition", "offset", "value"))


def test_bp_alarm_modes(spark):
    series = [(120, 80), (150, 100), (151, 90), (160, 105), (130, 85), (140, 101)]
    obs = obs_rows(spark, [("bp-1", 10 * i, s, d) for i, (s, d) in enumerate(series)])
    iv = patients.install_intervals(installs(spark, [("installed", "bp-1", 7, -5)]))
    pt = spark.createDataFrame([(7, 1)], "patient_id long, hospital_id long")
    enriched = patients.patient_enrich(obs, iv, pt)
    alarms = rows_of(patients.bp_alarm(enriched), "mode", "offset")
    assert alarms == [("edge", 2), ("edge", 5), ("level", 2), ("level", 3), ("level", 5)]


def test_install_intervals_and_enrichment(spark):
    ev = installs(spark, [("installed", "d1", 1, 0), ("installed", "d1", 1, 5), ("installed", "d1", 2, 10),
                          ("uninstalled", "d1", 9, 20), ("uninstalled", "d2", 3, 1), ("installed", "d2", 3, 30)])
    iv = patients.install_intervals(ev)
    got = [(d, p, elapsed(a), None if c is None else elapsed(c))
           for d, p, a, c in rows_of(iv, "device_id", "patient_id", "installed_at", "closed_at")]
    assert got == [("d1", 1, 0, 10), ("d1", 2, 10, 20), ("d2", 3, 30, None)]
    obs = obs_rows(spark, [("d1", 9.5, 120, 80), ("d1", 10, 120, 80), ("d1", 25, 120, 80), ("d2", 31, 120, 80)])
    pt = spark.createDataFrame([(1, 100)], "patient_id long, hospital_id long")
    en = rows_of(patients.patient_enrich(obs, iv, pt), "offset", "patient_id", "hospital_id")
    assert en == [(0, 1, 100), (1, 2, None), (3, 3, None)]
    mt = rows_of(patients.monitored_time(iv, F.lit(at(40)).cast("timestamp")), "patient_id", "seconds", "devices")
    assert mt == [(1, 10, 1), (2, 10, 1), (3, 10, 1)]


def test_monitored_time_union_brute_force(spark):
    import random
    rnd = random.Random(2)
    events = []
    t = 0
    for dev in ("a", "b", "c"):
        t = 0
        for _ in range(15):
            t += rnd.randint(1, 50)
            events.append((rnd.choice(["installed", "installed", "uninstalled"]), dev, rnd.choice([1, 2]), t))
    iv = patients.install_intervals(installs(spark, events))
    end = max(e[3] for e in events)
    got = {r.patient_id: r.seconds for r in patients.monitored_time(iv, F.lit(at(end)).cast("timestamp")).collect()}
    spans = {}
    for d, p, a, c in rows_of(iv, "device_id", "patient_id", "installed_at", "closed_at"):
        s = round(elapsed(a))
        e = end if c is None else round(elapsed(c))
        spans.setdefault(p, set()).update(range(s, min(e, end)))
    assert got == {p: len(v) for p, v in spans.items()}


def test_vitals_emit_on_change(spark):
    obs = obs_rows(spark, [("bp-1", 0, 120, 80), ("bp-1", 10, 120, 80), ("bp-1", 20, 121, 80)])
    iv = patients.install_intervals(installs(spark, [("installed", "bp-1", 7, -1)]))
    pt = spark.createDataFrame([(7, 1)], "patient_id long, hospital_id long")
    vit = patients.patient_vitals(patients.patient_enrich(obs, iv, pt))
    assert [r.offset for r in vit.orderBy("offset").collect()] == [0, 2]
