"""The monitor's state function driven directly, with the event clock and with the wall clock."""

import pandas as pd

from ripplog.streaming.monitors import MonitorRules, make_monitor

S = 1_000_000


class FakeState:
    """A stand-in for Spark's group state, holding one device's state between calls."""

    def __init__(self, clock_ms):
        self.value = None
        self.clock_ms = clock_ms
        self.timed_out = False
        self.timeout = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    @property
    def hasTimedOut(self):
        return self.timed_out

    def update(self, v):
        self.value = v

    def getCurrentWatermarkMs(self):
        return self.clock_ms

    def getCurrentProcessingTimeMs(self):
        return self.clock_ms

    def setTimeoutTimestamp(self, ms):
        self.timeout = ("at", ms)

    def setTimeoutDuration(self, ms):
        self.timeout = ("after", ms)


def run(fn, device, beats_s, state):
    pdf = pd.DataFrame({"device": [device] * len(beats_s), "ts_us": [int(b * S) for b in beats_s]})
    out = list(fn((device,), iter([pdf]), state))
    return [] if not out else [(r.ts_us / S, r.event) for r in out[0].itertuples()]


def test_processing_clock_reports_silence_without_new_data():
    fn = make_monitor(MonitorRules(20, 5), clock="processing")
    st = FakeState(clock_ms=55_000)
    assert run(fn, "A", [0, 20, 50], st) == [(45.0, "OFFLINE"), (50.0, "ONLINE")]
    # The next check is at 75 s, 20 s after the current 55 s.
    assert st.timeout == ("after", 20_000)
    # Later, with no new beats, the wall clock passes the next check: the outage is reported.
    st.clock_ms = 80_000
    st.timed_out = True
    assert run(fn, "A", [], st) == [(75.0, "OFFLINE")]


def test_event_clock_waits_for_the_watermark():
    fn = make_monitor(MonitorRules(20, 5), clock="event")
    st = FakeState(clock_ms=0)
    assert run(fn, "B", [10], st) == []
    st.clock_ms = 60_000
    st.timed_out = True
    assert run(fn, "B", [], st) == [(35.0, "OFFLINE")]
