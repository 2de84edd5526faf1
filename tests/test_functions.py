"""Column expressions against plain Python versions of the same rules."""

import random
import struct

from pyspark.sql import functions as F

from ripplog.functions.geo import geohash
from ripplog.functions.keyhash import key_partition, murmur2
from ripplog.functions.parse import decimal_number, iso_instant
from ripplog.functions.text import words

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def py_geohash(lat, lon, precision=7):
    lo = [-90.0, 90.0]
    la = [-180.0, 180.0]
    bits, even, out, ch = 0, True, [], 0
    while len(out) < precision:
        rng, v = (la, lon) if even else (lo, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            ch = ch * 2 + 1
            rng[0] = mid
        else:
            ch = ch * 2
            rng[1] = mid
        even = not even
        bits += 1
        if bits == 5:
            out.append(ALPHABET[ch])
            bits, ch = 0, 0
    return "".join(out)


def py_murmur2(data: bytes) -> int:
    m, seed, mask = 0x5BD1E995, 0x9747B28C, 0xFFFFFFFF
    h = (seed ^ len(data)) & mask
    n4 = len(data) // 4
    for i in range(n4):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = (h * m) & mask
        h ^= k
    rest = len(data) % 4
    base = len(data) - rest
    if rest >= 3:
        h ^= data[base + 2] << 16
    if rest >= 2:
        h ^= data[base + 1] << 8
    if rest >= 1:
        h ^= data[base]
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    h ^= h >> 15
    return h


def test_geohash_matches_bisection(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(400)]
    pts += [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (30.44655, -97.83257), (45.0, 22.5), (-0.0, -0.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = df.select("lat", "lon", geohash(F.col("lat"), F.col("lon"), 7).alias("g")).collect()
    for r in got:
        assert r.g == py_geohash(r.lat, r.lon), (r.lat, r.lon)


def test_geohash_sample_cells(spark):
    df = spark.createDataFrame([(30.44655, -97.83257), (30.44380, -97.83531), (27.76451, -97.40273)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["9v6mjy8", "9v6mjwn", "9uftzw3"]


def test_murmur2_matches_python_and_known_partitions(spark):
    # Made-up keys for the test, including multi-byte characters and the empty key.
    keys = ["bp-B", "scale-A", "", "a", "ab", "abc", "abcd", "abcde", "ü-ÿ-ключ", "sku-1", "x" * 37]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
    got = {r.k: (r.h, r.p) for r in df.select("k", murmur2(F.col("k")).alias("h"),
                                               key_partition(F.col("k"), 3).alias("p")).collect()}
    for k in keys:
        h = py_murmur2(k.encode("utf-8"))
        assert got[k][0] == h
        assert got[k][1] == (h & 0x7FFFFFFF) % 3
    assert got["bp-B"][1] == 1 and got["scale-A"][1] == 2
    assert got[None] == (None, None)


def test_words(spark):
    rows = [("Stop-go, STOP!",), ("it's (ok) a/b",), ("   ",), (None,), ("\x01 tab\there\x0bvt \x1f",), ("Ünïcode Straße",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(words(F.col("v"))).collect()]
    assert got[0] == ["stop", "go", "stop"]
    assert got[1] == ["it's", "(ok)", "a", "b"]
    assert got[2] == [] and got[3] == []
    assert got[4] == ["tab", "here", "vt"]
    assert got[5] == ["ünïcode", "straße"]


def test_decimal_number(spark):
    cases = {" 1.5d": 1.5, "abc": None, "-1.0": -1.0, "0.5D": 0.5, "\t2\t": 2.0, "1.5f": None, "": None,
             "1e3": 1000.0, ".5": 0.5, "inf": float("inf"), "-Infinity": float("-inf"), "1.5\n": None,
             " 7 ": 7.0}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", decimal_number(F.col("s")).alias("d")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    nan = spark.createDataFrame([("NaN",)], "s string").select(decimal_number(F.col("s"))).first()[0]
    assert nan != nan


def test_iso_instant(spark):
    rows = [("2026-03-04T19:25:45.820289957Z",), ("2026-03-04T19:25:45Z",), ("2026-02-30T00:00:00Z",),
            ("2026-03-04 19:25:45Z",), ("2026-03-04T19:25:45+01:00",), (None,), ("2026-03-04T19:25:45Z\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(F.unix_micros(iso_instant(F.col("s")))).collect()]
    assert got[0] == 1772652345820289
    assert got[1] == 1772652345000000
    assert got[2:] == [None, None, None, None, None]
