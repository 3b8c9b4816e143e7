"""The column-expression parsers against Python's own csv and json modules on generated rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random

from pyspark.sql import functions as F

from quarry.functions.csvline import split_fields, well_formed
from quarry.functions.payload import parse_messages

ALPHABET = ['a', 'b', 'Z', ' ', ',', '"', 'é', '1', '-', '.']


def random_field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 6)))


def test_csv_split_matches_python_csv(spark):
    # Made-up CSV lines with commas, quotes and empty fields inside values.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        fields = [random_field(rng) for _ in range(rng.randrange(1, 8))]
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        rows.append((i, buf.getvalue(), fields))
    df = spark.createDataFrame([(i, line) for i, line, _ in rows], "id int, line string")
    got = {r.id: (r.ok, r.fields) for r in df.select("id", well_formed(F.col("line")).alias("ok"),
                                                      split_fields(F.col("line")).alias("fields")).collect()}
    for i, line, fields in rows:
        ok, parsed = got[i]
        if fields == [""]:
            continue  # a single empty field and an empty line are the same text
        assert ok, line
        assert parsed == fields, line


def random_value(rng: random.Random, depth: int = 0):
    kind = rng.randrange(5 if depth < 2 else 3)
    if kind == 0:
        return random_field(rng)
    if kind == 1:
        return rng.randrange(-1000, 1000)
    if kind == 2:
        return None
    if kind == 3:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(0, 3))]
    return {f"k{j}": random_value(rng, depth + 1) for j in range(rng.randrange(0, 3))}


def test_payload_fields_match_python_json(spark):
    # Made-up bus payloads: random objects, some truncated, some not objects at all.
    rng = random.Random(11)
    rows, expected = [], {}
    base = dt.datetime(2024, 11, 1)
    for i in range(300):
        obj = {"event_id": f"e{i}" if rng.random() < 0.9 else None, "user_id": random_value(rng),
               "event_type": rng.choice(["click", "Purchase", None]),
               "timestamp": rng.choice(["2024-11-01T10:00:00.123456Z", "2024-11-01 10:00:00", 1730455200000,
                                        "11/01/2024", None]),
               "properties": random_value(rng)}
        text = json.dumps({k: v for k, v in obj.items() if not (v is None and rng.random() < 0.5)})
        if rng.random() < 0.1:
            text = text[: len(text) // 2]
        if rng.random() < 0.05:
            text = json.dumps([1, 2])
        rows.append((f"m{i}", text.encode(), base))
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        expected[f"m{i}"] = parsed if isinstance(parsed, dict) else None
    df = spark.createDataFrame(rows, "messageId string, data binary, publishTime timestamp")
    for r in parse_messages(df).collect():
        want = expected[r.messageId]
        if want is None:
            assert r.reject_reason == "not_json_object"
            continue

        def as_text(v):
            if v is None:
                return None
            if isinstance(v, str):
                return v
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

        assert r.event_id == as_text(want.get("event_id"))
        assert r.user_id == as_text(want.get("user_id"))
        assert r.event_type == as_text(want.get("event_type"))
        assert r.properties == as_text(want.get("properties"))
        ts = want.get("timestamp")
        assert (r.event_timestamp is None) == (ts is None or ts == "11/01/2024")


def test_numbers_stay_as_written(spark):
    # Made-up payloads; numbers inside strings and numbers that JSON does not allow are among them.
    numbers = ["12.50", "12345678901234567890.12", "-0", "1E5", "0.10e-07", "7"]
    inner = '{"a":%s,"b":[%s],"c":"x 1.50, \\"2.0\\" é"}'
    rows = [(n, ('{"event_id": %s , "properties":' + inner + '}') % (n, n, f"{n},{n}")) for n in numbers]
    bad = ["01", "1.", ".5", "+1", "1.2.3", "- 1", "1e"]
    rows += [(n, '{"event_id":%s}' % n) for n in bad] + [("key", "{1:2}")]
    got = {r.messageId: r for r in parse_messages(spark.createDataFrame([(n, t.encode()) for n, t in rows],
                                                                       "messageId string, data binary")).collect()}
    for n in numbers:
        assert (got[n].event_id, got[n].properties) == (n, inner % (n, f"{n},{n}"))
    assert {got[n].reject_reason for n in [*bad, "key"]} == {"not_json_object"}


def test_event_time_matches_python_datetime(spark):
    from quarry.functions.payload import parse_event_time
    rng = random.Random(5)
    cases = []
    for i in range(300):
        instant = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
            seconds=rng.randrange(0, 400 * 86400), microseconds=rng.randrange(0, 1_000_000))
        kind = rng.randrange(6)
        if kind == 0:
            text, want = instant.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), instant
        elif kind == 1:
            offset = dt.timedelta(minutes=rng.choice([-300, -30, 0, 60, 330]))
            local = instant.astimezone(dt.timezone(offset))
            zone = local.strftime("%z")
            zone = zone[:3] + ":" + zone[3:] if rng.random() < 0.5 else zone
            digits = rng.randrange(1, 7)
            frac = local.strftime("%f")[:digits]
            text = local.strftime("%Y-%m-%dT%H:%M:%S.") + frac + zone
            want = local.replace(microsecond=int(frac.ljust(6, "0"))).astimezone(dt.timezone.utc)
        elif kind == 2:
            text, want = instant.strftime("%Y-%m-%d %H:%M:%S"), instant.replace(microsecond=0)
        elif kind == 3:
            millis = int(instant.timestamp() * 1000)
            text = str(millis)
            want = dt.datetime.fromtimestamp(millis / 1000, dt.timezone.utc)
        elif kind == 4:
            text, want = instant.strftime("%Y-%m-%dT%H:%M:%S"), instant.replace(microsecond=0)
        else:
            text, want = rng.choice(["11/01/2024", "yesterday", "2024-13-45T00:00:00Z", "", "2024-11-01"]), None
        cases.append((i, text, want))
    df = spark.createDataFrame([(i, t) for i, t, _ in cases], "id int, t string")
    got = {r.id: r.ts for r in df.select("id", F.unix_micros(parse_event_time(F.col("t"))).alias("ts")).collect()}
    for i, text, want in cases:
        expected = None if want is None else round(want.timestamp() * 1_000_000)
        assert got[i] == expected, text
