"""Landed text parsing checked against plain-Python parsers (csv, json) on the whole tables."""

import csv
import json
import os

import pandas as pd
import pytest

from lakeworks.plans import events, lake, staging
from lakeworks.session import read_table

STAGING_TYPES = dict(staging.LOG_STAGING_COLUMNS)


def _lines(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "landing_lines.parquet"))


def _objects(text):
    """Complete objects written back to back at the start of ``text`` and the leftover tail."""
    decoder = json.JSONDecoder()
    pos, out = 0, []
    while True:
        while pos < len(text) and text[pos] in " \t\r\n":
            pos += 1
        if pos >= len(text) or text[pos] != "{":
            break
        try:
            obj, end = decoder.raw_decode(text, pos)
        except json.JSONDecodeError:
            break
        out.append(obj)
        pos = end
    return out, text[pos:].strip()


def _whole(v, bits):
    if v is None or isinstance(v, bool):
        return None
    try:
        from decimal import Decimal
        d = Decimal(str(v).strip())
    except Exception:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    n = int(d)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _convert(v, t):
    if v is None:
        return None
    if t == "int":
        return _whole(v, 32)
    if t == "bigint":
        return _whole(v, 64)
    if t == "double":
        try:
            return float(str(v).strip())
        except ValueError:
            return None
    return v if isinstance(v, str) else json.dumps(v)


def _expected_staging(tables_dir):
    lines = _lines(tables_dir)
    rows = []
    for path, text in zip(lines["path"], lines["text"]):
        if not path.startswith("log_json/"):
            continue
        objs, _ = _objects(text)
        for obj in objs:
            lowered = {}
            for k, v in obj.items():
                lowered[k.lower()] = v
            rows.append(tuple(_convert(lowered.get(name.lower()), t) for name, t in staging.LOG_STAGING_COLUMNS)
                        + (path,))
    return rows


def _key(row):
    return tuple("" if v is None else repr(v) for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stage_log_json_matches_python_parser(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = [tuple(r) for r in staging.staged_events(staging.log_objects(read_table(spark, tables, "landing_lines")))
           .collect()]
    expected = _expected_staging(tables)
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        for a, b in zip(g, e):
            if isinstance(b, float) and a is not None:
                assert abs(a - b) <= 1e-9 * max(1.0, abs(b))
            else:
                assert a == b, (g, e)


def test_log_rejects_are_exactly_the_bad_lines(spark, sf001):
    lines = _lines(sf001)
    bad = set()
    for path, line_no, text in zip(lines["path"], lines["line_no"], lines["text"]):
        if not path.startswith("log_json/") or not text.strip():
            continue
        objs, tail = _objects(text)
        faulty = any(
            obj_value is not None and _convert(obj_value, t) is None
            for obj in objs for name, t in staging.LOG_STAGING_COLUMNS if t != "string"
            for obj_value in [{k.lower(): v for k, v in obj.items()}.get(name.lower())])
        if tail or faulty:
            bad.add((path, int(line_no)))
    got = {(r["path"], r["line_no"]) for r in staging.log_load_rejects(spark, sf001).collect()}
    assert got == bad
    assert bad


def test_customer_exports_match_python_parser(spark, sf001):
    lines = _lines(sf001)
    expected, cut = [], 0
    for path, text in zip(lines["path"], lines["text"]):
        if not path.startswith("customer/landing/"):
            continue
        objs, tail = _objects(text)
        cut += bool(tail)
        for o in objs:
            expected.append(tuple(o.get(f.name) for f in lake.CUSTOMER_SCHEMA.fields) + (path,))
    got = [tuple(r) for r in lake.parse_customer_exports(spark, sf001).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
    rejects = lake.customer_export_rejects(read_table(spark, sf001, "landing_lines")).count()
    assert rejects == cut


def test_json_objects_split_on_json_boundaries(spark):
    # Invented lines: a '}{' inside a string, an escaped quote, a cut-off tail, a blank line.
    rows = [("a", 1, '{"n":"x}{y","m":1}{"n":"q\\"}{"}'),
            ("a", 2, '{"n":"ok"}{"n":"cut}{'),
            ("a", 3, "   "),
            ("a", 4, '{"n":"é","k":[1]}'),
            ("a", 5, '{"n":{"nested":1}}')]
    df = spark.createDataFrame(rows, "path string, line_no int, text string")
    from lakeworks.sources.text import json_leftover, json_objects
    from pyspark.sql import functions as F
    got = df.select("line_no", json_objects(F.col("text")).alias("o"), json_leftover(F.col("text")).alias("t")) \
        .orderBy("line_no").collect()
    assert got[0]["o"] == ['{"n":"x}{y","m":1}', '{"n":"q\\"}{"}'] and got[0]["t"] == ""
    assert got[1]["o"] == ['{"n":"ok"}'] and got[1]["t"] == '{"n":"cut}{'
    assert got[2]["o"] == [] and got[2]["t"] == ""
    assert got[3]["o"] == ['{"n":"é","k":[1]}'] and got[3]["t"] == ""
    assert got[4]["o"] == ['{"n":{"nested":1}}'] and got[4]["t"] == ""


def _expected_plays(tables_dir):
    lines = _lines(tables_dir)
    lines = lines[lines["path"].str.startswith("event_data/") & (lines["line_no"] > 1)]
    out = []
    for text in lines["text"]:
        text = text[:-1] if text.endswith("\r") else text
        fields = next(csv.reader([text]))
        row = dict(zip(events.EVENT_CSV_HEADER, [f if f != "" else None for f in fields]))
        if row.get("artist") is None:
            continue
        out.append((row["artist"], row["firstName"], row["gender"], int(row["itemInSession"]), row["lastName"],
                    float(row["length"]) if row["length"] else None, row["level"], row["location"],
                    int(row["sessionId"]), row["song"], int(row["userId"]) if row["userId"] else None))
    return out


def test_consolidated_plays_match_python_csv(spark, sf001):
    got = [tuple(r) for r in events.consolidate_event_csv(spark, sf001).collect()]
    expected = _expected_plays(sf001)
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        assert g[:5] == e[:5] and g[6:] == e[6:]
        assert (g[5] is None) == (e[5] is None)
        if e[5] is not None:
            assert abs(g[5] - e[5]) <= 1e-4 * abs(e[5])


def test_quoted_play_file_round_trips(spark, sf001):
    from lakeworks.session import output_dir
    events.consolidate_event_csv(spark, sf001)
    folder = output_dir(spark, sf001, "events", "event_datafile_new")
    parts = sorted(f for f in os.listdir(folder.replace("file:", "")) if f.startswith("part-"))
    rows = []
    for part in parts:
        with open(os.path.join(folder.replace("file:", ""), part), newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            assert header == events.PLAY_FILE_COLUMNS
            rows.extend(reader)
    assert len(rows) == len(_expected_plays(sf001))
    with open(os.path.join(folder.replace("file:", ""), parts[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith('"artist","firstName"')


def test_event_csv_type_check_matches_python(spark, sf001):
    lines = _lines(sf001)
    lines = lines[lines["path"].str.startswith("event_data/") & (lines["line_no"] > 1)]
    counts = {c: 0 for c in ["itemInSession", "sessionId", "status", "userId", "registration", "ts", "length",
                             "_fields"]}
    for text in lines["text"]:
        text = text[:-1] if text.endswith("\r") else text
        fields = next(csv.reader([text]))
        counts["_fields"] += len(fields) != 17
        row = dict(zip(events.EVENT_CSV_HEADER, fields))
        for c in ["itemInSession", "sessionId", "status", "userId"]:
            v = row.get(c, "")
            if v and (not v.strip().lstrip("+-").isdigit() or _whole(v, 32) is None):
                counts[c] += 1
        for c in ["registration", "ts"]:
            v = row.get(c, "")
            if v and _whole(v, 64) is None:
                counts[c] += 1
        v = row.get("length", "")
        if v:
            try:
                float(v)
            except ValueError:
                counts["length"] += 1
    got = {r["column_name"]: r["bad_values"] for r in events.event_csv_type_check(spark, sf001).collect()}
    assert got == counts


def test_event_csv_rejects_are_the_misfit_lines(spark, sf001):
    lines = _lines(sf001)
    lines = lines[lines["path"].str.startswith("event_data/") & (lines["line_no"] > 1)]
    expected = set()
    for path, line_no, text in zip(lines["path"], lines["line_no"], lines["text"]):
        text = text[:-1] if text.endswith("\r") else text
        fields = next(csv.reader([text]))
        row = dict(zip(events.EVENT_CSV_HEADER, fields))
        bad = len(fields) != 17
        for c in ["itemInSession", "sessionId", "status", "userId"]:
            v = row.get(c, "")
            bad |= bool(v) and (not v.strip().lstrip("+-").isdigit() or _whole(v, 32) is None)
        for c in ["registration", "ts"]:
            v = row.get(c, "")
            bad |= bool(v) and _whole(v, 64) is None
        v = row.get("length", "")
        if v:
            try:
                float(v)
            except ValueError:
                bad = True
        if bad:
            expected.add((path, int(line_no)))
    got = {(r["path"], r["line_no"]) for r in events.event_csv_rejects(spark, sf001).collect()}
    assert got == expected


def test_event_csv_rejects_on_made_up_bad_lines(spark):
    # Made-up export lines: a good one, a short one, a non-numeric user id, a fractional time.
    header = ",".join(events.EVENT_CSV_HEADER)
    good = 'A,Logged In,Ann,F,0,Bee,12.5,free,"Town, ST",PUT,NextSong,1.79349E+12,7,Song,200,1793491234567.0,42'
    rows = [("event_data/d/f.csv", 1, header), ("event_data/d/f.csv", 2, good),
            ("event_data/d/f.csv", 3, "A,Logged In,Ann"),
            ("event_data/d/f.csv", 4, good.replace(",42", ",x42")),
            ("event_data/d/f.csv", 5, good.replace("1793491234567.0", "1793491234567.5") + "\r")]
    lines = spark.createDataFrame(rows, "path string, line_no int, text string")
    got = {r["line_no"]: r["reason"] for r in events.csv_rejects(lines).collect()}
    assert got == {3: "wrong number of fields", 4: "value of userId does not fit",
                   5: "value of ts does not fit"}


def test_very_long_values_parse(spark):
    # Made-up lines with a 200,000-character quoted CSV field and JSON string.
    long_text = "la, " * 50000 + 'x""y'
    csv_line = f'"{long_text}",b,c'
    json_line = '{"a": "' + "é}{" * 60000 + '", "b": 1}{"a": "cut'
    from pyspark.sql import functions as F

    from lakeworks.sources.text import csv_field_count, csv_fields, json_leftover, json_objects
    df = spark.createDataFrame([(csv_line, json_line)], "c string, j string")
    row = df.select(csv_field_count(F.col("c")).alias("n"), csv_fields(F.col("c"), ["x", "y", "z"]).alias("f"),
                    F.size(json_objects(F.col("j"))).alias("objs"), json_leftover(F.col("j")).alias("tail")).first()
    assert row["n"] == 3 and row["f"]["x"] == long_text.replace('""', '"') and row["f"]["z"] == "c"
    assert row["objs"] == 1 and row["tail"] == '{"a": "cut'


def test_repeated_keys_do_not_fail_staging(spark):
    # Made-up log lines: an exact repeated key, and two keys that differ only in case.
    rows = [("log_json/x.json", 1, '{"userId": "1", "userId": "2", "page": "Home", "ts": 5}'),
            ("log_json/x.json", 2, '{"userId": "3", "USERID": "4", "page": "Home", "ts": 6}')]
    lines = spark.createDataFrame(rows, "path string, line_no int, text string")
    got = {r["ts"]: r["userId"] for r in staging.staged_events(staging.log_objects(lines)).collect()}
    assert got == {5: "1", 6: "3"}  # the first key that matches, ignoring case, gives the value
