"""Jobs without reference SQL, checked against plain-Python versions computed
row by row on the sf0.01 tables."""

import json
import math
import re
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from chairtime.functions import similarity
from chairtime.operators.features import FEATURES
from chairtime.plans import feature_store as fs
from chairtime.plans import ingest as ig
from chairtime.plans import models as md
from chairtime.plans import monitoring as mo
from tests.compare import assert_same, drift_between


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def table(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def py_strip(s):
    return s.strip()


def test_normalize_identifiers(spark, root):
    ex = table(root, "appointment_exports")[["clinic_name", "license_no"]].drop_duplicates()

    def clinic(s):
        return None if s is None else " ".join(s.lower().split())

    def licence(s):
        if s is None:
            return None
        v = s.strip().upper().replace("ท.", "").replace("ท", "").lstrip("0")
        return v or "0"

    want = ex.assign(clinic_norm=[clinic(x) for x in ex.clinic_name],
                     licence_norm=[licence(x) for x in ex.license_no])
    got = ig.normalize_identifiers(spark, root).toPandas()
    assert_same(got, want, ["clinic_name", "license_no", "clinic_norm", "licence_norm"])


def _dictionary(root):
    al = table(root, "treatment_aliases")
    al = al[al.alias.notna()].copy()
    al["key"] = [a.strip().lower() for a in al.alias]
    al = al.sort_values(["class_order", "alias_order"])
    first = al.groupby("key", sort=False).head(1)
    last_class = al.groupby("key").tail(1).set_index("key").class_name
    return [(k, last_class[k]) for k in first.key]


def test_text_matching_stages(spark, root):
    dictionary = _dictionary(root)
    lookup = dict(dictionary)
    texts = sorted(set(t for t in table(root, "visit_records").treatment if t is not None))
    prefix_re = re.compile(r"^([A-Za-z]+)\s*—")
    want = []
    for t in texts:
        m = prefix_re.match(t.strip())
        prefix = m.group(1) if m else None
        pc = lookup.get(prefix.lower()) if prefix else None
        ec = lookup.get(t.strip().lower())
        score, fc = similarity.best_alias(t.strip().lower(), dictionary)
        fc = fc if score >= 85 else None
        want.append((t, prefix, pc, ec, score, fc))
    want = pd.DataFrame(want, columns=["treatment", "prefix", "prefix_class", "exact_class", "best_score",
                                       "fuzzy_class"])
    assert_same(fs.match_prefix(spark, root).toPandas(), want, ["treatment", "prefix", "prefix_class"])
    assert_same(fs.match_exact(spark, root).toPandas(), want, ["treatment", "exact_class"])
    assert_same(fs.match_fuzzy(spark, root).toPandas(), want, ["treatment", "best_score", "fuzzy_class"])
    canon = fs.canonicalize_treatments(spark, root).toPandas()
    by_text = {r.treatment: (r.prefix_class or r.exact_class or r.fuzzy_class or "UNKNOWN")
               for r in want.itertuples()}
    expected = canon.treatment.map(lambda t: by_text.get(t, "UNKNOWN") if t is not None else "UNKNOWN")
    assert (canon.treatment_canonical == expected).all()


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def test_live_features(spark, root):
    log = table(root, "prediction_log")
    rows = []
    for i, text in zip(log.id, log.transformed_features_json):
        o = _obj(text) if text else None
        if o is None:
            continue
        rows.append((i, *[float(o[f]) if _is_num(o.get(f)) else None for f in FEATURES]))
    want = pd.DataFrame(rows, columns=["id", *FEATURES])
    assert_same(mo.live_features(spark, root).toPandas(), want, ["id", *FEATURES])


def test_input_missing_rate(spark, root):
    groups = (("treatmentSymptoms",), ("selectedDateTime", "timeOfDay"), ("doctorId",), ("toothNumbers",),
              ("notes",))
    parsed = missing = 0
    for text in table(root, "prediction_log").input_payload_json:
        o = _obj(text) if text else None
        if o is None:
            continue
        parsed += 1
        for g in groups:
            key = next((k for k in g if k in o), None)
            missing += key is None or o[key] is None or o[key] == "" or o[key] == []
    got = mo.input_missing_rate(spark, root).first()
    assert (got.parsed_rows, got.missing_cells) == (parsed, missing)
    assert abs(got.rate - (missing / (5 * parsed) if parsed else 0.0)) < 1e-12


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?$")
DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _reason(body):
    o = _obj(body)
    if o is None:
        return "malformed_json"

    def blank(k):
        v = o.get(k)
        return not isinstance(v, str) or v.strip() == ""
    if blank("treatmentSymptoms"):
        return "blank_treatment"
    if blank("clinicId"):
        return "blank_clinic"
    a = o.get("totalAmount")
    if not (_is_num(a) or (isinstance(a, str) and DEC.match(a))):
        return "bad_amount"
    t = o.get("selectedDateTime")
    if not isinstance(t, str) or not ISO.match(t):
        return "bad_time"
    try:
        datetime.fromisoformat(t)
    except ValueError:
        return "bad_time"
    return None


def test_validate_and_map_requests(spark, root):
    req = table(root, "predict_requests").drop_duplicates(["request_id", "received_at"])
    req = req.assign(reason=[_reason(b) for b in req.body])
    got = md.validate_requests(spark, root).toPandas()
    assert_same(got, req.assign(valid=req.reason.isna()), ["request_id", "received_at", "valid", "reason"])
    valid = req[req.reason.isna()].sort_values("received_at").groupby("request_id").head(1)
    rows = []
    for rid, body in zip(valid.request_id, valid.body):
        o = json.loads(body)
        ts = datetime.fromisoformat(o["selectedDateTime"])
        h = ts.hour
        bucket = 4 if 4 <= h <= 7 else 8 if 8 <= h <= 11 else 12 if 12 <= h <= 15 else 16 if 16 <= h <= 19 else 20
        tod = {4: "morning", 8: "morning", 12: "afternoon", 16: "evening"}.get(bucket, "night")

        def lst(k):
            v = o.get(k)
            return v if isinstance(v, str) and v not in ("", "none") else None
        doc = o.get("doctorId") if isinstance(o.get("doctorId"), str) else None
        notes = o.get("notes") if isinstance(o.get("notes"), str) else None
        amount = o["totalAmount"]
        rows.append((rid, o["clinicId"], doc, int(bool(doc)), o["treatmentSymptoms"], lst("toothNumbers"),
                     lst("surfaces"), float(amount), int(bool(notes and notes.strip())), ts.weekday(), bucket, tod))
    want = pd.DataFrame(rows, columns=["request_id", "clinic_pseudo_id", "dentist_pseudo_id", "has_dentist_id",
                                       "treatment", "tooth_no", "surfaces", "total_amount", "has_notes",
                                       "appt_day_of_week", "appt_hour_bucket", "time_of_day"])
    assert_same(md.requests_to_rows(spark, root).toPandas(), want, list(want.columns))


def _latest_outcomes(root, until=None):
    out = table(root, "outcome_events")
    if until is not None:
        out = out[out.completed_at <= until]
    return out.sort_values("arrival_seq").groupby("request_id").tail(1).set_index("request_id")


def test_metric_history(spark, root):
    log = table(root, "prediction_log")
    log = log.assign(ts=pd.to_datetime(log.request_ts, utc=True))
    outcomes = table(root, "outcome_events")
    got = mo.metric_history(spark, root).toPandas().sort_values("tick")
    ticks = pd.date_range(log.ts.min().floor("h"), log.ts.max().floor("h") + timedelta(hours=1), freq="h")
    assert len(got) == len(ticks)
    for tick in ticks[:: max(1, len(ticks) // 25)]:
        seen = log[log.ts <= tick]
        latest = _latest_outcomes(root, tick)
        lab = seen[seen.request_id.isin(latest.index)]
        row = got[pd.to_datetime(got.tick, utc=True) == tick].iloc[0]
        assert row.predictions_total == len(seen) and row.labeled_total == len(lab)
        if len(lab):
            actual = latest.loc[lab.request_id, "actual_duration"].to_numpy()
            assert abs(row.mae - np.mean(np.abs(lab.predicted_slot.to_numpy() - actual))) < 1e-9
            assert abs(row.under_rate - np.mean(lab.predicted_slot.to_numpy() < actual)) < 1e-9
        else:
            assert row.mae is None or math.isnan(row.mae)
    del outcomes


RULES = {"feature_psi": ("FeatureDriftHigh", "warning"), "input_missing_rate": ("MissingRateHigh", "warning"),
         "macro_f1": ("MacroF1Drop", "critical"), "underestimation_rate": ("UnderEstimationHigh", "critical")}


def test_alert_episodes(spark, root):
    g = table(root, "gauge_samples")
    g = g[g.value.notna()].drop_duplicates(["instance", "metric", "label", "sampled_at"])
    base = {(r.instance, r.metric, r.sampled_at): r.value for r in g.itertuples()
            if r.metric.endswith("_baseline")}
    episodes = []
    for (inst, metric, label), s in g[g.metric.isin(list(RULES))].groupby(["instance", "metric", "label"],
                                                                        dropna=False):
        run = None
        for r in s.sort_values("sampled_at").itertuples():
            if metric == "feature_psi":
                breach = r.value > 0.25
            elif metric == "input_missing_rate":
                breach = r.value > 0.10
            else:
                b = base.get((inst, metric + "_baseline", r.sampled_at))
                breach = b is not None and (r.value < b - 0.05 if metric == "macro_f1" else r.value > b + 0.05)
            if breach:
                if run is None:
                    run = [r.sampled_at, None, None, 0]
                run[3] += 1
                if run[1] is None and (r.sampled_at - run[0]).total_seconds() >= 60:
                    run[1] = r.sampled_at
            elif run is not None:
                run[2] = r.sampled_at
                episodes.append((*RULES[metric], inst, None if pd.isna(label) else label, *run))
                run = None
        if run is not None:
            episodes.append((*RULES[metric], inst, None if pd.isna(label) else label, *run))
    want = pd.DataFrame(episodes, columns=["rule", "severity", "instance", "label", "started_at", "fired_at",
                                           "ended_at", "samples"])
    assert_same(mo.evaluate_alerts(spark, root).toPandas(), want, list(want.columns))


def test_feature_drift(spark, root):
    ref = md.train_matrix(spark, root).select(*FEATURES).toPandas()
    live = mo.live_features(spark, root).toPandas()
    got = mo.feature_drift(spark, root).toPandas().set_index("feature")
    for f in FEATURES:
        want, method, ref_rows, live_rows = drift_between(ref[f], live[f])
        row = got.loc[f]
        assert row.method == method, f
        assert abs(row.psi - want) < 1e-6 * max(1, abs(want)), (f, row.psi, want)
        assert (row.ref_rows, row.live_rows) == (ref_rows, live_rows)


def test_anonymize_exports(spark, root):
    key = bytes(range(32))  # made-up test key
    ex = table(root, "appointment_exports").sort_values(["export_file", "export_row"])
    latest = ex.groupby("appointment_id", dropna=False).tail(1)

    def pseud(prefix, v):
        import hashlib
        import hmac
        if v is None or v == "":
            return None
        return prefix + hmac.new(key, v.encode(), hashlib.sha256).hexdigest()[:16]

    def parse(s):
        if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
            return None
        try:
            return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    def licence(s):
        if s is None:
            return None
        v = s.strip().upper().replace("ท.", "").replace("ท", "").lstrip("0")
        return v or "0"

    def minutes(a, b):
        return None if a is None or b is None else math.floor((b - a).total_seconds() / 60)

    rows = []
    for r in latest.itertuples():
        start = parse(r.appointment_start)
        times = {c: parse(getattr(r, c)) for c in ("appointment_end", "check_in_time", "treatment_record_time",
                                                     "receipt_time")}
        clinic = None if r.clinic_name is None else " ".join(r.clinic_name.lower().split())
        rows.append(dict(
            clinic_pseudo_id=pseud("C_", clinic), dentist_pseudo_id=pseud("D_", licence(r.license_no)),
            appointment_pseudo_id=pseud("A_", r.appointment_id), treatment=r.treatment, tooth_no=r.tooth_no,
            surfaces=r.surfaces, total_amount=r.total_amount, has_notes=int(r.notes is not None),
            appt_year_month=start.strftime("%Y-%m") if start else None,
            appt_day_of_week=start.weekday() if start else None,
            appt_hour_bucket=start.hour // 4 * 4 if start else None,
            scheduled_duration_min=minutes(start, times["appointment_end"]),
            checkin_delay_min=minutes(start, times["check_in_time"]),
            tx_record_offset_min=minutes(start, times["treatment_record_time"]),
            receipt_offset_min=minutes(start, times["receipt_time"]),
            checked_in=int(times["check_in_time"] is not None),
            treatment_recorded=int(times["treatment_record_time"] is not None),
            receipt_issued=int(times["receipt_time"] is not None)))
    want = pd.DataFrame(rows)
    want = want[want.dentist_pseudo_id.notna()]
    qi = ["clinic_pseudo_id", "appt_year_month", "appt_day_of_week", "appt_hour_bucket"]
    group = want[qi].astype(str).agg("|".join, axis=1)
    want = want[group.map(group.value_counts()).to_numpy() >= 5]
    got = ig.anonymize_exports(spark, root, key=key).toPandas()
    assert_same(got, want, list(want.columns))
