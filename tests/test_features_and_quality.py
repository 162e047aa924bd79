"""The feature matrix, its statistics and the live quality figures against plain
versions that go through the rows of the sf0.01 tables."""

import numpy as np
import pandas as pd
import pytest

from chairtime.functions.text import AREA_LABELS
from chairtime.operators.features import FEATURES
from chairtime.plans import feature_store as fs
from chairtime.plans import models, monitoring
from tests.compare import assert_same, drift_between

SLOTS = (15, 30, 45, 60, 90, 105)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def matrix(spark, root):
    return fs.feature_matrix(spark, root).toPandas()


def table(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def slot(minutes, steps=SLOTS):
    return next((s for s in steps if minutes <= s), steps[-1])


def profile(rows, key):
    """Median booked length and share of long visits of every ``key`` with 30 rows or more."""
    return {k: (g.scheduled_duration_min.median(), (g.scheduled_duration_min >= 60).sum() / len(g))
            for k, g in rows.groupby(key) if len(g) >= 30}


def test_feature_matrix(spark, root, matrix):
    visits = table(root, "visit_records")
    train = visits[visits.appt_year_month <= "2025-02"]
    anyone = profile(train.assign(all=1), "all")[1]
    dentists, clinics = profile(train[train.has_dentist_id == 1], "dentist_pseudo_id"), profile(train, "clinic_pseudo_id")
    canonical = fs.canonicalize_treatments(spark, root).toPandas().set_index(fs.KEY)
    want = []
    for v in visits.itertuples():
        area = v.tooth_no is not None and v.tooth_no.strip().lower() in AREA_LABELS
        teeth = 0 if v.tooth_no is None or area else sum(bool(t.strip()) for t in v.tooth_no.split(","))
        doctor = dentists.get(v.dentist_pseudo_id, anyone) if v.has_dentist_id == 1 else anyone
        clinic = clinics.get(v.clinic_pseudo_id, anyone)
        ranked = v.has_dentist_id != 0 and not pd.isna(v.appointment_rank_in_day)
        treatment, length = canonical.loc[v.appointment_pseudo_id], v.scheduled_duration_min
        want.append((v.appointment_pseudo_id, treatment.treatment_class, treatment.composite_treatment_flag,
                     int(v.tooth_no is not None), teeth, int(area), 0 if v.surfaces is None else len(v.surfaces.split(",")),
                     v.total_amount, v.has_notes, v.appt_day_of_week, -1 if v.appt_hour_bucket == 0 else v.appt_hour_bucket,
                     v.is_first_case, v.has_dentist_id, v.appointment_rank_in_day if ranked else 0, *clinic, *doctor,
                     length, None if pd.isna(length) else slot(length)))
    want = pd.DataFrame(want, columns=matrix.columns)
    assert_same(matrix, want, list(matrix.columns))


def test_feature_stats(spark, root):
    rows = fs.split_matrix(spark, root).filter("split = 'train'").toPandas()
    unknown = fs.class_encoding(spark, root).filter("class_name = 'UNKNOWN'").first().code
    want = {(f, "null_rate"): rows[f].isna().mean() for f in FEATURES}
    want |= {(f, "mean"): rows[f].astype(float).mean() for f in FEATURES}
    want |= {("treatment_class", "unknown_rate"): (rows.treatment_class == unknown).mean(),
             ("appt_hour_bucket", "minus_one_rate"): (rows.appt_hour_bucket == -1).mean()}
    got = {(r.feature, r.stat): r.value for r in fs.feature_stats(spark, root).collect()}
    assert got == pytest.approx(want)


def test_label_correlation(spark, root, matrix):
    months = table(root, "visit_records").set_index(fs.KEY).appt_year_month
    rows = matrix[matrix[fs.KEY].map(months) <= "2025-02"]
    got = {r.feature: r for r in fs.label_correlation(spark, root).collect()}
    want = {}
    for f in FEATURES:
        both = rows[[f, "scheduled_duration_min"]].dropna().astype(float)
        flat = len(both) < 2 or (both.nunique() < 2).any()
        want[f] = None if flat else np.corrcoef(both.to_numpy().T)[0, 1]
        assert got[f].corr == (None if flat else pytest.approx(want[f], abs=1e-9)), f
    order = sorted(FEATURES, key=lambda f: (want[f] is None, -abs(want[f] or 0), f))
    assert [got[f].abs_rank for f in order] == list(range(1, len(FEATURES) + 1))


def test_unknown_treatment_rate(spark, root):
    canonical = fs.canonicalize_treatments(spark, root).toPandas().treatment_canonical
    unknown = int((canonical == "UNKNOWN").sum())
    share = unknown / len(canonical)
    assert tuple(fs.unknown_treatment_rate(spark, root).first()) == (len(canonical), unknown, pytest.approx(share), share > 0.1)


def test_fallback_chain_and_approximate_medians(spark, root):
    visits = table(root, "visit_records")
    train, test = visits[visits.appt_year_month <= "2025-02"], visits[visits.appt_year_month == "2025-04"]
    named = fs.canonicalize_treatments(spark, root).toPandas().set_index(fs.KEY).treatment_canonical
    classes = train.groupby(train[fs.KEY].map(named)).scheduled_duration_min.median().dropna()
    dentists, clinics = profile(train[train.has_dentist_id == 1], "dentist_pseudo_id"), profile(train, "clinic_pseudo_id")
    want = []
    for v in test.itertuples():
        if v.has_dentist_id == 1 and v.dentist_pseudo_id in dentists:
            found = dentists[v.dentist_pseudo_id][0], "dentist"
        elif v.clinic_pseudo_id in clinics:
            found = clinics[v.clinic_pseudo_id][0], "clinic"
        elif named[v.appointment_pseudo_id] in classes:
            found = classes[named[v.appointment_pseudo_id]], "class"
        else:
            found = train.scheduled_duration_min.median(), "global"
        want.append((v.appointment_pseudo_id, *found))
    columns = [fs.KEY, "expected_median", "tier"]
    assert_same(fs.profile_fallback_chain(spark, root).toPandas(), pd.DataFrame(want, columns=columns), columns)
    for r in fs.approx_doctor_profile(spark, root).collect():
        rows = train if r.entity_id == "__global__" else train[(train.has_dentist_id == 1) & (train.dentist_pseudo_id == r.entity_id)]
        below, upto = (rows.scheduled_duration_min < r.approx_median_duration).mean(), (rows.scheduled_duration_min <= r.approx_median_duration).mean()
        assert below <= 0.51 and upto >= 0.49 - rows.scheduled_duration_min.isna().mean()


@pytest.fixture(scope="module")
def labelled(root):
    """Log rows with their latest reported length."""
    latest = table(root, "outcome_events").sort_values("arrival_seq").groupby("request_id").tail(1)
    log = table(root, "prediction_log").merge(latest[["request_id", "actual_duration"]], on="request_id")
    return log.assign(at=pd.to_datetime(log.request_ts, utc=True))


def quality(actual, predicted):
    """Macro F1, mean error in minutes and share of too short predictions."""
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    f1 = []
    for c in np.union1d(actual, predicted):
        right = ((actual == c) & (predicted == c)).sum()
        f1.append(2 * right / ((actual == c).sum() + (predicted == c).sum()))
    return np.mean(f1), np.abs(predicted - actual).mean(), (predicted < actual).mean()


def test_live_quality(spark, root, labelled):
    got = monitoring.live_quality(spark, root).first()
    assert tuple(got) == pytest.approx((len(labelled), *quality(labelled.actual_duration, labelled.predicted_slot)))


def test_quality_by_version_and_month(spark, root, labelled):
    rows = labelled.assign(actual=labelled.actual_duration.map(slot), month=labelled["at"].dt.strftime("%Y-%m"))
    want = [(version, month, len(g), (g.actual == g.predicted_slot).mean(), *quality(g.actual, g.predicted_slot))
            for (version, month), g in rows.groupby(["model_version", "month"], dropna=False)]
    got = monitoring.quality_by_version_month(spark, root).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns), list(got.columns))


def test_long_case_underestimation(spark, root, labelled):
    latest = pd.to_datetime(table(root, "prediction_log").request_ts, utc=True).max()
    recent = labelled[labelled["at"] >= latest - pd.Timedelta(days=7)]
    recent = recent.assign(actual=recent.actual_duration.map(lambda m: slot(m, (15, 30, 45, 60, 75, 90))))
    want = []
    for version, g in [*recent.groupby("model_version", dropna=False), ("ALL", recent)]:
        long = g[g.actual >= 60]
        under = int((long.predicted_slot < long.actual).sum())
        want.append((version, len(long), under, under / len(long) if len(long) else None))
    got = monitoring.long_case_underestimation(spark, root).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns), list(got.columns))


def test_rolling_drift(spark, root):
    reference = models.train_matrix(spark, root).select(*FEATURES).toPandas()
    log = table(root, "prediction_log")
    day_of = dict(zip(log.id, pd.to_datetime(log.request_ts, utc=True).dt.normalize().dt.tz_localize(None)))
    live = monitoring.live_features(spark, root).toPandas()
    live["day"] = live.id.map(day_of)
    got = monitoring.rolling_psi_7d(spark, root).toPandas()
    days = pd.date_range(min(day_of.values()), max(day_of.values()))
    assert len(got) == len(days) * len(FEATURES)
    got = got.assign(day=pd.to_datetime(got.day)).set_index(["day", "feature"])
    for day in [*days[:8], *days[8::9], days[-1]]:
        window = live[(live.day <= day) & (live.day > day - pd.Timedelta(days=7))]
        for f in FEATURES:
            psi, method, _, n = drift_between(reference[f], window[f])
            row = got.loc[(day, f)]
            assert (row.method, row.live_rows) == (method, n), (day, f)
            assert row.psi == pytest.approx(psi, abs=1e-6), (day, f)


def test_sentinel_rates(spark, root):
    unknown = fs.class_encoding(spark, root).filter("class_name = 'UNKNOWN'").first().code
    sides = monitoring.live_features(spark, root).toPandas(), models.train_matrix(spark, root).toPandas()
    want = [rate for column, code in (("treatment_class", unknown), ("appt_hour_bucket", -1))
            for rate in [(side[column] == code).mean() for side in sides]]
    assert list(monitoring.sentinel_rates(spark, root).first()) == pytest.approx(want)
