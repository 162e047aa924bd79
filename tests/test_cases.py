"""Small hand-built inputs with edge cases, checked against worked-out answers."""

import hashlib
import hmac
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chairtime.functions import pseudonym, similarity, slots, text, timeparse
from chairtime.operators import  evaluation, features, profiles, scoring, treatments


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_slot_ceiling(spark):
    df = one_col(spark, [0, 10, 15, 16, 20, 40, 60, 61, 91, 120, 600, None], "v long")
    got = [r[0] for r in df.select(slots.slot_ceiling("v")).collect()]
    assert got == [15, 15, 15, 30, 30, 45, 60, 90, 105, 105, 105, None]


def test_slot_by_edges_v1(spark):
    df = one_col(spark, [22.0, 22.5, 97.0, 98.0], "v double")
    assert [r[0] for r in df.select(slots.slot_by_edges("v")).collect()] == [15, 30, 90, 105]


def test_tooth_features(spark):
    # (tooth_no) -> (has, count, area)
    cases = {None: (0, 0, 0), "46": (1, 1, 0), "11,12,13": (1, 3, 0), "Full mouth": (1, 0, 1), "Upper": (1, 0, 1),
             "lower": (1, 0, 1), "": (1, 0, 0), "11,,12,": (1, 2, 0), "11,11": (1, 2, 0), " 14-16 ": (1, 1, 0),
             " , , 21": (1, 1, 0)}
    df = spark.createDataFrame([(k,) for k in cases], "tooth_no string")
    out = features.tooth_features(df).collect()
    for r in out:
        assert (r.has_tooth_no, r.tooth_count, r.is_area_treatment) == cases[r.tooth_no], r


def test_surface_and_list_counts(spark):
    df = spark.createDataFrame([(None,), ("",), ("4,5",), ("4,,5,",)], "surfaces string")
    got = {r.surfaces: r.surface_count for r in features.surface_count(df).collect()}
    assert got == {None: 0, "": 1, "4,5": 2, "4,,5,": 4}


def test_sentinel_fill(spark):
    df = spark.createDataFrame([(0, 1, 3), (8, 0, 2), (4, 1, None)],
                               "appt_hour_bucket int, has_dentist_id int, appointment_rank_in_day int")
    got = [(r.appt_hour_bucket, r.appointment_rank_in_day) for r in features.sentinel_fill(df).collect()]
    assert got == [(-1, 3), (8, 0), (4, 0)]


def test_leakage_guard_raises(spark):
    df = spark.createDataFrame([(1, 2)], "checkin_delay_min long, x int")
    with pytest.raises(features.LeakageError, match="leakage"):
        features.assert_no_leakage(df)
    features.assert_no_leakage(features.leakage_guard(df))


def test_licence_and_clinic_normalisation(spark):
    df = spark.createDataFrame([("ท.12345",), ("ท12345",), ("00012345",), ("000",), ("  ท.0077 ",), (None,), ("",)],
                               "license_no string")
    got = [r[0] for r in df.select(text.normalize_licence("license_no")).collect()]
    assert got == ["12345", "12345", "12345", "0", "77", None, "0"]
    names = spark.createDataFrame([("  Smile\tDental  Clinic ",), ("smile dental clinic",), (None,)], "n string")
    got = [r[0] for r in names.select(text.normalize_clinic("n")).collect()]
    assert got == ["smile dental clinic", "smile dental clinic", None]


def test_strict_time_parsing_and_floor_minutes(spark):
    df = spark.createDataFrame([("2025-01-06 09:00:00", "2025-01-06 08:59:30"),
                                ("2025-02-30 09:00:00", "2025-02-28 09:00:00"),
                                ("2025-1-6 09:00:00", "2025-01-06 09:00:00"),
                                ("N/A", None), ("2025-01-06 09:00:00", "2025-01-06 09:00:59")], "s string, e string")
    out = df.select(timeparse.floor_minutes(timeparse.parse_wall_clock("s"), timeparse.parse_wall_clock("e")).alias("m"),
                    timeparse.weekday_monday0(timeparse.parse_wall_clock("s")).alias("d")).collect()
    assert [r.m for r in out] == [-1, None, None, None, 0]
    assert out[0].d == 0


def test_rank_in_day(spark):
    df = spark.createDataFrame([
        ("D1", datetime(2025, 1, 6, 9), "A3"), ("D1", datetime(2025, 1, 6, 14), "A1"),
        ("D1", datetime(2025, 1, 6, 10, 30), "A2"), ("D2", datetime(2025, 1, 6, 9), "B2"),
        ("D2", datetime(2025, 1, 6, 9), "B1"), (None, datetime(2025, 1, 6, 9), "C1"),
        ("D3", None, "C2")], "d string, ts timestamp_ntz, id string")
    got = {r.id: (r.appointment_rank_in_day, r.is_first_case, r.has_dentist_id)
           for r in profiles.rank_in_day(df, "d", "ts", "id").collect()}
    assert got == {"A3": (1, 1, 1), "A1": (3, 0, 1), "A2": (2, 0, 1), "B2": (2, 0, 1), "B1": (1, 1, 1),
                   "C1": (None, 0, 0), "C2": (None, 0, 1)}


def _visits(spark, rows):
    return spark.createDataFrame(rows, "dentist_pseudo_id string, has_dentist_id int, clinic_pseudo_id string, "
                                       "scheduled_duration_min long")


def test_profiles_threshold_and_global_row(spark):
    rows = [("D1", 1, "C1", 30)] * 30 + [("D1", 1, "C1", 90)] * 5 + [(None, 0, "C1", 45)] * 10 \
        + [("D2", 1, "C1", 30)] * 29 + [("D3", 1, None, 20)] * 5
    doc = {r.entity_id: r for r in profiles.doctor_profile(_visits(spark, rows)).collect()}
    assert set(doc) == {"D1", "__global__"}
    assert doc["D1"].case_count == 35 and abs(doc["D1"].pct_long - 5 / 35) < 1e-12
    assert doc["__global__"].case_count == len(rows)
    clinic = {r.entity_id: r.case_count for r in profiles.clinic_profile(_visits(spark, rows)).collect()}
    assert clinic == {"C1": 74, "__global__": 79}


def test_profile_lookup_falls_back(spark):
    prof = spark.createDataFrame([("D_test01", 30.0, 0.10, 50), ("__global__", 28.0, 0.09, 255000)],
                                 "entity_id string, median_duration double, pct_long double, case_count long")
    df = spark.createDataFrame([("D_test01", 1), ("D_test01", 0), (None, 0), ("D_new", 1)],
                               "dentist_pseudo_id string, has_dentist_id int")
    out = profiles.profile_lookup(df, prof, "dentist_pseudo_id", "doctor", F.col("has_dentist_id") == 1).collect()
    assert [r.doctor_median_duration for r in out] == [30.0, 28.0, 28.0, 28.0]
    assert [r.doctor_source for r in out] == ["entity", "global", "global", "global"]


def test_pseudonym_matches_python_hmac(spark):
    key = b"k" * 32  # made-up test key
    df = spark.createDataFrame([("12345",), ("",), (None,), ("ทันต",)], "v string")
    got = [r[0] for r in df.select(pseudonym.pseudonym("v", key, "D_")).collect()]
    want = ["D_" + hmac.new(key, "12345".encode(), hashlib.sha256).hexdigest()[:16], None, None,
            "D_" + hmac.new(key, "ทันต".encode(), hashlib.sha256).hexdigest()[:16]]
    assert got == want
    other = [r[0] for r in df.select(pseudonym.pseudonym("v", b"x" * 32, "D_")).collect()]
    assert other[0] != got[0]
    plan = df.select(pseudonym.pseudonym("v", key, "D_"))._jdf.queryExecution().toString()
    assert "kkkk" not in plan


def _lcs(a, b):
    dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            dp[i][j] = dp[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(dp[i - 1][j], dp[i][j - 1])
    return dp[-1][-1]


def _brute_partial(t, a):
    if not t or not a:
        return 0.0

    def one(s, l):
        m = len(s)
        return max(200 * _lcs(s, l[max(st, 0):min(st + m, len(l))]) / (m + len(l[max(st, 0):min(st + m, len(l))]))
                   for st in range(-(m - 1), len(l)))
    if len(t) != len(a):
        return one(t, a) if len(t) < len(a) else one(a, t)
    return max(one(t, a), one(a, t))


def test_partial_score_matches_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        a = "".join(rng.choice("abcdฟัน ") for _ in range(rng.randint(0, 10)))
        b = "".join(rng.choice("abcdฟัน ") for _ in range(rng.randint(0, 40)))
        assert abs(similarity.partial_score(a, b) - _brute_partial(a, b)) < 1e-9


def test_canonicalize_stages(spark):
    aliases = spark.createDataFrame([
        ("ORTHO_ADJUST", 0, "ปรับเครื่องมือจัดฟัน", 0), ("ORTHO_ADJUST", 0, "ปรับเครื่องมือ", 1), ("ORTHO_ADJUST", 0, "At", 2),
        ("SCALING", 1, "ขูดหินปูน", 0), ("SCALING", 1, "SC", 1), ("COMPOSITE_FILL", 2, "อุดฟันคอมโพสิท", 0),
        ("UNKNOWN", 3, None, None)], "class_name string, class_order int, alias string, alias_order int")
    visits = spark.createDataFrame([("1", "ขูดหินปูน"), ("2", "ขูดหินปูนทั้งปาก"), ("3", "At — ปรับเครื่องมือจัดฟัน"),
                                    ("4", "XXXXXXXXXGARBAGE99999"), ("5", None), ("6", "อุดฟันคอมโพสิท"),
                                    ("7", "  SC  ")], "appointment_pseudo_id string, treatment string")
    got = {r.appointment_pseudo_id: (r.treatment_canonical, r.match_stage, r.composite_treatment_flag)
           for r in treatments.canonicalize(visits, aliases).collect()}
    assert got["1"] == ("SCALING", "exact", 0)
    assert got["2"] == ("SCALING", "fuzzy", 0)
    assert got["3"] == ("ORTHO_ADJUST", "prefix", 0)
    assert got["4"][:2] == ("UNKNOWN", "none") and got["5"][:2] == ("UNKNOWN", "none")
    assert got["6"] == ("COMPOSITE_FILL", "exact", 1)
    assert got["7"] == ("SCALING", "exact", 0)
    codes = {r.class_name: r.code for r in treatments.class_encoding(aliases).collect()}
    assert codes == {"COMPOSITE_FILL": 0, "ORTHO_ADJUST": 1, "SCALING": 2, "UNKNOWN": 3}


def test_slot_metrics_worked_example(spark):
    df = spark.createDataFrame([(15, 15), (15, 15), (15, 15), (30, 15)], "a int, p int")
    m = evaluation.slot_metrics(df, "a", "p").first()
    assert abs(m.accuracy - 0.75) < 1e-12 and abs(m.macro_f1 - 0.428571) < 1e-6
    assert abs(m.weighted_f1 - 0.642857) < 1e-6 and abs(m.mae - 3.75) < 1e-12 and abs(m.under_rate - 0.25) < 1e-12


@pytest.mark.parametrize("df1,gain,promote", [(0.02, -1.0, True), (0.0, 0.2, True), (0.005, 0.0, False),
                                              (-0.01, 5.0, False)])
def test_champion_challenger_rule(spark, df1, gain, promote):
    metrics = spark.createDataFrame([("champ", 0.40, 10.0, 100), ("chall", 0.40 + df1, 10.0 - gain, 100)],
                                    "model_version string, macro_f1 double, mae double, rows long")
    assert evaluation.champion_challenger(metrics, "champ", "chall").first().promote is promote


def _counts(spark, rows):
    return spark.createDataFrame(rows, "feature string, value double, n long")


def test_request_validation_and_mapping(spark):
    # Made-up request bodies for the test.
    bodies = [
        ("r1", '{"treatmentSymptoms": "SC", "clinicId": "C_1", "totalAmount": "500", '
               '"selectedDateTime": "2025-06-02T03:10", "toothNumbers": "none", "notes": "  "}'),
        ("r2", '{"treatmentSymptoms": "SC", "clinicId": "C_1", "totalAmount": 5'),
        ("r3", '{"treatmentSymptoms": "  ", "clinicId": "C_1", "totalAmount": 5, "selectedDateTime": "2025-06-02T10:00"}'),
        ("r4", '{"treatmentSymptoms": "SC", "clinicId": "C_1", "totalAmount": "abc", "selectedDateTime": "2025-06-02T10:00"}'),
        ("r5", '{"treatmentSymptoms": "SC", "clinicId": "C_1", "totalAmount": 5, "timeOfDay": "morning"}'),
        ("r6", '{"treatmentSymptoms": "SC", "clinicId": "C_1", "totalAmount": 5, "selectedDateTime": "2025-06-02T19:59:00",'
               ' "doctorId": "D_1"}'),
    ]
    df = spark.createDataFrame([(i, datetime(2025, 6, 1), b) for i, b in bodies],
                               "request_id string, received_at timestamp, body string")
    v = scoring.validate_requests(df)
    reasons = {r.request_id: r.reason for r in v.collect()}
    assert reasons == {"r1": None, "r2": "malformed_json", "r3": "blank_treatment", "r4": "bad_amount",
                       "r5": "bad_time", "r6": None}
    rows = {r.request_id: r for r in scoring.requests_to_rows(v).collect()}
    assert rows["r1"].appt_hour_bucket == 20 and rows["r1"].time_of_day == "night" and rows["r1"].tooth_no is None
    assert rows["r1"].total_amount == 500.0 and rows["r1"].has_notes == 0 and rows["r1"].has_dentist_id == 0
    assert rows["r6"].appt_hour_bucket == 16 and rows["r6"].time_of_day == "evening" and rows["r6"].has_dentist_id == 1


def test_stratified_holdout_exact_and_stable(spark):
    rows = [(f"k{i}", 15 if i % 3 else 30) for i in range(103)]
    df = spark.createDataFrame(rows, "k string, c int")
    from chairtime.operators.splits import stratified_holdout
    a = {r.k: r.split for r in stratified_holdout(df, "c", "k", 0.2, 5).collect()}
    b = {r.k: r.split for r in stratified_holdout(df.repartition(7), "c", "k", 0.2, 5).collect()}
    assert a == b
    n15 = sum(1 for k, s in a.items() if s == "holdout" and int(k[1:]) % 3)
    n30 = sum(1 for k, s in a.items() if s == "holdout" and not int(k[1:]) % 3)
    assert (n15, n30) == (round(0.2 * 68 + 1e-9), int(0.2 * 35 + 0.5))
