"""The 17-feature matrix: one plan of projections and lookup joins shared by the
batch feature build, batch scoring and stream scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.operators import features as fe
from chairtime.operators import profiles as pr
from chairtime.operators import treatments as tr

KEY = "appointment_pseudo_id"


def feature_matrix(visits: DataFrame, doctor: DataFrame, clinic: DataFrame, aliases: DataFrame,
                   key: str = KEY, extra=(), label: bool = True) -> DataFrame:
    """Visits -> key, the 17 features, booked length and slot label.

    Profiles are fitted elsewhere (training months only) and passed in, so test
    and live rows never see their own outcomes.
    """
    fe.assert_no_leakage(visits)
    df = tr.canonicalize(visits, aliases)
    df = fe.surface_count(fe.tooth_features(df))
    df = fe.sentinel_fill(df)
    df = pr.attach_profiles(df, doctor, clinic)
    cols = [key, *extra, *fe.FEATURES, "scheduled_duration_min"]
    if label:
        df = fe.duration_class(df)
        cols.append(fe.LABEL)
    return df.select(*cols)
