"""Every deterministic job against reference SQL run by DuckDB on the same tables.

The reference SQL is written in the plain shape (self-joins, three-way
joins, generated grids) that the Spark plans rewrite, so a match checks the
rewrite. Runs on the smallest tables and on the copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from chartwise.plans import (
     timeband,
)
from tests.oracle import assert_same, duck


def test_band_joins_with_real_volume(spark, data_dir):
    """The time-band joins with every adult first stay eligible, so that the
    band conditions are exercised on many rows."""
    from chartwise.plans._io import tables

    root = f"{data_dir}/odd"
    t = tables(spark, root)
    eligible = timeband.eligible_stays(timeband.adult_first_stays(t.patients, t.icustays), 0)
    evidence = timeband.sepsis_evidence(t.sofa, t.sepsis3, t.microbiologyevents)
    excluded = timeband.exclude_on_admission(
        timeband.culture_confirmed_sepsis(eligible, evidence), t.icustays)
    shock_ev = timeband.shock_evidence(t.inputevents, t.chartevents)
    con = duck(root)
    relax = "los >= 0"
    assert_same(excluded, con, timeband.EXCLUDE_ON_ADMISSION_SQL.replace("los >= 12", relax),
                min_rows=50)
    assert_same(timeband.temporal_shock(excluded, shock_ev), con,
                timeband.TEMPORAL_SHOCK_SQL.replace("los >= 12", relax), min_rows=50)
    assert_same(timeband.temporal_shock_stays(excluded, shock_ev), con,
                timeband.TEMPORAL_SHOCK_STAYS_SQL.replace("los >= 12", relax), min_rows=1)
