"""Candidates, scoring, serving fallbacks and factorisation properties."""

import math

import numpy as np
import pytest
from reelwise.plans import recommend as R
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["unseen_candidates", "score_candidates", "user_cold_start_recs", "stored_genre_recs"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(R, name)(spark, base), duck(base, getattr(R, name.upper() + "_SQL")))
