"""Every report with a reference statement equals it on the generated and the odd tables."""

from __future__ import annotations

import pytest

from folders import DATA_DIR
from oracle import assert_same_rows
from vitrine import jobs
from vitrine.reference_sql import available, reference_sql

ROOTS = [f"{DATA_DIR}/sf0.01", f"{DATA_DIR}/odd"]
NAMES = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("root", ROOTS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_equals_reference_sql(spark, name, root):
    assert_same_rows(getattr(jobs, name)(spark, root), reference_sql(name), root)


def test_every_reference_statement_has_a_job():
    assert set(available()) <= set(NAMES)
