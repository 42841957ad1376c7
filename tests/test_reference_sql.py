"""Each job with reference SQL matches it, on the table folder with odd rows (nulls,
repeated rows, repeated keys) and at sf0.001."""

import importlib

import pytest

from compare import assert_same_rows, duckdb_rows

MODULES = ["gavel.plans.selection", "gavel.plans.conversion", "gavel.plans.prompting",
           "gavel.plans.replies", "gavel.plans.store_reports", "gavel.streaming.store_streams"]


def pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    out.append((name, job))
    return out


PAIRS = pairs()


def test_every_module_has_checked_jobs():
    assert len(PAIRS) >= 35


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,job", PAIRS)
def test_job_matches_reference_sql(spark, odd, sf0001, folder, module, job):
    root = odd if folder == "odd" else sf0001
    mod = importlib.import_module(module)
    df = getattr(mod, job)(spark, root)
    assert_same_rows(df, duckdb_rows(root, getattr(mod, job.upper() + "_SQL")))
