"""Every job with equivalent SQL returns exactly the SQL's rows, on the regular and odd tables."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same

MODULES = ("catalog", "dashboard", "gold", "quality", "search", "silver", "trends")


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"folio.plans.{m}")
        for const in sorted(dir(mod)):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            name = const[:-4].lower()
            fn = getattr(mod, name, None)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
                out.append((m, name))
    return out


CASES = _cases()


@pytest.mark.parametrize("module,name", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_dir, module, name, which):
    mod = importlib.import_module(f"folio.plans.{module}")
    root = f"{data_dir}/{which}"
    assert_same(getattr(mod, name)(spark, root), root, getattr(mod, name.upper() + "_SQL"))
