"""Every query with reference SQL returns what DuckDB returns for that SQL."""

import importlib
import os
import pkgutil

import pytest

from compare import compare, duck_connection


def reference_sql():
    import ledgerlens

    found = {}
    for pkg in ("operators", "plans", "streaming"):
        sub = importlib.import_module(f"ledgerlens.{pkg}")
        for mod in pkgutil.iter_modules(sub.__path__):
            m = importlib.import_module(f"ledgerlens.{pkg}.{mod.name}")
            for attr, value in vars(m).items():
                if attr.endswith("_SQL") and isinstance(value, str) and not attr.startswith("_"):
                    found[attr[:-4].lower()] = value
    return found


SQL = reference_sql()
FOLDERS = os.environ.get("ORACLE_FOLDERS", "sf0.001,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    from ledgerlens.plans import jobs

    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    res = duck_connection(data_dir).execute(SQL[name])
    problems = compare(rows, df.columns, res.fetchall(), [c[0] for c in res.description])
    assert not problems, "\n".join(problems)
