"""Each job with a reference query returns exactly the rows of that DuckDB query."""

import pytest

from compare import duck, rows_match
from hourglass.plans import chain, dimensions, portfolio, prices, reference_sql, reference_sql_names, registry_checks

MODULES = (dimensions, prices, chain, portfolio, registry_checks)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, data_dir, folder, name):
    path = str(data_dir / folder)
    ok, msg = rows_match(job(name)(spark, path), duck(path), reference_sql(name), rel=1e-9)
    assert ok, msg
