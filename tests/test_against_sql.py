"""Every catalog job against its independent DuckDB statement."""

import duckdb
import pytest
from compare import ORDER_COLUMNS, diff_rows

from linkrank import catalog
from linkrank.sql_checks import sql_statements

DATASETS = ["sf0.001", "odd"]
NAMES = sorted(sql_statements())


@pytest.fixture(scope="module")
def connections(data_root):
    out = {}
    for name in DATASETS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for table in ("wiki_dump", "page_edits", "rank_state"):
            con.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{name}/{table}.parquet')"
            )
        out[name] = con
    return out


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, connections, dataset, name):
    df = getattr(catalog, name)(spark, f"{data_root}/{dataset}")
    got = [tuple(r) for r in df.collect()]
    relation = connections[dataset].sql(sql_statements()[name])
    assert list(df.columns) == list(relation.columns)
    problem = diff_rows(got, relation.fetchall(), df.columns, drop=ORDER_COLUMNS)
    assert problem is None, problem
    if "position" in df.columns or "line_no" in df.columns:
        column = "position" if "position" in df.columns else "line_no"
        score = df.columns.index("spread" if "spread" in df.columns else "rank")
        ordered = sorted(got, key=lambda r: (-r[score], r[df.columns.index("title")]))
        assert [r[df.columns.index(column)] for r in ordered] == list(range(1, len(got) + 1))
