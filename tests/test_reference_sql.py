"""Queries against their reference SQL, run by DuckDB over the same tables."""

import pytest

from tests.conftest import data_dir, duck, rows_of
from txnscore.plans import reports

CASES = [
    ("table_shape", reports.table_shape, reports.TABLE_SHAPE_SQL),
    ("null_profile", reports.null_profile, reports.NULL_PROFILE_SQL),
    ("sparse_column_report", reports.sparse_column_report, reports.SPARSE_COLUMN_REPORT_SQL),
    ("class_balance", reports.class_balance, reports.CLASS_BALANCE_SQL),
    ("class_weight", reports.class_weight, reports.CLASS_WEIGHT_SQL),
    ("train_test_split", reports.train_test_split, reports.TRAIN_TEST_SPLIT_SQL),
    ("split_class_balance", reports.split_class_balance, reports.SPLIT_CLASS_BALANCE_SQL),
    ("preview", reports.preview, reports.PREVIEW_SQL),
    ("pr_auc", reports.pr_auc, reports.PR_AUC_SQL),
    ("assemble_skip", reports.assemble_skip, reports.ASSEMBLE_SKIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    got = rows_of(query(spark, folder).collect())
    want = rows_of(duck(folder).execute(sql).fetchall())
    assert got == want
