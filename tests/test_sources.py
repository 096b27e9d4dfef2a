"""CSV round trips and catalog tables."""

import os
import tempfile

from txnscore.plans import reports
from txnscore.sources import catalog, files
from txnscore.sources.tables import read_table


def test_csv_round_trip_keeps_every_value(spark):
    # made-up text values that stress quoting and whitespace
    rows = [(1, "a,b", 1.1), (2, 'say "hi"', None), (3, "line\nbreak", 0.1 + 0.2), (4, "  lead", -0.0),
            (5, "", 1e300), (6, None, 2.5), (7, "é ü 漢", 3.0), (8, "x" * 300, 4.0)]
    df = spark.createDataFrame(rows, "id bigint, s string, d double")
    out = files.csv_export(df, os.path.join(tempfile.mkdtemp(), "csv"))
    back = files.csv_scan(spark, out, schema=df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_export_identity_round_trip(spark, medium):
    i = read_table(spark, medium, "txn_identity")
    back = reports.csv_export(spark, medium)
    assert back.exceptAll(i).count() == 0 and i.exceptAll(back).count() == 0


def test_csv_types_are_the_narrowest_that_hold_every_value(spark, medium):
    columns = {"a": ["1", "-2"], "b": ["1", "3000000000"], "c": ["1", "2.0"], "d": ["1e3", None], "e": ["7", "x"], "f": ["T", "F"], "g": [None, None],
               "h": ["2020-01-01", None], "i": ["99999999999999999999", "1"]}
    texts = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    back = files.csv_scan(spark, files.csv_export(texts, os.path.join(tempfile.mkdtemp(), "csv")))
    assert [t for _, t in back.dtypes] == ["int", "bigint", "double", "double", "string", "string", "string", "string", "double"]
    identity, scanned = read_table(spark, medium, "txn_identity"), reports.csv_scan_infer(spark, medium)
    assert scanned.dtypes == identity.dtypes
    assert scanned.exceptAll(identity).count() == 0 and identity.exceptAll(scanned).count() == 0


def test_table_create_keeps_rows(spark, small):
    pipe = reports.frozen_pipeline(spark, small)
    loc = os.path.join(tempfile.mkdtemp(), "t")
    name = catalog.create_table(spark, "tests_db", "preds", pipe.sink_schema(), location=loc)
    assert spark.table(name).count() == 0
    catalog.append_rows(spark, pipe.transform(reports.dedupe_and_join(*reports.raw_inputs(spark, small))), name)
    n = spark.table(name).count()
    assert n > 0
    catalog.create_table(spark, "tests_db", "preds", pipe.sink_schema(), location=loc)
    assert spark.table(name).count() == n
    cols = catalog.table_columns(spark, name).collect()
    assert [c["column_name"] for c in cols[:3]] == ["TransactionID", "prediction", "probability"]
    assert cols[2]["data_type"] == "array<double>"
