"""CSV landing: quoting, NA tokens, strict casts and type inference."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from lakeward.sources.csv import NA_TOKENS, infer_column_types, read_csv_typed, read_text_csv

SCHEMA_DDL = "id BIGINT, note STRING, amount DOUBLE, flag BOOLEAN, at TIMESTAMP"


def _schema() -> StructType:
    return StructType.fromDDL(SCHEMA_DDL)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="lakeward-csv-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_quotes_newlines_and_na_tokens(spark):
    # Made-up extract: a quoted comma, doubled quotes, a quoted line break,
    # NA tokens and padded text that must stay as it is.
    text = (
        "id,note,amount,flag,at\n"
        '1,"a, b",1.5,true,2024-01-05T10:00:00.123456+00:00\n'
        '2,"say ""hi""",-2,false,\n'
        '3,"two\nlines",NA,,2024-01-05T10:00:00Z\n'
        "4,n/a,1e3,TRUE,\n"
        "5, n/a ,,false,\n"
        "6,TBD,0,true,\n"
    )
    rows = {r.id: r for r in read_csv_typed(spark, _write(text), _schema()).collect()}
    assert rows[1].note == "a, b" and rows[1].amount == 1.5 and rows[1].flag is True
    assert rows[1].at.microsecond == 123456
    assert rows[2].note == 'say "hi"'
    assert rows[3].note == "two\nlines" and rows[3].amount is None and rows[3].flag is None
    assert rows[4].note is None and rows[4].amount == 1000.0
    assert rows[5].note == " n/a " and rows[5].amount is None
    assert rows[6].note == "TBD"


def test_bad_number_fails_the_load(spark):
    text = "id,note,amount,flag,at\n1,x,12abc,true,\n"
    with pytest.raises(Exception, match="value not of type double"):
        read_csv_typed(spark, _write(text), _schema()).collect()


def test_header_must_match_declared_columns(spark):
    text = "id,wrong,amount,flag,at\n1,x,1,true,\n"
    with pytest.raises(Exception):
        read_csv_typed(spark, _write(text), _schema()).collect()


def test_every_token_is_missing(spark):
    text = "id,note,amount,flag,at\n" + "".join(f'{i},"{t}",,,\n' for i, t in enumerate(NA_TOKENS))
    assert read_csv_typed(spark, _write(text), _schema()).where("note IS NOT NULL").count() == 0


def test_type_inference(spark):
    text = (
        "a,b,c,d,e,f,g\n"
        "1,1.5,true,2024-01-01,,99999999999999999999,x\n"
        "-2,2,FALSE,2024-01-02,NA,1,\n"
        "+3,1e-5,false,2024-01-03,,2,7\n"
    )
    got = {r.column_name: r.inferred_type for r in infer_column_types(read_text_csv(spark, _write(text)), "t").collect()}
    assert got == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "e": "string", "f": "double", "g": "string"}


def test_read_without_schema_infers_and_casts(spark):
    from lakeward.sources.csv import read_csv

    text = "id,amount,flag,day,note\n1,1.5,true,2024-01-01,x\n2,NA,false,2024-01-02,\n"
    df = read_csv(spark, _write(text))
    assert dict(df.dtypes) == {"id": "bigint", "amount": "double", "flag": "boolean", "day": "string", "note": "string"}
    assert sorted(r.amount for r in df.collect() if r.amount is not None) == [1.5]


def test_numbers_with_suffixes_and_line_breaks_are_text(spark):
    from lakeward.functions.dates import is_valid_date
    from lakeward.sources.csv import DECIMAL_TEXT, INTEGER_TEXT

    df = spark.createDataFrame([("12d",), ("5\n",), ("2024-01-05\n",)], "t string")
    assert df.where(df.t.rlike(DECIMAL_TEXT) | df.t.rlike(INTEGER_TEXT) | is_valid_date("t")).count() == 0
