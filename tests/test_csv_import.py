"""CSV files with damaged records. The files are made up for these tests."""

from __future__ import annotations

import json

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from sparkmill import jobs
from sparkmill.sources.csv_import import import_csv

SCHEMA = StructType().add("id", LongType()).add("age", IntegerType()).add("name", StringType()).add("score", DoubleType())


def write(folder, **files: str) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text("id,age,name,score\n" + text, encoding="utf-8")
    return str(folder)


def test_damaged_records_are_refused_with_a_reason(spark, tmp_path):
    path = write(tmp_path / "in", a='1,30,plain,1.5\n2,40," two, ""quoted""\nlines ",2\n3,50,short\n4,60,long,4,x\n5,n/a,bad,5\n6,,,\n',
                 b='7,20,"a,b",x1\n8,20,"",0.5\n9,70,"comma, in short"\n10,1,É ,1e3\n11,5,trailing,1,\n')
    rows = {r["id"]: tuple(r)[1:] for r in import_csv(spark, path, SCHEMA, "id", str(tmp_path / "out")).collect()}
    none = (None, None, None)
    assert rows == {
        1: (30, "plain", 1.5, None), 2: (40, ' two, "quoted"\nlines ', 2.0, None), 3: (*none, "too few fields"), 4: (*none, "too many fields"),
        5: (*none, "bad age"), 6: (*none, None), 7: (*none, "bad score"), 8: (20, None, 0.5, None), 9: (*none, "too few fields"),
        10: (1, "É ", 1000.0, None), 11: (*none, "too many fields")}
    good, refused = (spark.read.parquet(str(tmp_path / "out" / name)) for name in ("rows", "refused"))
    assert good.count() + refused.count() == 11 and good.schema.simpleString() == SCHEMA.simpleString()
    assert {r["id"]: r["record"] for r in refused.collect()}[9] == '9,70,"comma, in short"'
    assert good.select("id").count() == 5  # reading one column doesn't change what is refused


def test_file_with_a_header_only(spark, tmp_path):
    assert import_csv(spark, write(tmp_path / "in", a=""), SCHEMA, "id", str(tmp_path / "out")).count() == 0


def test_import_from_the_command_line(spark, tmp_path, capsys):
    path = write(tmp_path / "in", a="1,30,x,1\n2,30,x\n")
    jobs.main(["import-csv", "--input", path, "--columns", "id long, age int, name string, score double", "--key", "id",
               "--output", str(tmp_path / "out")])
    assert json.loads(capsys.readouterr().out) == {"records": 2, "refused": 1}
