"""Records that span lines and splits (all lines are made up for the test)."""

import random
import re

import pytest
from pyspark.sql import functions as F
from thali.sources.csv_records import read_csv_records


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_records_across_lines_and_splits(spark, tmp_path, small_splits):
    pick = random.Random(2)
    want = []
    for name in "abc":
        records, line_no = [], 1
        for k in range(400):
            lines = pick.choice([1, 1, 1, 2, 3, 40 if k % 97 == 5 else 1])
            text = "\\\n".join(f"{name}{k}.{j}" + "\\\\" * pick.randint(0, 2) for j in range(lines))
            records.append(text)
            want.append((f"{name}.csv", line_no, text))
            line_no += lines
        (tmp_path / f"{name}.csv").write_text("\n".join(records) + "\n" * (name == "a"))
    (tmp_path / "open.csv").write_text("one\nleft open\\")
    want += [("open.csv", 1, "one"), ("open.csv", 2, "left open\\")]
    found = read_csv_records(spark, str(tmp_path))
    assert found.select("file_path", F.col("line_no")).count() == len(want)
    got = [(r.file_path.rsplit("/", 1)[1], r.line_no, r.line) for r in found.collect()]
    assert sorted(got) == sorted(want)


def write_by_hand(rows, folder, files):
    folder.mkdir()
    field = lambda x: "\\N" if x is None else re.sub(r"([,\\\n])", r"\\\1", str(x))
    for k in range(files):
        lines = [",".join(map(field, r)) for r in rows[k::files]]
        (folder / f"{k}.csv").write_bytes("\n".join(["any,header", *lines]).encode())
