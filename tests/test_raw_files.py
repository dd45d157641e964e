"""The lake gives the same tables from delivered files as from Parquet."""

import os

import pytest
from pyspark.sql import functions as F

from crossrate.plans import refresh
from crossrate.sources import files
from crossrate.sources.raw import RAW_TABLES, read_raw
from tests.conftest import data_dir


def deliver(df, name, path):
    """Write a table in the format that its publisher uses."""
    if name == "request_log":
        lines = {}
        for r in df.orderBy("file_name", "line_no").collect():
            lines.setdefault(r.file_name, []).append(r.line)
        os.makedirs(path)
        for file_name, content in lines.items():
            with open(f"{path}/{file_name}", "w", encoding="utf-8", newline="") as out:
                out.write("\n".join(content))
    elif name in files.PANEL_FILES:
        with open(path, "w", encoding="iso-8859-1", newline="") as out:
            out.writelines("::".join("" if v is None else str(v) for v in r) + "\n" for r in df.collect())
    elif name in files.TITLE_DUMP:
        flags = {c: F.col(c).cast("int") for c, kind in df.dtypes if kind == "boolean"}
        df.withColumns(flags).write.options(header=True, sep="\t", quote="", escape="", nullValue="\\N").csv(path)
    else:
        df.write.options(header=True, sep="\t" if name == "id_pairs" else ",", escape='"', nullValue="").csv(path)


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def delivered(spark, small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivered")
    paths = {name: f"{folder}/{name}" for name in RAW_TABLES}
    for name, path in paths.items():
        deliver(read_raw(spark, small, name), name, path)
    return files.read_raw_files(spark, paths)


@pytest.mark.parametrize("name", RAW_TABLES)
def test_files_hold_the_rows_of_the_table(spark, small, delivered, name):
    want = read_raw(spark, small, name)
    assert delivered[name].dtypes == want.dtypes
    assert delivered[name].exceptAll(want).isEmpty() and want.exceptAll(delivered[name]).isEmpty()


def test_the_lake_runs_from_files(spark, small, delivered, tmp_path):
    a = refresh.run_lake(spark, small, out_root=f"{tmp_path}/a", tables=delivered)
    b = refresh.run_lake(spark, small, out_root=f"{tmp_path}/b")
    assert sorted(a.counts.collect()) == sorted(b.counts.collect())
    assert sorted(a.checks.collect()) == sorted(b.checks.collect())
