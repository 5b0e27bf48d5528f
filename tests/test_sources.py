"""Sources that need no external system: file listings, lake and catalog tables."""

from __future__ import annotations

import os
import tempfile

from haulcheck.sources import read_source
from haulcheck.sources.listing import list_files
from haulcheck.specs import SourceSpec


def test_listing_reads_metadata_only_and_skips_hidden_and_empty_files(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/db/t")
    for name, body in [("a.b.py", b"x" * 10), ("no_dot", b"y"), ("_SUCCESS", b""), (".hidden", b"z"),
                       ("empty.txt", b"")]:
        with open(f"{root}/db/t/{name}", "wb") as fh:
            fh.write(body)
    rows = {os.path.basename(r.object_key): r.size for r in list_files(spark, root).collect()}
    assert rows == {"a.b.py": 10, "no_dot": 1}
    only_py = list_files(spark, root, "*.py").collect()
    assert [os.path.basename(r.object_key) for r in only_py] == ["a.b.py"]


def test_lake_and_catalog_sources(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.range(5).write.parquet(f"{root}/db/t")
    lake = read_source(spark, SourceSpec(kind="lake", relation="db.t", root=root))
    assert lake.count() == 5
    lake.createOrReplaceTempView("source_test_view")
    table = read_source(spark, SourceSpec(kind="databricks", relation="source_test_view"))
    query = read_source(spark, SourceSpec(kind="databricks", is_query=True,
                                          relation="SELECT id FROM source_test_view WHERE id > 2"))
    assert table.count() == 5 and sorted(r.id for r in query.collect()) == [3, 4]
