"""The global index of captures when many runs are merged in several passes. The pages are made up for the test."""

from candlelake.llm import archives
from candlelake.session import run_dir


def test_many_runs_are_merged_in_passes(spark, monkeypatch):
    monkeypatch.setattr(archives, "MOST_RUNS", 4)
    rows = [(i, f"https://{'abc'[i % 3]}.org/{i * 7 % 50}", f"page {i}") for i in range(300)] + [(900, None, None), (900, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(30)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")      # a run for each partition
    try:
        runs = archives.write_archives(pages, run_dir(spark, "archives"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert runs.count() > 4
    fewer = archives.fewer_runs(runs).collect()
    assert len(fewer) <= 4 and sum(r.captures for r in fewer) == 302
    assert all(len(r.cuts) == -(-r.captures // max(1, r.captures // archives.CUTS_PER_RUN)) for r in fewer)
    monkeypatch.setattr(archives, "CAPTURES_PER_RANGE", 40)
    index = archives.merged_index(runs)
    found = [(r.url_key, r.time, r.page_id) for r in index.collect()]
    assert found == sorted(found) and sorted(f[2] for f in found) == sorted(r[0] for r in rows)
    assert {r.page_id: r.payload.decode() for r in archives.read_records(index).collect()} == {i: h or "" for i, _, h in rows}
