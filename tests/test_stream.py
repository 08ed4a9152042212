"""The continuous import of announced archives."""

from __future__ import annotations

from collections import Counter

from oracle import norm
from transitlake.jobs import imports
from transitlake.jobs.archive import apply_arriving_archives
from transitlake.jobs.common import Inputs, default_clock
from transitlake.streaming import announce_archive, ingest_archives


def bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_archives_of_several_files_are_applied_whole_and_once(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    names = inputs.archives()[-2:]
    as_of, now = default_clock(names)
    store = inputs.store("stream", f"{scratch}/store")
    apply = apply_arriving_archives(spark, inputs, store, 0, as_of, now)
    for name in names:  # the second archive arrives after a stop
        path = f"{scratch}/lines/{name}"
        inputs.lines().where(f"archive = '{name}'").repartition(3).write.parquet(path)
        announce_archive(spark, f"{scratch}/arrivals", name, path)
        ingest_archives(spark, f"{scratch}/arrivals", f"{scratch}/checkpoint", apply, files_per_batch=1)
    for table, job in (("departures", imports.import_departures), ("routes", imports.import_routes)):
        assert bag(store.read(table)) == bag(job(spark, small_dir, names, as_of, now))
    versions = store.versions("departures")
    ingest_archives(spark, f"{scratch}/arrivals", f"{scratch}/replay", apply)
    assert store.versions("departures") == versions
