"""The crag history, merged from records in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from cragcast.plans.history import TABLE, merge_history
from cragcast.schemas import CRAGS
from cragcast.sources.published import PublishedGroup

DAY0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def record(crag, day, county="Peak", latitude=53.0, routes=("R",)):
    """A made-up record of a crag, scraped ``day`` days on."""
    sectors = [("S", [(name, "VS", "Trad", None, None) for name in routes])]
    return (crag, "Name", "slug", county, "England", "Gritstone", None, None, latitude, -1.0, 3, (sectors,),
            DAY0 + dt.timedelta(days=day))


RECORDS = [record(1, 0), record(1, 1, "Dales"), record(1, 2), record(1, 3),
           record(2, 0, latitude=float("nan")), record(2, 1, latitude=float("nan")), record(2, 2, latitude=None),
           record(3, 0, latitude=0.0), record(3, 1, latitude=-0.0), record(3, 2, latitude=0.0, routes=("R", "Q")),
           record(3, 3, latitude=0.0, routes=("Q", "R"))]
EXPECTED = [(1, 0, 1, []), (1, 1, 2, ["county"]), (1, 2, None, ["county"]), (2, 0, 2, []), (2, 2, None, ["latitude"]),
            (3, 0, 2, []), (3, 2, 3, ["routes"]), (3, 3, None, ["routes"])]


def rows(history):
    day = lambda at: None if at is None else (at.replace(tzinfo=dt.timezone.utc) - DAY0).days
    return sorted(((r["crag_id"], day(r["valid_from"]), day(r["valid_to"]), r["changed_columns"]) for r in
                   history.collect()), key=lambda row: row[:2])


def test_any_order_of_arrival_gives_the_same_history(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for seed in range(3):
        group = PublishedGroup(spark, str(tmp_path / str(seed)))
        late = RECORDS + RECORDS[:2]
        random.Random(seed).shuffle(late)
        for batch in itertools.batched(late, 5):
            history = merge_history(group, spark.createDataFrame(batch, CRAGS))
        assert rows(history) == EXPECTED


def test_a_merge_touches_only_the_parts_of_its_crags(spark, tmp_path):
    group = PublishedGroup(spark, str(tmp_path / "h"))
    before = rows(merge_history(group, spark.createDataFrame(RECORDS, CRAGS)))
    folders = group.folders(TABLE)
    merge_history(group, spark.createDataFrame([record(2, 5, latitude=1.0)], CRAGS))
    changed = [part for part, folder in group.folders(TABLE).items() if folders[part] != folder]
    assert len(changed) == 1 and len(folders) == 3
    after = rows(merge_history(group, spark.createDataFrame([], CRAGS)))
    assert len(after) == len(before) + 1 and (2, 2, 5, ["latitude"]) in after
