"""Moving a table and its stream, with stops at every step."""

from __future__ import annotations

import uuid

import pytest

from tablemigrate.operators.tables import MigrationError
from tablemigrate.sources.tables import ENTRIES
from tablemigrate.streaming import cutover
from tests.builders import frame
from tests.test_operators import BASE, ODD_ROWS, rows


@pytest.fixture()
def moving(spark, scratch):
    """A table whose stream has taken two of four deliveries, and what belongs to it."""
    db = f"move_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}.db'")

    class Moving:
        source, target = f"{db}.entries", f"{db}.entries_copy"
        old, new = f"{scratch}/old", f"{scratch}/new"
        number = 0

        def deliver(self):
            self.number += 1
            more = [dict(BASE, entry_id=100 * self.number + k) for k in range(3)]
            frame(spark, ENTRIES, ODD_ROWS + more).coalesce(2).write.mode("append").parquet(f"{scratch}/landing")

        def fill(self, table, checkpoint=None):
            stream = spark.readStream.schema(ENTRIES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
            cutover.fill_table(stream, table, checkpoint).awaitTermination()

        def move(self):
            return cutover.move_stream(spark, self.source, self.old, self.target, self.new)

        def all_rows(self):
            return rows(spark.read.schema(ENTRIES).parquet(f"{scratch}/landing"))

    state = Moving()
    for _ in range(2):
        state.deliver()
        state.fill(state.source, state.old)
    return state


def finish(spark, moving, held):
    moving.deliver()
    moving.fill(moving.target)
    moving.deliver()
    moving.fill(moving.target)
    assert rows(spark.table(moving.target)) == moving.all_rows()
    assert rows(spark.table(moving.source)) == held
    with pytest.raises(MigrationError, match="has moved"):
        moving.fill(moving.source, moving.old)


@pytest.mark.parametrize("step", ["copy_table", "copy_folder", "set_properties", None])
@pytest.mark.parametrize("done", [False, True])
def test_a_stop_during_the_move_loses_and_repeats_nothing(spark, moving, monkeypatch, step, done):
    held = rows(spark.table(moving.source))
    if step:
        work = getattr(cutover, step)

        def stop(*args):
            if done:
                work(*args)
            raise KeyboardInterrupt

        monkeypatch.setattr(cutover, step, stop)
        with pytest.raises(KeyboardInterrupt):
            moving.move()
        monkeypatch.undo()
    for _ in range(2):
        assert moving.move().code == "SUCCESS", moving.move().description
    finish(spark, moving, held)


def test_a_batch_that_was_written_but_not_finished_is_taken_again(spark, moving, monkeypatch):
    work = cutover.write_partition

    def written_only(batch, batch_id, table):
        work(batch, batch_id, table)
        raise RuntimeError("made up")

    moving.deliver()
    monkeypatch.setattr(cutover, "write_partition", written_only)
    with pytest.raises(Exception, match="made up"):
        moving.fill(moving.source, moving.old)
    monkeypatch.undo()
    held = rows(spark.table(moving.source))
    assert moving.move().code == "SUCCESS"
    assert len(rows(spark.table(moving.target))) < len(held)
    finish(spark, moving, held)
