"""Tests for append-based upserts with periodic compaction."""

from martwright.sources.warehouse import Namespace, publishing
from martwright.streaming import keyed_table
from tests.support import rows

TABLE = keyed_table.KeyedTable("latest", ("id",))


def test_small_upserts_append_until_folder_limit_triggers_compaction(
    spark, target, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_FOLDERS", 3)
    expected, stored_row_counts = {}, []
    for batch_id, ids in enumerate(
        [range(20), range(2), range(19, 22), range(1), range(5)]
    ):
        changes_df = spark.range(ids.start, ids.stop).selectExpr(
            "id", f"{batch_id} AS n"
        )
        with publishing(spark, target) as release:
            TABLE.upsert(release, changes_df)
        expected.update(dict.fromkeys(ids, batch_id))
        current = Namespace(spark, target)
        assert rows(TABLE.read(current)) == sorted(expected.items())
        stored_row_counts.append(current.row_count(TABLE.name))
    assert stored_row_counts == [20, 22, 25, 22, 27]
