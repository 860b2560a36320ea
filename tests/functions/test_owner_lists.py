"""Tests for owner lists encoded as JSON or comma-separated ids. Malformed inputs are synthetic."""

from decimal import Decimal

from pyspark.sql import functions as F

from martwright.functions import owner_lists
from martwright.sources.frames import create_small_df

# JSON -> (parsed entries, integer ids). Ids may be recoverable even if the entries fail to parse.
OWNER_LIST_CASES = {
    '[{"owner_id": 7, "share": 0.4}, {"share": 1, "owner_id": 7}]': (
        [(7, 0.4), (7, 1.0)],
        [7],
    ),
    ' [ {"owner_id":null}, {"note": [1]} ] ': ([(None, None), (None, None)], []),
    f'[{{"owner_id": {2**63 - 1}}}]': ([(2**63 - 1, None)], [2**63 - 1]),
    "[]": ([], []),
    '[{"owner_id": "7"}, {"owner_id": 8}]': (None, [8]),
    '[{"owner_id": 7.5}]': (None, []),
    '[{"owner_id": 7, "share": "NaN"}]': (None, [7]),
    '{"owner_id": 7}': (None, None),
    '[{"owner_id": 7}, null]': (None, None),
    '[{"owner_id": 7}] and more': (None, None),
    '[{"owner_id": 7}]}': (None, None),
    '[{"owner_id": 7}],"note":"x"': (None, None),
    '[{"owner_id": 7}],"entries":[{"owner_id": 8}]': (None, None),
    '[{"owner_id": 7}],"closed":true}': (None, None),
    '[{"owner_id": 7}]]': (None, None),
    '[{"owner_id": 7, "share": ': (None, None),
    "": (None, None),
    None: (None, None),
}


def test_parses_only_arrays_of_well_typed_objects(spark):
    parsed_df = create_small_df(
        spark, [(text,) for text in OWNER_LIST_CASES], "text string"
    ).select(
        "text",
        owner_lists.owners_from_json("text"),
        owner_lists.owner_ids_from_json("text"),
    )
    assert {
        text: (entries, ids) for text, entries, ids in parsed_df.collect()
    } == OWNER_LIST_CASES


def test_shares_are_serialized_with_one_or_two_decimals(spark):
    owners = [
        {"owner_id": i, "share": Decimal(s)}
        for i, s in enumerate(["1.00", "0.50", "0.05"])
    ]
    df = create_small_df(
        spark, [(owners,)], "o array<struct<owner_id: long, share: decimal(5,2)>>"
    )
    assert df.select(owner_lists.owners_to_json("o")).first()[0] == (
        '[{"owner_id":0,"share":1.0},{"owner_id":1,"share":0.5},{"owner_id":2,"share":0.05}]'
    )


def test_id_lists_round_trip_full_bigint_range(spark):
    df = create_small_df(
        spark, [([-(2**63), None, 2**63 - 1],), ([None],)], "ids array<bigint>"
    )
    round_trip_df = df.select(
        owner_lists.split_id_list(owner_lists.join_id_list(F.col("ids")))
    )
    assert [row[0] for row in round_trip_df.collect()] == [[-(2**63), 2**63 - 1], None]
