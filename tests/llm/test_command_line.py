"""Tests for publishing corpus queries from the command line. The malformed text is synthetic."""

import json

import pytest

from martwright.llm.__main__ import main
from martwright.sources.warehouse import Namespace
from tests.support import rows


def test_query_is_published_despite_invalid_utf8(spark, tmp_path, target, capsys):
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF62') AS text"
    )
    invalid_utf8_df.write.parquet(str(tmp_path / "documents.parquet"))
    main(["deduplicated_lines", "--source", str(tmp_path), "--target", target])
    assert json.loads(capsys.readouterr().out) == {"deduplicated_lines": 1}
    assert rows(Namespace(spark, target).read("deduplicated_lines")) == [
        (0, "a\ufffdb", 1, [])
    ]


@pytest.mark.parametrize("command", ["hard_negatives", "whitened_embeddings"])
def test_embedding_commands_publish_their_tables(
    spark, sample_dir, target, capsys, command
):
    main([command, "--source", sample_dir, "--target", target])
    assert json.loads(capsys.readouterr().out)[command] > 0
    assert Namespace(spark, target).tables == [command]
