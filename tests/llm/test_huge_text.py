"""Test that every text operator processes a synthetic 50 MB document without truncation."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import (
    decontamination,
    digest_index,
    importance,
    language_model,
    licenses,
    line_dedup,
    presets,
    pseudonyms,
    simhash,
    toxicity,
)
from martwright.sources.frames import create_small_df
from tests.llm.support import make_corpus
from tests.support import rows

LINES, LINE_WORDS = 50_000, 40
ENDING = [
    "you stupid idiot, call 202-555-0143",
    *["Released under the MIT License."] * 2,
]
TOTAL_WORDS = LINES * LINE_WORDS + len(" ".join(ENDING).split())


@pytest.fixture(scope="module")
def huge(spark, tmp_path_factory):
    rng = random.Random(0)
    path = str(tmp_path_factory.mktemp("huge") / "documents.parquet")
    words = ["".join(rng.choices(string.ascii_lowercase, k=24)) for _ in range(30_000)]
    lines = (" ".join(rng.choices(words, k=LINE_WORDS)) for _ in range(LINES))
    pq.write_table(
        pa.table({"doc_id": [0], "text": ["\n".join([*lines, *ENDING])]}), path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def small(spark):
    return make_corpus(spark, [(doc_id, ENDING[doc_id % 2]) for doc_id in range(40)])


def test_exact_and_near_duplicates(huge, target):
    assert huge.selectExpr("octet_length(text)").first()[0] > 50_000_000
    assert rows(digest_index.deduplicate(huge, target), "kept") == [(True,)]
    assert rows(
        simhash.fingerprint_documents(huge).filter("fingerprint != 0"), "doc_id"
    ) == [(0,)]


@pytest.mark.usefixtures("tokenizer_dir")
def test_packing(huge):
    packed_tokens, doc_tokens = (
        presets.build_token_pieces(huge)
        .selectExpr("sum(length)", "max(doc_tokens)")
        .first()
    )
    assert packed_tokens == doc_tokens > TOTAL_WORDS


def test_language_model_and_importance(huge, small):
    scored_df = language_model.score(language_model.train(small), huge)
    assert rows(scored_df, "n_tokens") == [(TOTAL_WORDS + 1,)]
    weighted_df = importance.compute_log_weights(importance.fit(small, huge), huge)
    assert rows(weighted_df, "n_features") == [(2 * TOTAL_WORDS - 1,)]


def test_toxicity_and_contamination(spark, huge, small):
    model = toxicity.fit(
        small, small.selectExpr("doc_id", "int(1 - doc_id % 2) AS label")
    )
    assert toxicity.score(model, huge).filter("score BETWEEN 0 AND 1").count() == 1
    items_df = create_small_df(
        spark, [(7, *ENDING[:2])], "item_id int, question string, answer string"
    )
    assert set(rows(decontamination.find_leaks(huge, items_df), "item_id")) == {(7,)}


def test_license_detection_and_pseudonymization(huge):
    assert rows(licenses.scan(huge), "license", "matches.first_line") == [
        ("MIT", [LINES + 1, LINES + 2])
    ]
    assert rows(pseudonyms.pseudonymize(huge, b"made-up key"), "findings.kind") == [
        (["phone"],)
    ]


def test_line_deduplication(huge):
    assert rows(line_dedup.deduplicate_lines(huge), "removed_lines") == [([LINES + 2],)]
